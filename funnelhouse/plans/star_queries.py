"""Queries over the star schema: dimensions, fact, incremental keys and lead history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.feed import ntz
from funnelhouse.operators.history import as_of_versions
from funnelhouse.plans import model
from funnelhouse.plans.ingest_queries import RERUN_SCENARIO, apply_runs
from funnelhouse.plans.landing import load_landed
from funnelhouse.plans.star import build_dim_lead, build_star, write_lead_history
from funnelhouse.sources.feed import read_feed, read_table
from funnelhouse.sources.tables import Warehouse


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The event fact of the default build (dimensions are written first)."""
    return model.fact(spark, folder)


def fact_events(spark: SparkSession, folder: str) -> DataFrame:
    return model.fact(spark, folder)


def dim_agent(spark: SparkSession, folder: str) -> DataFrame:
    return model.default_model(spark, folder).read("dim_agent").select(
        "agent_sk", "agent_id", "agent_name", "account_age_tier", "daily_invite_limit", "daily_message_limit")


def dim_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return model.default_model(spark, folder).read("dim_campaign")


def dim_lead(spark: SparkSession, folder: str) -> DataFrame:
    return model.default_model(spark, folder).read("dim_lead")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return model.default_model(spark, folder).read("dim_date")


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lead dimension built after the early run, then again after the full run."""
    wh = Warehouse.new(spark, "keys")
    for run in RERUN_SCENARIO[:2]:
        apply_runs(spark, folder, wh, [run])
        build_dim_lead(wh, wh.read("stg_events"))
    return wh.read("dim_lead")


def lead_history(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of the default lead dimension, rewritten with segment changes applied."""
    def build():
        wh = Warehouse.new(spark, "lead-history")
        wh.append("dim_lead", model.default_model(spark, folder).read("dim_lead"))
        write_lead_history(wh, read_table(spark, folder, "segment_changes"))
        return wh
    return model.memo(spark, folder, "lead-history", build).read("dim_lead")


# Two refreshes: run id and the last time that each sees of files and changes.
HISTORY_REFRESHES = [("refresh-a", dt.datetime(2025, 10, 15)), ("refresh-b", dt.datetime(9999, 12, 31))]


def refreshed_history(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse after two refreshes that keep all late events and correct the lead history."""
    feed, changes, wh = read_feed(spark, folder), read_table(spark, folder, "segment_changes"), Warehouse.new(spark, "history")
    for run_id, seen in HISTORY_REFRESHES:
        load_landed(feed, wh, [(run_id, seen, seen)])
        build_star(wh, read_table(spark, folder, "agent_accounts"))
        write_lead_history(wh, changes.filter(F.col("recorded_at") <= ntz(seen)))
    return wh


def refresh_lead_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored lead dimension after two refreshes, the second of which brings late events and changes."""
    return refreshed_history(spark, folder).read("dim_lead")


def dim_lead_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return lead_history(spark, folder)


def fact_as_of_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact row with the lead version and segment valid at its time."""
    return as_of_versions(model.fact(spark, folder), lead_history(spark, folder))


def segment_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptance and reply conversion of leads by the segment valid when first invited."""
    fact = model.fact(spark, folder)
    first = F.min(F.struct("event_timestamp", "event_id"))
    invites = (fact.filter((F.col("event_type") == "INVITE_SENT") & F.col("lead_sk").isNotNull())
               .groupBy("lead_sk").agg(first.alias("_f")).select("lead_sk", "_f.*"))
    segments = as_of_versions(invites, lead_history(spark, folder)).select("event_id", "target_segment")
    invited = invites.join(segments, "event_id").select("lead_sk", "target_segment")
    outcomes = (fact.filter(F.col("lead_sk").isNotNull()).groupBy("lead_sk").agg(
        (F.count_if(F.col("event_type") == "INVITE_ACCEPTED") > 0).alias("_accepted"),
        (F.count_if(F.col("event_type") == "REPLY_RECEIVED") > 0).alias("_replied"),
        (F.count_if(F.col("event_type") == "GHOSTED") > 0).alias("_ghosted")))
    leads = invited.join(outcomes, "lead_sk", "left")
    counts = leads.groupBy("target_segment").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if("_accepted").alias("accepted"),
        F.count_if("_replied").alias("replied"), F.count_if("_ghosted").alias("ghosted"))
    return counts.select("*", (F.col("accepted") / F.col("leads")).alias("accept_rate"),
                         (F.col("replied") / F.col("leads")).alias("reply_rate"))


def segment_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Segment changes per source by what applying them did, for CRM data-quality follow-up."""
    from funnelhouse.operators.history import classify_segment_changes
    judged = classify_segment_changes(model.default_model(spark, folder).read("dim_lead"),
                                      read_table(spark, folder, "segment_changes"))
    return judged.groupBy("source", "outcome").agg(F.count(F.lit(1)).alias("changes"))
