"""Queries over ingestion: full, repeated and scheduled loads, backfills and exports.

Each query takes the session and the folder holding the tables, and writes its
warehouse under the shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelhouse.functions.scoring import hours_between
from funnelhouse.operators import ingest as ops
from funnelhouse.plans import model
from funnelhouse.plans.ingest import backfill, run_ingest, run_log
from funnelhouse.plans.dead_letters import replay_dead_letters
from funnelhouse.plans.landing import daily_runs, load_landed
from funnelhouse.plans.replay import FIRST_CUTOFF, replay_schedule
from funnelhouse.session import new_workspace
from funnelhouse.sources.csv_files import read_events_csv, write_events_csv
from funnelhouse.sources.feed import read_feed, read_table
from funnelhouse.sources.tables import Warehouse

# The three runs of the rerun scenario: (run id, cutoff, now); a None cutoff reads all files.
RERUN_SCENARIO = [
    ("run-a", dt.datetime(2025, 10, 15), dt.datetime(2025, 10, 15)),
    ("run-b", None, dt.datetime(2025, 12, 20)),
    ("run-c", None, dt.datetime(2025, 12, 21)),
]
BACKFILL_RUN = ("backfill-0001", dt.datetime(2025, 12, 22))
REPLAY_RUN = ("replay-0001", dt.datetime(2025, 12, 2))

STAGING_COLUMNS = ["event_id", "event_timestamp", "lead_id", "campaign_id", "event_type",
                   "agent_id", "run_id", "ingested_at"]


def apply_runs(spark: SparkSession, folder: str, wh: Warehouse, runs=RERUN_SCENARIO) -> Warehouse:
    feed = read_feed(spark, folder)
    for run_id, cutoff, now in runs:
        run_ingest(feed, wh, run_id, now, cutoff=cutoff)
    return wh


def rerun_state(spark: SparkSession, folder: str) -> Warehouse:
    """Warehouse after the early, full and repeated runs (built once per application)."""
    return model.memo(spark, folder, "reruns", lambda: apply_runs(
        spark, folder, Warehouse.new(spark, "reruns")))


def replay_state(spark: SparkSession, folder: str) -> tuple[Warehouse, DataFrame]:
    """Warehouse and run summary of the daily schedule replayed over all landings."""
    def build():
        wh = Warehouse.new(spark, "replay")
        return wh, replay_schedule(read_feed(spark, folder), wh)
    return model.memo(spark, folder, "replay", build)


def ingest_feed_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after one full load from an empty state."""
    return model.loaded(spark, folder, "batch").read("stg_events")


def ingest_rerun_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after an early run, a full run and an identical rerun."""
    return rerun_state(spark, folder).read("stg_events")


def ingest_replay_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after daily scheduled loads replayed over the whole landing history."""
    return replay_state(spark, folder)[0].read("stg_events")


def watermark_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each replayed run's starting and ending watermark and counts."""
    summary = replay_state(spark, folder)[1]
    return summary.withColumn("ahead_of_cutoff", F.col("watermark_after") > F.col("cutoff"))


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Latest record of each run of the rerun scenario."""
    return run_log(rerun_state(spark, folder))


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters of one full load."""
    return model.loaded(spark, folder, "dead-letters").read("dead_letter_queue")


def backfill_missing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after the rerun scenario's first two runs and an insert-only backfill."""
    wh = apply_runs(spark, folder, Warehouse.new(spark, "backfill"), RERUN_SCENARIO[:2])
    backfill(read_feed(spark, folder), wh, *BACKFILL_RUN)
    return wh.read("stg_events")


def all_first_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid event's surviving row, with no watermark."""
    valid = ops.validate(read_feed(spark, folder)).filter(F.col("is_valid"))
    return ops.first_arrival(valid)


def late_row_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events the daily schedule never staged because they landed behind the watermark."""
    replayed = replay_state(spark, folder)[0].read("stg_events").select("event_id")
    lost = all_first_arrivals(spark, folder).join(replayed, "event_id", "left_anti")
    return lost.select("event_id", F.col("event_time").alias("event_timestamp"), "landing_file",
                       "landed_at", hours_between("landed_at", "event_time").alias("delay_hours"))


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Log of landed files after daily loads that read each file once: counts and event times per file."""
    feed, wh = read_feed(spark, folder), Warehouse.new(spark, "landing")
    load_landed(feed, wh, daily_runs(feed, FIRST_CUTOFF))
    return wh.read("landed_files").drop("ingested_at")


def dead_letter_replay(spark: SparkSession, folder: str) -> DataFrame:
    """What became of each dead letter of a full load when replayed under mended rules."""
    wh = model.loaded(spark, folder, "letters")
    outcomes = replay_dead_letters(wh, read_feed(spark, folder).select("landing_file", "landed_at"), *REPLAY_RUN)
    return outcomes.select("landing_file", "line_no", "event_id", "event_timestamp", "outcome", "reason")


def export_feed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Default staging exported as headed CSV in time order, then read back as text."""
    path = new_workspace(spark, "export") + "/events_csv"
    write_events_csv(model.staging(spark, folder), path)
    return read_events_csv(spark, path)


def earliest_events(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first ``n`` staged events by time then id, ranked 1..n (a top-n report)."""
    staged = model.staging(spark, folder)
    top = staged.orderBy("event_timestamp", "event_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("event_timestamp", "event_id")).cast("int").alias("rank"),
                      "event_id", "event_timestamp", "lead_id", "campaign_id", "event_type")


def campaign_registry_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Staged campaign ids missing from the registry, and active registered campaigns never staged."""
    staged = model.staging(spark, folder).filter(F.col("campaign_id").isNotNull())
    registry = read_table(spark, folder, "campaigns")
    per_id = staged.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("events"))
    unregistered = (per_id.join(registry.select("campaign_id"), "campaign_id", "left_anti")
                    .select("campaign_id", F.lit("UNREGISTERED").alias("kind"), "events"))
    idle = (registry.filter(F.col("status") == "ACTIVE").select("campaign_id")
            .join(per_id.select("campaign_id"), "campaign_id", "left_anti")
            .select("campaign_id", F.lit("IDLE").alias("kind"), F.lit(0).cast("bigint").alias("events")))
    return unregistered.unionByName(idle)


def agent_registry_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Staged agent ids missing from the registry, silent active agents, and events with no agent."""
    staged = model.staging(spark, folder)
    registry = read_table(spark, folder, "agent_accounts")
    per_id = staged.groupBy("agent_id").agg(F.count(F.lit(1)).alias("events"))
    known = per_id.filter(F.col("agent_id").isNotNull())
    unregistered = (known.join(registry.select("agent_id"), "agent_id", "left_anti")
                    .select("agent_id", F.lit("UNREGISTERED").alias("kind"), "events"))
    silent = (registry.filter(F.col("is_active")).select("agent_id")
              .join(known.select("agent_id"), "agent_id", "left_anti")
              .select("agent_id", F.lit("SILENT").alias("kind"), F.lit(0).cast("bigint").alias("events")))
    missing = per_id.filter(F.col("agent_id").isNull()).select(
        "agent_id", F.lit("MISSING").alias("kind"), "events")
    return unregistered.unionByName(silent).unionByName(missing)


def lead_event_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """One list of staged events per lead, ordered by time then event id."""
    staged = model.staging(spark, folder)
    # Sort on (time, id) first, then lay the fields out in the published order.
    keyed = F.struct("event_timestamp", "event_id", "event_type", "campaign_id")
    grouped = staged.groupBy("lead_id").agg(F.array_sort(F.collect_list(keyed)).alias("_items"))
    events = F.transform("_items", lambda e: F.struct(
        e["event_timestamp"].alias("event_timestamp"), e["event_type"].alias("event_type"),
        e["campaign_id"].alias("campaign_id"), e["event_id"].alias("event_id")))
    return grouped.select(
        "lead_id", F.size("_items").cast("int").alias("n_events"),
        F.element_at("_items", 1)["event_timestamp"].alias("first_at"),
        F.element_at("_items", -1)["event_timestamp"].alias("last_at"),
        events.alias("events"))
