"""Queries over daily funnel rates and acceptance risk, overall and per agent or campaign."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelhouse.functions.scoring import risk_columns
from funnelhouse.operators import risk as r
from funnelhouse.plans import model
from funnelhouse.plans.ingest import audited, backfill, run_ingest
from funnelhouse.plans.ingest_queries import BACKFILL_RUN, RERUN_SCENARIO, apply_runs
from funnelhouse.plans.quality import run_quality_check, stage_audit
from funnelhouse.plans.risk import replace_risk_rows, restate_risk, write_daily_risk
from funnelhouse.plans.star import build_star, write_lead_history
from funnelhouse.sources.feed import read_feed, read_table
from funnelhouse.sources.tables import Warehouse

CRITICAL = "CRITICAL: Acceptance Collapse"


def _fact(spark, folder):
    return model.fact(spark, folder)


def daily_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The daily risk table of the default fact, stored by ``date_sk``."""
    wh = Warehouse.new(spark, "risk")
    replace_risk_rows(wh, r.risk_scores(_fact(spark, folder)))
    return wh.read("fct_daily_risk_scores")


def daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return r.daily_counts(_fact(spark, folder))


def daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    rated = r.daily_rates(r.daily_counts(_fact(spark, folder)))
    return rated.select("date_sk", F.col("invites").alias("total_invites"),
                        F.col("messages").alias("total_messages"), "acceptance_rate", "reply_rate",
                        "ghosting_rate")


def rolling_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    z = r.acceptance_zscores(_fact(spark, folder))
    return z.select("date_sk", "acceptance_rate", F.col("rolling_mean").alias("rolling_7d_acceptance_avg"),
                    "rows_in_frame", "rates_in_frame")


def acceptance_zscore(spark: SparkSession, folder: str) -> DataFrame:
    z = r.acceptance_zscores(_fact(spark, folder))
    return z.select("date_sk", "acceptance_rate", F.col("rolling_mean").alias("rolling_7d_acceptance_avg"),
                    F.col("z").alias("z_score_acceptance"))


def overall_acceptance_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of the daily acceptance rates over the whole history."""
    rated = r.daily_rates(r.daily_counts(_fact(spark, folder)))
    return rated.agg(F.avg("acceptance_rate").alias("overall_acceptance_mean"),
                     F.count(F.lit(1)).alias("days"), F.count("acceptance_rate").alias("days_with_rate"))


def zscore_measured(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptance z-score against the measured seven-row rolling deviation."""
    rated = r.daily_rates(r.daily_counts(_fact(spark, folder)))
    frame = r.trailing_rows([])
    out = (rated.withColumn("rolling_mean", F.avg("acceptance_rate").over(frame))
           .withColumn("rolling_std", F.stddev_samp("acceptance_rate").over(frame)))
    return out.select("date_sk", "acceptance_rate", "rolling_mean", "rolling_std",
                      r.measured_z("acceptance_rate", "rolling_mean", "rolling_std").alias("z_score"))


def rolling_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptance z-score against a mean over seven calendar days."""
    rated = r.daily_rates(r.daily_counts(_fact(spark, folder)))
    out = rated.withColumn("rolling_mean", F.avg("acceptance_rate").over(r.calendar_days([])))
    z = r.fixed_z("acceptance_rate", "rolling_mean")
    return out.select("date_sk", "acceptance_rate", "rolling_mean", z.alias("z_score"),
                      risk_columns(z)[3])


def risk_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Daily risk rows of each agent over its own facts and its own observed days."""
    fact = _fact(spark, folder).filter(F.col("agent_sk").isNotNull())
    return r.risk_scores(fact, by=["agent_sk"])


def risk_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    fact = _fact(spark, folder).filter(F.col("campaign_sk").isNotNull())
    return r.risk_scores(fact, by=["campaign_sk"])


def risk_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Agent-days per risk status, per agent and (agent null) over all agents."""
    rows = risk_by_agent(spark, folder)
    per_agent = rows.groupBy("agent_sk", "risk_status").agg(F.count(F.lit(1)).alias("days"))
    overall = per_agent.groupBy("risk_status").agg(F.sum("days").cast("bigint").alias("days")).select(
        F.lit(None).cast("bigint").alias("agent_sk"), "risk_status", "days")
    return per_agent.unionByName(overall)


def risk_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which an agent's status differs from its previous scored day."""
    rows = risk_by_agent(spark, folder)
    w = Window.partitionBy("agent_sk").orderBy("date_sk")
    prev = (rows.withColumn("previous_date_sk", F.lag("date_sk").over(w))
            .withColumn("previous_status", F.lag("risk_status").over(w)))
    return prev.filter(F.col("previous_status").isNotNull() & (F.col("previous_status") != F.col("risk_status"))
                       ).select("agent_sk", "date_sk", "previous_date_sk", "previous_status", "risk_status",
                                "z_score_acceptance")


def critical_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of calendar-consecutive critical days per agent (gaps and islands)."""
    rows = risk_by_agent(spark, folder).filter(F.col("risk_status") == CRITICAL)
    day = F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd")
    w = Window.partitionBy("agent_sk").orderBy("_day")
    islands = (rows.withColumn("_day", day)
               .withColumn("_island", F.date_sub("_day", F.row_number().over(w))))
    return islands.groupBy("agent_sk", "_island").agg(
        F.min("_day").alias("start_date"), F.max("_day").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days")).drop("_island")


def throughput_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Invites plus messages per agent-day against the agent's previous seven active days."""
    fact = _fact(spark, folder).filter(F.col("agent_sk").isNotNull())
    counts = r.daily_counts(fact, by=["agent_sk"])
    frame = r.trailing_rows(["agent_sk"], include_current=False)
    activity = (counts.withColumn("activity", F.col("invites") + F.col("messages"))
                .withColumn("baseline_mean", F.avg("activity").over(frame))
                .withColumn("baseline_std", F.stddev_samp("activity").over(frame)))
    z = r.measured_z("activity", "baseline_mean", "baseline_std")
    # Activity bands, first match wins: (z above, risk score, invite limit, message limit).
    bands = [(2.0, 85, 15, 25), (1.0, 50, 25, 40)]
    healthy = (15, 30, 60)

    def pick(i, default):
        expr = None
        for band in bands:
            cond = F.col("z_score") > F.lit(band[0])
            expr = F.when(cond, F.lit(band[i])) if expr is None else expr.when(cond, F.lit(band[i]))
        return expr.otherwise(F.lit(default)).cast("int")

    scored = activity.withColumn("z_score", z)
    return scored.select("agent_sk", "date_sk", "activity", "baseline_mean", "baseline_std", "z_score",
                         pick(1, healthy[0]).alias("risk_score"),
                         pick(2, healthy[1]).alias("recommended_invite_limit"),
                         pick(3, healthy[2]).alias("recommended_message_limit"))


def replace_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Risk table of the early build, with November onwards replaced from the full build."""
    wh = Warehouse.new(spark, "replace")
    apply_runs(spark, folder, wh, RERUN_SCENARIO[:1])
    build_star(wh, read_table(spark, folder, "agent_accounts"))
    replace_risk_rows(wh, r.risk_scores(wh.read("fct_agent_events")))
    incoming = r.risk_scores(_fact(spark, folder)).filter(F.col("date_sk") >= 20251101)
    replace_risk_rows(wh, incoming)
    return wh.read("fct_daily_risk_scores")


def refresh(spark: SparkSession, folder: str, run_id: str = model.DEFAULT_RUN_ID,
            now: dt.datetime = model.DEFAULT_NOW, gate: bool = False,
            wh: Warehouse | None = None, lead_history: bool = False,
            cutoff: dt.datetime | None = None) -> Warehouse:
    """One scheduled refresh: load (files landed by ``cutoff``), star build, quality check, then risk scoring.

    Every stage is recorded (``plans.ingest.stage_log``). A failed one stores a crash
    alert and is raised, so later stages do not run. With ``gate`` a failed scorecard
    holds back the risk write; with ``lead_history`` segment changes are applied to the
    stored lead dimension after the star build.
    """
    wh = wh or Warehouse.new(spark, "refresh")
    run_ingest(lambda: read_feed(spark, folder), wh, run_id, now, cutoff=cutoff)
    with audited(wh, run_id, "star_build") as stage:
        facts = wh.read("fct_agent_events").count()
        stage.rows = build_star(wh, read_table(spark, folder, "agent_accounts")) - facts
    if lead_history:
        with audited(wh, run_id, "lead_history"):
            write_lead_history(wh, read_table(spark, folder, "segment_changes"))
    with audited(wh, run_id, "quality_check") as stage:
        card = run_quality_check(wh, f"dq-{uuid.uuid4().hex[:12]}", now, run_id=run_id).first()
        stage.rows = card.total_records if card else 0
    if not gate or (card and card.status == "PASS"):
        with audited(wh, run_id, "risk_scoring") as stage:
            stage.rows = write_daily_risk(wh)
    return wh


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Risk table after one full refresh (gate off)."""
    return refresh(spark, folder).read("fct_daily_risk_scores")


# Scheduled refreshes, the second of which finds its landing folder missing: (run id, folder below the tables', cutoff, now).
REFRESHES = [("run-a", "", dt.datetime(2025, 10, 15), dt.datetime(2025, 10, 15)),
             ("run-x", "/missing-landing-folder", None, dt.datetime(2025, 10, 16)),
             ("run-b", "", None, dt.datetime(2025, 12, 20))]


def refresh_stage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stages of three refreshes, one of which fails, with the rows each processed and the alert it raised."""
    wh = Warehouse.new(spark, "stage-audit")
    for run_id, below, cutoff, now in REFRESHES:
        try:
            refresh(spark, folder.rstrip("/") + below, run_id, now, wh=wh, cutoff=cutoff)
        except AnalysisException:
            # The failure is on record, which is what this report shows; the next refresh goes on.
            if not below:
                raise
    return stage_audit(wh)


def restate_risk_after_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """How late events that loads had missed restate the risk score of each day."""
    wh = apply_runs(spark, folder, Warehouse.new(spark, "restated"), RERUN_SCENARIO[:2])
    accounts = read_table(spark, folder, "agent_accounts")
    build_star(wh, accounts)
    write_daily_risk(wh)
    backfill(read_feed(spark, folder), wh, *BACKFILL_RUN)
    return restate_risk(wh, accounts)


def agent_limit_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Each agent-day's invites and messages against the limits recommended on the agent's
    previous scored day, to see whether throttling advice was followed.

    The first scored day of an agent has no recommendation and no verdict.
    """
    rows = risk_by_agent(spark, folder)
    w = Window.partitionBy("agent_sk").orderBy("date_sk")
    advised = (rows.withColumn("advised_on", F.lag("date_sk").over(w))
               .withColumn("invite_limit", F.lag("recommended_invite_limit").over(w))
               .withColumn("message_limit", F.lag("recommended_message_limit").over(w)))
    return advised.select(
        "agent_sk", "date_sk", "advised_on", F.col("total_invites").alias("invites"),
        F.col("total_messages").alias("messages"), "invite_limit", "message_limit",
        (F.col("total_invites") > F.col("invite_limit")).alias("over_invite_limit"),
        (F.col("total_messages") > F.col("message_limit")).alias("over_message_limit"))
