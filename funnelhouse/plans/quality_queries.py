"""Queries over data quality: rule scores, scorecards, history, gate and alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.scoring import hours_between
from funnelhouse.operators import quality as q
from funnelhouse.schemas import DAILY_RISK
from funnelhouse.plans import model
from funnelhouse.plans.ingest import run_ingest, run_log
from funnelhouse.plans.ingest_queries import RERUN_SCENARIO, apply_runs
from funnelhouse.plans.quality import ALERT_BREACH, breach_alerts, crash_alerts, run_quality_check
from funnelhouse.plans.star import build_star
from funnelhouse.sources.feed import read_feed, read_table
from funnelhouse.sources.tables import Warehouse
from funnelhouse.functions.feed import ntz

NOW = model.DEFAULT_NOW


def _fact(spark, folder):
    return model.fact(spark, folder)


def dq_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return q.rule_score(_fact(spark, folder), q.incomplete())


def dq_validity(spark: SparkSession, folder: str) -> DataFrame:
    return q.rule_score(_fact(spark, folder), q.invalid_type())


def dq_timeliness(spark: SparkSession, folder: str, now: dt.datetime = NOW) -> DataFrame:
    return q.rule_score(_fact(spark, folder), q.in_future(now))


def dq_scorecard(spark: SparkSession, folder: str, now: dt.datetime = NOW,
                 threshold: float = q.THRESHOLD) -> DataFrame:
    wh = model.default_model(spark, folder)
    return q.scorecard(wh.read("fct_agent_events"), wh.read("dim_lead"), now, threshold)


def dq_by_day(spark: SparkSession, folder: str, now: dt.datetime = NOW,
              threshold: float = q.THRESHOLD) -> DataFrame:
    """The scorecard of each event date's fact rows."""
    wh = model.default_model(spark, folder)
    return q.scorecard(wh.read("fct_agent_events"), wh.read("dim_lead"), now, threshold, by=["date_sk"])


def future_events(spark: SparkSession, folder: str, now: dt.datetime = NOW) -> DataFrame:
    """Fact events stamped after ``now``."""
    fact = _fact(spark, folder).filter(q.in_future(now))
    return fact.select("event_id", "event_timestamp", "event_type",
                       hours_between(F.col("event_timestamp"), ntz(now)).alias("hours_ahead"))


def _checked_model(spark: SparkSession, folder: str, name: str) -> Warehouse:
    """A private copy of the default load and star, for jobs that append to it."""
    wh = model.loaded(spark, folder, name)
    build_star(wh, read_table(spark, folder, "agent_accounts"))
    return wh


def dq_check_run(spark: SparkSession, folder: str) -> DataFrame:
    """Score the default fact, record it in history, and alert on a breach."""
    wh = _checked_model(spark, folder, "dq-run")
    return run_quality_check(wh, "dq-0001", NOW)


def dq_history(spark: SparkSession, folder: str) -> DataFrame:
    """History after a check on the early build and another after the full rebuild."""
    wh = Warehouse.new(spark, "dq-history")
    accounts = read_table(spark, folder, "agent_accounts")
    checks = [("dq-0001", dt.datetime(2025, 10, 15)), ("dq-0002", dt.datetime(2025, 12, 20))]
    for run, (dq_run_id, now) in zip(RERUN_SCENARIO[:2], checks):
        apply_runs(spark, folder, wh, [run])
        build_star(wh, accounts)
        run_quality_check(wh, dq_run_id, now)
    return wh.read("dq_results_history")


def gated_risk(wh: Warehouse, now: dt.datetime, threshold: float, dq_run_id: str) -> DataFrame:
    """Risk rows released only when the current scorecard passes.

    A failed (or missing) scorecard leaves the stored risk table as it was and
    records a breach alert; the result is then empty.
    """
    card = run_quality_check(wh, dq_run_id, now, threshold)
    passed = card.filter(F.col("status") == "PASS").count() > 0
    if passed:
        from funnelhouse.plans.risk import write_daily_risk
        write_daily_risk(wh)
        return wh.read("fct_daily_risk_scores")
    if card.isEmpty():
        missing = [(dq_run_id, ALERT_BREACH, "no events to check", now)]
        wh.append("alerts", wh.spark.createDataFrame(missing, wh.schemas["alerts"]))
    return wh.spark.createDataFrame([], DAILY_RISK)


def dq_gate(spark: SparkSession, folder: str, threshold: float = q.THRESHOLD) -> DataFrame:
    wh = _checked_model(spark, folder, "dq-gate")
    return gated_risk(wh, NOW, threshold, "dq-gate")


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of the rerun scenario plus a run against a missing folder, and of two checks."""
    runs = apply_runs(spark, folder, Warehouse.new(spark, "alerts"))
    missing = folder.rstrip("/") + "/missing-landing-folder"
    try:
        run_ingest(lambda: read_feed(spark, missing), runs, "run-x", NOW)
    except Exception:
        pass
    checks = _checked_model(spark, folder, "alerts-dq")
    run_quality_check(checks, "dq-0001", NOW, 95.0)
    run_quality_check(checks, "dq-0002", NOW, 100.0)
    return crash_alerts(run_log(runs)).unionByName(breach_alerts(checks.read("dq_results_history")))
