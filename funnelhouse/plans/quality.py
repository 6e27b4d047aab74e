"""Quality check runs: score the fact, append the scorecard to history, raise alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.operators.merge import new_rows
from funnelhouse.operators.quality import THRESHOLD, scorecard
from funnelhouse.plans.ingest import ALERT_CRASH, run_log, stage_log
from funnelhouse.sources.tables import Warehouse
from funnelhouse.functions.feed import ntz

ALERT_BREACH = "DQ_THRESHOLD_BREACH"


def history_row(card: DataFrame, dq_run_id: str, now: dt.datetime) -> DataFrame:
    return card.select(F.lit(dq_run_id).alias("dq_run_id"),
                       ntz(now).alias("run_timestamp"), "*")


def run_quality_check(wh: Warehouse, dq_run_id: str, now: dt.datetime,
                      threshold: float = THRESHOLD, run_id: str | None = None) -> DataFrame:
    """Append the scorecard of the stored fact to the history; empty fact appends nothing.

    Returns the stored history row (empty when the fact is empty). A FAIL also
    stores a breach alert with the composite score under ``run_id`` (by default the check's own
    id), before the history row, so a check stopped between them still alerts, once. Repeating
    a check under the same id returns the stored row and adds nothing.
    """
    row = wh.read("dq_results_history").filter(F.col("dq_run_id") == dq_run_id)
    if not row.isEmpty():
        return row
    card = scorecard(wh.read("fct_agent_events"), wh.read("dim_lead"), now, threshold)
    card = history_row(card, dq_run_id, now).checkpoint(eager=True)
    alert = breach_alerts(card).withColumn("run_id", F.lit(run_id or dq_run_id))
    wh.append("alerts", new_rows(wh.read("alerts"), alert, ["run_id", "alert_type", "alert_time"]).select(*alert.columns))
    wh.append("dq_results_history", card)
    return wh.read("dq_results_history").filter(F.col("dq_run_id") == dq_run_id)


def breach_alerts(history: DataFrame) -> DataFrame:
    """One alert per failed scorecard, with the composite score as details."""
    return history.filter(F.col("status") == "FAIL").select(
        F.col("dq_run_id").alias("run_id"), F.lit(ALERT_BREACH).alias("alert_type"),
        F.col("composite_score").cast("string").alias("details"), F.col("run_timestamp").alias("alert_time"))


def crash_alerts(runs: DataFrame) -> DataFrame:
    """One alert per failed run, with its error text as details."""
    return runs.filter(F.col("status") == "FAILED").select(
        "run_id", F.lit(ALERT_CRASH).alias("alert_type"), F.col("error_msg").alias("details"),
        F.col("end_time").alias("alert_time"))


def alert_table(wh: Warehouse) -> DataFrame:
    """Alerts for failed runs and failed scorecards of a warehouse."""
    return crash_alerts(run_log(wh)).unionByName(breach_alerts(wh.read("dq_results_history")))


def stage_audit(wh: Warehouse) -> DataFrame:
    """Every stage begun by every run: status, rows processed, times, error and the alert it raised.

    A failed stage raised a crash alert; a quality check may have raised a breach alert.
    """
    kind = F.when(F.col("status") == "FAILED", ALERT_CRASH).when(F.col("pipeline") == "quality_check", ALERT_BREACH)
    raised = wh.read("alerts").select("run_id", "alert_type").distinct()
    return (stage_log(wh).withColumn("_kind", kind)
            .join(raised.withColumnRenamed("alert_type", "_kind").withColumn("alert_type", F.col("_kind")), ["run_id", "_kind"], "left")
            .select("run_id", F.col("pipeline").alias("stage"), "status", F.col("rows_read").alias("rows_processed"),
                    "start_time", "end_time", "error_msg", "alert_type"))
