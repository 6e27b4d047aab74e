"""Loads, builds and streams that are repeated, stopped or fed out of order."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from funnelhouse.functions.feed import event_time
from funnelhouse.operators.reports import core_kpis
from funnelhouse.plans import ingest as ing
from funnelhouse.plans.quality import run_quality_check
from funnelhouse.plans.quality_queries import gated_risk
from funnelhouse.plans.star import build_star
from funnelhouse.sources.tables import Warehouse
from tests.feeds import FILE_1, feed_frame

T = dt.datetime
ACCOUNTS = ("agent_id string, agent_name string, account_age_tier string, daily_invite_limit int, "
            "daily_message_limit int, created_at timestamp_ntz, is_active boolean")
LATER = [("e-new", "2024-01-20 09:00:00", "L-new", "cmp-new", "INVITE_SENT")]


def test_second_load_under_one_run_id_reaches_the_fact(spark):
    wh = Warehouse.new(spark, "same-run-id")
    accounts = spark.createDataFrame([], ACCOUNTS)
    first = ("f1.csv", T(2024, 1, 5), FILE_1)
    ing.run_ingest(feed_frame(spark, [first]), wh, "run", T(2024, 2, 1))
    before = build_star(wh, accounts)
    ing.run_ingest(feed_frame(spark, [first, ("f2.csv", T(2024, 1, 21), LATER)]), wh, "run", T(2024, 2, 1))
    assert build_star(wh, accounts) == before + 1
    assert wh.read("dim_lead").filter("lead_id = 'L-new'").count() == 1
    assert wh.read("dim_campaign").filter("campaign_id = 'cmp-new'").count() == 1
    assert wh.read("dim_date").filter("date_sk = 20240120").count() == 1


@pytest.mark.parametrize("stop_at", ["SUCCESS", "watermark"])
def test_rerun_counts_what_a_stopped_run_staged(spark, monkeypatch, stop_at):
    wh = Warehouse.new(spark, "stopped-run")
    feed = feed_frame(spark, [("f1.csv", T(2024, 1, 5), FILE_1)])
    log, mark = ing._log_run, ing.write_watermark

    class Stopped(BaseException):
        """Ends the run as a killed process would, without its error handling."""

    def stop_log(*args):
        if args[6] == "SUCCESS":
            raise Stopped
        log(*args)

    def stop_mark(*args):
        raise Stopped

    monkeypatch.setattr(ing, *(("_log_run", stop_log) if stop_at == "SUCCESS" else ("write_watermark", stop_mark)))
    with pytest.raises(Stopped):
        ing.run_ingest(feed, wh, "run", T(2024, 2, 1))
    monkeypatch.undo()
    ing.run_ingest(feed, wh, "run", T(2024, 2, 1))
    run = ing.run_log(wh).first()
    assert run.status == "SUCCESS" and run.rows_inserted == wh.read("stg_events").count() == 7
    # A repeat of the completed run reads nothing new and reports nothing as its own.
    ing.run_ingest(feed, wh, "run", T(2024, 2, 1))
    assert ing.run_log(wh).first().rows_inserted == 0


def test_failed_load_leaves_a_crash_alert_with_the_whole_error(spark):
    wh = Warehouse.new(spark, "failed-run")

    def broken():
        raise ValueError("x" * 6000)

    with pytest.raises(ValueError):
        ing.run_ingest(broken, wh, "run", T(2024, 2, 1))
    alert = wh.read("alerts").first()
    assert alert.alert_type == "PIPELINE_CRASH" and len(alert.details) == 6000


def test_small_gaps(spark):
    wh = Warehouse.new(spark, "gaps")
    times = spark.createDataFrame([("2024-01-01 00:00:00\n",), ("2024-01-01 00:00:00",)], "event_timestamp string")
    assert times.filter(event_time().isNotNull()).count() == 1
    assert core_kpis(wh.read("fct_agent_events")).first().total_events == 0
    assert gated_risk(wh, T(2024, 2, 1), 95.0, "dq").count() == 0
    assert wh.read("alerts").first().alert_type == "DQ_THRESHOLD_BREACH"
    ing.run_ingest(feed_frame(spark, [("f1.csv", T(2024, 1, 5), FILE_1)]), wh, "run", T(2024, 2, 1))
    build_star(wh, spark.createDataFrame([], ACCOUNTS))
    for _ in range(2):
        run_quality_check(wh, "dq-1", T(2024, 2, 1))
    assert wh.read("dq_results_history").filter(F.col("dq_run_id") == "dq-1").count() == 1
