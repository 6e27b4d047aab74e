"""A scheduled refresh is repeatable, and the quality gate holds back risk rows."""

import datetime as dt

from funnelhouse.plans import ingest as ing
from funnelhouse.plans.quality_queries import gated_risk
from funnelhouse.plans.risk_queries import refresh
from funnelhouse.sources.tables import Warehouse

NOW = dt.datetime(2025, 12, 1)
DATA = ["stg_events", "dim_agent", "dim_campaign", "dim_lead", "dim_date", "fct_agent_events",
        "fct_daily_risk_scores", "dead_letter_queue"]


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_second_refresh_changes_no_data(spark, sf0001):
    wh = Warehouse.new(spark, "refresh-test")
    refresh(spark, sf0001, "run-0001", NOW, wh=wh)
    before = {t: _sorted(wh.read(t).drop("run_id", "ingested_at", "created_at").collect()) for t in DATA}
    refresh(spark, sf0001, "run-0002", NOW, wh=wh)
    for t in DATA:
        assert _sorted(wh.read(t).drop("run_id", "ingested_at", "created_at").collect()) == before[t], t
    assert ing.run_log(wh).count() == 2
    assert wh.read("dq_results_history").count() == 2
    assert wh.read("fct_daily_risk_scores").count() > 0


def test_gate_closed_at_full_threshold(spark, sf0001):
    wh = Warehouse.new(spark, "gate-test")
    refresh(spark, sf0001, "run-0001", NOW, gate=True, wh=wh)
    stored = wh.read("fct_daily_risk_scores").count()
    out = gated_risk(wh, NOW, 100.0, "dq-strict")
    assert out.count() == 0
    assert wh.read("fct_daily_risk_scores").count() == stored
    alerts = wh.read("alerts").filter("run_id = 'dq-strict'").collect()
    assert len(alerts) == 1 and alerts[0].alert_type == "DQ_THRESHOLD_BREACH"
