"""Replaced tables survive a stopped write, and refreshes store lead versions and stage records."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelhouse.operators.risk import risk_scores
from funnelhouse.operators.star import date_key
from funnelhouse.plans import ingest as ing
from funnelhouse.plans import risk_queries
from funnelhouse.sources.tables import Warehouse

T = dt.datetime
NOW = T(2025, 12, 1)


def test_stopped_replacement_leaves_the_old_table(spark):
    wh = Warehouse.new(spark, "replaced")
    campaigns = lambda *ids: spark.createDataFrame([(i, f"cmp-{i}") for i in ids], "campaign_sk long, campaign_id string")
    keys = lambda warehouse: sorted(r.campaign_sk for r in warehouse.read("dim_campaign").collect())
    wh.append("dim_campaign", campaigns(1, 2))
    broken = F.when(F.col("campaign_sk") == 9, F.raise_error(F.lit("stopped"))).otherwise(F.col("campaign_id"))
    for stored in ([1, 2], [1, 2, 3]):
        with pytest.raises(Exception, match="stopped"):
            wh.overwrite("dim_campaign", campaigns(7, 8, 9).withColumn("campaign_id", broken))
        assert keys(wh) == keys(Warehouse(spark, wh.root)) == stored
        wh.overwrite("dim_campaign", wh.read("dim_campaign").filter("campaign_sk < 3").unionByName(
            campaigns(3).select("campaign_sk", "campaign_id", F.lit("c").alias("campaign_name"), F.lit("ACTIVE").alias("status"))))
    wh.append("dim_campaign", campaigns(4))
    assert keys(wh) == keys(Warehouse(spark, wh.root)) == [1, 2, 3, 4]


def test_refresh_stores_lead_versions_and_stage_records(spark, sf0001):
    wh = Warehouse.new(spark, "history-refresh")
    versions = []
    for run_id in ("first", "second"):
        risk_queries.refresh(spark, sf0001, run_id, NOW, wh=wh, lead_history=True)
        versions.append(sorted(wh.read("dim_lead").collect()))
    assert versions[0] == versions[1]
    leads = wh.read("dim_lead")
    assert leads.count() > leads.select("lead_id").distinct().count() == leads.filter("is_current").count()
    stages = ing.stage_log(wh).filter("run_id = 'second'").collect()
    assert {(s.pipeline, s.status) for s in stages} == {(p, "SUCCESS") for p in (
        ing.PIPELINE, "star_build", "lead_history", "quality_check", "risk_scoring")}


def test_failed_stages_stop_the_refresh_and_store_alerts(spark, sf0001, monkeypatch):
    wh = Warehouse.new(spark, "failed-refresh")
    with pytest.raises(Exception):
        risk_queries.refresh(spark, sf0001 + "/missing", "no-feed", NOW, wh=wh)
    assert [(s.pipeline, s.status) for s in ing.stage_log(wh).collect()] == [(ing.PIPELINE, "FAILED")]

    def broken(*args):
        raise ValueError("no star")

    monkeypatch.setattr(risk_queries, "build_star", broken)
    with pytest.raises(ValueError):
        risk_queries.refresh(spark, sf0001, "no-star", NOW, wh=wh)
    stages = ing.stage_log(wh).filter("run_id = 'no-star'").collect()
    assert {(s.pipeline, s.status) for s in stages} == {(ing.PIPELINE, "SUCCESS"), ("star_build", "FAILED")}
    assert {(a.run_id, a.alert_type) for a in wh.read("alerts").collect()} == {
        ("no-feed", ing.ALERT_CRASH), ("no-star", ing.ALERT_CRASH)}
