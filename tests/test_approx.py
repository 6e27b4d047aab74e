"""Approximate reports stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from funnelhouse.operators import reports as rep
from funnelhouse.plans import model, report_queries


def test_approx_distinct_leads_within_bound(spark, sf001):
    approx = report_queries.approx_distinct_leads(spark, sf001)
    exact = model.fact(spark, sf001).groupBy("campaign_sk", "date_sk").agg(
        F.count_distinct("lead_sk").alias("exact"), F.count(F.lit(1)).alias("n"))
    a, e = approx.alias("a"), exact.alias("e")
    cond = F.col("a.campaign_sk").eqNullSafe(F.col("e.campaign_sk")) & (F.col("a.date_sk") == F.col("e.date_sk"))
    joined = a.join(e, cond, "full_outer").select("approx_leads", "events", "exact", "n").collect()
    assert all(r.approx_leads is not None and r.exact is not None for r in joined)
    for r in joined:
        assert abs(r.approx_leads - r.exact) <= max(2, 0.05 * r.exact)
        assert r.events == r.n


def test_stage_delay_quantiles_within_rank_bound(spark, sf001):
    got = {r.agent_sk: r for r in report_queries.approx_stage_delay_quantiles(spark, sf001).collect()}
    fact = model.fact(spark, sf001)
    durations = rep.stage_durations(fact).select("lead_sk", "hours_to_accept")
    agents = rep.first_invites(fact).select("lead_sk", "agent_sk")
    sample = (durations.join(agents, "lead_sk").filter(F.col("agent_sk").isNotNull() & (F.col("hours_to_accept") >= 0))
              .groupBy("agent_sk").agg(F.sort_array(F.collect_list("hours_to_accept")).alias("v")).collect())
    assert {r.agent_sk for r in sample} == set(got)
    for r in sample:
        values, n = r.v, len(r.v)
        row = got[r.agent_sk]
        assert row.n == n
        tolerance = max(1, math.ceil(0.01 * n))
        for p, value in [(0.5, row.p50_hours), (0.9, row.p90_hours)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= tolerance
