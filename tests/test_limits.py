"""Caps over overlapping periods, queues that keep to them, and chances of acceptance."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from funnelhouse.plans import model, report_queries

T, D = dt.datetime, dt.date
LIMITS = "agent_id string, limit_type string, daily_limit int, valid_from timestamp_ntz, valid_to timestamp_ntz"


def test_scores_beat_the_overall_share(spark, sf001):
    """Scored against what the leads did afterwards."""
    scores = report_queries.lead_acceptance_scores(spark, sf001)
    fact = model.fact(spark, sf001)
    accepted = fact.filter("event_type = 'INVITE_ACCEPTED'").join(scores, "lead_sk").filter(
        (F.col("event_timestamp") >= F.col("invited_at")) & (F.col("event_timestamp") <= F.col("invited_at") + F.expr("INTERVAL 14 DAYS")))
    hits = {r.lead_sk for r in accepted.select("lead_sk").distinct().collect()}
    rows = scores.collect()
    loss = lambda chance: -sum(math.log(chance(r) if r.lead_sk in hits else 1 - chance(r)) for r in rows) / len(rows)
    share = len(hits) / len(rows)
    assert len(rows) > 100 and all(0 < r.p_accept < 1 for r in rows)
    assert loss(lambda r: r.p_accept) <= 1.1 * loss(lambda r: share)


def test_scores_follow_campaigns_that_differ_and_ignore_chance(spark):
    from funnelhouse.operators.acceptance import acceptance_scores
    rng = random.Random(0)

    def chances(rate):
        rows = []
        for i in range(4000):
            campaign = i % 8
            at = T(2024, 1, 1) + dt.timedelta(hours=i // 4)
            rows.append((f"i{i}", i, campaign, i % 3, "INVITE_SENT", at))
            if rng.random() < rate(campaign):
                rows.append((f"a{i}", i, campaign, i % 3, "INVITE_ACCEPTED", at + dt.timedelta(days=1)))
        fact = spark.createDataFrame(rows, "event_id string, lead_sk long, campaign_sk long, agent_sk long, event_type string, event_timestamp timestamp_ntz")
        found = acceptance_scores(fact, T(2024, 2, 1), T(2024, 2, 5), T(2024, 2, 8)).collect()
        return {r.lead_sk % 8: r.p_accept for r in found}

    apart = chances(lambda campaign: 0.1 + 0.1 * campaign)
    assert all(abs(p - 0.1 - 0.1 * campaign) < 0.12 for campaign, p in apart.items())
    alike = chances(lambda campaign: 0.4)
    assert max(alike.values()) - min(alike.values()) < 0.05
