"""Report queries over the default star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.feed import ntz
from funnelhouse.operators import acceptance as acc
from funnelhouse.operators import limits as lim
from funnelhouse.operators import reports as rep
from funnelhouse.operators.risk import risk_scores
from funnelhouse.plans import model
from funnelhouse.sources.feed import read_table


def _fact(spark, folder):
    return model.fact(spark, folder)


def core_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return rep.core_kpis(_fact(spark, folder))


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    wh = model.default_model(spark, folder)
    return rep.campaign_performance(wh.read("fct_agent_events"), wh.read("dim_campaign"),
                                    read_table(spark, folder, "campaigns"))


def top_campaigns_by_reply(spark: SparkSession, folder: str, k: int = 10, min_invites: int = 50) -> DataFrame:
    """Top-k campaigns by replies per invite (a top-k report)."""
    return rep.top_campaigns(campaign_performance(spark, folder), k, min_invites)


def account_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return rep.account_funnel(_fact(spark, folder))


def limit_usage(spark: SparkSession, folder: str) -> DataFrame:
    wh = model.default_model(spark, folder)
    return rep.limit_usage(wh.read("fct_agent_events"), wh.read("dim_agent"))


def sends_over_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Invites and messages beyond the cap in force on their day, the sends that risk a ban."""
    wh = model.default_model(spark, folder)
    return lim.sends_over_cap(wh.read("fct_agent_events"), wh.read("dim_agent"), read_table(spark, folder, "agent_limits"))


def daily_message_plan(spark: SparkSession, folder: str, day: dt.datetime = model.DEFAULT_NOW) -> DataFrame:
    """Whom each agent should message on a day, within the account's cap and the recommended limit."""
    wh = model.default_model(spark, folder)
    known = wh.read("fct_agent_events").filter(F.col("event_timestamp") < ntz(day))
    return lim.message_plan(known, wh.read("dim_lead"), read_table(spark, folder, "agent_accounts"), wh.read("dim_agent"),
                            risk_scores(known.filter(F.col("agent_sk").isNotNull()), by=["agent_sk"]))


def capped_invite_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """What keeping the daily caps would have meant: the day each invite goes out and its delay."""
    wh = model.default_model(spark, folder)
    return lim.invite_schedule(wh.read("fct_agent_events"), wh.read("dim_agent"), read_table(spark, folder, "agent_limits"))


def invite_acceptance_curve(spark: SparkSession, folder: str, now: dt.datetime = model.DEFAULT_NOW) -> DataFrame:
    return acc.acceptance_curve(_fact(spark, folder), now)


def lead_acceptance_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of acceptance of the leads invited in early November, learned from those invited by mid-October."""
    return acc.acceptance_scores(_fact(spark, folder), dt.datetime(2025, 10, 18), dt.datetime(2025, 11, 1), dt.datetime(2025, 11, 15))


def campaign_cost_return(spark: SparkSession, folder: str) -> DataFrame:
    wh = model.default_model(spark, folder)
    return rep.campaign_cost_return(wh.read("fct_agent_events"), wh.read("dim_campaign"), read_table(spark, folder, "campaigns"),
                                    read_table(spark, folder, "campaign_spend"))


def lead_states(spark: SparkSession, folder: str) -> DataFrame:
    return rep.furthest_stage(_fact(spark, folder), "lead_sk")


def campaign_daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return rep.campaign_daily_funnel(_fact(spark, folder))


def lead_stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    return rep.stage_durations(_fact(spark, folder))


def invite_cohort_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return rep.invite_cohorts(_fact(spark, folder))


def approx_distinct_leads(spark: SparkSession, folder: str, rsd: float = 0.0125) -> DataFrame:
    """HyperLogLog estimate of distinct leads per campaign and day, plus exact event counts.

    At this setting an estimate is off by more than 5% about once in 15,000 groups, and a
    group's sketch takes 6 KB.
    """
    fact = _fact(spark, folder)
    return fact.groupBy("campaign_sk", "date_sk").agg(
        F.approx_count_distinct("lead_sk", rsd).cast("double").alias("approx_leads"),
        F.count(F.lit(1)).alias("events"))


def approx_stage_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of invite-to-accept hours per agent."""
    fact = _fact(spark, folder)
    durations = rep.stage_durations(fact).select("lead_sk", "hours_to_accept")
    agents = rep.first_invites(fact).select("lead_sk", "agent_sk")
    sample = (durations.join(agents, "lead_sk", "inner")
              .filter(F.col("agent_sk").isNotNull() & (F.col("hours_to_accept") >= 0)))
    q = F.percentile_approx("hours_to_accept", [0.5, 0.9], accuracy)
    return sample.groupBy("agent_sk").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "agent_sk", "n", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))
