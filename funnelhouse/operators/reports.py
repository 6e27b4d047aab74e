"""Funnel reports over the event fact: KPIs, campaigns, agents, leads and cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.feed import stage_rank
from funnelhouse.functions.scoring import hours_between, rate
from funnelhouse.operators.risk import COUNT_NAMES, type_counts

_WEEK_MICROS = 7 * 86_400_000_000


def is_type(name: str) -> Column:
    return F.col("event_type") == name


def core_kpis(fact: DataFrame) -> DataFrame:
    """Totals by type, overall rates, mean daily invites and active leads, in one row.

    The mean over present days of each day's invites is the invite total over
    the number of distinct days. Days and leads are grouped apart, since two distinct
    counts in one aggregate would multiply the fact's rows. An empty fact has zero
    totals and no rates.
    """
    days = (fact.groupBy("date_sk").agg(F.count(F.lit(1)).alias("total_events"), *type_counts())
            .withColumn("_days", F.col("date_sk").isNotNull().cast("long")).drop("date_sk"))
    leads = fact.select("lead_sk").distinct().select(F.col("lead_sk").isNotNull().cast("long").alias("active_leads"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*days.columns, *leads.columns]]
    totals = days.unionByName(leads, allowMissingColumns=True).agg(*sums)
    return totals.select(
        "total_events", *COUNT_NAMES,
        rate("accepts", "invites").alias("acceptance_rate"),
        rate("replies", "messages").alias("reply_rate"),
        rate("ghosted", "messages").alias("ghosting_rate"),
        rate("invites", "_days").alias("avg_daily_invites"), "active_leads")


def campaign_performance(fact: DataFrame, dim_campaign: DataFrame, registry: DataFrame) -> DataFrame:
    """Per campaign key: leads, type counts and replies per invite and per message."""
    counts = (fact.filter(F.col("campaign_sk").isNotNull()).groupBy("campaign_sk")
              .agg(F.count_distinct("lead_sk").alias("leads"), *type_counts()))
    named = (counts.join(dim_campaign.select("campaign_sk", "campaign_id"), "campaign_sk", "left")
             .join(registry.select("campaign_id", "campaign_name", "status"), "campaign_id", "left"))
    return named.select("campaign_sk", "campaign_id", "campaign_name", "status", "leads", "invites",
                        "accepts", "messages", "replies",
                        rate("replies", "invites").alias("replies_per_invite"),
                        rate("replies", "messages").alias("replies_per_message"))


def top_campaigns(performance: DataFrame, k: int = 10, min_invites: int = 50) -> DataFrame:
    """The ``k`` best campaigns by replies per invite among those with enough invites."""
    order = [F.col("replies_per_invite").desc_nulls_last(), F.col("replies").desc(), F.col("campaign_id").asc()]
    top = performance.filter(F.col("invites") >= min_invites).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "campaign_id", "campaign_name", "invites", "replies", "replies_per_invite")


def account_funnel(fact: DataFrame) -> DataFrame:
    """Per agent: distinct leads reaching each stage and step-to-step conversion.

    Facts are first reduced to one row per (agent, lead) with stage flags, so
    the distinct counts become plain counts.
    """
    flags = (fact.filter(F.col("agent_sk").isNotNull() & F.col("lead_sk").isNotNull())
             .groupBy("agent_sk", "lead_sk")
             .agg(*[(F.count_if(is_type(t)) > 0).alias(n) for t, n in
                    [("INVITE_SENT", "_i"), ("INVITE_ACCEPTED", "_a"), ("MESSAGE_SENT", "_m"),
                     ("REPLY_RECEIVED", "_r"), ("GHOSTED", "_g")]]))
    counts = flags.groupBy("agent_sk").agg(
        F.count_if("_i").alias("invited"), F.count_if("_a").alias("accepted"),
        F.count_if("_m").alias("messaged"), F.count_if("_r").alias("replied"),
        F.count_if("_g").alias("ghosted"))
    return counts.select("*", rate("accepted", "invited").alias("accept_conversion"),
                         rate("messaged", "accepted").alias("message_conversion"),
                         rate("replied", "messaged").alias("reply_conversion"),
                         rate("ghosted", "messaged").alias("ghost_share"))


def limit_usage(fact: DataFrame, dim_agent: DataFrame) -> DataFrame:
    """Per agent and day: invites and messages against the agent's daily caps."""
    daily = (fact.filter(F.col("agent_sk").isNotNull()).groupBy("agent_sk", "date_sk")
             .agg(F.count_if(is_type("INVITE_SENT")).alias("invites"),
                  F.count_if(is_type("MESSAGE_SENT")).alias("messages")))
    caps = dim_agent.select("agent_sk", F.col("daily_invite_limit").alias("invite_limit"),
                            F.col("daily_message_limit").alias("message_limit"))
    joined = daily.join(caps, "agent_sk", "left")
    return joined.select("agent_sk", "date_sk", "invites", "messages", "invite_limit", "message_limit",
                         (F.col("invites") > F.col("invite_limit")).alias("over_invite_limit"),
                         (F.col("messages") > F.col("message_limit")).alias("over_message_limit"),
                         rate("invites", "invite_limit").alias("invite_usage"))


def furthest_stage(events: DataFrame, key: str, carry: list[str] | None = None) -> DataFrame:
    """Per key, the event of highest funnel stage; ties go to the later time, then greater id.

    ``carry`` names further columns of that event to return.

    A grouped ``max_by`` with partial aggregation, so a lead with many events
    does not need one task to hold them all.
    """
    ranked = events.filter(F.col(key).isNotNull()).withColumn("stage", stage_rank()).filter(
        F.col("stage").isNotNull())
    carry = carry or []
    best = F.max_by(F.struct("event_type", "stage", "event_timestamp", "event_id", *carry),
                    F.struct("stage", "event_timestamp", "event_id"))
    return ranked.groupBy(key).agg(best.alias("_b")).select(
        key, F.col("_b.event_type").alias("state"), F.col("_b.stage").cast("int").alias("stage"),
        F.col("_b.event_timestamp").alias("reached_at"), F.col("_b.event_id").alias("event_id"),
        *[F.col(f"_b.{c}").alias(c) for c in carry])


def campaign_cost_return(fact: DataFrame, dim_campaign: DataFrame, registry: DataFrame, spend: DataFrame) -> DataFrame:
    """Acceptances and replies per unit of spend, one row per campaign and currency.

    The latest exported figure of a campaign and day counts, then the greatest amount. Credits
    lower the spend. Without an exchange rate, campaigns with several currencies have no ratios.
    """
    currency = F.upper(F.trim("currency"))
    usable = spend.select("campaign_id", F.to_date("spend_day").alias("day"), "amount_cents", currency.alias("currency"), "recorded_at").filter(
        F.col("day").isNotNull() & F.col("amount_cents").isNotNull() & (F.col("currency") != ""))
    figure = F.max_by(F.struct("amount_cents", "currency"), F.struct("recorded_at", "amount_cents", "currency"))
    daily = usable.groupBy("campaign_id", "day").agg(figure.alias("_f")).select("campaign_id", "_f.*")
    totals = daily.groupBy("campaign_id", "currency").agg(F.sum("amount_cents").alias("spend_cents"))
    totals = totals.withColumn("_currencies", F.count(F.lit(1)).over(Window.partitionBy("campaign_id")))
    outcomes = (fact.groupBy("campaign_sk").agg(F.count_if(is_type("INVITE_ACCEPTED")).alias("accepts"), F.count_if(is_type("REPLY_RECEIVED")).alias("replies"))
                .join(dim_campaign.select("campaign_sk", "campaign_id"), "campaign_sk").drop("campaign_sk"))
    rows = (totals.join(outcomes, "campaign_id", "left").join(registry.select("campaign_id", "campaign_name"), "campaign_id", "left")
            .na.fill(0, ["accepts", "replies"]))
    units = F.when((F.col("spend_cents") > 0) & (F.col("_currencies") == 1), F.col("spend_cents") / 100)
    return rows.select("campaign_id", "currency", "campaign_name", "spend_cents", "accepts", "replies",
                       (F.col("accepts") / units).alias("accepts_per_unit"), (F.col("replies") / units).alias("replies_per_unit"))


def campaign_daily_funnel(fact: DataFrame) -> DataFrame:
    """Per campaign key (null is a group) and day: leads, type counts and same-day rates."""
    counts = fact.groupBy("campaign_sk", "date_sk").agg(
        F.count_distinct("lead_sk").alias("leads"), *type_counts())
    return counts.select("campaign_sk", "date_sk", "leads", *COUNT_NAMES,
                         rate("accepts", "invites").alias("acceptance_rate"),
                         rate("replies", "messages").alias("reply_rate"))


def first_invites(fact: DataFrame) -> DataFrame:
    """Each lead's earliest invite time (and the agent of that invite)."""
    invites = fact.filter(is_type("INVITE_SENT") & F.col("lead_sk").isNotNull())
    first = F.min_by(F.struct("event_timestamp", "agent_sk"), F.struct("event_timestamp", "event_id"))
    return invites.groupBy("lead_sk").agg(first.alias("_f")).select(
        "lead_sk", F.col("_f.event_timestamp").alias("invited_at"), F.col("_f.agent_sk").alias("agent_sk"))


def stage_durations(fact: DataFrame) -> DataFrame:
    """Per invited lead: hours from the first invite to the first event of each later stage."""
    firsts = (fact.filter(F.col("lead_sk").isNotNull()).groupBy("lead_sk").agg(
        *[F.min(F.when(is_type(t), F.col("event_timestamp"))).alias(n) for t, n in
          [("INVITE_SENT", "invited_at"), ("INVITE_ACCEPTED", "_a"), ("MESSAGE_SENT", "_m"),
           ("REPLY_RECEIVED", "_r"), ("GHOSTED", "_g")]]))
    return firsts.filter(F.col("invited_at").isNotNull()).select(
        "lead_sk", "invited_at",
        hours_between("_a", "invited_at").alias("hours_to_accept"),
        hours_between("_m", "invited_at").alias("hours_to_message"),
        hours_between("_r", "invited_at").alias("hours_to_reply"),
        hours_between("_g", "invited_at").alias("hours_to_ghost"))


def invite_cohorts(fact: DataFrame) -> DataFrame:
    """Weekly invite cohorts: share accepting within 7 days and replying within 14 days."""
    firsts = first_invites(fact).select("lead_sk", "invited_at")
    outcomes = fact.filter(is_type("INVITE_ACCEPTED") | is_type("REPLY_RECEIVED")).select(
        "lead_sk", "event_type", "event_timestamp")
    joined = outcomes.join(firsts, "lead_sk", "inner")
    gap = F.timestamp_diff("MICROSECOND", F.col("invited_at"), F.col("event_timestamp"))
    hits = joined.groupBy("lead_sk").agg(
        (F.count_if(is_type("INVITE_ACCEPTED") & (gap >= 0) & (gap <= _WEEK_MICROS)) > 0).alias("_a7"),
        (F.count_if(is_type("REPLY_RECEIVED") & (gap >= 0) & (gap <= 2 * _WEEK_MICROS)) > 0).alias("_r14"))
    leads = firsts.join(hits, "lead_sk", "left")
    week = F.date_trunc("week", F.col("invited_at")).cast("date")
    counts = leads.groupBy(week.alias("cohort_week")).agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(F.coalesce("_a7", F.lit(False))).alias("accepted_7d"),
        F.count_if(F.coalesce("_r14", F.lit(False))).alias("replied_14d"))
    return counts.select("*", (F.col("accepted_7d") / F.col("leads")).alias("accept_rate_7d"),
                         (F.col("replied_14d") / F.col("leads")).alias("reply_rate_14d"))
