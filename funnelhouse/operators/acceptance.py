"""How soon invites are accepted, and which new ones will be."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.feed import ntz
from funnelhouse.operators.reports import is_type

_DAY_MICROS = 86_400_000_000
# Weight of the wider share where groups differ no more than by chance.
NO_DIFFERENCE = 1e9


def _micros(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def first_invites(fact: DataFrame) -> DataFrame:
    """The time, campaign and agent of each lead's first invite."""
    first = F.min_by(F.struct("event_timestamp", "campaign_sk", "agent_sk"), F.struct("event_timestamp", "event_id")).alias("_i")
    return (fact.filter(F.col("lead_sk").isNotNull() & is_type("INVITE_SENT")).groupBy("lead_sk").agg(first)
            .select("lead_sk", F.col("_i.event_timestamp").alias("invited_at"), "_i.campaign_sk", "_i.agent_sk"))


def invited_leads(fact: DataFrame) -> DataFrame:
    """``first_invites`` with the first acceptance at or after each."""
    invites = first_invites(fact)
    accepted = (fact.filter(is_type("INVITE_ACCEPTED")).select("lead_sk", "event_timestamp").join(invites.select("lead_sk", "invited_at"), "lead_sk")
                .filter(F.col("event_timestamp") >= F.col("invited_at")).groupBy("lead_sk").agg(F.min("event_timestamp").alias("accepted_at")))
    return invites.join(accepted, "lead_sk", "left")


def acceptance_curve(fact: DataFrame, now: dt.datetime) -> DataFrame:
    """Share of each campaign's invites accepted within each number of days (Kaplan-Meier).

    A lead is open on day d if it wasn't accepted before it and its day d has ended by ``now``. So
    young invites count as long as they have been watched. Leads are grouped by the day that ends
    their watch; open ones per day are then a running sum over a campaign's few days.
    """
    leads = invited_leads(fact.filter(F.col("event_timestamp") < ntz(now)))
    days = lambda end: F.floor(_micros(F.col("invited_at"), end) / _DAY_MICROS).cast("int")
    watched = leads.select("campaign_sk", days(ntz(now)).alias("full"), days(F.col("accepted_at")).alias("taken"))
    # The last day on which a lead is open, and whether it was accepted on it.
    last = watched.select("campaign_sk", F.when(F.col("taken") < F.col("full"), F.col("taken")).otherwise(F.col("full") - 1).alias("day"),
                          F.coalesce(F.col("taken") < F.col("full"), F.lit(False)).alias("hit")).filter("day >= 0")
    ends = last.groupBy("campaign_sk", "day").agg(F.count(F.lit(1)).alias("ending"), F.count_if("hit").alias("accepted"))
    longest = ends.groupBy("campaign_sk").agg(F.max("day").alias("_last")).select("campaign_sk", F.explode(F.sequence(F.lit(0), "_last")).alias("day"))
    every = longest.alias("l").join(ends.alias("e"), F.col("l.campaign_sk").eqNullSafe(F.col("e.campaign_sk")) & (F.col("l.day") == F.col("e.day")), "left").select(
        "l.campaign_sk", "l.day", F.coalesce("ending", F.lit(0)).alias("ending"), F.coalesce("accepted", F.lit(0)).alias("accepted"))
    later = Window.partitionBy("campaign_sk").orderBy(F.col("day").desc())
    so_far = Window.partitionBy("campaign_sk").orderBy("day")
    curve = every.withColumn("open_invites", F.sum("ending").over(later))
    # A product of shares is the exponential of a sum of logarithms; once all are accepted it stays 0.
    left = 1 - F.col("accepted") / F.col("open_invites")
    none_left = F.max(F.col("accepted") == F.col("open_invites")).over(so_far)
    kept = F.exp(F.sum(F.when(left > 0, F.ln(left)).otherwise(0.0)).over(so_far))
    return curve.select("campaign_sk", "day", F.col("open_invites").cast("bigint").alias("open_invites"), F.col("accepted").cast("bigint").alias("accepted"),
                        F.when(none_left, 1.0).otherwise(1 - kept).alias("accepted_share"))


def prior_weight(groups: DataFrame, n: str, hits: str, share: Column, overall: float, parents: int) -> float:
    """How many invites at the wider share a group's own share is worth setting against.

    The less the groups differ beyond chance, the more; without end if they don't. ``share`` is the
    share of the wider group that each row belongs to, and ``parents`` how many of those there are.
    """
    chance = overall * (1 - overall)
    own = F.col(hits) / F.col(n)
    row = groups.agg(F.sum(n).alias("n"), F.sum(F.col(n) * F.col(n)).alias("squares"), F.count(F.lit(1)).alias("groups"),
                     F.sum(F.col(n) * (own - share) * (own - share)).alias("spread")).first()
    if not row.n or row.squares >= row.n * row.n:
        return NO_DIFFERENCE
    between = (row.spread - (row.groups - parents) * chance) / (row.n - row.squares / row.n)
    return max(1.0, chance / between - 1) if between > chance / NO_DIFFERENCE else NO_DIFFERENCE


def acceptance_scores(fact: DataFrame, learn_before: dt.datetime, score_from: dt.datetime, score_before: dt.datetime,
                      within_days: int = 14) -> DataFrame:
    """Chance that each lead invited in a period accepts within some days, learned from earlier invites.

    Learns from leads invited before ``learn_before``, by facts before ``score_from``. The share
    of a campaign is drawn towards that of all leads, and the share of an agent in a campaign
    towards the campaign's, by as much as such groups are alike (``prior_weight``). So new and small
    groups get the wider group's share, and no chance is 0 or 1.
    """
    leads = invited_leads(fact.filter(F.col("event_timestamp") < ntz(score_from))).filter(F.col("invited_at") < ntz(learn_before))
    hit = F.coalesce(_micros(F.col("invited_at"), F.col("accepted_at")) <= within_days * _DAY_MICROS, F.lit(False)).cast("int")
    pairs = leads.groupBy("campaign_sk", "agent_sk").agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("hits"))
    campaigns = pairs.groupBy("campaign_sk").agg(F.sum("n").alias("cn"), F.sum("hits").alias("chits"))
    overall = campaigns.agg(((F.coalesce(F.sum("chits"), F.lit(0)) + 1) / (F.coalesce(F.sum("cn"), F.lit(0)) + 2)).alias("share")).first().share
    campaigns, pairs = campaigns.persist(), pairs.persist()
    for_campaign = prior_weight(campaigns, "cn", "chits", F.lit(overall), overall, 1)
    for_agent = prior_weight(pairs.join(campaigns, "campaign_sk"), "n", "hits", F.col("chits") / F.col("cn"), overall, campaigns.count())
    campaigns.unpersist(), pairs.unpersist()
    drawn = lambda hits, n, share, weight: (F.coalesce(F.col(hits), F.lit(0)) + weight * share) / (F.coalesce(F.col(n), F.lit(0)) + weight)
    new = first_invites(fact).filter((F.col("invited_at") >= ntz(score_from)) & (F.col("invited_at") < ntz(score_before)))
    known = new.join(campaigns, "campaign_sk", "left").join(pairs, ["campaign_sk", "agent_sk"], "left")
    return known.select("lead_sk", "invited_at", drawn("hits", "n", drawn("chits", "cn", F.lit(overall), for_campaign), for_agent).alias("p_accept"))
