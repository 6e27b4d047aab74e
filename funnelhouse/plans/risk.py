"""Risk scoring job: score the days from stored daily counts and replace those that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.operators.merge import replace_by_key
from funnelhouse.operators.risk import COUNT_NAMES, daily_counts, risk_of_counts
from funnelhouse.plans.star import build_star
from funnelhouse.sources.tables import Warehouse

COUNTED = [*COUNT_NAMES, "other_events"]


def replace_risk_rows(wh: Warehouse, incoming: DataFrame) -> None:
    """Replace stored risk rows of the incoming dates, keeping other dates."""
    wh.overwrite("fct_daily_risk_scores", replace_by_key(wh.read("fct_daily_risk_scores"), incoming, ["date_sk"]))


def day_counts(wh: Warehouse) -> DataFrame:
    """Events per day and type of the whole fact, summed from what each build added.

    A build that stopped between its facts and its counts leaves fewer events counted than
    stored. Then the fact is counted anew.
    """
    counted = wh.read("fct_day_counts").agg(*[F.sum(c) for c in COUNTED]).first()
    if sum(n or 0 for n in counted) != wh.read("fct_agent_events").count():
        whole = daily_counts(wh.read("fct_agent_events")).withColumn("build_id", F.lit("recount"))
        wh.overwrite("fct_day_counts", whole.coalesce(1))
    return wh.read("fct_day_counts").groupBy("date_sk").agg(*[F.sum(c).alias(c) for c in COUNTED])


def write_daily_risk(wh: Warehouse) -> int:
    """Score every day and store the rows that are new or changed; return how many days were scored.

    New events restate their own day and, through the rolling mean, the six rows after it.
    """
    scored = risk_of_counts(day_counts(wh), []).persist()
    try:
        days = scored.count()
        stored = wh.read("fct_daily_risk_scores")
        restated = scored.exceptAll(stored.select(*scored.columns))
        if not restated.isEmpty():
            replace_risk_rows(wh, restated)
        return days
    finally:
        scored.unpersist()


def restate_risk(wh: Warehouse, accounts: DataFrame) -> DataFrame:
    """Carry newly staged events through fact and risk table; show how each day's score changed.

    Returns date_sk, events_added (facts of the day that were added), and invites, z and status
    before and after. The columns before are null for days without a row then.
    """
    before = wh.read("fct_daily_risk_scores")
    builds = wh.read("fct_day_counts").select("build_id").distinct().checkpoint()
    build_star(wh, accounts)
    added = (wh.read("fct_day_counts").join(builds, "build_id", "left_anti").groupBy("date_sk")
             .agg(sum(F.sum(c) for c in COUNTED).alias("events_added")))
    write_daily_risk(wh)
    shown = {"total_invites": "invites", "z_score_acceptance": "z", "risk_status": "status"}
    side = lambda rows, name: rows.select("date_sk", *[F.col(c).alias(f"{n}_{name}") for c, n in shown.items()])
    rows = side(wh.read("fct_daily_risk_scores"), "after").join(side(before, "before"), "date_sk", "left").join(added, "date_sk", "left")
    return rows.select("date_sk", F.coalesce("events_added", F.lit(0)).cast("bigint").alias("events_added"),
                       *[f"{n}_{name}" for n in shown.values() for name in ("before", "after")])
