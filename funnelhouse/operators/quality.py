"""Data-quality rules over the event fact and the weighted scorecard.

Each score is ``max(0, 100 * (1 - bad / total))`` over the whole input. All five
rules are computed in a single aggregate; the only shuffle is the one on
``event_id`` for the exact distinct count (partial aggregation collapses
repeated ids before it) and the join that checks lead keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.feed import FUNNEL_TYPES
from funnelhouse.functions.scoring import quality_score
from funnelhouse.functions.feed import ntz

# Dimension weights, summed in this order.
WEIGHTS = [("uniqueness", 0.25), ("referential_integrity", 0.25), ("validity", 0.20),
           ("completeness", 0.20), ("timeliness", 0.10)]
THRESHOLD = 95.0

SCORE_COLUMNS = ["score_uniqueness", "score_completeness", "score_validity",
                 "score_timeliness", "score_referential_integrity"]


def incomplete() -> Column:
    """A fact row missing its lead key or its campaign key."""
    return F.col("lead_sk").isNull() | F.col("campaign_sk").isNull()


def invalid_type() -> Column:
    """A non-null event type that is not one of the five funnel types."""
    return F.col("event_type").isNotNull() & ~F.col("event_type").isin(FUNNEL_TYPES)


def in_future(now: dt.datetime) -> Column:
    return F.col("event_timestamp") > ntz(now)


def with_lead_check(fact: DataFrame, dim_lead: DataFrame) -> DataFrame:
    """Add ``lead_known``: the fact's lead key exists in the dimension."""
    keys = dim_lead.select("lead_sk").distinct().withColumn("lead_known", F.lit(True))
    return (fact.join(keys, "lead_sk", "left")
            .withColumn("lead_known", F.coalesce(F.col("lead_known"), F.lit(False))))


def orphans(fact: DataFrame, dim_lead: DataFrame) -> DataFrame:
    """Fact rows whose lead key is null or absent from the lead dimension."""
    keys = dim_lead.select("lead_sk")
    return fact.join(keys, "lead_sk", "left_anti")


def rule_score(df: DataFrame, bad: Column) -> DataFrame:
    """One row (total_records, bad_records, score); none for an empty input."""
    counts = df.agg(F.count(F.lit(1)).alias("total_records"), F.count_if(bad).alias("bad_records"))
    return (counts.filter(F.col("total_records") > 0)
            .withColumn("score", quality_score("bad_records", "total_records")))


def uniqueness_score(df: DataFrame, column: str = "event_id") -> DataFrame:
    """Surplus copies of non-null ids as bad records."""
    counts = df.agg(F.count(F.lit(1)).alias("total_records"),
                    (F.count(column) - F.count_distinct(column)).alias("bad_records"))
    return (counts.filter(F.col("total_records") > 0)
            .withColumn("score", quality_score("bad_records", "total_records")))


def _bad_counts(by: list[str], now: dt.datetime) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_records"),
        (F.count("event_id") - F.count_distinct("event_id")).alias("bad_uniqueness"),
        F.count_if(incomplete()).alias("bad_completeness"),
        F.count_if(invalid_type()).alias("bad_validity"),
        F.count_if(in_future(now)).alias("bad_timeliness"),
        F.count_if(~F.col("lead_known")).alias("bad_referential_integrity"),
    ]


def _card(counts: DataFrame, by: list[str], threshold: float) -> DataFrame:
    scores = [quality_score(f"bad_{name}", "total_records").alias(f"score_{name}")
              for name in ["uniqueness", "completeness", "validity", "timeliness",
                           "referential_integrity"]]
    scored = counts.filter(F.col("total_records") > 0).select(*by, "total_records", *scores)
    composite = None
    for name, weight in WEIGHTS:
        term = F.col(f"score_{name}") * F.lit(weight)
        composite = term if composite is None else composite + term
    return (scored.withColumn("composite_score", composite)
            .withColumn("status", F.when(F.col("composite_score") >= F.lit(threshold), "PASS")
                        .otherwise("FAIL")))


def scorecard(fact: DataFrame, dim_lead: DataFrame, now: dt.datetime,
              threshold: float = THRESHOLD, by: list[str] | None = None) -> DataFrame:
    """Five scores, weighted composite and PASS/FAIL; one row per group (or one overall).

    No row is produced for an empty input.
    """
    by = by or []
    checked = with_lead_check(fact, dim_lead)
    counts = checked.groupBy(*by).agg(*_bad_counts(by, now))
    return _card(counts, by, threshold)
