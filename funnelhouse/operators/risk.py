"""Daily funnel counts, same-day rates, rolling acceptance statistics and risk bands.

A series is one row per observed day (per group when ``by`` is given); days
without events hold no place. The rolling frames are row frames over that
series, so each window sorts only the group's daily rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.feed import FUNNEL_TYPES
from funnelhouse.functions.scoring import FIXED_SIGMA, rate, risk_columns

# Output names of the five per-type daily counts, in funnel order.
COUNT_NAMES = ["invites", "accepts", "messages", "replies", "ghosted"]


def type_counts() -> list[Column]:
    """Counts of the five funnel types (exact text), in ``COUNT_NAMES`` order."""
    return [F.count_if(F.col("event_type") == t).alias(n) for t, n in zip(FUNNEL_TYPES, COUNT_NAMES)]


def daily_counts(fact: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per group and ``date_sk``: the five type counts and all other rows."""
    by = by or []
    return (fact.groupBy(*by, "date_sk")
            .agg(*type_counts(), F.count(F.lit(1)).alias("_rows"))
            .withColumn("other_events", F.col("_rows") - sum(F.col(n) for n in COUNT_NAMES))
            .drop("_rows"))


def daily_rates(counts: DataFrame) -> DataFrame:
    """Add acceptance, reply and ghosting rates; null when the divisor is 0."""
    return (counts.withColumn("acceptance_rate", rate("accepts", "invites"))
            .withColumn("reply_rate", rate("replies", "messages"))
            .withColumn("ghosting_rate", rate("ghosted", "messages")))


def trailing_rows(by: list[str], n: int = 7, include_current: bool = True) -> Window:
    """Frame of this row and the ``n - 1`` previous rows (or the ``n`` previous rows only)."""
    w = Window.partitionBy(*by).orderBy("date_sk") if by else Window.orderBy("date_sk")
    return w.rowsBetween(-(n - 1), 0) if include_current else w.rowsBetween(-n, -1)


def calendar_days(by: list[str], days: int = 7) -> Window:
    """Frame of the dates from ``days - 1`` days before this row's date through it."""
    order = F.unix_date(F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd"))
    w = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    return w.rangeBetween(-(days - 1), 0)


def fixed_z(rate_col: str, mean_col: str, sigma: float = FIXED_SIGMA) -> Column:
    """``(rate - mean) / sigma``; 0 when the mean is null, null when the rate is null."""
    return (F.when(F.col(mean_col).isNull(), F.lit(0.0))
            .otherwise((F.col(rate_col) - F.col(mean_col)) / F.lit(sigma)))


def measured_z(value: str | Column, mean: str | Column, std: str | Column) -> Column:
    """``(value - mean) / std``, null when any part is null or the deviation is 0."""
    value = F.col(value) if isinstance(value, str) else value
    mean = F.col(mean) if isinstance(mean, str) else mean
    std = F.col(std) if isinstance(std, str) else std
    return F.when(std != 0, (value.cast("double") - mean) / std)


def acceptance_zscores(fact: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Daily rates with the seven-row rolling acceptance mean and the fixed-deviation z."""
    return zscores_of_counts(daily_counts(fact, by), by or [])


def zscores_of_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """``acceptance_zscores`` from stored daily counts."""
    rated = daily_rates(counts)
    frame = trailing_rows(by)
    return (rated.withColumn("rolling_mean", F.avg("acceptance_rate").over(frame))
            .withColumn("rows_in_frame", F.count(F.lit(1)).over(frame).cast("int"))
            .withColumn("rates_in_frame", F.count("acceptance_rate").over(frame).cast("int"))
            .withColumn("z", fixed_z("acceptance_rate", "rolling_mean")))


def risk_scores(fact: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The daily risk table: counts, rates (null shown as 0), rolling mean, z, band, limits."""
    return risk_of_counts(daily_counts(fact, by), by or [])


def risk_of_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """``risk_scores`` from stored daily counts."""
    z = zscores_of_counts(counts, by)
    return z.select(
        *by, "date_sk",
        F.col("invites").alias("total_invites"), F.col("messages").alias("total_messages"),
        F.coalesce("acceptance_rate", F.lit(0.0)).alias("acceptance_rate"),
        F.coalesce("reply_rate", F.lit(0.0)).alias("reply_rate"),
        F.coalesce("ghosting_rate", F.lit(0.0)).alias("ghosting_rate"),
        F.coalesce("rolling_mean", F.lit(0.0)).alias("rolling_7d_acceptance_avg"),
        F.lit(FIXED_SIGMA).alias("rolling_7d_acceptance_std"),
        F.col("z").alias("z_score_acceptance"),
        *risk_columns("z"))
