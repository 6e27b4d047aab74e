"""Range lookup: attach the interval ``(lo, hi]`` that contains a timestamp.

Spark has no range join, so both sides are cut into time buckets: each interval
is listed once per bucket it overlaps, rows join on their bucket, and the exact
bounds are checked after the equi-join. The bucket width grows with the time
span so the interval side never exceeds ``max_buckets`` plus one row per
interval, which bounds what is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from funnelhouse.functions.feed import ntz

_DAY_MICROS = 86_400_000_000
_ORIGIN = dt.datetime(1970, 1, 1)


def _micros(col: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", ntz(_ORIGIN), col)


def range_lookup(df: DataFrame, value: str, intervals: DataFrame, lo: str, hi: str,
                 carry: list[str], max_buckets: int = 200_000) -> DataFrame:
    """Rows of ``df`` with ``carry`` columns of the interval where ``lo < value <= hi``.

    ``hi`` may be null for an open end. Intervals must not overlap; rows whose
    value is null or in no interval get nulls.
    """
    bounds = df.agg(F.min(value).alias("a"), F.max(value).alias("b")).first()
    if bounds["a"] is None:
        return df.select("*", *[F.lit(None).alias(c) for c in carry])
    span = _micros(ntz(bounds["b"])) - _micros(ntz(bounds["a"]))
    span_micros = df.sparkSession.range(1).select(span).first()[0]
    width = max(_DAY_MICROS, -(-int(span_micros) // max_buckets))
    low = ntz(bounds["a"])
    high = ntz(bounds["b"])

    def bucket(c: Column) -> Column:
        return F.floor(_micros(c) / F.lit(width)).cast("bigint")

    clipped_hi = F.least(F.coalesce(F.col(hi), high), high)
    clipped_lo = F.greatest(F.col(lo), low)
    expanded = (intervals.filter((F.col(hi).isNull() | (F.col(hi) >= low)) & (F.col(lo) < high))
                .select(F.col(lo).alias("_lo"), F.col(hi).alias("_hi"), *carry,
                        F.explode(F.sequence(bucket(clipped_lo), bucket(clipped_hi))).alias("_bucket")))
    keyed = df.withColumn("_bucket", bucket(F.col(value)))
    cond = ((keyed["_bucket"] == expanded["_bucket"]) & (keyed[value] > expanded["_lo"])
            & (expanded["_hi"].isNull() | (keyed[value] <= expanded["_hi"])))
    joined = keyed.join(F.broadcast(expanded), cond, "left")
    return joined.select(*[keyed[c] for c in df.columns], *[expanded[c] for c in carry])
