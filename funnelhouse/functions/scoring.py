"""Rates, quality scores and the acceptance risk bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Acceptance risk bands, first match wins on the unrounded z-score:
# (z below, composite risk score, invite limit, message limit, status).
RISK_BANDS = [
    (-2.0, 85, 15, 25, "CRITICAL: Acceptance Collapse"),
    (-1.0, 50, 25, 40, "WARNING: Elevated Risk"),
]
# Band for every other z, null included.
HEALTHY_BAND = (15, 30, 60, "HEALTHY")

# Fixed deviation of the acceptance z-score.
FIXED_SIGMA = 0.15


def rate(numerator: str | Column, denominator: str | Column) -> Column:
    """Double ratio, null when the divisor is 0 or null."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def quality_score(bad: str | Column, total: str | Column) -> Column:
    """``max(0, 100 * (1 - bad / total))`` in double precision."""
    bad = F.col(bad) if isinstance(bad, str) else bad
    total = F.col(total) if isinstance(total, str) else total
    return F.greatest(F.lit(0.0), F.lit(100.0) * (F.lit(1.0) - bad.cast("double") / total.cast("double")))


def _banded(z: Column, pick: int, default):
    expr = None
    for band in RISK_BANDS:
        cond = z < F.lit(band[0])
        expr = F.when(cond, F.lit(band[pick])) if expr is None else expr.when(cond, F.lit(band[pick]))
    return expr.otherwise(F.lit(default))


def risk_columns(z: str | Column) -> list[Column]:
    """Score, invite limit, message limit and status for a z-score (null z is healthy)."""
    z = F.col(z) if isinstance(z, str) else z
    return [
        _banded(z, 1, HEALTHY_BAND[0]).cast("int").alias("composite_risk_score"),
        _banded(z, 2, HEALTHY_BAND[1]).cast("int").alias("recommended_invite_limit"),
        _banded(z, 3, HEALTHY_BAND[2]).cast("int").alias("recommended_message_limit"),
        _banded(z, 4, HEALTHY_BAND[3]).alias("risk_status"),
    ]


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in hours as a double, exact to the microsecond."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / F.lit(3_600_000_000.0)
