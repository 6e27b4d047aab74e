"""Keyed writes composed from joins: insert-if-absent, upsert, replace and update by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_rows(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows whose key the target lacks; stored rows are never changed.

    Only the key columns of the target are read.
    """
    return incoming.join(target.select(*keys), on=keys, how="left_anti")


def upsert(target: DataFrame, incoming: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Target with ``columns`` of matching keys taken from incoming; new keys are added."""
    t = target.withColumn("_in_target", F.lit(True))
    i = incoming.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns],
                        F.lit(True).alias("_in_incoming"))
    joined = t.join(i, on=keys, how="full_outer")
    out = []
    for name in target.columns:
        if name in columns:
            out.append(F.when(F.col("_in_incoming"), F.col(f"_new_{name}"))
                       .otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def replace_by_key(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of other keys kept, rows of incoming keys replaced whole."""
    kept = target.join(incoming.select(*keys).distinct(), on=keys, how="left_anti")
    return kept.unionByName(incoming.select(*target.columns))


def update_by_key(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Columns of ``changes`` applied to existing keys only; unknown keys are ignored."""
    cols = [c for c in changes.columns if c not in keys]
    c = changes.select(*keys, *[F.col(n).alias(f"_new_{n}") for n in cols],
                       F.lit(True).alias("_changed"))
    joined = target.join(c, on=keys, how="left")
    out = []
    for name in target.columns:
        if name in cols:
            out.append(F.when(F.col("_changed").isNotNull(), F.col(f"_new_{name}"))
                       .otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def latest_per_key(log: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Current state of an append-only log: the row with the greatest ``order`` per key.

    Of rows with equal ``order`` the one with the greatest other columns, left to right, counts.
    """
    others = [c for c in log.columns if c not in keys]
    latest = F.max_by(F.struct(*others), F.struct(order, *[c for c in others if c != order])).alias("_row")
    return log.groupBy(*keys).agg(latest).select(*keys, "_row.*")
