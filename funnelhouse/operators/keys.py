"""Dense surrogate keys without a single-task global ``row_number``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_UUID = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
# Makes other text longer than a UUID's 16 bytes, so that no two ids share their packed form.
_PADDING = bytearray(17)


def packed_id(text: str) -> Column:
    """An id in fewer bytes, to join or group by: a lower-case UUID as its 16 bytes, other text as it is, padded."""
    column = F.col(text)
    return (F.when(column.rlike(_UUID), F.unhex(F.replace(column, F.lit("-"), F.lit(""))))
            .otherwise(F.concat(column.cast("binary"), F.lit(_PADDING))))


def unpacked_id(packed: str) -> Column:
    """The text that ``packed_id`` packed."""
    column = F.col(packed)
    uuid = F.regexp_replace(F.lower(F.hex(column)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return (F.when(F.length(column) == 16, uuid)
            .otherwise(column.substr(F.lit(1), F.length(column) - len(_PADDING)).cast("string")))


def max_key(df: DataFrame, key: str) -> int:
    """Greatest stored key, 0 for an empty table (a single scalar)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_dense_keys(df: DataFrame, key: str, order: list[str | Column], start: int = 0) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` (which must be total).

    The rows are range-partitioned and sorted by ``order``; each partition's rows
    are counted, the counts' running sum gives every partition its offset (one row
    per partition, so the lookup is broadcast), and each row adds its position
    inside the partition. The sorted frame is checkpointed so the counts and the
    numbering see the same partitions.
    """
    spark = df.sparkSession
    from funnelhouse.session import shared_root
    shared_root(spark)
    ordered = (df.orderBy(*order)
               .withColumn("_pos", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col("_pos"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ordered.withColumn("_part", part).join(F.broadcast(offsets), on="_part", how="inner")
    within = F.col("_pos") - F.shiftleft(F.col("_part"), 33)
    value = (F.lit(start) + F.col("_offset") + within + F.lit(1)).cast("bigint")
    return numbered.withColumn(key, value).drop("_pos", "_part", "_offset")
