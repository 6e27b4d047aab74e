"""Deal documents to shards of bounded size by extendible hashing.

The directory is indexed by the leading bits of each document's hash. Only a bucket that
is over the byte limit splits on another bit, so shards stay alike in size and a document
keeps its shard when others are added, unless that shard splits.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.common import stored

BITS = 64


def _bits(value: Column) -> Column:
    return F.lpad(F.bin(F.xxhash64(value)), BITS, "0")


def _numbered(df: DataFrame, id_col: str, text_col: str, *others: Column) -> DataFrame:
    """doc_id, bytes and path (the bits that lead to a row's shard) of each row, stored so that they stay."""
    doc_id = df[id_col]
    path = F.concat(_bits(F.coalesce(doc_id.cast("string"), F.lit(""))), _bits(F.monotonically_increasing_id()))
    return stored(df.select(doc_id.alias("doc_id"), F.coalesce(F.octet_length(df[text_col]), F.lit(0)).cast("long").alias("bytes"),
                            path.alias("path"), *others), "documents-to-shard")


def _directory(rows: DataFrame, max_bytes: int) -> DataFrame:
    """All shards of the numbered rows: shard, shard_bytes and shard_rows."""
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    depth = math.ceil(math.log2(max(1, total / max_bytes)))
    open_, settled = rows.select("path", "bytes"), []
    while True:
        bucketed = open_.withColumn("shard", F.substring("path", 1, depth))
        sizes = stored(bucketed.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.count("*").alias("shard_rows")), "shards")
        full = (F.col("shard_bytes") > max_bytes) & (F.col("shard_rows") > 1)
        settled.append(sizes.filter(~full))
        if sizes.filter(full).isEmpty():
            return reduce(DataFrame.unionByName, settled)
        open_ = stored(bucketed.join(sizes.filter(full), "shard", "left_semi").select("path", "bytes"), "oversized")
        depth += 1


def _dealt(rows: DataFrame, max_bytes: int) -> DataFrame:
    """The numbered rows, each with its shard: the only one whose bits its path starts with."""
    shards = _directory(rows, max_bytes)
    depths = [r[0] for r in shards.select(F.length("shard")).distinct().collect()]
    starts = F.array(*[F.substring("path", 1, depth) for depth in depths]).cast("array<string>")
    return rows.withColumn("shard", F.explode(starts)).join(F.broadcast(shards), "shard")


def assign_shards(df: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return doc_id, bytes, shard (the leading hash bits), shard_bytes and shard_rows for each row.

    No shard is over ``max_bytes``, except one that holds a single larger document. A null
    text has no bytes. Rows that repeat an id share its 64 hash bits; beyond those they are
    told apart by a hash of their position, so even a very often repeated id splits. A null
    id is dealt like any other. An empty table has no shards; other columns are ignored.
    """
    return _dealt(_numbered(df, id_col, text_col), max_bytes).select("doc_id", "bytes", "shard", "shard_bytes", "shard_rows")


def write_shards(df: DataFrame, path: str, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write each row once as Parquet, in one folder ``shard=b<bits>`` per shard, and return them as read from there.

    The result has document (the row as a struct) and shard (the bits). Shards are those of
    ``assign_shards``, also for repeated and null ids.
    """
    rows = _numbered(df, id_col, text_col, F.struct(*[df[c] for c in df.columns]).alias("document"))
    written = _dealt(rows, max_bytes).select("document", F.concat(F.lit("b"), "shard").alias("shard"))
    written.repartition("shard").write.option("compression", "zstd").partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(written.schema).parquet(path).withColumn("shard", F.expr("substring(shard, 2)"))
