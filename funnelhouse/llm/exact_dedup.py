"""Exact deduplication of texts in two passes with a Bloom filter.

The first pass marks filter positions that at least two texts hit. In the second
pass a text whose positions are not all marked is certainly unique and goes
straight through; only the others are shuffled and compared by SHA-256.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from funnelhouse.llm.common import stored, texts, utf8

BITS_PER_ROW = 16
#: The filter is sent to every executor, so it has at most 2**28 bits (32 MiB). With
#: more rows it lets more unique texts through to the exact comparison; results stay the same.
MAX_FILTER_BITS = 28
#: A text's two filter positions come from the ends of its digest's first two words of 8 bytes.
WORDS = (0, 1)


def _digests(data: pa.Array) -> list[bytes]:
    return [hashlib.sha256(d.lower()).digest() for d in data.to_pylist()]


@F.arrow_udf(BinaryType())
def text_digest(data: pa.Array) -> pa.Array:
    """SHA-256 of the UTF-8 bytes with A-Z lower-cased."""
    return pa.array(_digests(data), pa.binary())


def repeat_test(hashed: DataFrame) -> Callable[[list[bytes]], np.ndarray]:
    """A test for digests that holds for every text that occurs more than once.

    It also holds for about one in a hundred unique texts. ``hashed`` has the column
    digest, with one row per text.
    """
    bits = min(MAX_FILTER_BITS, max(16, (hashed.count() * BITS_PER_ROW).bit_length()))
    mask = (1 << bits) - 1
    positions = [F.conv(F.hex(F.substring("digest", 8 * word + 2, 7)), 16, 10).cast("long").bitwiseAND(F.lit(mask)) for word in WORDS]
    shared = hashed.select(F.explode(F.array(*positions)).alias("position")).groupBy("position").count().filter("count > 1")
    words = (shared.groupBy(F.shiftright("position", 15).alias("word"))
             .agg(F.expr("bitmap_construct_agg(position & 32767)").alias("bits")).toArrow())
    marked = np.zeros((1 << (bits - 3)), np.uint8)
    for word, part in zip(words["word"].to_pylist(), words["bits"].to_pylist()):
        piece = np.frombuffer(part, np.uint8)
        marked[word * 4096:word * 4096 + len(piece)] = piece
    sent = hashed.sparkSession.sparkContext.broadcast(marked)

    def may_repeat(digests: list[bytes]) -> np.ndarray:
        at = np.frombuffer(b"".join(digests), ">u8").reshape(-1, 4)[:, WORDS].astype(np.int64) & mask
        return (sent.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1).all(axis=1)

    return may_repeat


def duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: the row of its group of equal texts that stays, and the group's size.

    Returns doc_id, keep_id, group_size, kept and digest (SHA-256 of the normalised
    text). Texts are equal when identical after lower-casing A-Z; null counts as
    empty, and all empty texts are one group. The largest id stays; of rows with the
    same id and text exactly one stays, and a null id only stays if its group has no
    other. An empty table gives an empty result; other columns are ignored.
    """
    hashed = stored(texts(df, id_col, text_col)
                    .select("doc_id", text_digest("data").alias("digest"),
                            F.monotonically_increasing_id().alias("row")), "digests")
    may_repeat = repeat_test(hashed)

    @F.arrow_udf("boolean")
    def maybe(digest: pa.Array) -> pa.Array:
        return pa.array(may_repeat(digest.to_pylist()))

    flagged = stored(hashed.withColumn("maybe", maybe("digest")), "flagged-digests")
    alone = flagged.filter("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest")
    repeated = flagged.filter("maybe")
    # stored, so that the join below deals a very large group to several tasks
    groups = stored(repeated.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("best"),
                                                   F.count("*").alias("group_size")), "repeated-texts")
    return alone.unionByName(repeated.join(groups, "digest").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "digest"))


def drop_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of a frame, with all its columns, that stay after exact deduplication.

    The same rows stay as in ``duplicate_groups``. Rows with a unique text are not
    shuffled.
    """
    may_repeat = repeat_test(stored(df.select(text_digest(utf8(df[text_col])).alias("digest")), "digests"))

    @F.arrow_udf(BinaryType())
    def repeated_digest(data: pa.Array) -> pa.Array:
        digests = _digests(data)
        return pa.array([d if m else None for d, m in zip(digests, may_repeat(digests))], pa.binary())

    # Spark would compute a deterministic function twice where its result is filtered, each time
    # in a Python worker of its own.
    packed = df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), df[id_col].alias("id"),
                       repeated_digest.asNondeterministic()(utf8(df[text_col])).alias("digest"))
    best = packed.filter("digest is not null").groupBy("digest").agg(F.max_by("row", F.struct("id")).alias("row"))
    return packed.filter("digest is null").select("row.*").unionByName(best.select("row.*"))
