"""Near-duplicate texts by SimHash fingerprints compared bit by bit in slices.

Texts whose 64-bit fingerprints differ in few bits are linked, and linked texts form
components. Two fingerprints within the radius agree on at least two of radius + 2
blocks of bits, so only fingerprints that share two blocks are compared. Comparison is
bit-sliced: plane j holds bit j of 64 fingerprints in one word, carry-save counters
add up the differing bits of 64 pairs at once, and words in which every pair already
exceeds the radius are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.common import stored, texts, utf8
from funnelhouse.llm.components import connected_components

BITS = 64
SEED = 42
#: Largest number of fingerprints of one block pair that are compared as one piece.
TILE = 16_384
#: Pairs of a fingerprint and a word of 64 others that are counted at a time.
SLICE = 1 << 17
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(data: bytes, shingle_words: int) -> int:
    """The SimHash of a text: bit i is 1 if over half of the shingle hashes have it set.

    A text with fewer words than a shingle is one shingle; one without words gets 0.
    """
    words = data.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    ones, count = np.zeros(BITS, np.int64), len(words) - shingle_words + 1
    for at in range(0, count, 1 << 16):
        part = words[at:at + (1 << 16) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprint_column(shingle_words: int):
    """A function of a binary column that gives each text's fingerprint as a signed long."""
    @F.arrow_udf("long")
    def prints(data: pa.Array) -> pa.Array:
        found = np.array([fingerprint(d.as_py(), shingle_words) for d in data], np.uint64)
        return pa.array(found.view(np.int64))
    return prints


def _lanes_below(n: np.ndarray) -> np.ndarray:
    """Words whose lowest n bits are set, n from 0 to 64."""
    n = np.clip(n, 0, BITS).astype(np.uint64)
    return np.where(n == BITS, ALL, (np.uint64(1) << (n % np.uint64(BITS))) - np.uint64(1))


def spanning_links(groups: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Link fingerprints of the same group that differ in at most ``radius`` bits.

    ``groups`` is sorted. Returns row numbers (a, b) that connect the same rows as all
    such pairs do, at most one link per row.
    """
    n = len(prints)
    planes = np.zeros((BITS, -(-n // BITS) * BITS), np.uint8)
    planes[:, :n] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.packbits(planes, axis=1, bitorder="little").view(np.uint64)
    parent = np.arange(n)
    ends = np.searchsorted(groups, groups, side="right")
    first = (np.arange(n) + 1) // BITS
    words = np.where(ends > np.arange(n) + 1, (ends - 1) // BITS - first + 1, 0)
    counter_bits = int(radius).bit_length()
    spare = (1 << counter_bits) - 1 - radius
    cuts = np.searchsorted(np.cumsum(words), np.arange(0, words.sum() + SLICE, SLICE))
    for low, high in zip(cuts, [*cuts[1:], n]):
        span = words[low:high]
        if not span.sum():
            continue
        row = np.repeat(np.arange(low, high), span)
        word = np.arange(len(row)) - np.repeat(np.cumsum(span) - span, span) + first[row]
        over = ~(_lanes_below(ends[row] - word * BITS) & ~_lanes_below(row + 1 - word * BITS))
        own = prints[row]
        counters = [np.full(len(row), ALL if spare >> i & 1 else 0, np.uint64) for i in range(counter_bits)]
        for bit in range(BITS):
            carry = planes[bit, word] ^ (np.uint64(0) - (own >> np.uint64(bit) & np.uint64(1)))
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            over |= carry
            if bit % 8 == 7:
                open_ = over != ALL
                if open_.sum() < 0.8 * len(open_):
                    row, word, over, own = row[open_], word[open_], over[open_], own[open_]
                    counters = [c[open_] for c in counters]
        for at in range(0, len(row), 1 << 14):
            lanes = np.unpackbits((~over[at:at + (1 << 14)]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            k, lane = np.nonzero(lanes)
            _unite(parent, row[at + k], word[at + k] * BITS + lane)
    linked = np.flatnonzero(parent != np.arange(n))
    return linked, parent[linked]


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees that hold a[i] and b[i]; every row then points at its smallest."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def _close_links(radius: int):
    """Links within each group of a partition sorted by group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(upto: int) -> pa.RecordBatch:
            a, b = spanning_links(groups[:upto], prints[:upto], radius)
            return pa.record_batch({"a": prints[a].view(np.int64), "b": prints[b].view(np.int64)})

        for batch in batches:
            groups = np.concatenate([groups, batch.column("part").to_numpy()])
            prints = np.concatenate([prints, batch.column("print").to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            if whole >= TILE:
                yield links(whole)
                groups, prints = groups[whole:], prints[whole:]
        if len(groups):
            yield links(len(groups))
    return run


def close_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``radius`` bits apart.

    ``prints`` has one row per distinct fingerprint, in the column print. Where very
    many share two blocks, they are dealt to tiles and every pair of tiles is compared,
    so no task holds more than two tiles of them.
    """
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    masks = [((1 << int(high - low)) - 1) << int(low) for low, high in zip(edges, edges[1:])]
    keys = [F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(int(np.uint64(a | b).view(np.int64)))))
            for i, (a, b) in enumerate(combinations(masks, 2))]
    keyed = prints.select("print", F.explode(F.array(*keys)).alias("key"))
    shared = keyed.groupBy("key").count().filter("count > 1")
    tile = F.pmod(F.xxhash64("print"), F.col("tiles"))
    dealt = (keyed.join(shared, "key")
             .withColumn("tiles", F.ceil(F.col("count") / TILE))
             .select("print", "key", tile.alias("tile"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
             .select("print", F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other")).alias("part")))
    return (dealt.repartition("part").sortWithinPartitions("part")
            .mapInArrow(_close_links(radius), "a long, b long").distinct())


def near_duplicates(df: DataFrame, shingle_words: int = 3, radius: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return doc_id, print (signed long) and component_id for each row.

    Words are split at ASCII white space after lower-casing A-Z. Fingerprints at most
    ``radius`` bits apart are linked; component_id is the smallest id reachable over
    links. Null and blank texts have fingerprint 0 and are linked like any other.
    Repeated rows share a component; null ids are never component ids unless a component
    has no other. An empty table gives an empty result; other columns are ignored.
    """
    rows = stored(texts(df, id_col, text_col)
                  .select("doc_id", fingerprint_column(shingle_words)("data").alias("print")), "fingerprints")
    return rows.join(_components(rows, radius), "print").select("doc_id", "print", "component_id")


def _components(rows: DataFrame, radius: int) -> DataFrame:
    """(print, component_id) for every distinct fingerprint."""
    distinct = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_fingerprints(distinct.select("print"), radius))
    linked = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left")
    named = linked.filter("root is not null").groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (linked.filter("root is null").select("print", F.col("first_id").alias("component_id"))
            .union(linked.join(named, "root").select("print", "component_id")))


def drop_near_duplicates(df: DataFrame, shingle_words: int = 3, radius: int = 3,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, with all columns, whose id is the smallest of their component.

    A row with a null id stays only if its whole component has null ids.
    """
    groups = near_duplicates(df, shingle_words, radius, id_col, text_col)
    dropped = groups.filter(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "print").distinct()
    packed = df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), df[id_col].alias("id"),
                       fingerprint_column(shingle_words)(utf8(df[text_col])).alias("own"))
    gone = packed["id"].eqNullSafe(dropped["doc_id"]) & (packed["own"] == dropped["print"])
    return packed.join(dropped, gone, "left_anti").select("row.*")
