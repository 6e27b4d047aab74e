"""Rearrange texts for fill-in-the-middle training, and put them back.

A text is cut into prefix, middle and suffix at line ends, and the middle goes last, behind
marks that name the parts. All texts of a batch lie in one row of bytes. The cuts fill a
difference array, whose running sum is the distance that each byte moves; one scatter then
builds all outputs. Restoring reads the marks, sums the distances the other way and gathers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelhouse.llm.common import bounded_batches, text_bytes

#: Marks before the prefix, the suffix and the middle. None starts inside another.
MARKS = ("<P>", "<S>", "<M>")
#: Texts moved together, and bytes whose distances are summed at once.
SLICE_BYTES, BLOCK_BYTES = 1 << 24, 1 << 20


def targets(starts: np.ndarray, shifts: np.ndarray, size: int, block: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray]]:
    """Where the bytes 0 to ``size`` go, block by block.

    From ``starts[i]`` (ascending) up to the next start, bytes move by ``shifts[i]``.
    """
    steps = np.diff(shifts, prepend=0)
    for low in range(0, size, block):
        high = min(low + block, size)
        first, last = np.searchsorted(starts, [low, high])
        moved = np.zeros(high - low, np.int64)
        np.add.at(moved, starts[first:last] - low, steps[first:last])
        moved[0] += shifts[first - 1] if first else 0
        yield slice(low, high), np.arange(low, high) + np.cumsum(moved)


def text_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def line_cuts(data: np.ndarray, bounds: np.ndarray, draws: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Lines of each text, and the two line ends that the draws choose, in order."""
    breaks = np.flatnonzero(data == 10)
    first, after = np.searchsorted(breaks, bounds[:-1]), np.searchsorted(breaks, bounds[1:])
    start, end = bounds[:-1], bounds[1:]
    unended = (end > start) & (data[np.maximum(end, 1) - 1] != 10) if len(data) else np.zeros(len(start), bool)
    lines = after - first + unended
    units = np.sort([draw % (lines + 1) for draw in draws], axis=0)
    ends = np.append(breaks + 1, 0)
    cut = lambda k: np.where(k == 0, start, np.where(k == lines, end, ends[np.minimum(first + k - 1, len(breaks))]))
    return lines, cut(units[0]), cut(units[1])


def layout(prefix: np.ndarray, middle: np.ndarray, suffix: np.ndarray, plain: np.ndarray, suffix_first: np.ndarray,
           marks: list[bytes]) -> tuple[np.ndarray, ...]:
    """Places in the output of the prefix, the middle and the suffix of these sizes, and the output's size."""
    p, s, m = map(len, marks)
    at_prefix = np.where(plain, 0, np.where(suffix_first, s + suffix + p, p))
    at_suffix = np.where(plain, prefix + middle, np.where(suffix_first, s, p + prefix + s))
    at_middle = np.where(plain, prefix, p + prefix + s + suffix + m)
    return at_prefix, at_middle, at_suffix, prefix + middle + suffix + np.where(plain, 0, p + s + m)


def scatter(data: np.ndarray, bounds: np.ndarray, low: np.ndarray, high: np.ndarray, plain: np.ndarray,
            suffix_first: np.ndarray, marks: list[bytes], block: int = BLOCK_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Outputs of all texts, cut at ``low`` and ``high``, in one row of bytes, and their bounds."""
    start, end = bounds[:-1], bounds[1:]
    *places, sizes = layout(low - start, high - low, end - high, plain, suffix_first, marks)
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    places = np.stack(places, 1) + out_bounds[:-1, None]
    parts = np.stack([start, low, high], 1)
    out = np.empty(out_bounds[-1], np.uint8)
    for block_, where in targets(parts.ravel(), (places - parts).ravel(), len(data), block):
        out[where] = data[block_]
    for mark, place in zip(marks, (places[:, 0], places[:, 2], places[:, 1])):
        out[(place[~plain] - len(mark))[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    return out, out_bounds


def gather(out: np.ndarray, out_bounds: np.ndarray, plain: np.ndarray, suffix_first: np.ndarray, marks: list[bytes],
           block: int = BLOCK_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The texts that ``scatter`` was given, from its outputs alone."""
    start, end = out_bounds[:-1], out_bounds[1:]
    found = []
    for mark in marks:
        hits = np.ones(max(0, len(out) - len(mark) + 1), bool)
        for i, byte in enumerate(mark):
            hits &= out[i:i + len(hits)] == byte
        places = np.append(np.flatnonzero(hits), len(out))
        found.append(np.where(plain, start, places[np.searchsorted(places, start).clip(max=len(places) - 1)] + len(mark)))
    at_prefix, at_suffix, at_middle = found
    p, s, m = map(len, marks)
    middle = np.where(plain, 0, end - at_middle)
    suffix = np.where(plain, 0, np.where(suffix_first, at_prefix - p, at_middle - m) - at_suffix)
    prefix = np.where(plain, end - start, np.where(suffix_first, at_middle - m, at_suffix - s) - at_prefix)
    bounds = np.concatenate([[0], np.cumsum(prefix + middle + suffix)])
    parts = np.stack([bounds[:-1], bounds[:-1] + prefix, bounds[:-1] + prefix + middle], 1)
    places = np.stack([at_prefix, at_middle, at_suffix], 1)
    data = np.empty(bounds[-1], np.uint8)
    for block_, where in targets(parts.ravel(), (places - parts).ravel(), len(data), block):
        data[block_] = out[where]
    return data, bounds


def _sliced(column: str, work: Callable[[pa.RecordBatch], pa.RecordBatch]):
    """Apply ``work`` to runs of rows that hold a bounded number of bytes, or one long text."""
    return lambda batches: map(work, bounded_batches(batches, column, SLICE_BYTES))


def _characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, plain: np.ndarray) -> pa.Array:
    count = lambda a, b: int(np.count_nonzero((data[a:b] & 0xC0) != 0x80))
    return pa.array([None if p else count(a, b) for a, b, p in zip(starts, ends, plain)], pa.int64())


def rearrange(df: DataFrame, seed: int = 0, rate: int = 100, suffix_first: int = 50, marks: tuple[str, str, str] = MARKS,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return doc_id, n (lines), form, prefix_chars, middle_chars and output for each row.

    ``rate`` per cent of the texts are rearranged, of these ``suffix_first`` per cent as
    suffix, prefix, middle (form spm), the others as prefix, suffix, middle (psm). Cuts and
    forms are drawn from the SHA-256 of ``seed:doc_id``, so they are the same in every run. A
    null or empty text and one in which a mark is written out stay as they are (form plain,
    null sizes). A null id is drawn like an empty one; repeated rows give a row each; very long
    texts are moved in blocks; other columns are ignored; an empty table gives no rows.
    """
    tags = [m.encode() for m in marks]
    text = F.coalesce(df[text_col], F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(df[id_col].cast("string"), F.lit(""))), 256)
    rows = df.select(df[id_col].alias("doc_id"), text.alias("text"), digest.alias("_digest"))
    draw = lambda i: F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long")
    marked = F.lit(False)
    for mark in marks:
        marked = marked | F.contains("text", F.lit(mark))
    rows = rows.select("doc_id", "text", draw(0).alias("h1"), draw(1).alias("h2"),
                       ((F.col("text") == "") | marked | (draw(2) % 100 >= rate)).alias("plain"),
                       (draw(3) % 100 < suffix_first).alias("spm"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        number = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
        data, bounds = text_bytes(batch.column("text"))
        plain, spm = number("plain"), number("spm")
        lines, low, high = line_cuts(data, bounds, (number("h1"), number("h2")))
        form = np.where(plain, "plain", np.where(spm, "spm", "psm"))
        return pa.record_batch({
            "doc_id": batch.column("doc_id"), "n": pa.array(lines, pa.int64()), "form": pa.array(form, pa.string()),
            "prefix_chars": _characters(data, bounds[:-1], low, plain), "middle_chars": _characters(data, low, high, plain),
            "output": text_column(*scatter(data, bounds, low, high, plain, spm, tags))})

    id_type = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(_sliced("text", work), f"doc_id {id_type}, n long, form string, prefix_chars long, "
                           "middle_chars long, output string")


def restore(df: DataFrame, to: str = "text", marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Add the original text of each row, rebuilt from the columns output and form alone."""
    tags = [m.encode() for m in marks]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        form = np.array(batch.column("form").to_pylist(), object)
        text = text_column(*gather(*text_bytes(batch.column("output")), form == "plain", form == "spm", tags))
        return pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, to])

    return df.mapInArrow(_sliced("output", work), T.StructType([*df.schema.fields, T.StructField(to, T.StringType())]))
