"""A Katz backoff language model over words: train it on texts, then score texts.

The probability of a word after another comes from the count of the pair, discounted by
Good-Turing. The mass that discounts free goes to the words not seen there, in proportion to
their own probability, with a weight for each history that makes its total exactly one.

A task turns a block of texts into sorted arrays of distinct words, which it deals to the parts
of the vocabulary by a 64-bit hash. There words are counted and numbered by frequency, and the
blocks go on with these numbers: a pair of them takes a few bytes. Pairs are counted and looked
up the same way. So a frequent word or pair costs a block one entry, like any other, and lies in
one part only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from funnelhouse.llm.common import bounded_batches, stored, text_bytes

WORDS, PAIRS = 1, 2
#: Keys that stand for the start and the end of a text; the start keeps its key as a number. Words never learned have number 0.
START, END = np.uint64(1), np.uint64(2)
UNKNOWN = np.uint64(0)
#: Text and tokens of one block, and bytes whose words are found at once.
BLOCK_BYTES, BLOCK_TOKENS, SLICE_BYTES = 1 << 23, 1 << 20, 1 << 20
#: Counts up to this one are discounted.
DISCOUNTED = 5
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all their values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64))
POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))
FAR_POWERS = np.cumprod(np.full(1 << 15, POWERS[-1], np.uint64))


def pair_keys(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(history) + word)


def word_keys(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key and place of each word in a row of bytes, with A-Z read as a-z."""
    keys, places, low = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while low < len(data):
        high = min(low + SLICE_BYTES, len(data))
        while high < len(data) and not SPACE[data[high - 1]]:  # no word is cut
            gaps = np.flatnonzero(SPACE[data[high:high + SLICE_BYTES]])
            high = high + int(gaps[0]) + 1 if len(gaps) else min(high + SLICE_BYTES, len(data))
        part = FOLD[data[low:high]]
        inside = ~SPACE[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        at = np.flatnonzero(first)
        if len(at):
            offset = np.arange(len(part)) - np.repeat(np.append(0, at), np.diff(np.concatenate([[0], at, [len(part)]])))
            value = np.where(inside, BYTE_KEYS[part] * POWERS[offset & 0xFFFF], np.uint64(0))
            if offset.max() > 0xFFFF:
                value *= np.where(offset > 0xFFFF, FAR_POWERS[(offset >> 16) - 1], np.uint64(1))
            keys.append(mix(np.add.reduceat(value, at)))
            places.append(at + low)
        low = high
    return np.concatenate(keys), np.concatenate(places)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens of a column of texts, the key before each, and its text's number. An end follows each text."""
    data, bounds = text_bytes(texts)
    spaced = np.full(len(data) + len(texts), 32, np.uint8)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    spaced[np.arange(len(data)) + owner] = data
    keys, places = word_keys(spaced)
    starts = bounds + np.arange(len(bounds))
    ends = np.searchsorted(places, starts[1:])
    word = np.insert(keys, ends, END)
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0) + 1)
    before = np.concatenate([[START], word[:-1]]).astype(np.uint64)
    before[np.flatnonzero(np.diff(text, prepend=-1))] = START
    return word, before, text


def pack(numbers: np.ndarray) -> bytes:
    """Unsigned integers byte by byte, the lowest of all first, compressed: small ones take little room."""
    planes = np.ascontiguousarray(np.asarray(numbers, "<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).reshape(-1).view("<u8")


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def parts_of(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Runs of sorted keys that belong to one part: those with equal leading bits."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(keys)]
    return ((int(part[a]), slice(a, b)) for a, b in zip(cuts, cuts[1:]) if b > a)


def _blocks(id_type: pa.DataType, block_tokens: int):
    """Turn the texts of a partition into blocks of tokens. A long text goes on in the next block."""
    def listed(values: pa.Array, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values.cast(kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = seen = TaskContext.get().partitionId() << 32
        for batch in bounded_batches(batches, "text", BLOCK_BYTES):
            word, before, text = tokens(batch.column("text"))
            for low in range(0, len(word), block_tokens):
                cut = slice(low, low + block_tokens)
                rows, sizes = np.unique(text[cut], return_counts=True)
                known, codes = np.unique(np.concatenate([before[low:low + 1], [START], word[cut]]), return_inverse=True)
                yield pa.record_batch({
                    "block": pa.array([number], pa.int64()), "tokens": pa.array([int(sizes.sum())], pa.int64()),
                    "text": listed(pa.array(rows + seen), pa.int64()), "doc_id": listed(batch.column("doc_id").take(pa.array(rows)), id_type),
                    "learned": listed(batch.column("learned").take(pa.array(rows)), pa.bool_()), "sizes": pa.array([pack(sizes)]),
                    "known": pa.array([pack_sorted(known)]), "first": pa.array([int(codes[0])], pa.int64()),
                    "codes": pa.array([pack(codes[2:])])})
                number += 1
            seen += batch.num_rows
    return run


def tokenized(df: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text",
              block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The texts of a frame as a stored table of blocks; ``learned`` tells which of them train the model.

    A null text is an empty one, whose only token is its end; repeated rows and null ids count like
    others; a very long text goes on over several blocks; other columns are ignored.
    """
    rows = df.select(df[id_col].alias("doc_id"), df[text_col].alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    return stored(rows.mapInArrow(_blocks(to_arrow_type(rows.schema["doc_id"].dataType), block_tokens),
                                  "block long, tokens long, text array<long>, doc_id array<%s>, learned array<boolean>, "
                                  "sizes binary, known binary, first long, codes binary" % dict(rows.dtypes)["doc_id"]), "blocks")


def unblock(row: dict) -> tuple[np.ndarray, ...]:
    """A block's distinct words, each token and its history as places among these, and each token's text."""
    known, word, sizes = unpack_sorted(row["known"]), unpack(row["codes"]).astype(np.int64), unpack(row["sizes"]).astype(np.int64)
    before = np.append(row["first"], word[:-1])
    if len(sizes) > 1:
        before[np.cumsum(sizes)[:-1]] = np.searchsorted(known, START)
    return known, word, before, np.repeat(np.arange(len(sizes)), sizes)


#: One part of a table: sorted words or, with a history for each, pairs; their counts and one more value.
ENTRIES = pa.schema([("level", pa.int32()), ("part", pa.int32()), ("history", pa.binary()), ("word", pa.binary()),
                     ("count", pa.binary()), ("value", pa.binary())])
ENTRY_COLUMNS = "level int, part int, history binary, word binary, count binary, value binary"


def entries_row(part: int, word: np.ndarray, count: np.ndarray, history: np.ndarray | None = None, value: np.ndarray | None = None) -> dict:
    return {"level": WORDS if history is None else PAIRS, "part": part, "history": None if history is None else pack(history),
            "word": pack_sorted(word), "count": pack(count), "value": None if value is None else pack(value)}


def rows_batch(rows: list[dict], schema: pa.Schema = ENTRIES) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def pairs_by_part(history: np.ndarray, word: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the pairs that belong to each part, in their order."""
    part = pair_keys(history, word) >> np.uint64(64 - bits) if bits else np.zeros(len(word), np.uint64)
    order = np.argsort(part, kind="stable")
    cuts = [0, *(np.flatnonzero(np.diff(part[order])) + 1).tolist(), len(part)]
    return ((int(part[order[a]]), order[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a)


def distinct_pairs(word: np.ndarray, before: np.ndarray, inverse: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Histories and words of the distinct pairs in a block, ordered by word and history, and their counts or each token's pair."""
    # Without counts or places, numpy looks for distinct numbers by hashing, which is slower than sorting.
    pair, more = np.unique(word << 32 | before, return_inverse=inverse, return_counts=not inverse)
    return pair & 0xFFFFFFFF, pair >> 32, more


def discounts(few: list[int]) -> np.ndarray:
    """Katz's share of a count that stays, for counts 0 to ``DISCOUNTED`` + 1, the last for all above.

    ``few`` tells how many entries have the counts 1, 2, ... Where they are too irregular for
    Good-Turing, fewer counts are discounted; without any regular start every small count loses a half.
    """
    kept = np.ones(DISCOUNTED + 2)
    for top in range(DISCOUNTED, 1, -1):
        n = np.array(few[:top + 1], float)
        if n.min() > 0:
            r = np.arange(1, top + 1)
            spill = (top + 1) * n[top] / n[0]
            share = ((r + 1) * n[1:] / (r * n[:-1]) - spill) / (1 - spill) if spill < 1 else np.zeros(top)
            if (share > 0).all() and (share < 1).all():
                kept[1:top + 1] = share
                return kept
    r = np.arange(1, DISCOUNTED + 1)
    kept[1:-1] = 1 - 0.5 / r
    return kept


def discounted(count: np.ndarray, shares: np.ndarray) -> np.ndarray:
    return count * shares[np.minimum(count, len(shares) - 1)]


@dataclass
class Rates:
    """What all parts of a model share: the bits of a key that name its part, the training tokens and
    distinct words, the discounts, and the probability of a word never seen."""

    bits: int
    tokens: int
    vocabulary: int
    word_shares: np.ndarray
    mass: float
    unknown: float
    pair_shares: np.ndarray | None = None

    def word_probability(self, count: np.ndarray) -> np.ndarray:
        """Probability of words with these counts, whatever came before; all words never seen are one."""
        return np.where(count > 0, discounted(count, self.word_shares) / self.mass, self.unknown)


@dataclass
class Vocabulary:
    """The learned words: a stored table with a row per part (hashes, counts, and numbers as values)."""

    words: DataFrame
    rates: Rates


@dataclass
class Model:
    """Stored tables with a row per part: histories (total count, and weight as value) and pairs (count)."""

    histories: DataFrame
    pairs: DataFrame
    rates: Rates


def _merged(rows: pa.Table) -> pa.Table:
    """All counts of one part, equal entries added up, and how many entries have each of the counts that may be discounted.

    Words are numbered by frequency. A number starts with the bits that name the part.
    """
    level, part = rows["level"][0].as_py(), rows["part"][0].as_py()
    word = np.concatenate([unpack_sorted(x) for x in rows["word"].to_pylist()])
    count = np.concatenate([unpack(x) for x in rows["count"].to_pylist()]).astype(np.int64)
    if level == WORDS:
        word, of = np.unique(word, return_inverse=True)
        count = np.bincount(of, count, len(word)).astype(np.int64)
        number = np.empty(len(word), np.uint64)
        number[np.argsort(-count, kind="stable")] = np.arange(2, len(word) + 2)
        row = entries_row(part, word, count, value=number | word & ~np.uint64((1 << 64 - rows["bits"][0].as_py()) - 1))
    else:
        history = np.concatenate([unpack(x) for x in rows["history"].to_pylist()])
        order = np.lexsort((history, word))
        history, word = history[order], word[order]
        first = np.flatnonzero(np.append(True, (np.diff(word) > 0) | (history[1:] != history[:-1])))
        count = np.add.reduceat(count[order], first)
        row = entries_row(part, word[first], count, history[first])
    few = np.bincount(np.minimum(count, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]
    return pa.Table.from_pylist([row | {"few": few.tolist(), "entries": len(count), "total": int(count.sum())}], pa.schema(
        [*ENTRIES, ("few", pa.list_(pa.int64())), ("entries", pa.int64()), ("total", pa.int64())]))


def _merge(counted: DataFrame, bits: int, name: str) -> tuple[DataFrame, list[int], int, int]:
    """The stored table of some counts, how many entries have the counts 1, 2, ..., how many there are, and their sum."""
    merged = stored(counted.withColumn("bits", F.lit(bits)).groupBy("level", "part").applyInArrow(
        _merged, ENTRY_COLUMNS + ", few array<long>, entries long, total long"), name)
    *few, size, total = merged.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in
                                     [*(F.col("few")[i] for i in range(DISCOUNTED + 1)), "entries", "total"]]).first()
    return merged.select(*ENTRIES.names), few, size, total


QUESTIONS = pa.schema([("asker", pa.int64()), *[ENTRIES.field(c) for c in ("level", "part", "history", "word")]])
QUESTION_COLUMNS = "asker long, level int, part int, history binary, word binary"
_ANSWERS = pa.schema([("asker", pa.int64()), *[ENTRIES.field(c) for c in ("level", "part", "count", "value")]])


def _answer(asked: pa.Table, table: pa.Table) -> pa.Table:
    """Look up the entries that each asker names, in their order. What the part doesn't hold has count and value 0."""
    def keys(row: dict) -> np.ndarray:
        word = unpack_sorted(row["word"])
        return word if row["history"] is None else pair_keys(unpack(row["history"]), word)

    held, rows = (table.to_pylist() or [entries_row(0, *[np.zeros(0, np.uint64)] * 2)])[0], []
    key = keys(held)
    order = np.argsort(key)
    key = np.append(key[order], np.uint64(0))
    values = {c: np.append(unpack(held[c])[order], np.uint64(0)) for c in ("count", "value") if held[c] is not None}
    for batch in asked.to_batches(max_chunksize=1):
        row = batch.to_pylist()[0]
        wanted = keys(row)
        at = np.searchsorted(key[:-1], wanted)
        at[key[at] != wanted] = len(key) - 1
        rows.append({c: row[c] for c in ("asker", "level", "part")} | {c: pack(v[at]) for c, v in values.items()})
    return pa.Table.from_pylist(rows, _ANSWERS)


def ask(questions: DataFrame, table: DataFrame) -> DataFrame:
    """Answer questions (asker, level, part, and words or pairs) from the parts of a table."""
    return questions.groupBy("level", "part").cogroup(table.groupBy("level", "part")).applyInArrow(
        _answer, "asker long, level int, part int, count binary, value binary")


def word_questions(asker: int, words: np.ndarray, bits: int) -> list[dict]:
    return [{"asker": asker, "level": WORDS, "part": part, "word": pack_sorted(words[cut])} for part, cut in parts_of(words, bits)]


def answered(answers: pa.Table, level: int, places: Iterator[tuple[int, slice | np.ndarray]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts and values from the answers to one asker, put where it has the entries of each part."""
    found = {r["part"]: r for r in answers.to_pylist() if r["level"] == level}
    columns = np.zeros((2, size), np.uint64)
    for part, at in places:
        for column, name in zip(columns, ("count", "value")):
            if found[part][name] is not None:
                column[at] = unpack(found[part][name])
    return columns[0].astype(np.int64), columns[1]


def learn_words(blocks: DataFrame, part_tokens: int = BLOCK_TOKENS) -> Vocabulary:
    """Count and number the words of the learned texts, in about one part for ``part_tokens`` tokens.

    Without learned texts every word is unknown.
    """
    bits = ((blocks.agg(F.sum("tokens")).first()[0] or 0) // part_tokens).bit_length()

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            known, word, _, text = unblock(row)
            count = np.bincount(word[np.array(row["learned"])[text]], minlength=len(known))
            learned, count = known[count > 0], count[count > 0]
            yield rows_batch([entries_row(part, learned[cut], count[cut]) for part, cut in parts_of(learned, bits)])

    words, few, size, total = _merge(blocks.select("learned", "sizes", "known", "first", "codes").mapInArrow(counts, ENTRY_COLUMNS), bits, "words")
    shares = discounts(few)
    freed = sum(r * n * (1 - shares[r]) for r, n in enumerate(few[:DISCOUNTED], 1))
    mass = total if freed else total + 1
    return Vocabulary(words, Rates(bits, total, size, shares, mass, (freed or 1) / mass))


def numbered(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Store some blocks with the numbers of their words instead of hashes, and the count of each."""
    bits = vocabulary.rates.bits

    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield rows_batch(word_questions(row["block"], unpack_sorted(row["known"]), bits), QUESTIONS)

    def renumber(block: pa.Table, answers: pa.Table) -> pa.Table:
        known = unpack_sorted(block["known"][0].as_py())
        count, number = answered(answers, WORDS, parts_of(known, bits), len(known))
        number[known == START] = START
        number, at, of = np.unique(number, return_index=True, return_inverse=True)
        new = {"known": pack_sorted(number), "first": int(of[block["first"][0].as_py()]),
               "codes": pack(of[unpack(block["codes"][0].as_py()).astype(np.int64)]), "counts": pack(count[at])}
        for name, value in new.items():
            column = pa.array([value], pa.int64() if name == "first" else pa.binary())
            block = block.set_column(block.column_names.index(name), name, column) if name in block.column_names else block.append_column(name, column)
        return block

    answers = ask(blocks.select("block", "known").mapInArrow(questions, QUESTION_COLUMNS), vocabulary.words)
    columns = ", ".join(f"{name} {kind}" for name, kind in blocks.dtypes)
    found = stored(blocks.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(renumber, columns + ", counts binary"), "numbered")
    release_shuffles(blocks)
    return found


def train(blocks: DataFrame, vocabulary: Vocabulary) -> Model:
    """Count the pairs in the learned texts of numbered blocks and weigh the histories."""
    bits = vocabulary.rates.bits

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            known, word, before, text = unblock(row)
            use = np.array(row["learned"])[text]
            history, word, count = distinct_pairs(word[use], before[use])
            history, word = known[history], known[word]
            yield rows_batch([entries_row(part, word[at], count[at], history[at]) for part, at in pairs_by_part(history, word, bits)])

    pairs, few, _, _ = _merge(blocks.select("learned", "sizes", "known", "first", "codes").mapInArrow(counts, ENTRY_COLUMNS), bits, "pairs")
    release_shuffles(blocks)
    rates = replace(vocabulary.rates, pair_shares=discounts(few))
    model = Model(stored(_weighed(vocabulary.words, pairs, rates), "histories"), pairs, rates)
    release_shuffles(blocks)
    return model


def _weighed(words: DataFrame, pairs: DataFrame, rates: Rates) -> DataFrame:
    """The total count and the weight of each history.

    A history's weight is what its discounted pairs leave, over the probability of all words not seen after it.
    """
    def by_number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            number, count = unpack(row["value"]), unpack(row["count"])
            order = np.argsort(number)
            yield rows_batch([entries_row(row["part"], number[order], count[order])])

    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            step = unpack(row["word"])
            word = np.cumsum(step, dtype=np.uint64)
            yield rows_batch(word_questions(row["part"], word[np.append(True, step[1:] > 0)], rates.bits), QUESTIONS)

    def sums(rows: pa.Table, answers: pa.Table) -> pa.Table:
        """Of each history in a part of the pairs: its count, the discounted count, and the probability of the words after it."""
        row = rows.to_pylist()[0]
        word, history, count = unpack_sorted(row["word"]), unpack(row["history"]), unpack(row["count"]).astype(np.int64)
        after, of = np.unique(word, return_inverse=True)
        own = rates.word_probability(answered(answers, WORDS, parts_of(after, rates.bits), len(after))[0])[of]
        key, of = np.unique(history, return_inverse=True)
        columns = {name: np.bincount(of, x, len(key)) for name, x in
                   [("total", count), ("kept", discounted(count, rates.pair_shares)), ("own", own)]}
        return pa.Table.from_pylist([{"part": part, "word": pack_sorted(key[cut]), **{n: pack(c[cut].view("<u8")) for n, c in columns.items()}}
                                     for part, cut in parts_of(key, rates.bits)], sum_schema)

    sum_schema = pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in ("word", "total", "kept", "own")]])

    def weigh(found: pa.Table) -> pa.Table:
        history, of = np.unique(np.concatenate([unpack_sorted(x) for x in found["word"].to_pylist()]), return_inverse=True)
        total, kept, own = (np.bincount(of, np.concatenate([unpack(x).view("<f8") for x in found[c].to_pylist()]), len(history))
                            for c in ("total", "kept", "own"))
        # Where no count is discounted, one more leaves something for words not seen.
        total += total - kept < 1e-9 * total
        weight = (1 - kept / total) / (1 - own)
        return pa.Table.from_batches([rows_batch([entries_row(found["part"][0].as_py(), history, total.astype(np.int64), value=weight.view("<u8"))])])

    answers = ask(pairs.select("part", "word").mapInArrow(questions, QUESTION_COLUMNS), words.mapInArrow(by_number, ENTRY_COLUMNS))
    found = (pairs.withColumn("asker", F.col("part").cast("long")).groupBy("asker").cogroup(answers.groupBy("asker"))
             .applyInArrow(sums, "part int, word binary, total binary, kept binary, own binary"))
    return found.groupBy("part").applyInArrow(weigh, ENTRY_COLUMNS)


def score(blocks: DataFrame, model: Model) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score and score for each text of some numbered blocks.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of its words
    without history, from their counts plus a half. Each block asks the parts of the model for
    its distinct histories and pairs; then every token backs off from pair to word to unknown word.
    """
    rates = model.rates

    def learned_pairs(known: np.ndarray, history: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray]]]:
        """Which pairs have two learned words, so that the model may hold them, and their places by part."""
        both = np.flatnonzero((known[history] != UNKNOWN) & (known[word] != UNKNOWN))
        return both, pairs_by_part(known[history[both]], known[word[both]], rates.bits)

    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            known, word, before, _ = unblock(row)
            history, word, _ = distinct_pairs(word, before)
            both, places = learned_pairs(known, history, word)
            history, word = known[history[both]], known[word[both]]
            yield rows_batch(word_questions(row["block"], known, rates.bits) + [
                {"asker": row["block"], "level": PAIRS, "part": part, "history": pack(history[at]), "word": pack_sorted(word[at])}
                for part, at in places], QUESTIONS)

    def evaluate(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        known, word, before, text = unblock(row)
        count = unpack(row["counts"]).astype(np.int64)
        total, weight = answered(answers, WORDS, parts_of(known, rates.bits), len(known))
        weight = np.where(total > 0, weight.view("<f8"), 1)
        history, after, of = distinct_pairs(word, before, inverse=True)
        both, places = learned_pairs(known, history, after)
        together = np.zeros(len(history), np.int64)
        together[both] = answered(answers, PAIRS, places, len(both))[0]
        chance = np.where(together > 0, discounted(together, rates.pair_shares) / np.maximum(total, 1)[history],
                          weight[history] * rates.word_probability(count[after]))
        base = np.log10((count + 0.5) / (rates.tokens + 0.5 * (rates.vocabulary + 1)))
        sums = [np.bincount(text, x) for x in (np.ones(len(text)), count[word] > 0, base[word], np.log10(chance)[of])]
        return pa.table({"text": row["text"], "doc_id": block["doc_id"].combine_chunks().flatten(), "n_tokens": sums[0].astype(np.int64),
                         "n_known": sums[1].astype(np.int64), "base_score": sums[2], "score": sums[3]})

    asked = blocks.select("block", "sizes", "known", "first", "codes").mapInArrow(questions, QUESTION_COLUMNS)
    # Stored, so that the questions are off the disks before the blocks are shuffled.
    answers = stored(ask(asked, model.histories.unionByName(model.pairs)), "answers")
    release_shuffles(blocks)
    id_type = dict(blocks.dtypes)["doc_id"].removeprefix("array<")[:-1]
    parts = blocks.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(
        evaluate, f"text long, doc_id {id_type}, n_tokens long, n_known long, base_score double, score double")
    return parts.groupBy("text").agg(F.first("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in parts.columns[2:]]).drop("text")


def release_shuffles(df: DataFrame) -> None:
    """Have Spark delete the shuffle files of finished steps now: it does so once their plans are garbage."""
    df.sparkSession.sparkContext._jvm.System.gc()
