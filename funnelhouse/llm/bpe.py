"""Exact BPE encoding and decoding of whole texts, long ones in parallel pieces.

A long text is halved until its pieces are small, wherever the cuts fall, and the
pieces are encoded by different tasks. Neighbours are then joined as a tree: a window
around the join is encoded anew and grows until it agrees with the ids on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.tokens import ChunkEncoder, byte_alphabet, chunk_encoder

PIECE_CHARS = 1 << 15
#: Ids on each side of a join that are encoded anew at first.
WINDOW = 16
ONE_RUN = regex.compile(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+|\s+")


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes that each id stands for."""
    tokenizer, alphabet = chunk_encoder(path).tokenizer, byte_alphabet()
    table = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        table[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
    for i, token in tokenizer.get_added_tokens_decoder().items():
        table[i] = token.content.encode()
    return table


def decode(ids: np.ndarray, table: list[bytes]) -> str:
    """The text of a sequence of ids; bytes that aren't UTF-8 become U+FFFD."""
    return b"".join(map(table.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _word_start(before: bytes, after: bytes) -> bool:
    """Every encoding splits here, whatever surrounds it: white space after a visible ASCII character."""
    return 32 < before[-1] < 127 and after[:1] in (b" ", b"\n")


def join(left: np.ndarray, right: np.ndarray, encoder: ChunkEncoder, table: list[bytes]) -> np.ndarray:
    """Ids of two neighbouring texts taken as one, from the ids of each.

    The outer edge of the window is sound where a word starts. Inside a run of one
    kind of character it is sound if the id next to the edge comes out as before: in
    a BPE encoding every two neighbouring ids are the encoding of their own text, and
    a sequence in which that holds throughout is the encoding of the whole.
    """
    inside = lambda i: 128 <= table[i][0] < 192  # the id starts within a character
    k = WINDOW
    while True:
        i, j = max(0, len(left) - k), min(len(right), k)
        while i and not _word_start(table[left[i - 1]], table[left[i]]) and i > len(left) - 2 * k:
            i -= 1
        while j < len(right) and not _word_start(table[right[j - 1]], table[right[j]]) and j < 2 * k:
            j += 1
        while i and inside(left[i]):
            i -= 1
        while j < len(right) and inside(right[j]):
            j += 1
        before, after = decode(left[i:], table), decode(right[:j], table)
        middle = np.frombuffer(encoder.whole(before + after), "<u4")
        sound_left = i == 0 or _word_start(table[left[i - 1]], table[left[i]]) or (
            middle[0] == left[i] and ONE_RUN.fullmatch(decode(left[max(0, i - 8):i], table)[-3:] + before + after[:1]))
        sound_right = j == len(right) or _word_start(table[right[j - 1]], table[right[j]]) or (
            middle[-1] == right[j - 1] and ONE_RUN.fullmatch(before[-1:] + after + decode(right[j:j + 8], table)[:3]))
        if sound_left and sound_right:
            return np.concatenate([left[:i], middle, right[j:]])
        k *= 2


def join_all(parts: list[np.ndarray], encoder: ChunkEncoder, table: list[bytes]) -> np.ndarray:
    """Join neighbouring parts pair by pair until one is left."""
    while len(parts) > 1:
        pairs = [join(a, b, encoder, table) for a, b in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[len(pairs) * 2:]
    return parts[0]


def _encoded(path: str, keys: list[str], decoded: bool):
    """Ids of each text beside its key columns, and the text that they decode to if asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(path)
        for batch in batches:
            ids = [encoder(text.as_py()) for text in batch.column("text")]
            columns = {k: batch.column(k) for k in keys} | {"ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["text"] = pa.array([decode(np.frombuffer(i, "<u4"), token_bytes(path)) for i in ids], pa.string())
            yield pa.record_batch(columns)
        encoder.known.clear()  # workers live on and do other work
        pa.default_memory_pool().release_unused()
    return run


def encode_texts(df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 piece_chars: int = PIECE_CHARS, decoded: bool = False) -> DataFrame:
    """Return doc_id and ids (little-endian unsigned 32-bit integers) for each row.

    The ids are those of the tokenizers library for the whole text without added
    special tokens; special tokens written out in a text get their own ids. With
    ``decoded`` the text that the ids stand for follows. A null or empty text has no
    ids. Texts of more than ``piece_chars`` characters are cut at their special tokens and
    into pieces. Repeated rows and null ids give a row each; other columns are ignored.
    """
    special = "|".join(regex.escape(token, special_only=True) for token in chunk_encoder(tokenizer_path).special) or r"\z"
    rows = df.select(df[id_col].alias("doc_id"), F.coalesce(df[text_col], F.lit("")).alias("text"))
    long_text = F.length("text") > piece_chars

    def join_pieces(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("part", "ascending"), ("piece", "ascending")])
        parts: dict[int, list[np.ndarray]] = {}
        for part, ids in zip(pieces["part"].to_pylist(), pieces["ids"].to_pylist()):
            parts.setdefault(part, []).append(np.frombuffer(ids, "<u4"))
        table = token_bytes(tokenizer_path)
        whole = np.concatenate([join_all(p, chunk_encoder(tokenizer_path), table) for p in parts.values()])
        out = {"doc_id": pieces["doc_id"][:1], "ids": pa.array([whole.tobytes()], pa.binary())}
        return pa.table(out | ({"text": pa.array([decode(whole, table)])} if decoded else {}))

    # The tokenizer cuts at special tokens before anything else, so the parts don't touch.
    parts = F.filter(F.split("text", f"(?={special})|(?<={special})"), lambda part: part != "")
    cut = F.regexp_extract_all("text", F.lit("(?s).{1,%d}" % piece_chars), F.lit(0))
    pieces = (rows.filter(long_text).withColumn("row", F.monotonically_increasing_id())
              .select("doc_id", "row", F.posexplode(parts).alias("part", "text"))
              .select("doc_id", "row", "part", F.posexplode(cut).alias("piece", "text")).repartition("row", "part", "piece"))
    id_type, text_type = dict(rows.dtypes)["doc_id"], ", text string" if decoded else ""
    ids = pieces.mapInArrow(_encoded(tokenizer_path, ["doc_id", "row", "part", "piece"], False),
                            f"doc_id {id_type}, row long, part int, piece int, ids binary")
    schema = f"doc_id {id_type}, ids binary{text_type}"
    return (rows.filter(~long_text).mapInArrow(_encoded(tokenizer_path, ["doc_id"], decoded), schema)
            .unionByName(ids.groupBy("row").applyInArrow(join_pieces, schema)))


def decode_ids(df: DataFrame, tokenizer_path: str, ids_col: str = "ids", to: str = "text") -> DataFrame:
    """Add the text of each row's ids, special tokens included; null ids give a null text."""
    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        table = token_bytes(tokenizer_path)
        return pa.array([None if i is None else decode(np.frombuffer(i, "<u4"), table) for i in ids.to_pylist()], pa.string())
    return df.withColumn(to, text(df[ids_col]))
