"""Pack documents into training sequences with lexically related neighbours.

Documents are dealt by a lexical signature, so that related texts meet in the same
shard. Each shard gets a BM25 inverted index of its tokens. A document seeds a
sequence; the index returns its nearest unused neighbours, which fill the window. The
last one is cut where the window ends, and its rest seeds the next.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.common import bounded_batches, stored
from funnelhouse.llm.tokens import chunk_encoder

K1, B = 1.2, 0.75
#: Tokens of one shard of the index; a task takes one shard after the other.
SHARD_TOKENS = 2_000_000
#: Texts of about this size are encoded together, so that each word they share is encoded once.
BATCH_BYTES = 32 << 20
#: Tokens in at least this share of a shard's documents have a dense row in its index.
COMMON = 1 / 8


def _tokenized(path: str, end_id: int, kind: str):
    """Ids of each document with the end id, and its lexical signature.

    The signature is made of minima of hashed tokens and token pairs, so texts that
    share vocabulary often share it, first of all those in one language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(path)
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            packed, signs = [], []
            found, starts = encoder.column(batch.column("text"))
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                ids = np.append(found[start:end], np.uint32(end_id))
                mixed = ids * np.uint32(2654435761)
                pairs = (mixed[1:] ^ ids[:-1]) * np.uint32(2246822519)
                signs.append((int(mixed.min()) << 31) | int(pairs.min() >> np.uint32(1)) if len(pairs) else -1)
                packed.append(ids.astype(kind).tobytes())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "sign": pa.array(signs, pa.int64()),
                                   "ids": pa.array(packed, pa.binary())})
        encoder.known.clear()  # workers live on and do other work
        pa.default_memory_pool().release_unused()
    return run


class Index:
    """BM25 inverted index of one shard.

    Most postings belong to a few common tokens. Their weights lie in dense rows, with a
    column per document, which add up much faster than lists.
    """

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        found = [np.unique(d, return_counts=True) for d in docs]
        self.tokens, self.size = [t for t, _ in found], len(docs)
        terms, counts = np.concatenate(self.tokens), np.concatenate([c for _, c in found])
        owner = np.repeat(np.arange(self.size), [len(t) for t in self.tokens])
        norm = K1 * (1 - B + B * np.array([len(d) for d in docs]) / mean_length)
        weights = idf[terms] * counts * (K1 + 1) / (counts + norm[owner])
        common = np.bincount(terms, minlength=len(idf)) >= max(2, COMMON * self.size)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        dense = common[terms]
        self.common = np.zeros((common.sum(), self.size), np.float32)
        self.common[self.row[terms[dense]], owner[dense]] = weights[dense]
        terms, owner, weights = terms[~dense], owner[~dense], weights[~dense]
        order = np.argsort(terms, kind="stable")
        self.owner, self.weights = owner[order], weights[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(idf) + 1))

    def scores(self, doc: int) -> np.ndarray:
        """How near each document is to this one, by all tokens that they share."""
        rows = self.row[self.tokens[doc]]
        asked = np.zeros(len(self.common), np.float32)
        asked[rows[rows >= 0]] = 1
        scores = np.einsum("i,ij->j", asked, self.common)
        rare = self.tokens[doc][rows < 0].astype(np.int64)
        spans = [slice(a, b) for a, b in zip(self.starts[rare].tolist(), self.starts[rare + 1].tolist()) if b > a + 1]
        if spans:  # a list of one holds only this document
            scores = scores + np.bincount(np.concatenate([self.owner[s] for s in spans]),
                                          np.concatenate([self.weights[s] for s in spans]), self.size)
        return scores


class Window:
    """The open sequence and the pieces placed so far."""

    def __init__(self, length: int, first_id: int):
        self.length, self.sequence, self.used, self.pieces = length, first_id, 0, []

    def place(self, doc_id, ids: np.ndarray) -> bool:
        """Place all of a document, cut wherever a sequence is full; tell if one became full."""
        start, before = 0, self.sequence
        while start < len(ids):
            size = min(self.length - self.used, len(ids) - start)
            self.pieces.append([doc_id, start, size, ids[start:start + size], len(ids), self.sequence, self.used])
            start, self.used = start + size, self.used + size
            if self.used == self.length:
                self.sequence, self.used = self.sequence + 1, 0
        return self.sequence > before

    def take(self, last: bool = False) -> list[list]:
        """Pieces of full sequences; at the end also those of the open one, cut into powers of two."""
        open_ = [p for p in self.pieces if p[5] == self.sequence]
        done = [p for p in self.pieces if p[5] != self.sequence]
        self.pieces = [] if last else open_
        if last and open_:
            rest, self.used = self.used, 0
            for doc_id, start, _, ids, total, _, _ in open_:
                while len(ids):
                    room = (1 << (rest.bit_length() - 1)) - self.used
                    done.append([doc_id, start, min(room, len(ids)), ids[:room], total, self.sequence, self.used])
                    start, self.used, ids = start + len(ids[:room]), self.used + len(ids[:room]), ids[room:]
                    if self.used == 1 << (rest.bit_length() - 1):
                        rest, self.used, self.sequence = rest - self.used, 0, self.sequence + 1
        return done


def fill(doc_ids: list, docs: list[np.ndarray], idf: np.ndarray, mean_length: float, window: Window) -> None:
    """Place every document of a shard, each next to its nearest unused neighbours."""
    index, unused = Index(docs, idf, mean_length), np.ones(len(docs), bool)
    for seed in range(len(docs)):
        doc = seed
        while unused[doc]:
            unused[doc] = False
            if window.place(doc_ids[doc], docs[doc]) or doc == seed:
                if not window.used:
                    break
                scores = index.scores(doc) * unused
            scores[doc] = 0
            doc = int(scores.argmax())  # with no neighbour left this is the first document, which is used


def _document_counts(kind: str, vocabulary: int):
    """In how many documents each token occurs, per partition; -1 counts documents, -2 all their tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = np.zeros(vocabulary, np.int64), np.zeros(vocabulary, bool)
        documents = tokens = 0
        for batch in batches:
            for data in batch.column("ids").to_pylist():
                ids = np.frombuffer(data, kind)
                held[ids] = True
                counts[np.flatnonzero(held)] += 1
                held[ids] = False
                documents, tokens = documents + 1, tokens + len(ids)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"token": pa.array([-1, -2, *seen.tolist()], pa.int64()),
                               "n": pa.array([documents, tokens, *counts[seen].tolist()], pa.int64())})
    return run


def _packed(kind: str, length: int, idf, mean_length: float):
    """Pack the documents of a partition, shard by shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window = Window(length, TaskContext.get().partitionId() << 40)
        doc_ids: list = []
        docs: list[np.ndarray] = []
        size, id_type = 0, pa.int64()

        def batch_of(pieces: list[list]) -> pa.RecordBatch:
            doc, start, count, ids, total, sequence, offset = zip(*pieces) if pieces else [()] * 7
            crc = [zlib.crc32(i.astype("<u4").tobytes()) for i in ids]
            columns = {"start": start, "length": count, "ids_crc32": crc, "doc_tokens": total,
                       "sequence_id": sequence, "offset": offset}
            return pa.record_batch({"doc_id": pa.array(doc, id_type)} | {k: pa.array(v, pa.int64()) for k, v in columns.items()}
                                   | {"ids": pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())})

        for batch in batches:
            id_type = batch.column("doc_id").type
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                doc_ids.append(doc_id)
                docs.append(np.frombuffer(data, kind))
                size += len(docs[-1])
                if size >= SHARD_TOKENS:
                    fill(doc_ids, docs, idf.value, mean_length, window)
                    yield batch_of(window.take())
                    doc_ids, docs, size = [], [], 0
        if docs:
            fill(doc_ids, docs, idf.value, mean_length, window)
        yield batch_of(window.take(last=True))
    return run


def pack_documents(df: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; one row per piece.

    A document's ids are those of the tokenizer followed by ``end_id``. Returns doc_id,
    start (ids of the document before the piece), length, ids_crc32 (of the piece's ids
    as little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset in the
    sequence, and ids. Every id lies in exactly one piece. Sequences are full; only the
    last of each partition are shorter, and their lengths are powers of two, so nothing
    is padded.

    Document frequencies and the mean length come from all documents; their table has a
    row per vocabulary entry. A null text counts as empty and is packed as its end id. A
    very long text is encoded whole in one task and fills as many sequences as it needs.
    Repeated rows and null ids are packed like others; an empty table gives no pieces;
    other columns are ignored.
    """
    spark = df.sparkSession
    vocabulary = max(chunk_encoder(tokenizer_path).tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1)
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"
    rows = df.select(df[id_col].alias("doc_id"), df[text_col].alias("text"))
    id_type = dict(rows.dtypes)["doc_id"]
    tokenized = stored(rows.mapInArrow(_tokenized(tokenizer_path, end_id, kind), f"doc_id {id_type}, sign long, ids binary"), "tokens")
    counts = dict(tokenized.select("ids").mapInArrow(_document_counts(kind, vocabulary), "token long, n long")
                  .groupBy("token").agg(F.sum("n")).collect())
    documents, tokens = counts.pop(-1, 0), counts.pop(-2, 0)
    idf = np.zeros(vocabulary, np.float32)
    for token, n in counts.items():
        idf[token] = np.log1p((documents - n + 0.5) / (n + 0.5))
    schema = (f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long, ids binary")
    return (tokenized.repartitionByRange("sign", F.xxhash64("doc_id")).sortWithinPartitions("sign", "doc_id")
            .mapInArrow(_packed(kind, length, spark.sparkContext.broadcast(idf), tokens / max(1, documents)), schema))
