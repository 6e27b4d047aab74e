"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: The model is fitted on at most this many documents of each language, chosen by the hash of their id.
#: Spark keeps that many per task before the shuffle only up to its windowGroupLimitThreshold of 1000.
SAMPLE_PER_LANGUAGE = 1_000
SLICE_CHARS = 1 << 18


@dataclass
class LanguageModel:
    """Languages and, for each bucket of n-grams, their log probabilities."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all character n-grams of a text, lower-cased, slice by slice."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for at in range(0, len(chars), SLICE_CHARS):
        part = chars[at:at + SLICE_CHARS + max(ORDERS) - 1]
        for order in ORDERS:
            mixed = np.full(max(0, min(SLICE_CHARS, len(part) - order + 1)), order, np.uint32)
            for i in range(order):
                mixed = (mixed ^ part[i:i + len(mixed)]) * np.uint32(2654435761)
                mixed ^= mixed >> np.uint32(15)
            yield mixed & np.uint32(BUCKETS - 1)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each language in a partition; bucket -1 counts documents."""
    totals: dict[str, np.ndarray] = {}
    documents: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            counts = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
            documents[lang] = documents.get(lang, 0) + 1
            for buckets in ngram_buckets(text):
                counts += np.bincount(buckets, minlength=BUCKETS)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"lang": pa.array([lang] * (len(seen) + 1), pa.string()),
                               "bucket": pa.array([-1, *seen.tolist()], pa.int64()),
                               "n": pa.array([documents[lang], *counts[seen].tolist()], pa.int64())})


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the model on a bounded sample of each language.

    Rows with a null text or language are left out. The counts that reach the caller
    number at most languages times buckets. Without labelled rows the model knows no language.
    """
    rows = labelled.select(labelled[id_col].alias("doc_id"), labelled[text_col].alias("text"),
                           labelled[lang_col].alias("lang")).filter("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (rows.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= SAMPLE_PER_LANGUAGE).select("doc_id").distinct())
    counts = (rows.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
              .mapInArrow(_counts, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    langs, buckets, n = (counts[c].to_numpy() for c in ("lang", "bucket", "n"))
    languages = sorted(set(langs.tolist()))
    table, documents = np.full((len(languages), BUCKETS), 0.5), np.ones(len(languages))
    for i, lang in enumerate(languages):
        own, grams = langs == lang, buckets >= 0
        table[i, buckets[own & grams]] += n[own & grams]
        documents[i] = n[own & ~grams].sum()
    weights = np.log(table / table.sum(axis=1, keepdims=True)).T
    return LanguageModel(languages, np.ascontiguousarray(weights, np.float32), np.log(documents / documents.sum()))


def identify(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The likeliest language and its posterior probability."""
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return "und", 0.0
    scores = model.priors.copy()
    for buckets in ngram_buckets(text):
        scores += model.weights[buckets].sum(axis=0, dtype=np.float64)
    best = int(scores.argmax())
    return model.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def identify_languages(df: DataFrame, model: LanguageModel, text_col: str = "text",
                       lang_to: str = "lang_pred", score_to: str = "score") -> DataFrame:
    """Add each text's language and its probability (0 to 1).

    A text that is null or has no letter is ``und`` with score 0; so is every text if the
    model was fitted on nothing. Of equally likely languages the first by name is taken.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def guess(texts: pa.Array) -> pa.Array:
        found = [identify(t.as_py(), sent.value) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    others = [df[c] for c in df.columns if c not in (lang_to, score_to)]
    return (df.select(*others, guess(df[text_col]).alias("guessed language"))
            .withColumns({lang_to: F.col("guessed language.lang"), score_to: F.col("guessed language.score")})
            .drop("guessed language"))
