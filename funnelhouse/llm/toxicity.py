"""Toxicity scores by weak supervision.

Terms that mark toxic texts are found in a bounded labelled sample: whole words become
lexicon voters, word beginnings become pattern voters. A generative label model then
estimates, without the labels, how accurate the voters are and how far they repeat each
other. A linear classifier is trained on the posterior labels and scores all texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled rows that voters, label model and classifier are fitted on, chosen by the hash of their id.
SAMPLE_ROWS = 20_000
PREFIXES = (4, 5, 6)
PRECISION = 0.9
#: Chance that any term at all would pass as a voter by luck.
LUCK = 0.05
#: Toxic texts that no other voter explains and a further voter must.
LEAST_GAIN = 3
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """Voters (a term ending in * is a word beginning) and the classifier's weights."""

    voters: list[str]
    weights: np.ndarray
    bias: float
    automaton: object = field(default=None, repr=False)

    def __getstate__(self):
        return {"voters": self.voters, "weights": self.weights, "bias": self.bias, "automaton": None}

    def votes(self, text: str | None) -> np.ndarray:
        """Which voters find their term in a text."""
        found = np.zeros(len(self.voters))
        if not text or not self.voters:
            return found
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for i, term in enumerate(self.voters):
                plain = term.rstrip("*")
                self.automaton.add_word(plain, [*self.automaton.get(plain, []), (i, len(plain), plain == term)])
            self.automaton.make_automaton()
        text = text.lower()
        for end, terms in self.automaton.iter(text):
            for i, length, whole in terms:
                starts = end == length - 1 or not text[end - length].isalpha()
                if starts and not (whole and end + 1 < len(text) and text[end + 1].isalpha()):
                    found[i] = 1
        return found

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.votes(text) @ self.weights + self.bias, -30, 30))))


def _terms(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in PREFIXES if len(w) > n}


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other texts with each term, per partition."""
    toxic, other = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            (toxic if label else other).update(_terms(text))
    terms = list(toxic | other)
    for at in range(0, len(terms), 50_000):
        part = terms[at:at + 50_000]
        yield pa.record_batch({"term": pa.array(part, pa.string()), "bad": pa.array([toxic[t] for t in part], pa.int64()),
                               "good": pa.array([other[t] for t in part], pa.int64())})


def _choose_voters(votes: np.ndarray, labels: np.ndarray, terms: list[str]) -> list[int]:
    """Take the term that explains most toxic texts not yet explained, again and again.

    So a text that exists in many similar copies doesn't turn its ordinary words into voters.
    """
    order = sorted(range(len(terms)), key=lambda i: (terms[i].endswith("*"), -len(terms[i]), terms[i]))
    votes, chosen, open_ = votes[:, order], [], labels.astype(bool)
    wrong = votes[labels == 0].sum(axis=0)
    while len(order):
        gain = votes[open_].sum(axis=0) - 2 * wrong
        best = int(gain.argmax())
        if gain[best] < LEAST_GAIN:
            break
        chosen.append(order[best])
        open_ &= votes[:, best] == 0
    return chosen


def _logit(p: np.ndarray | float) -> np.ndarray | float:
    return np.log(np.clip(p, 1e-4, 1 - 1e-4) / (1 - np.clip(p, 1e-4, 1 - 1e-4)))


def label_posteriors(votes: np.ndarray, precision: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each text is toxic, from its votes.

    Expectation-maximisation for a hidden label behind the voters: each round estimates
    their accuracy from the labels it infers, held towards the precision known from the
    sample. A voter that finds nothing abstains; the absence of all votes counts as a vote
    of its own. Where voters agree that correlate among texts with the same label, their weights
    are divided by that correlation, so voters that repeat each other count once.
    """
    votes = np.column_stack([votes, ~votes.any(axis=1)])
    times, repeats = votes.sum(axis=0) + 1e-9, np.eye(votes.shape[1])
    posterior = (votes * precision).max(axis=1)
    for _ in range(rounds):
        accuracy = (posterior @ votes / times + precision) / 2
        for w in (posterior, 1 - posterior):
            centred = (votes - w @ votes / (w.sum() + 1e-9)) * np.sqrt(w)[:, None]
            scale = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
            repeats = np.maximum(repeats, np.clip(centred.T @ centred / np.outer(scale, scale), 0, 1))
        prior = _logit(posterior.mean())
        odds = prior + (votes / np.maximum(1, votes @ repeats)) @ (_logit(accuracy) - prior)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def _fit_linear(votes: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression with a small ridge penalty, by Newton steps."""
    x, w = np.hstack([votes, np.ones((len(votes), 1))]), np.zeros(votes.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + 0.05 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w)), slope)
        w -= np.clip(step, -4, 4)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """Fit a model on texts whose ids ``labels`` marks 1 (toxic) or 0.

    At most SAMPLE_ROWS labels are used, so all that is gathered here is bounded. Null
    texts and labels are left out, and each distinct text counts once. If no term marks
    toxic texts, every score is the share of toxic texts.
    """
    sample = (labels.select(labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("toxic"))
              .filter("doc_id is not null and toxic is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).filter("text is not null")
    rows = (texts.join(F.broadcast(sample), "doc_id").groupBy(F.sha2("text", 256).alias("same"))
            .agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")).select("text", "toxic").persist())
    bad, total = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    base = (bad + 0.5) / (total + 1)
    counts = (rows.mapInArrow(_term_counts, "term string, bad long, good long").groupBy("term")
              .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).filter("bad + good > 1").persist())
    support = max(3, math.ceil(math.log(max(2, counts.count()) / LUCK) / -math.log(base)))
    terms = [r.term for r in counts.filter(f"bad >= {support} and bad >= {PRECISION} * (bad + good)")
             .orderBy(F.desc("bad"), "term").limit(5_000).collect()]
    finder = ToxicityModel(terms, np.zeros(len(terms)), 0.0)

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [np.flatnonzero(finder.votes(t)).tolist() for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"votes": pa.array(votes, pa.list_(pa.int32())), "toxic": batch.column("toxic")})

    found = rows.mapInArrow(cast, "votes array<int>, toxic int").toArrow()
    counts.unpersist()
    rows.unpersist()
    votes, truth = np.zeros((total, len(terms)), np.float32), found["toxic"].to_numpy()
    for i, hits in enumerate(found["votes"].to_pylist()):
        votes[i, hits] = 1
    chosen = _choose_voters(votes, truth, terms)
    if not chosen:
        return ToxicityModel([], np.zeros(0), math.log(base / (1 - base)))
    votes = votes[:, chosen].astype(float)
    silent = ~votes.any(axis=1)
    precision = np.append((truth @ votes + base) / (votes.sum(axis=0) + 1), (truth @ silent + base) / (silent.sum() + 1))
    return ToxicityModel([terms[i] for i in chosen], *_fit_linear(votes, label_posteriors(votes, precision)))


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The score of a text column, 0 to 1; null and empty texts get that of a text without any vote."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([sent.value.score(t.as_py()) for t in texts], pa.float64())

    return score(text)
