"""The backoff model equals one computed word by word, and its probabilities add up to one."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelhouse.llm import language_model as lm


def words(text):
    """Lower-case A-Z and split; an end follows."""
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", folded) + ["</s>"]


class Plain:
    """The same model with dictionaries."""

    def __init__(self, texts):
        self.one, self.two = Counter(), Counter()
        for text in texts:
            line = words(text)
            self.one.update(line)
            self.two.update(zip(["<s>"] + line, line))
        few = lambda counts: [sum(c == r for c in counts.values()) for r in range(1, lm.DISCOUNTED + 2)]
        self.d1, self.d2 = lm.discounts(few(self.one)), lm.discounts(few(self.two))
        self.n = sum(self.one.values())
        freed = self.n - sum(self.cut(c, self.d1) for c in self.one.values())
        self.mass, self.unknown = (self.n, freed / self.n) if freed > 1e-9 else (self.n + 1, 1 / (self.n + 1))
        self.after = defaultdict(dict)
        for (h, w), c in self.two.items():
            self.after[h][w] = c

    def cut(self, count, shares):
        return count * shares[min(count, len(shares) - 1)]

    def word(self, w):
        return self.cut(self.one[w], self.d1) / self.mass if self.one[w] else self.unknown

    def chance(self, h, w):
        if h not in self.after:
            return self.word(w)
        total, kept = sum(self.after[h].values()), sum(self.cut(c, self.d2) for c in self.after[h].values())
        total += total - kept < 1e-9 * total
        if w in self.after[h]:
            return self.cut(self.after[h][w], self.d2) / total
        return (1 - kept / total) / (1 - sum(map(self.word, self.after[h]))) * self.word(w)


def learn(df, learned, block=lm.BLOCK_TOKENS):
    """Numbered blocks of a frame and the model of its learned texts."""
    hashed = lm.tokenized(df, learned, block_tokens=block)
    vocabulary = lm.learn_words(hashed, part_tokens=block)
    blocks = lm.numbered(hashed, vocabulary)
    return blocks, lm.train(blocks, vocabulary)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice("abcéß漢") for _ in range(rng.randint(1, 5))) for _ in range(300)]
    made = [" ".join(rng.choice(vocabulary[:rng.choice([5, 40, 300])]) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    return made + [None, "", " \t\n", "A a\x0bB  b\x1cc\n", "z" * 70_000 + " " + "z" * 69_999 + "y end", "hot pair " * 3000] + ["same text"] * 90


@pytest.mark.parametrize("block", [700, 1 << 20])
def test_scores_equal_a_plain_model(spark, texts, block):
    rows = [(i if i != 7 else None, t, "clash", i % 4 != 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, block string, learned boolean").repartition(3)
    blocks, model = learn(df, F.col("learned"), block)
    plain = Plain([r[1] for r in rows if r[3]])
    assert (model.rates.tokens, model.rates.vocabulary) == (plain.n, len(plain.one))
    found = {r.doc_id: r for r in lm.score(blocks, model).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        line = words(text)
        got = found[doc_id]
        assert (got.n_tokens, got.n_known) == (len(line), sum(plain.one[w] > 0 for w in line))
        base = sum(math.log10((plain.one[w] + .5) / (plain.n + .5 * (len(plain.one) + 1))) for w in line)
        assert got.base_score == pytest.approx(base)
        assert got.score == pytest.approx(sum(math.log10(plain.chance(h, w)) for h, w in zip(["<s>"] + line, line)))
    for history in ("<s>", "hot", "pair", "same", "a", "never seen"):
        assert sum(plain.chance(history, w) for w in [*plain.one, "unknown"]) == pytest.approx(1)


def test_nothing_learned_and_empty_table(spark):
    df = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    assert [(r.n_known, r.score) for r in lm.score(*learn(df, F.lit(False))).collect()] == [(0, 0.0)] * 2
    assert lm.score(*learn(df.limit(0), F.lit(True))).collect() == []


def test_word_keys_tell_words_apart():
    rng = np.random.default_rng(1)
    made = sorted({bytes(rng.integers(97, 100, rng.integers(1, 12)).astype(np.uint8)) for _ in range(50_000)})
    keys, places = lm.word_keys(np.frombuffer(b" ".join(made), np.uint8))
    assert len(set(keys.tolist())) == len(made) == len(places)
