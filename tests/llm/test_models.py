"""Trained models, spans, shards, archives and neighbour search on small tables built here."""

import base64
import gzip
import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from funnelhouse.llm import language_id, neighbours, queries, sanitise, sharding, toxicity, warc
from funnelhouse.llm.common import stored

SYLLABLES = {"aa": ["ba", "ko", "ti", "mu"], "bb": ["èr", "oß", "ul", "ti"]}


def words(rng, lang, n):
    return [("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4)))) for _ in range(n)]


def test_language_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, lang, rng.choice([3, 30, 300]))), lang, 0.5) for i, lang in enumerate(["aa", "bb"] * 150)]
    odd = [(900, None, "aa", 1.0), (901, "", "bb", 1.0), (902, "12 - !", None, 1.0), (None, "bakoti " * 90_000, None, 1.0)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    model = language_id.train(df.filter("doc_id % 4 != 2"))
    found = {r.doc_id: r for r in language_id.identify_languages(df, model).collect()}
    held = [r for r in rows if r[0] % 4 == 2]
    assert np.mean([found[r[0]].lang_pred == r[2] for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (900, 901, 902, None)] == ["und", "und", "und", "aa"]
    nothing = language_id.train(df.filter("false"))
    assert {r.lang_pred for r in language_id.identify_languages(df, nothing).collect()} == {"und"}


def test_toxicity_held_out_accuracy(spark):
    """The marked words are made up for the test."""
    rng = random.Random(2)
    rows = []
    for i in range(900):
        text, bad = words(rng, "aa", rng.choice([20, 200])), i % 6 == 0
        if bad:
            for _ in range(rng.randint(1, 4)):
                text.insert(rng.randrange(len(text)), rng.choice(["Grumf", "zwock", "plexi" + rng.choice(words(rng, "bb", 5))]))
        rows.append((i, " ".join(text) + ".", int(bad), "x"))
    copies = [(1000 + i, "one text in many copies with its ordinary words zwock", 1, "x") for i in range(60)]
    df = spark.createDataFrame(rows + copies + [(2000, None, 1, "x"), (2001, "", None, "x")], "doc_id long, text string, toxic int, score string")
    model = toxicity.train(df, df.filter("doc_id % 3 != 1").select("doc_id", "toxic"))
    assert {"grumf", "zwock"} <= set(model.voters) and "ordinary" not in model.voters
    found = {r.doc_id: r.s for r in df.select("doc_id", toxicity.toxicity_score(spark, model, F.col("text")).alias("s")).collect()}
    held = [r for r in rows if r[0] % 3 == 1]
    assert np.mean([(found[r[0]] >= 0.7) == bool(r[2]) for r in held]) > 0.98
    assert found[2000] == found[2001] < 0.5
    empty = toxicity.train(df.filter("false"), df.select("doc_id", "toxic"))
    assert 0 <= empty.score("grumf") <= 1


def test_label_model_counts_repeating_voters_once():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.3
    vote = lambda hit, miss: np.where(truth, rng.random(4000) < hit, rng.random(4000) < miss).astype(float)
    good = [vote(0.8, 0.02) for _ in range(3)]
    noisy = vote(0.5, 0.2)
    votes = np.column_stack([*good, noisy, noisy, noisy])
    voted = np.column_stack([votes, ~votes.any(axis=1)])
    posterior = toxicity.label_posteriors(votes, truth @ voted / voted.sum(axis=0))
    assert np.mean((posterior >= 0.7) == truth) > 0.9


def plain_spans(text):
    """Personal data by the plain definition."""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    found = [(m.start(), k, m.end(), kind) for k, (kind, pattern, ok) in enumerate(rules) for m in re.finditer(pattern, text or "") if ok(m[0])]
    return ",".join(f"{kind}:{s}:{e}" for s, _, e, kind in sorted(found))


def test_base_spans_equal_the_plain_definition(spark):
    """Addresses and numbers are made up for the test."""
    rng = random.Random(4)
    parts = ["a.b@c.de", "x@y", "@", ".", "1.2.3.4", "256.1.1.1", "001.02.3.255.9", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999",
             "+4", "-", " ", "é", "😀", "0", "99", "%", "b@c.d-e.f_g@h.i", "\n", "+49 30 1234567 ", ",", "a"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(1500)]
    texts += [None, "", "9" * 50_000, "a" * 10_000, "a.b@" + "c." * 20_000 + "d", "1." * 20_000, "x@y.zz " * 700]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.s for r in df.select("doc_id", sanitise.span_text(sanitise.base_spans(F.col("text"))).alias("s")).collect()}
    for i, text in enumerate(texts):
        assert (found[i] or "") == plain_spans(text), text[:200]


def test_revealing_terms_and_redaction(spark):
    """People and addresses are made up for the test."""
    rng = random.Random(6)
    rows = [(i, " ".join(words(rng, "aa", 30)), "kept", "x", 0) for i in range(60)]
    rows += [(100 + i, f"{' '.join(words(rng, 'aa', 3))} ask Quillon at q@mail.example now {i}", "kept", "x", 0) for i in range(5)]
    rows += [(200, "Only quillon knows.", "kept", "x", 0), (201, None, "kept", "x", 0), (None, "call +1 555 010 9999!", "kept", "x", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string, base string, row int")
    found = {r.doc_id: r for r in sanitise.sanitise(df).collect()}
    assert len(found) == len(rows) and found[100].row.spans == "kept"
    assert found[200].clean_text == "Only [TERM] knows." and [s.kind for s in found[200].spans] == ["term"]
    assert "q@mail" not in found[101].clean_text and "[EMAIL]" in found[101].clean_text
    assert found[None].clean_text == "call [PHONE]!" and found[201].clean_text is None
    assert found[3].clean_text == rows[3][1]
    assert sanitise.sanitise(df.filter("false")).count() == 0


def test_copies_and_shared_passages_keep_revealing_terms(spark):
    """People and addresses are made up for the test."""
    rng = random.Random(7)
    texts = [" ".join(words(rng, "aa", 30)) for _ in range(600)]
    texts += [f"{' '.join(words(rng, 'aa', 9))} ask Quillon at q@mail.example {' '.join(words(rng, 'aa', 9))}" for _ in range(5)] * 40
    line = f"{' '.join(words(rng, 'bb', 30))} write to Vexmoor, v@mail.example, {' '.join(words(rng, 'bb', 30))}"
    texts += [f"{' '.join(words(rng, 'aa', 9))} {line} {' '.join(words(rng, 'aa', 9))}" for _ in range(20)]
    found = sanitise.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    clean = [r.clean_text for r in found.orderBy("doc_id").collect()]
    assert clean[:600] == texts[:600]
    assert not any("Quillon" in c or "Vexmoor" in c for c in clean)


def test_terms_far_from_an_entity_reveal_it(spark):
    """People and addresses are made up for the test."""
    rng = random.Random(9)
    texts = [" ".join(words(rng, "aa", 30)) for _ in range(300)]
    texts += [f"Dear Quillon, {' '.join(words(rng, 'aa', 80))} q@mail.example" for _ in range(5)] + ["Only quillon knows."]
    found = sanitise.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    clean = [r.clean_text for r in found.orderBy("doc_id").collect()]
    assert clean[:300] == texts[:300]
    assert not any("quillon" in c.lower() for c in clean)


def test_shards_stay_within_their_limit(spark, scratch):
    rng = random.Random(3)
    rows = [(i, "x" * rng.randint(0, 400), "clash") for i in range(400)] + [(5, "repeated row" * 5, "clash")] * 300
    rows += [(999, "y" * 9000, "clash"), (1000, None, "clash"), (None, "z", "clash")]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = sharding.assign_shards(df, 4000).collect()
    assert sorted((str(r.doc_id), r.bytes) for r in found) == sorted((str(r[0]), len(r[1] or "")) for r in rows)
    groups = defaultdict(list)
    for r in found:
        groups[r.shard].append(r)
    assert all(sum(r.bytes for r in g) == g[0].shard_bytes and (g[0].shard_bytes <= 4000 or len(g) == 1) for g in groups.values())
    names = sorted(groups)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(df.filter("false"), 4000).count() == 0
    unique = df.filter("doc_id != 5")
    sharding.write_shards(unique, f"{scratch}/shards", 4000)
    assert spark.read.parquet(f"{scratch}/shards").select("document.*").exceptAll(unique).count() == 0


def test_written_shards_hold_every_row_once(spark, scratch):
    rows = [(i % 150, "x" * (i % 300)) for i in range(300)] + [(5, "repeated row" * 5)] * 300 + [(None, "z"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    written = sharding.write_shards(df, f"{scratch}/shards", 4000)
    found = [(r.shard, r.document.doc_id, r.document.text) for r in written.collect()]
    assert sorted(map(str, rows)) == sorted(str(f[1:]) for f in found)
    sizes = defaultdict(int)
    for shard, _, text in found:
        sizes[shard] += len(text or "")
    assert len(sizes) > 10 and max(sizes.values()) <= 4000
    assert sharding.write_shards(df.filter("false"), f"{scratch}/none", 4000).count() == 0


def test_documents_are_written_to_shards(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = queries.shard_documents(spark, sf0001)
    assert all("shard=b" in file for file in found.inputFiles())
    assert sorted(r.doc_id for r in found.collect()) == sorted(r.doc_id for r in documents.select("doc_id").collect())


def test_archives_round_trip(spark, scratch):
    rng = random.Random(8)
    body = "<p>é" + "copy " * 400
    rows = [(i, f"http://site.example/{i}?a=b c\n", "".join(rng.choice("abcdé<>\r\n") for _ in range(rng.randint(0, 3000))), "x") for i in range(150)]
    rows += [(200 + i, None, body, "x") for i in range(20)] + [(300, "u", None, "x"), (301, "u", "", "x"), (302, "u", "tiny", "x"), (303, "u", "tiny", "x"), (304, "u", "A\r\n\r\nB" * 50_000, "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    files = warc.write_archives(df, f"file://{scratch}/archives")
    index = warc.index_archives(files)
    found = {int(r.record_id): r for r in warc.read_records(index).collect()}
    assert len(found) == len(rows) == index.count()
    for page_id, _, html, _ in rows:
        r, data = found[page_id], (html or "").encode()
        copy = 200 <= page_id < 219
        assert (r.record_type, r.refers_to) == (("revisit", "219") if copy else ("response", None))
        assert bytes(r.payload) == (b"" if copy else data) and r.digest == hashlib.sha1(data).hexdigest()
    some = warc.read_records(index.filter("record_id in ('7', '301', '304')")).collect()
    assert {r.record_id: len(r.payload) for r in some} == {"7": len(rows[7][2].encode()), "301": 0, "304": 300_000}
    path = files.first().file.removeprefix("file://")
    record = gzip.open(path).read().split(b"\r\n\r\n")[0].decode()
    assert record.startswith("WARC/1.1") and len(base64.b32decode(re.search("sha1:(.*?)\r", record)[1])) == 20
    empty = warc.write_archives(df.filter("false"), f"file://{scratch}/none")
    assert warc.read_records(warc.index_archives(empty)).count() == 0


@pytest.mark.parametrize("n,scale", [(15, 0), (2500, 0), (2500, 1)])
def test_neighbour_search_recall(spark, n, scale):
    rng = np.random.default_rng(n)
    x = (rng.normal(size=(12, 24))[rng.integers(0, 12, n)] + rng.normal(size=(n, 24)) * 0.7).astype(np.float32)
    x *= (1 + scale * rng.random((n, 1)) / 2).astype(np.float32)
    x[n // 2: n // 2 + n // 10] = x[3]
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(x)]
    bad = [(n, None, 1.0), (n + 20, [0.0] * 24, 1.0), (n + 1, [float("nan")] * 24, 1.0), (n + 2, [None] * 24, 1.0), (None, rows[0][1], 1.0)]
    df = spark.createDataFrame(rows + bad + rows[:2], "vec_id long, embedding array<float>, score double")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, n, 20))
    near, hits = x.astype(float) @ x.astype(float).T, []
    for q, got in found.items():
        best = [i for i in np.lexsort((np.arange(n), -near[q])) if i != q][:20]
        got.sort()
        assert [g[0] for g in got] == list(range(1, len(best) + 1))
        assert np.allclose([near[q, g[1]] for g in got], [g[2] for g in got], rtol=1e-12)
        assert [(-g[2], g[1]) for g in got] == sorted((-g[2], g[1]) for g in got)
        hits.append(len({g[1] for g in got} & {int(b) for b in best}) / len(best))
    assert np.mean(hits) >= 0.95


def test_queries_in_small_groups_of_near_copies_get_all_their_rows(spark):
    rng = np.random.default_rng(5)
    groups = np.repeat(np.arange(150), rng.integers(13, 21, 150))
    x = (rng.normal(size=(150, 24))[groups] + rng.normal(size=(len(groups), 24)) * 0.01).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(0, len(x), 20), 20)


def test_neighbour_recall_on_a_table_of_many_blocks(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(3 * neighbours.BLOCK, 16)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array(list(x), pa.list_(pa.float32()))}))
    found = defaultdict(set)
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 500 == 0).collect():
        found[r.query_id].add(r.vec_id)
    best = {q: set(np.argsort(-(x @ x[q]))[1:21].tolist()) for q in range(0, len(x), 500)}
    assert np.mean([len(found[q] & best[q]) / 20 for q in best]) >= 0.95
