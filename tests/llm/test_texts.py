"""Deduplication, tokenization and packing of small tables built here, checked by brute force."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelhouse.llm import bpe, exact_dedup, packing, simhash
from funnelhouse.llm.common import hex_bytes

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, digest string, print long, row long, tile int"


def random_text(rng, words):
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, odd white space, a very long text and long runs without any space."""
    rng = random.Random(5)
    base = [random_text(rng, rng.choice([3, 40, 400])) for _ in range(60)]
    near = [" ".join(["zz"] + b.split()[1:]) for b in base[:25] for _ in range(2)]
    odd = [None, None, "", " ", "a", "Ab", "aB", "É", "é", "\t x   y\x1cz  \n\n q's ''ll 12ab!!'s", "x<|endoftext|> y  ",
           "k" * 3000 + "é" * 900, "%$" * 2000 + "'ll" * 900 + "7" * 999, " " * 2500 + "end", random_text(rng, 9000),
           "<|endoftext|>" + random_text(rng, 300) + " <|endoftext|><|endoftext|>" + "q" * 2000 + "<|endoftext|>\n"]
    texts = base + base[:20] + [t.upper() for t in base[:10]] + near + odd + ["hot copy of a line"] * 70
    rows = [(i * 7 % 1009, t, "s", "clash", 1, 2, 3) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "no id", *rows[0][2:])]
    return spark.createDataFrame(rows, SCHEMA).repartition(5), rows


def folded(text):
    return (text or "").encode().lower()


def test_exact_groups(docs):
    df, rows = docs
    groups = defaultdict(list)
    for r in rows:
        groups[folded(r[1])].append(r[0])
    expected = sorted((str(r[0]), max(groups[folded(r[1])], key=lambda x: -1 if x is None else x), len(groups[folded(r[1])]),
                       hashlib.sha256(folded(r[1])).hexdigest()) for r in rows)
    found = exact_dedup.duplicate_groups(df).withColumn("digest", hex_bytes(F.col("digest"))).collect()
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.digest) for r in found) == [tuple(e) for e in expected]
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.drop_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(folded(r.text) for r in kept.collect()) == sorted(groups)


def plain_fingerprint(text):
    words = folded(text).split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    """Smallest reachable id of each row by comparing all pairs."""
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_simhash_components(docs, monkeypatch):
    df, rows = docs
    prints = [plain_fingerprint(r[1]) for r in rows]
    roots = components(prints, 3)
    smallest = {k: min((r[0] for r, x in zip(rows, roots) if x == k and r[0] is not None), default=None) for k in roots}
    expected = sorted((str(r[0]), p, smallest[k]) for r, p, k in zip(rows, prints, roots))
    found = simhash.near_duplicates(df).collect()
    assert sorted((str(r.doc_id), r.print % 2**64, r.component_id) for r in found) == expected
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == set(smallest.values())


@pytest.mark.parametrize("radius", [0, 2, 3, 6])
def test_bit_sliced_comparison(radius):
    rng = np.random.default_rng(radius)
    near = np.repeat(rng.integers(0, 2**63, 12, dtype=np.uint64), 25)
    for _ in range(3):
        near ^= np.uint64(1) << rng.integers(0, 64, len(near)).astype(np.uint64)
    groups = np.sort(rng.integers(0, 5, len(near)))
    a, b = simhash.spanning_links(groups, near, radius)
    root = np.arange(len(near))
    root[a] = b
    for g in range(5):
        at = np.flatnonzero(groups == g)
        expected = components([int(x) for x in near[at]], radius)
        assert [int(x) for x in root[at]] == [int(at[e]) for e in expected]


def test_hot_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = np.random.default_rng(1)
    prints = {12345}
    while len(prints) < 150:
        prints.add(int(rng.choice(sorted(prints))) ^ (1 << int(rng.integers(0, 50))))
    links = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), 1)
    roots = simhash.connected_components(links)
    assert roots.count() == 150 and roots.select("root").distinct().collect() == [(min(prints),)]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_ids_equal_the_tokenizers_library(docs, path):
    df, rows = docs
    library = Tokenizer.from_file(path)
    found = bpe.encode_texts(df, path, piece_chars=700, decoded=path == BYTES)
    if path == BYTES:
        assert {(bytes(r.ids), r.text) for r in found.collect()} == {
            (np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False))
            for ids in (library.encode(r[1] or "", add_special_tokens=False).ids for r in rows)}
        expected = sorted((str(r[0]), np.array(library.encode(r[1] or "", add_special_tokens=False).ids, "<u4").tobytes(), r[1] or "") for r in rows)
        assert sorted((str(r.doc_id), bytes(r.ids), r.decoded) for r in bpe.decode_ids(found, path, to="decoded").collect()) == expected
    else:
        encoder = packing.chunk_encoder(path)
        for r in rows:
            assert np.frombuffer(encoder(r[1] or ""), "<u4").tolist() == library.encode(r[1] or "", add_special_tokens=False).ids


def test_joined_pieces_equal_the_whole():
    encoder, table = bpe.chunk_encoder(BYTES), bpe.token_bytes(BYTES)
    rng = random.Random(3)
    for alphabet in ("ab", "abé", "a'sl ", "  a\n", "1a-'", "漢字仮", "'l"):
        for _ in range(40):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(2, 900)))
            size = rng.randint(1, len(text))
            parts = [np.frombuffer(encoder.whole(text[i:i + size]), "<u4") for i in range(0, len(text), size)]
            if len(parts) < 200:
                assert bpe.join_all(parts, encoder, table).tobytes() == encoder.whole(text)


def test_packing_places_every_id_once(docs, monkeypatch):
    df, rows = docs
    library = Tokenizer.from_file(WORDS)
    pieces = packing.pack_documents(df, WORDS, length=256).collect()
    ids = defaultdict(list)
    for r in rows:
        ids[r[0]].append(library.encode(r[1] or "", add_special_tokens=False).ids + [1])
    repeats = rows.count(rows[3])
    for doc_id, versions in ids.items():
        own = sorted((p.start, p.length) for p in pieces if p.doc_id == doc_id)
        whole = [i for v in versions for i in v] if len(versions) == 1 else versions[0]
        if len(versions) == 1:
            assert [s for s, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) == len(whole) * len(versions)
        for p in pieces:
            if p.doc_id == doc_id:
                part = np.array(whole[p.start:p.start + p.length], "<u4").tobytes()
                assert (p.ids_crc32, p.doc_tokens, bytes(p.ids)) == (zlib.crc32(part), len(whole), part)
    assert repeats == 3
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        total = sum(n for _, n in parts)
        assert total <= 256 and total & (total - 1) == 0


def test_scores_count_every_shared_token():
    rng = np.random.default_rng(5)
    docs = [rng.integers(0, 60, rng.integers(1, 90)).astype("<u2") for _ in range(40)] + [np.array([61], "<u2")]
    idf = rng.random(62).astype(np.float32)
    mean = float(np.mean([len(d) for d in docs]))
    index = packing.Index(docs, idf, mean)
    for seed in (0, 7, 40):
        expected = [sum(idf[t] * n * (packing.K1 + 1) / (n + packing.K1 * (1 - packing.B + packing.B * len(d) / mean))
                        for t, n in zip(*np.unique(d, return_counts=True)) if t in docs[seed]) for d in docs]
        others = np.arange(len(docs)) != seed
        assert np.allclose(index.scores(seed)[others], np.array(expected)[others], rtol=1e-4)


def test_nearest_unused_document_comes_next():
    # the seed's heaviest tokens, 0 to 29, are in no other document; only a light one leads to its neighbour
    docs = [np.array([*range(30), 40], "<u2"), np.array([50, 51], "<u2"), np.array([40, 52], "<u2")]
    idf = np.full(60, 0.1, np.float32)
    idf[:30] = 5
    window = packing.Window(1000, 0)
    packing.fill(["seed", "stranger", "neighbour"], docs, idf, 10.0, window)
    assert [p[0] for p in window.pieces] == ["seed", "neighbour", "stranger"]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.duplicate_groups(empty).count() == exact_dedup.drop_duplicates(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == simhash.drop_near_duplicates(empty).count() == 0
    assert bpe.encode_texts(empty, BYTES).count() == packing.pack_documents(empty, WORDS).count() == 0
