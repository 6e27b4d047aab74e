"""Fill-in-the-middle outputs equal those of a plain definition, and give the texts back."""

import hashlib
import re

import numpy as np
import pytest

from funnelhouse.llm import infilling

# Made-up texts: empty, without line ends, only line ends, long, non-ASCII, with marks and parts of marks.
TEXTS = ["", None, "one line", "\n", "\n\n\n", "a\nb\nc\nd", "é\nüü\n漢字\n😀 end\n", "has <P> inside\nmore", "<\nP>\n<S\n>",
         "x<M", "\r\nwindows\r\n", "word " * 9000 + "\n" + "tail\n" * 5000]


def expected(doc_id, text, seed, rate=100, spm=50):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(m in text for m in infilling.MARKS) or h[2] % 100 >= rate:
        return doc_id, len(lines), "plain", None, None, text
    if h[3] % 100 < spm:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate", [100, 40])
def test_outputs_and_round_trip(spark, rate):
    rows = [(i, TEXTS[i % len(TEXTS)], "extra", "other") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, form string")
    out = infilling.restore(infilling.rearrange(docs, seed=3, rate=rate), to="back").collect()
    assert sorted(tuple(r)[:6] for r in out) == sorted(expected(i, t, 3, rate) for i, t, *_ in rows)
    assert {r.doc_id: r.back for r in out} == {i: t or "" for i, t, *_ in rows}
    assert {r.form for r in out} == {"plain", "psm", "spm"}


def test_null_ids_repeats_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (5, "a\nb"), (5, "a\nb")], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in infilling.rearrange(docs).collect()) == ["5", "5", "None"]
    assert infilling.restore(infilling.rearrange(docs.limit(0))).collect() == []


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_any_block_size_moves_bytes_alike(block):
    texts = [b"ab\ncd\nef", b"", b"plain", b"xyz\n\n1"]
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    low, high = bounds[:-1] + [3, 0, 0, 1], bounds[:-1] + [6, 0, 2, 4]
    plain, spm = np.array([False, True, True, False]), np.array([False, False, True, True])
    marks = [b"<P>", b"<S>", b"<M>"]
    out, ends = infilling.scatter(data, bounds, low, high, plain, spm, marks, block)
    assert out.tobytes() == b"<P>ab\n<S>ef<M>cd\n" + b"plain" + b"<S>\n1<P>x<M>yz\n"
    back, again = infilling.gather(out, ends, plain, spm, marks, block)
    assert back.tobytes() == data.tobytes() and (again == bounds).all()
