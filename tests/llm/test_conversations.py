"""Conversation repair finds the cheapest edits, however the turns are cut into pieces."""

import hashlib
import heapq
import random
import re

import pytest

from funnelhouse.llm import conversations as conv


def plain(rows):
    """Repair one conversation by a shortest-path search over whole strings of edits."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        visible = re.sub(r"[ \t\n\x0b\x0c\r]", "", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    queue = [(0, "", 0, "", ())]
    done = set()
    while queue:
        cost, audit, at, roles, left = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (at, roles[-1:], len(roles) == 1) in done:
            continue
        done.add((at, roles[-1:], len(roles) == 1))
        new = [(5, "I", at, name, "") for name in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            new.append((2, "D", at + 1, None, None))
            if faults[at] not in ("blank", "duplicate"):
                more = 5 * (faults[at] == "truncated")
                new += [(more, "K", at + 1, role, text)] + [(1 + more, "R", at + 1, name, text) for name in ("user", "assistant")]
        for price, letter, to, role, text in new:
            line = roles + (role[:1] or "?") if role is not None else roles
            if re.fullmatch("s?(ua)*u?", line):
                heapq.heappush(queue, (cost + price, audit + letter, to, line, left + ((role + ":" + text,) if role is not None else ())))
    turns = [t for t, *_ in rows if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return {"gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(left).encode()).hexdigest()}


def made_up(seed, count):
    """Made-up chat turns with every kind of damage: missing and equal numbers, odd roles, blanks, repeats."""
    rng = random.Random(seed)
    rows = []
    for c in range(count):
        for i in range(rng.choice([1, 2, 3, 5, 9, 14])):
            role = rng.choice(["user", "assistant"]) if rng.random() < .3 else ["user", "assistant"][i % 2]
            role = rng.choice(["system", "tool", None, "", role, role, role, role]) if rng.random() < .5 else role
            text = rng.choice(["Yes.", "No!", "Why?", "cut off", " \t", "", None, f"Number {i}.", f"Number {i}.", f"turn {i} and"])
            rows.append((c, rng.choice([i, i, i, i, 2 * i, None]), role, text, "other"))
    return rows


@pytest.mark.parametrize("piece_turns", [1, 3, 4096])
def test_equals_plain_search(spark, piece_turns):
    rows = made_up(piece_turns, 60) + [(None, 1, "user", "Hi.", ""), (None, 2, "user", "Hi.", "")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string")
    found = {r.conv_id: r.asDict() for r in conv.summary(conv.repair(frame, piece_turns)).collect()}
    expected = {c: plain([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert found == {c: {"conv_id": c} | e for c, e in expected.items()}


def test_long_repeated_conversation_and_empty_table(spark):
    rows = [(1, i, ["user", "assistant"][i % 2], f"Line {i}.") for i in range(500)] + [(1, 7, "assistant", "Line 7.")] * 300
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = conv.summary(conv.repair(frame, 50)).collect()
    assert [(r.duplicate, r.cost, r.audit.count("D"), r.audit.count("K")) for r in out] == [(300, 600, 300, 500)]
    assert conv.repair(frame.limit(0)).collect() == []


def test_costs_settle_to_vectors_that_differ_by_a_constant():
    turns = bytes([conv.USER << 2, conv.ASSISTANT << 2] * 50)
    assert conv.vector_at_start(turns, conv.END) == conv.vector_at_start(turns, (7, 0, 3, 9), (conv.END, conv.vector_at_start(turns, conv.END)))
