"""Repair the order of roles in conversations with the fewest edits.

A repaired conversation has an optional system turn, then pairs of a user and an assistant
turn. The cheapest edits are the shortest path through the turns and four states. Long
conversations are dealt to many tasks in pieces. Every piece first works from costs assumed
at its end. Passes then hand each piece the costs found at the start of the next one, and
it works anew until its cost vector differs from the earlier one by a constant only: from
there on nothing changes. The settled costs choose the edits, front to back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from funnelhouse.llm.common import stored

#: A piece ends at this many turns or bytes of text.
PIECE_TURNS, PIECE_BYTES = 4096, 1 << 22
#: What precedes the next turn: nothing, the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a kept turn leads to, by the initial of its role.
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Cost of the edits: delete, insert an empty turn, keep, give another role. A truncated turn that stays costs more.
DELETE, INSERT, KEEP, REROLE, TRUNCATED = 2, 5, 0, 1, 5
BLANK = r"[\x20\x09-\x0D]"
#: Costs from each state when no turn is left: only insertions can complete a pair.
END = (0, 2 * INSERT, INSERT, 0)


def wanted(state: int) -> int:
    """The state after the turn that may follow, other than a system turn."""
    return ASSISTANT if state == USER else USER


def edits(turn: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn as initial, cost and next state, in the order of their initials; I leaves the turn for later."""
    own, removed, truncated = turn >> 2, turn & 2, TRUNCATED * (turn & 1)
    yield "D", DELETE, state
    yield "I", INSERT, wanted(state)
    if not removed:
        if own == wanted(state) or own == SYSTEM and state == START:
            yield "K", KEEP + truncated, own
        yield "R", REROLE + truncated, wanted(state)


@lru_cache(maxsize=None)
def costs(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost of the rest from each state before a turn, given the costs after it."""
    best = [min(cost + after[to] for name, cost, to in edits(turn, state) if name != "I") for state in range(4)]
    for _ in range(2):  # two insertions lead to any state that insertions reach
        best = [min(own, INSERT + best[wanted(state)]) for state, own in enumerate(best)]
    return tuple(best)


@lru_cache(maxsize=None)
def before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """``costs`` less their minimum: vectors that differ by a constant are one."""
    found = costs(turn, after)
    return tuple(c - min(found) for c in found)


@lru_cache(maxsize=None)
def choose(turn: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The least string of cheapest edits up to and with a turn, and the state it leads to."""
    best = costs(turn, after)
    for name, cost, to in edits(turn, state):
        if name == "I" and cost + best[to] == best[state]:
            more, last = choose(turn, after, to)
            return name + more, last
        if name != "I" and cost + after[to] == best[state]:
            return name, to
    raise AssertionError("one edit is always cheapest")


def vector_at_start(turns: bytes, after: tuple[int, ...], known: tuple | None = None) -> tuple[int, ...]:
    """Costs before the first turn. ``known`` holds other costs at the end and what they led to."""
    other, result = known or (None, None)
    for turn in reversed(turns):
        if after == other:
            return result
        after, other = before(turn, after), before(turn, other) if other else None
    return after


def trace(turns: bytes, after: tuple[int, ...], state: int) -> tuple[list[str], int]:
    """Cheapest edits of each turn, insertions before it included, and the last state."""
    vectors = [after]
    for turn in reversed(turns[1:]):
        vectors.append(before(turn, vectors[-1]))
    chosen = []
    for turn, vector in zip(turns, reversed(vectors)):
        letters, state = choose(turn, vector, state)
        chosen.append(letters)
    return chosen, state


def repaired(chosen: list[str], roles: list[str], texts: list[str], state: int) -> list[dict]:
    """The turns that these edits leave."""
    turns = []
    for letters, role, text in zip(chosen, roles, texts):
        for letter in letters:
            if letter == "D":
                continue
            system = letter == "K" and role[:1] == "s"
            state = SYSTEM if system else wanted(state)
            name = role if letter == "K" else "user" if state == USER else "assistant"
            turns.append({"role": name, "text": "" if letter == "I" else text})
    return turns


def _faulty(df: DataFrame) -> DataFrame:
    """One row per turn with its faults. Equal turns are counted first, so many copies of one take little room."""
    copies = df.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("n"))
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    turns = stored(copies.select("*", said.alias("said")), "turns")
    first = (turns.groupBy("conv_id", "said").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times"))
             .filter("times > 1").drop("times"))
    visible = F.regexp_replace("text", BLANK, "")
    again = F.col("first").isNotNull() & (F.struct("turn") > F.col("first"))
    return (turns.join(first, ["conv_id", "said"], "left")
            .select("conv_id", "turn", "role", "text", (visible == "").alias("blank"), again.alias("again"),
                    (~F.substring(visible, -1, 1).isin(".", "!", "?")).alias("truncated"),
                    F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
            .withColumn("duplicate", ~F.col("blank") & (F.col("again") | (F.col("copy") > 1)))
            .withColumn("truncated", F.col("truncated") & ~F.col("blank") & ~F.col("duplicate")).drop("again"))


PIECES = ("piece long, roles array<string>, texts array<string>, turns binary, assumed binary, found binary, blank long, "
          "duplicate long, truncated long, illegal long, first_turn long, last_turn long, distinct_turns long")


def _cut(piece_turns: int):
    """Cut sorted turns into pieces and work out each one's costs from those at the end of a conversation."""
    def piece_of(number: int, rows: list[dict]) -> dict:
        initials = [r["role"][:1] for r in rows]
        turns = bytes(INITIALS.get(i, 0) << 2 | (r["blank"] or r["duplicate"]) << 1 | r["truncated"] for i, r in zip(initials, rows))
        known = [r["turn"] for r in rows if r["turn"] is not None]
        return {"conv_id": rows[0]["conv_id"], "piece": number, "roles": [r["role"] for r in rows],
                "texts": [r["text"] for r in rows], "turns": turns, "assumed": bytes(END), "found": bytes(vector_at_start(turns, END)),
                **{fault: sum(r[fault] for r in rows) for fault in ("blank", "duplicate", "truncated")},
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                "first_turn": min(known, default=None), "last_turn": max(known, default=None), "distinct_turns": len(set(known))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, size = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if rows and (row["conv_id"] != rows[0]["conv_id"] or len(rows) == piece_turns or size > PIECE_BYTES):
                    done.append(piece_of(number, rows))
                    number, rows, size = number + 1, [], 0
                rows.append(row)
                size += len(row["text"])
            if done:
                yield done
        if rows:
            yield [piece_of(number, rows)]
    return run


def _batches(run, schema: pa.Schema):
    """Turn lists of rows into Arrow batches."""
    return lambda batches: (pa.RecordBatch.from_pylist(rows, schema) for rows in run(batches))


def _settled(pieces: DataFrame, neighbour: Callable, work: Callable) -> DataFrame:
    """Hand what each piece found to its neighbour until every piece has worked from what it was told.

    ``work`` takes a row and what it was told; it returns what the piece finds then.
    """
    order = Window.partitionBy("conv_id").orderBy("piece")
    columns = pieces.columns

    @F.arrow_udf("binary")
    def anew(turns: pa.Array, after: pa.Array, assumed: pa.Array, found: pa.Array, told: pa.Array) -> pa.Array:
        return pa.array([work(*row) for row in zip(*(a.to_pylist() for a in (turns, after, assumed, found, told)))], pa.binary())

    while True:
        told = pieces.select("conv_id", "piece", neighbour("found").over(order).alias("told"))
        due = pieces.join(told, ["conv_id", "piece"]).withColumn("told", F.coalesce("told", "assumed"))
        if due.filter("told != assumed").isEmpty():
            return pieces
        redone = due.withColumn("found", F.when(F.col("told") == F.col("assumed"), F.col("found"))
                                .otherwise(anew("turns", "after", "assumed", "found", "told")))
        pieces = stored(redone.withColumn("assumed", F.col("told")).select(*columns), "pieces")


def repair(df: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Repair the conversations of a frame with conv_id, turn, role and text; one row per piece.

    Returns conv_id, piece (ascending within a conversation), audit (initials of the edits:
    Delete, Insert, Keep, Rerole), cost, turns (role and text of those that are left), the
    number of blank, duplicate, truncated turns and of illegal neighbours, and first_turn,
    last_turn, distinct_turns. ``summary`` gives one row per conversation.

    Turns are taken by number, those without one first, equal numbers by role and text. A null
    role or text counts as one space. Blank turns and repeats of an earlier one are deleted;
    repeated rows are repeats. Very long texts and conversations are cut into pieces; a null
    conv_id is a conversation of its own; other columns are ignored; an empty table gives no rows.
    """
    rows = df.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                     F.coalesce("text", F.lit(" ")).alias("text"))
    # A null id would fall out of joins.
    keyed = rows.withColumn("conv_id", F.struct("conv_id"))
    id_type = dict(keyed.dtypes)["conv_id"]
    faulty = _faulty(keyed)
    sorted_ = faulty.repartitionByRange("conv_id", "turn", "role", "text", "copy").sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    inner = pa.struct([("conv_id", _arrow_type(rows))])
    schema = pa.schema([("conv_id", inner), ("piece", pa.int64()), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())),
                        *[(c, pa.binary()) for c in ("turns", "assumed", "found")],
                        *[(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "first_turn", "last_turn", "distinct_turns")]])
    pieces = stored(sorted_.mapInArrow(_batches(_cut(piece_turns), schema), f"conv_id {id_type}, {PIECES}"), "pieces")

    order = Window.partitionBy("conv_id").orderBy("piece")
    ends = pieces.select("conv_id", "piece", "turns", F.lit(None).cast("binary").alias("after"), "assumed", "found")
    several = pieces.groupBy("conv_id").agg(F.count("*").alias("n")).filter("n > 1").select("conv_id")
    backward = _settled(ends.join(several, "conv_id", "left_semi"), F.lead, lambda turns, after, assumed, found, told: bytes(
        vector_at_start(turns, tuple(told), (tuple(assumed), tuple(found)))))
    # Forward, pieces hand on the state that their edits lead to.
    leave = lambda turns, after, assumed, found, told: bytes([trace(turns, tuple(after), told[0])[1]])
    first = F.row_number().over(order) == 1
    assumed = F.when(first, F.lit(bytes([START]))).otherwise(F.lit(bytes([ASSISTANT])))

    @F.arrow_udf("binary")
    def left(turns: pa.Array, after: pa.Array, state: pa.Array) -> pa.Array:
        return pa.array([leave(t, a, None, None, s) for t, a, s in zip(*(x.to_pylist() for x in (turns, after, state)))], pa.binary())

    states = backward.select("conv_id", "piece", "turns", F.col("assumed").alias("after"), assumed.alias("assumed"))
    forward = _settled(stored(states.withColumn("found", left("turns", "after", "assumed")), "pieces"), F.lag, leave)
    final = F.lead("piece").over(order).isNull()
    links = forward.select("conv_id", "piece", "after", F.col("assumed").alias("state"), final.alias("last"))
    whole = pieces.drop("assumed", "found").join(links, ["conv_id", "piece"], "left")

    out = pa.schema([("conv_id", inner), ("piece", pa.int64()), ("audit", pa.string()), ("cost", pa.int64()),
                     ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                     *[(c, pa.int64()) for c in COUNTS], ("first_initial", pa.string()), ("last_initial", pa.string())])

    def traced(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        for batch in batches:
            yield [_traced(row) for row in batch.to_pylist()]

    result = whole.mapInArrow(_batches(traced, out), f"conv_id {id_type}, piece long, audit string, cost long, "
                              "turns array<struct<role string, text string>>, " + ", ".join(f"{c} long" for c in COUNTS)
                              + ", first_initial string, last_initial string")
    return result.withColumn("conv_id", F.col("conv_id.conv_id"))


COUNTS = ["blank", "duplicate", "truncated", "illegal", "first_turn", "last_turn", "distinct_turns"]
PRICES = {"D": DELETE, "I": INSERT, "K": KEEP, "R": REROLE}


def _arrow_type(rows: DataFrame) -> pa.DataType:
    return to_arrow_type(rows.schema["conv_id"].dataType)


def _traced(row: dict) -> dict:
    """The edits of one piece, from the costs after it and the state before it."""
    state = row["state"][0] if row["state"] else START
    chosen, after = trace(row["turns"], tuple(row["after"] or END), state)
    turns = repaired(chosen, row["roles"], row["texts"], state)
    audit = "".join(chosen)
    if row["last"] is not False:  # complete the last pair
        while after in (SYSTEM, USER):
            after = wanted(after)
            audit += "I"
            turns.append({"role": "user" if after == USER else "assistant", "text": ""})
    stays = sum(TRUNCATED for turn, letters in zip(row["turns"], chosen) if turn & 1 and letters[-1] != "D")
    return {"conv_id": row["conv_id"], "piece": row["piece"], "audit": audit, "cost": sum(map(PRICES.get, audit)) + stays,
            "turns": turns, **{c: row[c] for c in COUNTS}, "first_initial": row["roles"][0][:1], "last_initial": row["roles"][-1][:1]}


def summary(pieces: DataFrame) -> DataFrame:
    """One row per repaired conversation: gaps in its numbers, its counts, cost and audit, and
    the SHA-256 of its turns as lines ``role:text``.

    A conversation's pieces are read in order, one at a time, so its length doesn't matter.
    """
    id_type = dict(pieces.dtypes)["conv_id"]
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    flat = pieces.select("conv_id", "piece", "audit", "cost", *COUNTS, "first_initial", "last_initial",
                         F.when(F.size("turns") > 0, F.array_join(line, "\n")).alias("lines"))
    schema = pa.schema([("conv_id", _arrow_type(pieces)), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        total = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if total is None or row["conv_id"] != total["conv_id"]:
                    done += [_closed(total)] if total else []
                    total = {"conv_id": row["conv_id"], "gaps": 0, "digest": hashlib.sha256(), "audit": [], "low": None,
                             "high": None, "initial": None, "empty": True, **dict.fromkeys(["cost", *COUNTS], 0)}
                _add(total, row)
            yield done
        if total:
            yield [_closed(total)]

    return (flat.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
            .mapInArrow(_batches(run, schema), f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, "
                        "illegal long, cost long, audit string, repaired_sha256 string"))


def _add(total: dict, row: dict) -> None:
    """Take the next piece into a conversation's totals."""
    for name in ("cost", "blank", "duplicate", "truncated", "illegal"):
        total[name] += row[name]
    if total["initial"] is not None:
        total["illegal"] += total["initial"] + row["first_initial"] not in ("su", "ua", "au")
    total["initial"] = row["last_initial"]
    if row["first_turn"] is not None:
        total["distinct_turns"] += row["distinct_turns"] - (row["first_turn"] == total["high"])
        total["low"] = row["first_turn"] if total["low"] is None else total["low"]
        total["high"] = row["last_turn"]
    total["audit"].append(row["audit"])
    if row["lines"] is not None:
        total["digest"].update(("" if total["empty"] else "\n").encode() + row["lines"].encode())
        total["empty"] = False


def _closed(total: dict) -> dict:
    gaps = 0 if total["low"] is None else total["high"] - total["low"] + 1 - total["distinct_turns"]
    return total | {"gaps": gaps, "audit": "".join(total["audit"]), "repaired_sha256": total["digest"].hexdigest()}
