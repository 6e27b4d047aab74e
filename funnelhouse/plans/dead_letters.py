"""Replay of quarantined feed lines under mended rules.

The rules that rejected a line may have been too strict: a tool wrote ISO times, or added a
field at the end. A replay checks every dead letter that isn't settled again, stages the lines
that are valid now, and records what became of each. Staged and repeated lines are settled; lines
still rejected stay open for the next replay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.feed import EVENT_FIELDS, event_time, ntz
from funnelhouse.operators import ingest as ops
from funnelhouse.operators.merge import new_rows
from funnelhouse.plans.ingest import write_staging
from funnelhouse.sources.tables import Warehouse

STAGED, REPEAT, REJECTED = "STAGED", "REPEAT", "REJECTED"


def tolerant_event_time(text: Column) -> Column:
    """``event_time`` that also reads an upper-case T for the space and a final Z; the clock time is kept."""
    spaced = F.regexp_replace(text, "^([0-9]{4}-[0-9]{2}-[0-9]{2})T", "$1 ")
    return event_time(F.regexp_replace(spaced, r"(?<=[0-9])Z\z", ""))


def open_letters(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Dead letters not settled yet, as feed lines. ``files`` gives each landing_file its landed_at."""
    settled = wh.read("settled_letters").filter(F.col("outcome") != REJECTED)
    fields = F.from_json("payload", ", ".join(f"{name} string" for name in EVENT_FIELDS)).alias("_fields")
    letters = new_rows(settled, wh.read("dead_letter_queue"), ["dlq_id"]).select("dlq_id", "landing_file", "line_no", fields)
    landed = files.groupBy("landing_file").agg(F.min("landed_at").alias("landed_at"))
    return letters.join(landed, "landing_file", "left").select("dlq_id", "landing_file", "line_no", "landed_at", "_fields.*")


def replay_dead_letters(wh: Warehouse, files: DataFrame, run_id: str, now: dt.datetime) -> DataFrame:
    """Stage the dead letters that the mended rules accept; return and record the outcome of each.

    Extra text after the last field no longer rejects a line, and ``tolerant_event_time`` reads the
    times. Of valid lines with one event id the first in file order is staged, unless staging holds
    the id. Outcomes are read from staging afterwards, so a replay that was stopped gives the same
    ones when repeated under its run id. The watermark stays as it is.
    """
    lines = open_letters(wh, files).withColumn("trailing_fields", F.lit(None).cast("string"))
    checked = ops.validate(lines, tolerant_event_time(F.col("event_timestamp"))).checkpoint()
    first = ops.first_arrival(checked.filter(F.col("is_valid")))
    write_staging(wh, ops.staged_rows(first, run_id, now))
    own = wh.read("stg_events").filter(F.col("run_id") == run_id).select("event_id")
    staged = first.join(own, "event_id", "left_semi").select("dlq_id", F.lit(True).alias("_staged"))
    outcome = F.when(~F.col("is_valid"), REJECTED).when(F.col("_staged"), STAGED).otherwise(REPEAT)
    outcomes = (checked.join(staged, "dlq_id", "left").select(
        "dlq_id", "landing_file", "line_no", "event_id", F.col("event_time").alias("event_timestamp"),
        outcome.alias("outcome"), "reason", F.lit(run_id).alias("run_id"), ntz(now).alias("settled_at")).checkpoint())
    wh.append("settled_letters", outcomes)
    return outcomes
