"""Validation, incremental selection and first-arrival deduplication of feed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.feed import EVENT_FIELDS, event_time, rejection_reason
from funnelhouse.functions.feed import ntz
from funnelhouse.session import shared_root

# File order of landed lines: arrival time, then file path, then line within the file.
FILE_ORDER = ["landed_at", "landing_file", "line_no"]

EPOCH = dt.datetime(1970, 1, 1)

# Up to this many repeated ids are sent to every executor (16 bytes each).
MOST_BROADCAST_IDS = 4_000_000


def validate(feed: DataFrame, time: Column | None = None) -> DataFrame:
    """Add ``event_time`` (parsed, null when invalid), ``reason`` and ``is_valid``.

    ``time`` reads the event time in another way than ``event_time``.
    """
    parsed = feed.withColumn("event_time", event_time("event_timestamp") if time is None else time)
    return (parsed.withColumn("reason", rejection_reason(F.col("event_time")))
            .withColumn("is_valid", F.col("reason").isNull()))


def read_after(validated: DataFrame, watermark: dt.datetime | Column) -> DataFrame:
    """Rows an incremental run reads: time strictly after the mark, or unparseable."""
    mark = watermark if isinstance(watermark, Column) else ntz(watermark)
    return validated.filter(F.col("event_time").isNull() | (F.col("event_time") > mark))


def first_by(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """The first row of each key in the given order.

    ``row_number() == 1`` lets Spark trim each key to one row per map task before
    the shuffle, so a hot key costs no more than any other.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_arrival(valid: DataFrame) -> DataFrame:
    """First valid row per ``event_id`` in file order; later rows are repeats."""
    return first_by(valid, ["event_id"], FILE_ORDER)


def first_arrival_of_stored(valid: DataFrame) -> DataFrame:
    """``first_arrival`` of rows that are persisted or cheap to read again, moving few of them.

    Most ids occur once, and their rows need no sorting. So hashes of the ids are counted first, and
    only rows whose hash occurs again are compared, by their ids. Where too many ids repeat, all rows are.
    """
    shared_root(valid.sparkSession)
    keyed = valid.withColumn("_hash", F.xxhash64("event_id"))
    again = keyed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_hash").checkpoint(eager=True)
    if again.count() > MOST_BROADCAST_IDS:
        return first_arrival(valid)
    again = F.broadcast(again)
    repeats = first_arrival(keyed.join(again, "_hash", "left_semi")).checkpoint(eager=True)
    return keyed.join(again, "_hash", "left_anti").unionByName(repeats).drop("_hash")


def staged_rows(survivors: DataFrame, run_id: str | Column, ingested_at: dt.datetime | Column) -> DataFrame:
    """Staging columns: the landed fields as text, the parsed time and the run's lineage."""
    run = run_id if isinstance(run_id, Column) else F.lit(run_id)
    at = ingested_at if isinstance(ingested_at, Column) else ntz(ingested_at)
    return survivors.select(
        "event_id", F.col("event_time").alias("event_timestamp"), "lead_id", "campaign_id",
        "event_type", "agent_id", run.alias("run_id"), at.cast("timestamp_ntz").alias("ingested_at"))


def payload_json() -> Column:
    """The six landed event fields as a JSON object; missing fields are JSON null."""
    return F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})


def dead_letter_id() -> Column:
    """Repeatable dead-letter id: a hash of the line's position in the landing."""
    return F.sha2(F.concat_ws("\u0001", F.col("landing_file"), F.col("line_no").cast("string")), 256)


def dead_letter_rows(rejected: DataFrame, run_id: str | Column, created_at: dt.datetime | Column) -> DataFrame:
    """Dead-letter rows for rejected lines."""
    run = run_id if isinstance(run_id, Column) else F.lit(run_id)
    at = created_at if isinstance(created_at, Column) else ntz(created_at)
    return rejected.select(
        dead_letter_id().alias("dlq_id"), "landing_file", "line_no", run.alias("run_id"),
        payload_json().alias("payload"), "reason", at.cast("timestamp_ntz").alias("created_at"))
