"""Incremental ingestion runs: feed -> staging, dead letters, watermark, run audit.

A run reads the landed rows whose event time is after the pipeline's stored
watermark (plus rows whose time cannot be parsed), rejects invalid rows to the
dead-letter table, stages the first valid row of each new ``event_id`` and then
moves the watermark to the latest valid time it read. Every write is
insert-if-absent or an append to a log, so rerunning a run, or a run stopped
between writes, leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from funnelhouse.operators import ingest as ops
from funnelhouse.operators.merge import latest_per_key, new_rows
from funnelhouse.schemas import LOG_KEYS
from funnelhouse.session import shared_root
from funnelhouse.sources.tables import Warehouse
from funnelhouse.functions.feed import ntz

PIPELINE = "event_ingestion"
ALERT_CRASH = "PIPELINE_CRASH"

# Up to this many repeated keys are sent to every executor (about 50 bytes each).
MOST_BROADCAST_KEYS = 200_000


@dataclass
class RunResult:
    run_id: str
    status: str
    rows_read: int
    rows_inserted: int
    rows_rejected: int
    watermark_before: dt.datetime
    watermark_after: dt.datetime


def wall_clock() -> dt.datetime:
    """Current UTC time without a zone, as stored in the logs."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def current_watermark(wh: Warehouse, pipeline: str = PIPELINE) -> dt.datetime:
    """The pipeline's stored watermark, or 1970-01-01 00:00:00 when it has none."""
    row = (wh.read("watermarks").filter(F.col("pipeline") == pipeline)
           .agg(F.max(F.struct("logged_at", "last_watermark"))["last_watermark"]).first())
    return row[0] if row[0] is not None else ops.EPOCH


def watermarks(wh: Warehouse) -> DataFrame:
    """Current watermark per pipeline."""
    return wh.current("watermarks")


def run_log(wh: Warehouse) -> DataFrame:
    """Latest state of every load."""
    return wh.current("pipeline_runs")


def stage_log(wh: Warehouse) -> DataFrame:
    """Latest state of every stage of every run: loads and the stages after them."""
    return run_log(wh).unionByName(wh.current("stage_runs"))


def _log_run(wh: Warehouse, run_id: str, pipeline: str, start: dt.datetime, end, counts, status, error,
             table: str = "pipeline_runs"):
    spark = wh.spark
    row = [(run_id, pipeline, start, end, counts[0], counts[1], counts[2], status, error, wall_clock())]
    wh.append(table, spark.createDataFrame(row, wh.schemas[table]))


def store_crash(wh: Warehouse, run_id: str, exc: Exception, at: dt.datetime) -> None:
    """Append a crash alert with the whole error text."""
    wh.append("alerts", wh.spark.createDataFrame([(run_id, ALERT_CRASH, str(exc), at)], wh.schemas["alerts"]))


@dataclass
class Stage:
    """A running stage; it sets how many rows it processed."""

    rows: int = 0


@contextmanager
def audited(wh: Warehouse, run_id: str, stage: str) -> Iterator[Stage]:
    """Record a stage that follows the load as RUNNING, then SUCCESS with its rows or FAILED.

    A failure also stores a crash alert and is raised again.
    """
    start, running = wall_clock(), Stage()
    log = partial(_log_run, wh, run_id, stage, start, table="stage_runs")
    log(end=None, counts=(0, 0, 0), status="RUNNING", error=None)
    try:
        yield running
    except Exception as exc:
        log(end=wall_clock(), counts=(0, 0, 0), status="FAILED", error=str(exc))
        store_crash(wh, run_id, exc, wall_clock())
        raise
    log(end=wall_clock(), counts=(running.rows, 0, 0), status="SUCCESS", error=None)


def staged_under(wh: Warehouse, run_id: str) -> int:
    """Events in staging that carry a run's id."""
    return wh.read("stg_events").filter(F.col("run_id") == run_id).count()


def staged_by_completed_attempts(wh: Warehouse, run_id: str, pipeline: str) -> int:
    """Events that earlier, completed attempts under a run's id staged.

    An attempt keeps this number in its RUNNING record, so the next one finds it if the
    attempt is stopped. An attempt is complete once the watermark has moved after its success.
    """
    record = (wh.read("pipeline_runs").filter((F.col("run_id") == run_id) & (F.col("status") != "FAILED"))
              .agg(F.max(F.struct("logged_at", "status", "rows_inserted")).alias("last")).first().last)
    if record is None:
        return 0
    if record.status == "RUNNING":
        return record.rows_inserted
    moved = wh.read("watermarks").filter((F.col("pipeline") == pipeline) & (F.col("logged_at") >= ntz(record.logged_at)))
    return staged_under(wh, run_id) - (record.rows_inserted if moved.isEmpty() else 0)


def insert_new(wh: Warehouse, name: str, incoming: DataFrame, keys: list[str]) -> int:
    """Append the incoming rows whose key the table lacks; return how many were appended.

    A semi-join finds which of the batch's keys are stored, and those are dropped.
    The batch is persisted, so Spark knows its size and broadcasts its keys if they
    are few; the stored key column is then scanned, not shuffled. The keys found are
    checkpointed: Spark then merges the small partitions that the join leaves, which it doesn't
    for persisted rows. They are few unless a batch is repeated, and then the batch isn't shuffled.
    """
    shared_root(wh.spark)
    batch = incoming.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch.count()
        fresh = batch
        if not wh.read(name).isEmpty():
            stored = (wh.read(name).select(*keys).join(batch.select(*keys).distinct(), keys, "left_semi")
                      .checkpoint(eager=True))
            fresh = new_rows(F.broadcast(stored) if stored.count() <= MOST_BROADCAST_KEYS else stored, batch, keys)
        appended = Observation(f"appended-{name}")
        wh.append(name, fresh.observe(appended, F.count(F.lit(1)).alias("n")))
        return int(appended.get["n"])
    finally:
        batch.unpersist()


def write_dead_letters(wh: Warehouse, rejected: DataFrame) -> int:
    """Insert dead letters whose id is not stored yet; return how many."""
    return insert_new(wh, "dead_letter_queue", rejected, ["dlq_id"])


def write_staging(wh: Warehouse, staged: DataFrame) -> int:
    """Insert staged events whose ``event_id`` is not stored yet; return how many."""
    return insert_new(wh, "stg_events", staged, ["event_id"])


def write_watermark(wh: Warehouse, pipeline: str, mark: dt.datetime, updated_at: dt.datetime) -> None:
    """Append the pipeline's new watermark to the watermark log."""
    row = [(pipeline, mark, updated_at, wall_clock())]
    wh.append("watermarks", wh.spark.createDataFrame(row, wh.schemas["watermarks"]))


def run_ingest(feed: DataFrame | Callable[[], DataFrame], wh: Warehouse, run_id: str,
               now: dt.datetime, cutoff: dt.datetime | None = None,
               pipeline: str = PIPELINE) -> RunResult:
    """One incremental load of ``feed`` (rows landed at or before ``cutoff``) into ``wh``.

    The run is logged as RUNNING, then SUCCESS with its counters, and the watermark
    moves last: a run stopped anywhere reads the same rows again. A rerun's inserted rows
    include those of stopped attempts under its id, not those of completed ones. On error
    the run is logged as FAILED with zero counters, a crash alert is stored, and the error
    is raised again.
    """
    start = wall_clock()
    earlier = staged_by_completed_attempts(wh, run_id, pipeline)
    _log_run(wh, run_id, pipeline, start, None, (0, earlier, 0), "RUNNING", None)
    read = None
    try:
        mark = current_watermark(wh, pipeline)
        source = feed() if callable(feed) else feed
        if cutoff is not None:
            source = source.filter(F.col("landed_at") <= ntz(cutoff))
        read = (ops.read_after(ops.validate(source), mark)
                .persist(StorageLevel.MEMORY_AND_DISK))

        write_dead_letters(wh, ops.dead_letter_rows(read.filter(~F.col("is_valid")), run_id, now))

        rows_read, rows_rejected, max_time = read.agg(
            F.count(F.lit(1)), F.count_if(~F.col("is_valid")),
            F.max(F.when(F.col("is_valid"), F.col("event_time")))).first()
        survivors = ops.first_arrival_of_stored(read.filter(F.col("is_valid")))
        write_staging(wh, ops.staged_rows(survivors, run_id, now))
        inserted = staged_under(wh, run_id) - earlier

        _log_run(wh, run_id, pipeline, start, wall_clock(), (rows_read, inserted, rows_rejected),
                 "SUCCESS", None)
        after = mark
        if max_time is not None:
            after = max(mark, max_time)
            write_watermark(wh, pipeline, after, now)
        return RunResult(run_id, "SUCCESS", rows_read, inserted, rows_rejected, mark, after)
    except Exception as exc:
        end = wall_clock()
        _log_run(wh, run_id, pipeline, start, end, (0, 0, 0), "FAILED", str(exc))
        store_crash(wh, run_id, exc, end)
        raise
    finally:
        if read is not None:
            read.unpersist()


def backfill(feed: DataFrame, wh: Warehouse, run_id: str, now: dt.datetime) -> int:
    """Stage every valid event whose id staging lacks, ignoring the watermark.

    Stored rows are never replaced and the watermark does not move; returns the
    number of events inserted.
    """
    valid = ops.validate(feed).filter(F.col("is_valid")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_staging(wh, ops.staged_rows(ops.first_arrival_of_stored(valid), run_id, now))
    finally:
        valid.unpersist()


def compact_log(wh: Warehouse, name: str) -> int:
    """Rewrite a log of changes as its latest row per key; return the rows kept.

    Every run or micro-batch appends small files to these logs; compaction keeps
    reads cheap. Nothing else may write to the log meanwhile.
    """
    wh.overwrite(name, latest_per_key(wh.read(name), LOG_KEYS[name], "logged_at"))
    return wh.read(name).count()
