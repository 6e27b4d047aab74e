"""Scheduled loads that log every landed file, so each is read once and late events are kept.

A load takes the files that landed by its cutoff and that no load has logged. There is no
watermark, so an event counts however late its file arrives. The scan of the feed is cut to the
landing times of these files. A file is logged with its counts before its events are staged;
a load that stops in between is finished by the next one under its own run id, with the logged
counts as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.feed import ntz
from funnelhouse.operators import ingest as ops
from funnelhouse.operators.merge import new_rows
from funnelhouse.plans.ingest import PIPELINE, run_log, store_crash, wall_clock, write_dead_letters, write_staging
from funnelhouse.sources.tables import Warehouse

# One load: its run id, the last landing time it reads, and its clock.
Run = tuple[str, dt.datetime, dt.datetime]

# Up to this many files are sent to every executor (about 100 bytes each), so that their lines stay in place.
MOST_BROADCAST_FILES = 1_000_000


def unread_files(feed: DataFrame, wh: Warehouse, runs: list[Run]) -> DataFrame:
    """Files that no load has logged, each with the first of the runs whose cutoff covers it."""
    files = feed.filter(F.col("landed_at") <= ntz(runs[-1][1])).groupBy("landing_file").agg(F.min("landed_at").alias("landed_at"))
    covering = F.array_min(F.array(*[
        F.struct(F.when(F.col("landed_at") <= ntz(cutoff), i).otherwise(len(runs)).alias("i"), F.lit(run_id).alias("run_id"),
                 ntz(now).alias("ingested_at")) for i, (run_id, cutoff, now) in enumerate(runs)]))
    return (new_rows(wh.read("landed_files"), files, ["landing_file"])
            .withColumn("_run", covering).select("landing_file", "landed_at", "_run.run_id", "_run.ingested_at"))


def rows_of_files(feed: DataFrame, files: DataFrame) -> DataFrame | None:
    """Validated lines of some files; only their span of landing times is scanned. None without files."""
    first, last, count = files.agg(F.min("landed_at"), F.max("landed_at"), F.count(F.lit(1))).first()
    if first is None:
        return None
    span = feed.filter(F.col("landed_at").between(ntz(first), ntz(last)))
    runs = files.select("landing_file", "run_id", "ingested_at")
    return ops.validate(span).join(F.broadcast(runs) if count <= MOST_BROADCAST_FILES else runs, "landing_file")


def store_rows(wh: Warehouse, rows: DataFrame, survivors: DataFrame) -> None:
    """Dead-letter the rejected of these lines and stage the first ones of each event; what is stored already stays."""
    run, at = F.col("run_id"), F.col("ingested_at")
    write_dead_letters(wh, ops.dead_letter_rows(rows.filter(~F.col("is_valid")), run, at))
    write_staging(wh, ops.staged_rows(survivors, run, at))


def file_counts(wh: Warehouse, rows: DataFrame, survivors: DataFrame) -> DataFrame:
    """One log row per file: lines read, rejected and about to be staged, and the span of its event times."""
    fresh = new_rows(wh.read("stg_events"), survivors, ["event_id"])
    inserted = fresh.groupBy("landing_file").agg(F.count(F.lit(1)).alias("rows_inserted"))
    counts = rows.groupBy("landing_file", "run_id", "ingested_at").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows_read"), F.count_if(~F.col("is_valid")).alias("rows_rejected"),
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))
    return counts.join(inserted, "landing_file", "left").withColumn("rows_inserted", F.coalesce("rows_inserted", F.lit(0)))


def _log(wh: Warehouse, run_ids: DataFrame, start: dt.datetime, status: str, error: str | None = None) -> None:
    """Record these runs with the counts of the files logged under their ids."""
    sums = wh.read("landed_files").groupBy("run_id").agg(*[F.sum(c).alias(c) for c in ("rows_read", "rows_inserted", "rows_rejected")])
    counted = run_ids.join(sums, "run_id", "left") if status == "SUCCESS" else run_ids
    end = F.lit(None) if status == "RUNNING" else ntz(wall_clock())
    wh.append("pipeline_runs", counted.na.fill(0).select("*", F.lit(PIPELINE).alias("pipeline"), ntz(start).alias("start_time"), end.alias("end_time"),
                                              F.lit(status).alias("status"), F.lit(error).alias("error_msg"), ntz(wall_clock()).alias("logged_at")).repartition(1))


def finish_stopped_loads(feed: DataFrame, wh: Warehouse) -> None:
    """Store the events of files whose load was stopped after logging them."""
    done = run_log(wh).filter(F.col("status") == "SUCCESS").select("run_id")
    files = wh.read("landed_files").join(done, "run_id", "left_anti").checkpoint()
    rows = rows_of_files(feed, files)
    if rows is not None:
        store_rows(wh, rows, ops.first_arrival(rows.filter("is_valid")))
        _log(wh, files.select("run_id").distinct(), wall_clock(), "SUCCESS")


def load_landed(feed: DataFrame, wh: Warehouse, runs: list[Run]) -> None:
    """Load what landed by the cutoffs of some runs (in ascending order) and no earlier load read.

    Several runs are replayed in one pass: every file belongs to the first run that covers it, and
    of lines with one event id the first in file order is staged, as in one load after the other.
    Repeating a run changes no row and no logged count. An error is recorded and raised again.
    """
    start = wall_clock()
    finish_stopped_loads(feed, wh)
    run_ids = wh.spark.createDataFrame([(run_id,) for run_id, _, _ in runs], "run_id string")
    _log(wh, run_ids, start, "RUNNING")
    rows = None
    try:
        # Logging the files would empty a cached frame of unlogged ones, so it is checkpointed.
        files = unread_files(feed, wh, runs).checkpoint(eager=True)
        rows = rows_of_files(feed, files)
        if rows is not None:
            rows.persist(StorageLevel.MEMORY_AND_DISK)
            survivors = ops.first_arrival_of_stored(rows.filter("is_valid"))
            wh.append("landed_files", file_counts(wh, rows, survivors))
            store_rows(wh, rows, survivors)
        _log(wh, run_ids, start, "SUCCESS")
    except Exception as exc:
        _log(wh, run_ids, start, "FAILED", str(exc))
        store_crash(wh, runs[-1][0], exc, wall_clock())
        raise
    finally:
        if rows is not None:
            rows.unpersist()


def daily_runs(feed: DataFrame, first_cutoff: dt.datetime, every: dt.timedelta = dt.timedelta(days=1), prefix: str = "day-") -> list[Run]:
    """A schedule of loads up to the first cutoff that covers the latest landing."""
    last = feed.agg(F.max("landed_at")).first()[0]
    runs = [first_cutoff]
    while last is not None and runs[-1] < last:
        runs.append(runs[-1] + every)
    return [(f"{prefix}{at:%Y%m%d}", at, at) for at in runs]
