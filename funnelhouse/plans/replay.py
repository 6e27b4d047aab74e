"""Replay of a daily ingestion schedule over a whole landing history, in one pass.

Run ``k`` of the schedule has cutoff ``first_cutoff + (k - 1) * every``, reads
every file landed at or before it, and starts from the watermark the run before
it left. Because a valid row raises the watermark to at least its own time, a
valid row can only be read by the first run whose cutoff covers its file, and
only when its time is after that run's starting watermark. Hence:

* a run's ending watermark is the running maximum, over runs so far, of the
  latest valid time in the files each run covered first;
* staging is the first read valid row per ``event_id`` in file order, tagged
  with the run that first covered its file;
* a rejected row is read by every run from its first covering run on while its
  time is unparseable or after the run's starting watermark.

So the whole schedule is a few aggregates over the feed plus window functions
over the (small) table of runs, instead of one full re-read of the landing
history per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.operators import ingest as ops
from funnelhouse.operators.lookup import range_lookup
from funnelhouse.plans.ingest import PIPELINE, wall_clock, write_dead_letters, write_staging
from funnelhouse.sources.tables import Warehouse
from funnelhouse.functions.feed import ntz

FIRST_CUTOFF = dt.datetime(2025, 9, 2)
EVERY = dt.timedelta(days=1)


def schedule_length(feed: DataFrame, first_cutoff: dt.datetime, every: dt.timedelta) -> int:
    """Number of runs until a cutoff is at or after the latest landing."""
    last = feed.agg(F.max("landed_at")).first()[0]
    if last is None or last <= first_cutoff:
        return 1
    steps = -(-(last - first_cutoff) // every)
    return int(steps) + 1


def first_run(first_cutoff: dt.datetime, every: dt.timedelta):
    """Index (1-based) of the first run whose cutoff is at or after ``landed_at``."""
    step = int(every / dt.timedelta(microseconds=1))
    diff = F.timestamp_diff("MICROSECOND", ntz(first_cutoff), F.col("landed_at"))
    return F.when(diff <= 0, F.lit(1)).otherwise(F.floor((diff + F.lit(step - 1)) / F.lit(step)) + 1).cast("int")


def replay_schedule(feed: DataFrame, wh: Warehouse, first_cutoff: dt.datetime = FIRST_CUTOFF,
                    every: dt.timedelta = EVERY, prefix: str = "day-",
                    pipeline: str = PIPELINE) -> DataFrame:
    """Apply the whole schedule to an empty warehouse; return one summary row per run.

    Writes staging, dead letters (each rejected line once, tagged with the first
    run that read it), one watermark row per run that moved it, and one run
    record per run.
    """
    spark = feed.sparkSession
    started = wall_clock()
    n_runs = schedule_length(feed, first_cutoff, every)
    step = int(every / dt.timedelta(microseconds=1))

    # The validated feed is read by several steps below; keep it for the duration of the replay.
    rows = (ops.validate(feed).withColumn("k_file", first_run(first_cutoff, every))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return _replay(spark, rows, wh, first_cutoff, every, prefix, pipeline, started, n_runs, step)
    finally:
        rows.unpersist()


def _replay(spark, rows: DataFrame, wh: Warehouse, first_cutoff: dt.datetime, every: dt.timedelta,
            prefix: str, pipeline: str, started: dt.datetime, n_runs: int, step: int) -> DataFrame:
    runs = (spark.range(1, n_runs + 1).select(F.col("id").cast("int").alias("k"))
            .withColumn("cutoff", F.timestamp_add("MICROSECOND", (F.col("k") - 1).cast("bigint") * F.lit(step),
                                                  ntz(first_cutoff)))
            .withColumn("run_id", F.concat(F.lit(prefix), F.date_format("cutoff", "yyyyMMdd"))))
    newest = (rows.filter(F.col("is_valid")).groupBy("k_file")
              .agg(F.max("event_time").alias("newest")))
    epoch = ntz(ops.EPOCH)
    upto = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    runs = (runs.join(newest.withColumnRenamed("k_file", "k"), "k", "left")
            .withColumn("watermark_after", F.greatest(epoch, F.coalesce(F.max("newest").over(upto), epoch)))
            .withColumn("watermark_before",
                        F.coalesce(F.lag("watermark_after").over(Window.orderBy("k")), epoch)))
    runs = runs.checkpoint(eager=True)

    start_of = runs.select(F.col("k").alias("k_file"), F.col("watermark_before").alias("_start"),
                           F.col("run_id").alias("_run"), F.col("cutoff").alias("_cutoff"))
    tagged = rows.join(F.broadcast(start_of), "k_file", "inner")
    read_first = F.col("event_time").isNull() | (F.col("event_time") > F.col("_start"))

    # Staging: read valid rows, first per event_id in file order.
    valid_read = tagged.filter(F.col("is_valid") & read_first)
    survivors = ops.first_arrival(valid_read)
    write_staging(wh, ops.staged_rows(survivors, F.col("_run"), F.col("_cutoff")))

    # Dead letters: every rejected row read at least once, by its first covering run.
    rejected_read = tagged.filter(~F.col("is_valid") & read_first)
    write_dead_letters(wh, ops.dead_letter_rows(rejected_read, F.col("_run"), F.col("_cutoff")))

    # Last run that reads each rejected row: the last run whose start is before its time.
    spans = runs.select(F.col("watermark_before").alias("lo"),
                        F.lead("watermark_before").over(Window.orderBy("k")).alias("hi"),
                        F.col("k").alias("k_last"))
    spans = spans.filter(F.col("hi").isNull() | (F.col("hi") > F.col("lo")))
    timed = rejected_read.filter(F.col("event_time").isNotNull()).select("k_file", "event_time")
    timed = range_lookup(timed, "event_time", spans, "lo", "hi", ["k_last"])
    untimed = rejected_read.filter(F.col("event_time").isNull()).select(
        "k_file", F.lit(n_runs).alias("k_last"))
    reads = timed.select("k_file", "k_last").unionByName(untimed)
    opens = reads.groupBy(F.col("k_file").alias("k")).agg(F.count(F.lit(1)).alias("_open"))
    closes = reads.groupBy((F.col("k_last") + 1).alias("k")).agg(F.count(F.lit(1)).alias("_close"))

    staged = wh.read("stg_events")
    inserted = staged.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_inserted"))
    valid_counts = valid_read.groupBy(F.col("k_file").alias("k")).agg(F.count(F.lit(1)).alias("_valid"))
    upto_k = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    summary = (runs.join(opens, "k", "left").join(closes, "k", "left").join(valid_counts, "k", "left")
               .join(inserted, "run_id", "left")
               .withColumn("rows_rejected", F.sum(F.coalesce("_open", F.lit(0))
                                                   - F.coalesce("_close", F.lit(0))).over(upto_k))
               .select("k", "run_id", "cutoff", "watermark_before", "watermark_after",
                       (F.coalesce("_valid", F.lit(0)) + F.col("rows_rejected")).cast("bigint").alias("rows_read"),
                       F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"),
                       F.col("rows_rejected").cast("bigint"))
               .checkpoint(eager=True))

    finished = wall_clock()
    logged = ntz(finished)
    wh.append("watermarks", summary.filter(F.col("watermark_after") > F.col("watermark_before")).select(
        F.lit(pipeline).alias("pipeline"), F.col("watermark_after").alias("last_watermark"),
        F.col("cutoff").alias("updated_at"), logged.alias("logged_at")))
    wh.append("pipeline_runs", summary.select(
        "run_id", F.lit(pipeline).alias("pipeline"),
        ntz(started).alias("start_time"), logged.alias("end_time"),
        "rows_read", "rows_inserted", "rows_rejected", F.lit("SUCCESS").alias("status"),
        F.lit(None).cast("string").alias("error_msg"), logged.alias("logged_at")))
    return summary.orderBy("k").drop("k")
