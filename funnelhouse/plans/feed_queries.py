"""Queries over the raw landed feed: validation, selection, deduplication and profiles.

Each query takes the session and the folder holding the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.feed import EVENT_FIELDS, FUNNEL_TYPES
from funnelhouse.functions.scoring import hours_between, rate
from funnelhouse.operators import ingest as ops
from funnelhouse.operators.quality import uniqueness_score
from funnelhouse.plans.ingest import PIPELINE
from funnelhouse.sources.feed import read_feed
from funnelhouse.functions.feed import ntz

# Watermark used by the incremental-selection queries.
SAMPLE_WATERMARK = dt.datetime(2025, 10, 15, 12, 0, 0)


def validate_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line with its parsed time, validity and first failing rule."""
    return ops.validate(read_feed(spark, folder)).select(
        "landing_file", "line_no", "event_time", "is_valid", "reason")


def incremental_filter(spark: SparkSession, folder: str, watermark: dt.datetime = SAMPLE_WATERMARK) -> DataFrame:
    """Rows an incremental run reads from the watermark: later or unparseable times."""
    return ops.read_after(ops.validate(read_feed(spark, folder)), watermark).select(
        "landing_file", "line_no", "event_time")


def dedup_first_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving row of each valid event id in file order, with the number of valid copies.

    A grouped ``min_by`` with map-side partial aggregation, so an id repeated on
    a large share of rows does not land on one task.
    """
    valid = ops.validate(read_feed(spark, folder)).filter(F.col("is_valid"))
    first = F.min_by(F.struct("landing_file", "line_no"), F.struct(*ops.FILE_ORDER))
    return (valid.groupBy("event_id")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select("event_id", "_first.landing_file", "_first.line_no", "copies"))


def next_watermark(spark: SparkSession, folder: str, start: dt.datetime = SAMPLE_WATERMARK,
                   pipeline: str = PIPELINE) -> DataFrame:
    """Latest valid event time read after ``start`` (repeats count); ``start`` when none."""
    read = ops.read_after(ops.validate(read_feed(spark, folder)), start)
    newest = F.max(F.when(F.col("is_valid"), F.col("event_time")))
    return read.agg(F.coalesce(newest, ntz(start)).alias("last_watermark")).select(
        F.lit(pipeline).alias("pipeline"), "last_watermark")


def load_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: rows read, rejected, inserted (staged survivors) and repeats in a full load.

    Survivors come from a grouped ``min_by`` per event id (partial aggregation
    keeps a hot id cheap) and are counted per file before joining the per-file
    totals, so no step holds all rows of one id.
    """
    rows = ops.validate(read_feed(spark, folder))
    read = ops.read_after(rows, ops.EPOCH)
    # a file with no row to read still gets a row of zeros
    is_read = F.col("event_time").isNull() | (F.col("event_time") > ntz(ops.EPOCH))
    totals = rows.groupBy("landing_file").agg(
        F.max("landed_at").alias("landed_at"), F.count_if(is_read).alias("rows_read"),
        F.count_if(is_read & ~F.col("is_valid")).alias("rows_rejected"))
    first = F.min_by(F.col("landing_file"), F.struct(*ops.FILE_ORDER))
    survivors = (read.filter(F.col("is_valid")).groupBy("event_id").agg(first.alias("landing_file"))
                 .groupBy("landing_file").agg(F.count(F.lit(1)).alias("rows_inserted")))
    counts = (totals.join(survivors, "landing_file", "left")
              .withColumn("rows_inserted", F.coalesce("rows_inserted", F.lit(0)).cast("bigint")))
    return counts.select("landing_file", "landed_at", "rows_read", "rows_rejected", "rows_inserted",
                         (F.col("rows_read") - F.col("rows_rejected") - F.col("rows_inserted")).alias("rows_repeated"))


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeating an earlier line's six event fields exactly (null equals null).

    Rows are grouped on the six fields (each as a null flag plus its text, so the
    join back is exact); each group's first line in file order is the first delivery.
    """
    feed = read_feed(spark, folder)
    content = [F.struct(F.col(c).isNull(), F.coalesce(F.col(c), F.lit(""))) for c in EVENT_FIELDS]
    keyed = feed.withColumn("_content", F.struct(*content))
    first = (keyed.groupBy("_content")
             .agg(F.min_by(F.struct("landing_file", "line_no", "landed_at"),
                           F.struct(*ops.FILE_ORDER)).alias("_first"),
                  F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") > 1).drop("_n"))
    joined = keyed.join(first, "_content", "inner")
    repeats = joined.filter((F.col("landing_file") != F.col("_first.landing_file"))
                            | (F.col("line_no") != F.col("_first.line_no")))
    return repeats.select(
        "landing_file", "line_no", F.col("_first.landing_file").alias("first_landing_file"),
        F.col("_first.line_no").alias("first_line_no"),
        hours_between(F.col("landed_at"), F.col("_first.landed_at")).alias("hours_later"))


def dead_letter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per landing date and reason, against all rows landed that date."""
    rows = ops.validate(read_feed(spark, folder)).withColumn("landed_date", F.to_date("landed_at"))
    per_reason = (rows.filter(~F.col("is_valid")).groupBy("landed_date", "reason")
                  .agg(F.count(F.lit(1)).alias("rejected")))
    per_day = rows.groupBy("landed_date").agg(F.count(F.lit(1)).alias("landed"))
    return (per_reason.join(per_day, "landed_date", "inner")
            .select("landed_date", "reason", "rejected", "landed",
                    rate("rejected", "landed").alias("share")))


def event_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Raw event type spellings with counts, whether exact, and the type they fold to."""
    counts = read_feed(spark, folder).groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))
    folded = F.upper(F.regexp_replace(F.col("event_type"), r"^\s+|\s+$", ""))
    return counts.select(
        "event_type", "rows",
        F.coalesce(F.col("event_type").isin(FUNNEL_TYPES), F.lit(False)).alias("canonical"),
        F.when(folded.isin(FUNNEL_TYPES), folded).alias("folded"))


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, empties, blanks, exact distinct count and length range of each raw text column.

    One pass: the table is unpivoted to (column, value) and aggregated per column.
    """
    columns = EVENT_FIELDS + ["trailing_fields"]
    feed = read_feed(spark, folder).select(*columns)
    pairs = feed.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("p")
    ).select("p.column_name", "p.value")
    blank = (F.length("value") > 0) & F.col("value").rlike(r"^\s+$")
    return pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.length("value") == 0).alias("empties"),
        F.count_if(blank).alias("blanks"),
        F.count_distinct("value").alias("distinct_values"),
        F.min(F.length("value")).cast("int").alias("min_length"),
        F.max(F.length("value")).cast("int").alias("max_length"))


def landing_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing date: rows with a parseable time, how many landed late or ahead, worst delay."""
    rows = ops.validate(read_feed(spark, folder)).filter(F.col("event_time").isNotNull())
    delay = rows.withColumn("_delay", hours_between("landed_at", "event_time"))
    return delay.groupBy(F.to_date("landed_at").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_delay") > 1).alias("late_1h"),
        F.count_if(F.col("_delay") > 24).alias("late_24h"), F.count_if(F.col("_delay") < 0).alias("ahead"),
        F.max("_delay").alias("max_delay_hours"))


def dq_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Uniqueness of event ids among valid landed rows, before deduplication."""
    valid = ops.validate(read_feed(spark, folder)).filter(F.col("is_valid"))
    return uniqueness_score(valid, "event_id")
