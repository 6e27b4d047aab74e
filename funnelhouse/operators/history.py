"""Type-2 lead history: segment changes turned into dated versions of each lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.operators.keys import assign_dense_keys, max_key
from funnelhouse.operators.star import DEFAULT_SEGMENT, OPEN_END
from funnelhouse.functions.feed import ntz


def apply_segment_changes(dim_lead: DataFrame, changes: DataFrame, last_key: int | None = None) -> DataFrame:
    """The lead dimension with segment changes applied as versions ``[valid_from, valid_to)``.

    Each lead's base version (its earliest stored version) keeps its key and
    starts as ``Unknown``. A change takes effect at the later of ``changed_at``
    and the base ``valid_from``; of changes at the same instant the latest
    recorded (then the greatest segment) wins. A winner at the base time sets
    the base segment; a later winner equal to the segment before it is dropped;
    every other winner opens a version. Stored versions keep their keys, new
    ones are numbered above ``last_key`` (by default the stored maximum). Late changes may
    split, alter or remove stored versions, but never a lead's first one. Reapplying changes nothing.
    """
    base = dim_lead.groupBy("lead_id").agg(F.min("valid_from").alias("base_from"))
    usable = (changes.filter(F.col("target_segment").isNotNull() & F.col("changed_at").isNotNull())
              .select("lead_id", "target_segment", "changed_at", "source", "recorded_at").distinct()
              .join(base, "lead_id", "inner")
              .withColumn("valid_from", F.greatest("changed_at", "base_from")))
    winners = (usable.groupBy("lead_id", "valid_from")
               .agg(F.max_by("target_segment", F.struct("recorded_at", "target_segment")).alias("target_segment")))
    starts = base.select("lead_id", F.col("base_from").alias("valid_from"),
                         F.lit(DEFAULT_SEGMENT).alias("target_segment"), F.lit(0).alias("_base"))
    steps = starts.unionByName(winners.withColumn("_base", F.lit(1)))
    # At the base time a winner replaces the base segment.
    at_time = Window.partitionBy("lead_id", "valid_from").orderBy(F.col("_base").desc())
    steps = steps.withColumn("_pick", F.row_number().over(at_time)).filter(F.col("_pick") == 1)
    in_time = Window.partitionBy("lead_id").orderBy("valid_from")
    kept = (steps.withColumn("_prev", F.lag("target_segment").over(in_time))
            .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("target_segment")))
            .withColumn("valid_to", F.coalesce(F.lead("valid_from").over(in_time),
                                               ntz(OPEN_END)))
            .withColumn("is_current", F.lead("valid_from").over(in_time).isNull())
            .select("lead_id", "target_segment", "valid_from", "valid_to", "is_current"))
    stored_keys = dim_lead.select("lead_id", "valid_from", "lead_sk")
    # Kept and new versions both come from this, so it is computed once.
    matched = kept.join(stored_keys, ["lead_id", "valid_from"], "left").checkpoint(eager=True)
    fresh = matched.filter(F.col("lead_sk").isNull()).drop("lead_sk")
    numbered = assign_dense_keys(fresh, "lead_sk", ["valid_from", "lead_id"],
                                 max_key(dim_lead, "lead_sk") if last_key is None else last_key)
    cols = ["lead_sk", "lead_id", "target_segment", "valid_from", "valid_to", "is_current"]
    return matched.filter(F.col("lead_sk").isNotNull()).select(*cols).unionByName(numbered.select(*cols))


def as_of_versions(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Each fact row with the lead version valid at its time (``valid_from <= t < valid_to``).

    The fact's ``lead_sk`` names the lead (the base version keeps it); the
    version is found by an equi-join on ``lead_id`` plus the time range.
    """
    names = versions.select(F.col("lead_sk"), F.col("lead_id").alias("_lead_id")).distinct()
    events = fact.select("event_id", "event_timestamp", "lead_sk").join(names, "lead_sk", "left")
    v = versions.select(F.col("lead_id").alias("_v_lead"), F.col("lead_sk").alias("lead_version_sk"),
                        "target_segment", F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    cond = ((events["_lead_id"] == v["_v_lead"]) & (v["_from"] <= events["event_timestamp"])
            & (events["event_timestamp"] < v["_to"]))
    return events.join(v, cond, "left").select(
        "event_id", "event_timestamp", F.col("_lead_id").alias("lead_id"), "lead_version_sk", "target_segment")


def classify_segment_changes(dim_lead: DataFrame, changes: DataFrame) -> DataFrame:
    """Each segment change row with what applying it to the lead dimension did.

    ``outcome`` is ``repeat`` for the second and later copies of an exact
    repeated row, ``incomplete`` without a segment or time, ``unknown_lead`` for
    leads the dimension lacks, ``superseded`` when another change won the same
    instant (latest recorded, then greatest segment, then latest change time,
    then source), ``no_op`` when it equals the segment before it, else ``applied``.

    One pass of windows per lead: at each instant the picked step is the winning
    change (or the base version), and a change's previous segment is the last
    picked step at a strictly earlier instant.
    """
    cols = ["lead_id", "target_segment", "changed_at", "source", "recorded_at"]
    base = dim_lead.groupBy("lead_id").agg(F.min("valid_from").alias("base_from"))
    copies = Window.partitionBy(*cols).orderBy(F.lit(1))
    rows = (changes.select(*cols).withColumn("_copy", F.row_number().over(copies))
            .join(base, "lead_id", "left"))
    usable = ((F.col("_copy") == 1) & F.col("target_segment").isNotNull() & F.col("changed_at").isNotNull()
              & F.col("base_from").isNotNull())
    candidates = (rows.filter(usable)
                  .select(*cols, F.greatest("changed_at", "base_from").alias("valid_from"),
                          F.lit(1).alias("_change")))
    starts = base.select(F.col("lead_id"), F.lit(DEFAULT_SEGMENT).alias("target_segment"),
                         F.lit(None).cast("timestamp_ntz").alias("changed_at"),
                         F.lit(None).cast("string").alias("source"),
                         F.lit(None).cast("timestamp_ntz").alias("recorded_at"),
                         F.col("base_from").alias("valid_from"), F.lit(0).alias("_change"))
    steps = candidates.unionByName(starts)
    at_time = Window.partitionBy("lead_id", "valid_from").orderBy(
        F.col("_change").desc(), F.col("recorded_at").desc_nulls_last(), F.col("target_segment").desc(),
        F.col("changed_at").desc_nulls_last(), F.col("source").asc_nulls_last())
    micros = F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), F.col("valid_from"))
    earlier = (Window.partitionBy("lead_id").orderBy(micros)
               .rangeBetween(Window.unboundedPreceding, -1))
    picked = steps.withColumn("_picked", F.row_number().over(at_time) == 1)
    walked = picked.withColumn(
        "_prev", F.last(F.when(F.col("_picked"), F.col("target_segment")), ignorenulls=True).over(earlier))
    judged = walked.filter(F.col("_change") == 1).select(
        *cols, F.when(~F.col("_picked"), "superseded")
        .when(F.col("_prev").isNotNull() & (F.col("_prev") == F.col("target_segment")), "no_op")
        .otherwise("applied").alias("outcome"))
    others = rows.filter(~usable).select(
        *cols, F.when(F.col("_copy") > 1, "repeat")
        .when(F.col("target_segment").isNull() | F.col("changed_at").isNull(), "incomplete")
        .otherwise("unknown_lead").alias("outcome"))
    return judged.unionByName(others)
