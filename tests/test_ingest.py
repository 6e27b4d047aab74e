"""Incremental ingestion: watermark filter, validation, first-arrival dedup and reruns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelhouse.operators import ingest as ops
from funnelhouse.operators.merge import new_rows
from funnelhouse.plans import ingest as ing
from funnelhouse.sources.tables import Warehouse
from tests.feeds import FILE_1, FILE_3, feed_frame

T1 = dt.datetime(2024, 1, 5)
T3 = dt.datetime(2024, 1, 6)
NOW = dt.datetime(2024, 2, 1)


def new_wh(spark):
    return Warehouse.new(spark, "test")


def test_three_runs_match_hand_worked_counts(spark):
    wh = new_wh(spark)
    first = feed_frame(spark, [("f1.csv", T1, FILE_1)])
    both = feed_frame(spark, [("f1.csv", T1, FILE_1), ("f3.csv", T3, FILE_3)])
    r1 = ing.run_ingest(first, wh, "run-1", NOW)
    assert (r1.rows_read, r1.rows_inserted, r1.rows_rejected) == (11, 7, 2)
    assert r1.watermark_after == dt.datetime(2024, 1, 3, 8)
    staged = {r.event_id: r for r in wh.read("stg_events").collect()}
    assert sorted(staged) == ["e01", "e02", "e03", "e04", "e05", "e06", "e07"]
    assert staged["e01"].event_type == "INVITE_SENT"
    assert staged["e03"].lead_id == "L3"
    r2 = ing.run_ingest(first, wh, "run-2", NOW)
    assert (r2.rows_read, r2.rows_inserted, r2.rows_rejected) == (1, 0, 1)
    r3 = ing.run_ingest(both, wh, "run-3", NOW)
    assert (r3.rows_read, r3.rows_inserted, r3.rows_rejected) == (3, 1, 1)
    assert r3.watermark_after == dt.datetime(2024, 1, 4, 11)
    assert wh.read("dead_letter_queue").count() == 2
    assert wh.read("stg_events").count() == 8
    runs = {r.run_id: r for r in ing.run_log(wh).collect()}
    assert runs["run-3"].status == "SUCCESS" and runs["run-3"].rows_inserted == 1


def test_rows_we_reject_on_purpose(spark):
    # Made-up rows: a missing time, junk time, missing id, extra field, NA lead and a space lead.
    lines = [
        ("e20", None, "L1", "C_A", "INVITE_SENT", "agt-1"),
        ("e21", "junk", "L1", "C_A", "INVITE_SENT", "agt-1"),
        ("", "2024-01-05 09:00:00", "L1", "C_A", "INVITE_SENT", "agt-1"),
        ("e22", "2024-01-05 10:00:00", "L1", "C_A", "INVITE_SENT", "agt-1", "extra"),
        ("e23", "2024-01-05 11:00:00", "NA", "C_A", "INVITE_SENT", "agt-1"),
        ("e24", "2024-01-05 12:00:00", " ", "C_A", "INVITE_SENT", "agt-1"),
        ("e25", "2024-01-05T12:00:00Z", "L1", "C_A", "INVITE_SENT", "agt-1"),
        ("e26", "2025-11-31 09:15:00", "L1", "C_A", "INVITE_SENT", "agt-1"),
        ("e27", "2024-01-05 12:00:00.5", "L1", "C_A", "INVITE_SENT", "agt-1"),
    ]
    checked = ops.validate(feed_frame(spark, [("f.csv", T1, lines)]))
    got = {r.event_id: r.reason for r in checked.collect()}
    assert got == {"e20": "Invalid event_timestamp", "e21": "Invalid event_timestamp",
                   "": "Missing event_id", "e22": "Malformed row", "e23": "Missing lead_id",
                   "e24": None, "e25": "Invalid event_timestamp", "e26": "Invalid event_timestamp",
                   "e27": None}


@pytest.mark.parametrize("step", ["write_dead_letters", "write_staging", "write_watermark"])
def test_stop_before_each_write_then_rerun_equals_clean_run(spark, monkeypatch, step):
    feed = feed_frame(spark, [("f1.csv", T1, FILE_1), ("f3.csv", T3, FILE_3)])
    clean = new_wh(spark)
    ing.run_ingest(feed, clean, "run-1", NOW)
    crashed = new_wh(spark)

    def stop(*args, **kwargs):
        raise RuntimeError(f"stopped before {step}")

    monkeypatch.setattr(ing, step, stop)
    with pytest.raises(RuntimeError):
        ing.run_ingest(feed, crashed, "run-1", NOW)
    monkeypatch.undo()
    assert ing.run_log(crashed).first().status == "FAILED"
    ing.run_ingest(feed, crashed, "run-1", NOW)
    cols = ["event_id", "event_timestamp", "lead_id", "campaign_id", "event_type", "agent_id"]
    assert sorted(crashed.read("stg_events").select(cols).collect()) == \
        sorted(clean.read("stg_events").select(cols).collect())
    assert ing.current_watermark(crashed) == ing.current_watermark(clean)
    assert sorted(crashed.read("dead_letter_queue").select("dlq_id").collect()) == \
        sorted(clean.read("dead_letter_queue").select("dlq_id").collect())


def test_failed_source_is_recorded_and_raised(spark, tmp_path):
    wh = new_wh(spark)
    with pytest.raises(Exception):
        ing.run_ingest(lambda: spark.read.parquet(str(tmp_path / "absent")), wh, "run-x", NOW)
    row = ing.run_log(wh).first()
    assert row.status == "FAILED" and row.error_msg and row.rows_read == 0


def test_backfill_inserts_only_missing_ids(spark):
    wh = new_wh(spark)
    feed = feed_frame(spark, [("f1.csv", T1, FILE_1), ("f3.csv", T3, FILE_3)])
    ing.run_ingest(feed_frame(spark, [("f1.csv", T1, FILE_1)]), wh, "run-1", NOW)
    ing.run_ingest(feed, wh, "run-2", NOW)
    before = {r.event_id: tuple(r) for r in wh.read("stg_events").collect()}
    added = ing.backfill(feed, wh, "backfill-1", NOW)
    after = {r.event_id: tuple(r) for r in wh.read("stg_events").collect()}
    assert added == 2 and set(after) - set(before) == {"e10", "e11"}
    assert all(after[k] == v for k, v in before.items())
    assert ing.backfill(feed, wh, "backfill-2", NOW) == 0


def test_first_arrival_ignores_partition_count(spark, sf0001):
    from funnelhouse.sources.feed import read_feed
    valid = ops.validate(read_feed(spark, sf0001)).filter(F.col("is_valid"))
    one = ops.first_arrival(valid.repartition(1)).select("event_id", "landing_file", "line_no")
    many = ops.first_arrival(valid.repartition(13)).select("event_id", "landing_file", "line_no")
    assert sorted(one.collect()) == sorted(many.collect())


@pytest.mark.parametrize("most", [ops.MOST_BROADCAST_IDS, 0])
def test_only_rows_with_repeated_ids_are_compared(spark, sf0001, monkeypatch, most):
    from funnelhouse.sources.feed import read_feed
    valid = ops.validate(read_feed(spark, sf0001)).filter(F.col("is_valid"))
    monkeypatch.setattr(ops, "MOST_BROADCAST_IDS", most)
    columns = ["event_id", "landing_file", "line_no", "event_time"]
    assert sorted(ops.first_arrival_of_stored(valid).select(columns).collect()) == sorted(ops.first_arrival(valid).select(columns).collect())


def test_a_load_does_not_shuffle_events_whose_id_occurs_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(ing, "write_staging", lambda wh, staged: plans.append(staged._jdf.queryExecution().executedPlan().toString()))
    ing.run_ingest(feed_frame(spark, [("f1.csv", T1, FILE_1)]), new_wh(spark), "run-1", NOW)
    assert "Union" in plans[0] and "Exchange hashpartitioning" not in plans[0]


def test_stored_keys_of_a_batch_are_found_in_few_partitions(spark, monkeypatch):
    found, wh = [], new_wh(spark)
    monkeypatch.setattr(ing, "new_rows", lambda stored, batch, keys: found.append(stored.rdd.getNumPartitions()) or new_rows(stored, batch, keys))
    # Without broadcasts, as with large batches, the join that finds the keys leaves one partition per shuffle partition.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        feed = feed_frame(spark, [("f1.csv", T1, FILE_1)])
        assert [ing.backfill(feed, wh, run, NOW) for run in ("one", "two")] == [7, 0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == [1]


def test_results_do_not_depend_on_session_time_zone(spark):
    feed = feed_frame(spark, [("f1.csv", T1, FILE_1), ("f3.csv", T3, FILE_3)])
    utc = new_wh(spark)
    ing.run_ingest(feed, utc, "run-1", NOW, cutoff=T1)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = new_wh(spark)
        ing.run_ingest(feed, other, "run-1", NOW, cutoff=T1)
        assert sorted(other.read("stg_events").collect()) == sorted(utc.read("stg_events").collect())
        assert ing.current_watermark(other) == ing.current_watermark(utc)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_compacted_logs_keep_current_state(spark):
    wh = new_wh(spark)
    feed = feed_frame(spark, [("f1.csv", T1, FILE_1), ("f3.csv", T3, FILE_3)])
    ing.run_ingest(feed, wh, "run-1", NOW, cutoff=T1)
    ing.run_ingest(feed, wh, "run-2", NOW)
    runs_before = sorted(ing.run_log(wh).collect())
    mark_before = ing.current_watermark(wh)
    assert ing.compact_log(wh, "pipeline_runs") == 2
    assert ing.compact_log(wh, "watermarks") == 1
    assert sorted(ing.run_log(wh).collect()) == runs_before
    assert ing.current_watermark(wh) == mark_before
