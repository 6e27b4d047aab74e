"""Loads that log each landed file, replayed dead letters, and lead history over several refreshes."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from funnelhouse.operators.history import apply_segment_changes
from funnelhouse.operators.risk import risk_scores
from funnelhouse.plans import ingest as ing
from funnelhouse.plans import landing, star_queries
from funnelhouse.plans.dead_letters import replay_dead_letters
from funnelhouse.plans.risk import write_daily_risk
from funnelhouse.plans.star import build_star, new_events, pending_files, write_lead_history
from funnelhouse.sources.feed import read_feed, read_table
from funnelhouse.sources.tables import Warehouse
from tests.feeds import FILE_1, FILE_3, feed_frame
from tests.test_repeated_use import ACCOUNTS

T = dt.datetime
LATE = [("e20", "2023-12-31 08:00:00", "L9", "C_A", "INVITE_SENT"), ("e01", "2024-01-09 08:00:00", "L9", "C_A", "GHOSTED")]
FILES = [("a.csv", T(2024, 1, 5), FILE_1), ("b.csv", T(2024, 1, 6), FILE_3), ("late.csv", T(2024, 1, 4), LATE)]
EVENTS = ["event_id", "event_timestamp", "lead_id", "campaign_id", "event_type", "agent_id"]
run = lambda day: (f"run-{day}", T(2024, 1, day), T(2024, 1, day))
logged = lambda wh: sorted(wh.read("landed_files").collect())


def test_each_file_is_read_once_and_late_files_are_kept(spark):
    wh = Warehouse.new(spark, "landing")
    landing.load_landed(feed_frame(spark, FILES[:1]), wh, [run(5)])
    before = logged(wh)
    # A file with an earlier landing time shows up after the first load.
    everything = feed_frame(spark, FILES)
    for _ in range(2):
        landing.load_landed(everything, wh, [run(7)])
    files = {r.landing_file: r for r in logged(wh)}
    assert set(before) <= set(logged(wh)) and len(files) == 3
    assert (files["late.csv"].run_id, files["late.csv"].rows_read, files["late.csv"].rows_inserted) == ("run-7", 2, 1)
    assert files["b.csv"].rows_inserted == 3 and files["a.csv"].rows_rejected == 2
    assert wh.read("stg_events").count() == sum(f.rows_inserted for f in files.values())
    runs = {r.run_id: r for r in ing.run_log(wh).collect()}
    assert [runs[i].rows_inserted for i in ("run-5", "run-7")] == [7, 4] and {r.status for r in runs.values()} == {"SUCCESS"}


def test_old_files_are_skipped_in_the_plan(spark, scratch):
    path = os.path.join(scratch, "feed")
    feed_frame(spark, FILES).write.parquet(path)
    wh = Warehouse.new(spark, "pruned")
    landing.load_landed(spark.read.parquet(path), wh, [run(5)])
    files = landing.unread_files(spark.read.parquet(path), wh, [run(7)])
    plan = landing.rows_of_files(spark.read.parquet(path), files)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(landed_at,2024-01-06" in plan


def test_lines_are_not_shuffled_to_find_their_file(spark, monkeypatch):
    feed, wh = feed_frame(spark, FILES), Warehouse.new(spark, "in-place")
    files = landing.unread_files(feed, wh, [run(7)]).checkpoint()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with tables too large to be sent around unasked.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        few = landing.rows_of_files(feed, files)
        assert "SortMergeJoin" not in few._jdf.queryExecution().toString()
        monkeypatch.setattr(landing, "MOST_BROADCAST_FILES", 2)
        many = landing.rows_of_files(feed, files)
        assert "SortMergeJoin" in many._jdf.queryExecution().toString()
        assert sorted(map(str, few.collect())) == sorted(map(str, many.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("stop_at", ["write_dead_letters", "write_staging", "_log"])
def test_stopped_load_is_finished_by_the_next(spark, monkeypatch, stop_at):
    class Stopped(BaseException):
        """Ends the load as a killed process would, without its error handling."""

    def stop(*args):
        if stop_at != "_log" or args[3] == "SUCCESS":
            raise Stopped
        return log(*args)

    log = landing._log
    whole, wh = Warehouse.new(spark, "whole"), Warehouse.new(spark, "stopped")
    feed = feed_frame(spark, FILES)
    for day in (5, 7):
        landing.load_landed(feed, whole, [run(day)])
    with monkeypatch.context() as patch:
        patch.setattr(landing, stop_at, stop)
        with pytest.raises(Stopped):
            landing.load_landed(feed, wh, [run(5)])
    landing.load_landed(feed, wh, [run(7)])
    assert logged(wh) == logged(whole)
    for table in ("stg_events", "dead_letter_queue"):
        assert sorted(wh.read(table).collect(), key=str) == sorted(whole.read(table).collect(), key=str)
    counts = lambda w: sorted((r.run_id, r.rows_read, r.rows_inserted, r.status) for r in ing.run_log(w).collect())
    assert counts(wh) == counts(whole)


def test_several_runs_in_one_pass_equal_one_after_the_other(spark):
    once, each = Warehouse.new(spark, "once"), Warehouse.new(spark, "each")
    feed = feed_frame(spark, FILES)
    landing.load_landed(feed, once, landing.daily_runs(feed, T(2024, 1, 4)))
    for one in landing.daily_runs(feed, T(2024, 1, 4)):
        landing.load_landed(feed, each, [one])
    assert logged(once) == logged(each)
    assert sorted(once.read("stg_events").collect()) == sorted(each.read("stg_events").collect())


def test_replayed_letters_are_settled_once(spark):
    lines = [("d1", "2024-01-01T09:00:00Z", "L1", "C", "INVITE_SENT"), ("d1", "2024-01-01T10:00:00", "L2", "C", "INVITE_SENT"),
             ("d2", "2024-01-01 11:00:00", "L3", "C", "GHOSTED", "agt-1", "more"), ("e04", "2024-01-01 09:00:00Z", "L4", "C", "GHOSTED"),
             ("d3", "2024-02-31T09:00:00", "L5", "C", "GHOSTED"), ("d4", "2024-01-01t09:00:00", "L6", "C", "GHOSTED"), ("d5", "junk", None, "C", "X")]
    feed = feed_frame(spark, [("a.csv", T(2024, 1, 5), FILE_1), ("b.csv", T(2024, 1, 6), lines)])
    wh = Warehouse.new(spark, "letters")
    ing.run_ingest(feed, wh, "load", T(2024, 2, 1))
    mark, staged = ing.current_watermark(wh), wh.read("stg_events").count()
    found = {(r.landing_file, r.line_no): (r.outcome, r.reason) for r in replay_dead_letters(wh, feed, "replay", T(2024, 2, 2)).collect()}
    wrong, lead = "Invalid event_timestamp", "Missing lead_id"
    assert found == {("b.csv", 1): ("STAGED", None), ("b.csv", 2): ("REPEAT", None), ("b.csv", 3): ("STAGED", None), ("b.csv", 4): ("REPEAT", None),
                     ("b.csv", 5): ("REJECTED", wrong), ("b.csv", 6): ("REJECTED", wrong), ("b.csv", 7): ("REJECTED", lead),
                     ("a.csv", 3): ("REJECTED", lead), ("a.csv", 11): ("REJECTED", lead)}
    again = replay_dead_letters(wh, feed, "replay-2", T(2024, 2, 3))
    assert {r.outcome for r in again.collect()} == {"REJECTED"} and wh.read("stg_events").count() == staged + 2
    assert ing.current_watermark(wh) == mark
    assert wh.read("stg_events").filter("event_id = 'd1'").first().event_timestamp == T(2024, 1, 1, 9)


def test_late_segment_changes_leave_every_fact_its_lead(spark):
    change = "lead_id string, target_segment string, changed_at timestamp_ntz, source string, recorded_at timestamp_ntz"
    late = [("L1", "SMB", T(2024, 1, 5), "crm", T(2024, 1, 20)), ("L1", "Founder", T(2023, 1, 1), "crm", T(2024, 1, 21))]
    changes = [("L1", "SMB", T(2024, 1, 10), "crm", T(2024, 1, 11)), ("L3", "SMB", T(2024, 1, 3), "crm", T(2024, 1, 11))]
    wh, accounts = Warehouse.new(spark, "late-changes"), spark.createDataFrame([], ACCOUNTS)
    keys = {}
    for day, seen in ((5, changes), (7, changes + late), (8, changes + late)):
        landing.load_landed(feed_frame(spark, FILES), wh, [run(day)])
        build_star(wh, accounts)
        write_lead_history(wh, spark.createDataFrame(seen, change))
        leads = wh.read("dim_lead")
        stored = {(r.lead_id, r.valid_from): r.lead_sk for r in leads.collect()}
        assert len(set(stored.values())) == len(stored)
        assert all(stored[v] == key for v, key in keys.items() if v in stored)
        assert not set(keys.values()) & {key for v, key in stored.items() if v not in keys}  # no key is used again
        keys = {**keys, **stored}
        named = wh.read("fct_agent_events").join(wh.read("stg_events").select("event_id", "lead_id"), "event_id")
        assert named.join(leads, ["lead_sk", "lead_id"]).count() == named.count() == wh.read("stg_events").count()
    assert [(r.target_segment, r.valid_from) for r in sorted(leads.filter("lead_id = 'L1'").collect(), key=lambda r: r.valid_from)] == [
        ("Founder", T(2024, 1, 1, 12)), ("SMB", T(2024, 1, 5))]


def test_refreshed_history_equals_all_changes_at_once(spark, sf0001):
    wh = star_queries.refreshed_history(spark, sf0001)
    leads, facts = wh.read("dim_lead"), wh.read("fct_agent_events")
    assert facts.join(leads, "lead_sk", "left_anti").isEmpty() and leads.select("lead_sk").distinct().count() == leads.count()
    base = leads.groupBy("lead_id").agg(F.min("valid_from").alias("valid_from"), F.min_by("lead_sk", "valid_from").alias("lead_sk"))
    assert base.count() == wh.read("stg_events").select("lead_id").distinct().count()
    once = apply_segment_changes(base, read_table(spark, sf0001, "segment_changes"))
    assert leads.drop("lead_sk").exceptAll(once.drop("lead_sk")).isEmpty() and once.count() == leads.count()
    feed = read_feed(spark, sf0001)
    before = sorted(leads.collect())
    landing.load_landed(feed, wh, [("again", T(9999, 12, 31), T(2026, 1, 1))])
    build_star(wh, read_table(spark, sf0001, "agent_accounts"))
    write_lead_history(wh, read_table(spark, sf0001, "segment_changes"))
    assert sorted(wh.read("dim_lead").collect()) == before


def test_risk_from_stored_counts_equals_risk_of_the_fact(spark):
    wh, accounts = Warehouse.new(spark, "counts"), spark.createDataFrame([], ACCOUNTS)
    for day in (4, 5, 7):
        landing.load_landed(feed_frame(spark, FILES), wh, [run(day)])
        build_star(wh, accounts)
        if day == 5:  # as after a build that stopped before it stored its counts
            wh.overwrite("fct_day_counts", wh.read("fct_day_counts").limit(1))
        write_daily_risk(wh)
        expected = risk_scores(wh.read("fct_agent_events"))
        assert sorted(wh.read("fct_daily_risk_scores").collect()) == sorted(expected.collect())
    versions = wh.read("fct_daily_risk_scores").inputFiles()
    write_daily_risk(wh)
    assert wh.read("fct_daily_risk_scores").inputFiles() == versions


PROGRAM = """
import sys
from funnelhouse.session import build_session
from funnelhouse.sources.tables import Warehouse
from funnelhouse.streaming.ingest import ingest_stream
spark = build_session(master="local[2]", shuffle_partitions=2)
wh = Warehouse.new(spark, "zone")
ingest_stream(spark, sys.argv[1], wh, wh.path("_checkpoint"), max_files_per_trigger=1).awaitTermination()
print("staged", sorted(r.event_id for r in wh.read("stg_events").collect()), bool(spark.sparkContext.getCheckpointDir()))
"""


def test_counting_files_is_spread_over_tasks(spark, monkeypatch):
    plans, append = {}, Warehouse.append

    def noted(wh, name, rows):
        plans[name] = rows._jdf.queryExecution().toString()
        append(wh, name, rows)

    monkeypatch.setattr(Warehouse, "append", noted)
    landing.load_landed(feed_frame(spark, FILES[:1]), Warehouse.new(spark, "spread"), [run(5)])
    assert "landed_files" in plans and not [name for name, plan in plans.items() if "Repartition 1, false" in plan]


def test_a_build_reads_new_events_from_their_files(spark):
    wh = Warehouse.new(spark, "build-input")
    accounts = spark.createDataFrame([], ACCOUNTS)
    for day, files in [(5, FILES[:1]), (7, FILES)]:
        landing.load_landed(feed_frame(spark, files), wh, [run(day)])
        pending = pending_files(wh)
        events = new_events(wh, pending)
        # Neither copied nor joined with the facts, since none of them is stored yet.
        assert sorted(events.inputFiles()) == pending and "Join" not in events._jdf.queryExecution().toString()
        build_star(wh, accounts)
    # A build that stopped before it recorded its files meets its own facts again.
    assert new_events(wh, wh.read("stg_events").inputFiles()).count() == 0
