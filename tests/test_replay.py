"""The one-pass schedule replay equals running the scheduled loads one by one."""

import datetime as dt

import pytest

from funnelhouse.plans import ingest as ing
from funnelhouse.plans.replay import replay_schedule, schedule_length
from funnelhouse.sources.feed import read_feed
from funnelhouse.sources.tables import Warehouse

STAGED = ["event_id", "event_timestamp", "lead_id", "campaign_id", "event_type", "agent_id",
          "run_id", "ingested_at"]


def brute_force(spark, feed, first, every, n_runs):
    wh = Warehouse.new(spark, "brute")
    rows = []
    for k in range(n_runs):
        cutoff = first + k * every
        run_id = "day-" + cutoff.strftime("%Y%m%d")
        r = ing.run_ingest(feed, wh, run_id, cutoff, cutoff=cutoff)
        rows.append((run_id, cutoff, r.watermark_before, r.watermark_after, r.rows_read,
                     r.rows_inserted, r.rows_rejected))
    return wh, rows


@pytest.mark.parametrize("folder_name,first,every", [
    ("odd", dt.datetime(2025, 9, 2), dt.timedelta(days=16)),
    ("sf0.001", dt.datetime(2025, 9, 20), dt.timedelta(days=9)),
])
def test_replay_equals_sequential_runs(spark, folder_name, first, every):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    feed = read_feed(spark, folder)
    n_runs = schedule_length(feed, first, every)
    expected_wh, expected_runs = brute_force(spark, feed, first, every, n_runs)
    wh = Warehouse.new(spark, "replay")
    summary = replay_schedule(feed, wh, first, every)
    got_runs = [tuple(r) for r in summary.collect()]
    assert got_runs == expected_runs
    assert sorted(wh.read("stg_events").select(STAGED).collect()) == \
        sorted(expected_wh.read("stg_events").select(STAGED).collect())
    dlq = ["dlq_id", "landing_file", "line_no", "run_id", "payload", "reason", "created_at"]
    assert sorted(wh.read("dead_letter_queue").select(dlq).collect()) == \
        sorted(expected_wh.read("dead_letter_queue").select(dlq).collect())
    assert ing.current_watermark(wh) == ing.current_watermark(expected_wh)
