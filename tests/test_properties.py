"""Properties of incremental loading on generated in-order feeds."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from funnelhouse.plans import ingest as ing
from funnelhouse.sources.tables import Warehouse
from tests.feeds import feed_frame

START = dt.datetime(2024, 1, 1)
NOW = dt.datetime(2024, 3, 1)
STAGED = ["event_id", "event_timestamp", "lead_id", "campaign_id", "event_type", "agent_id"]
TYPES = ["INVITE_SENT", "INVITE_ACCEPTED", "MESSAGE_SENT", "REPLY_RECEIVED", "GHOSTED", "PROFILE_VIEWED"]

# Generated lines: an id drawn from a small pool (so ids repeat), a lead that may be missing,
# and a type; times rise with line order, so the feed arrives in event-time order.
line = st.tuples(st.integers(0, 8), st.sampled_from(["L1", "L2", "L3", "", None, "NA"]),
                 st.sampled_from(TYPES), st.booleans())


def build(lines, files):
    out, minute = [], 0
    per_file = max(1, len(lines) // files)
    for f in range(files):
        chunk = lines[f * per_file:(f + 1) * per_file] if f < files - 1 else lines[f * per_file:]
        rows = []
        for event, lead, kind, bad_time in chunk:
            minute += 7
            stamp = "junk" if bad_time and event == 0 else (START + dt.timedelta(minutes=minute)).isoformat(sep=" ")
            rows.append((f"e{event}", stamp, lead, "C1", kind))
        landed = START + dt.timedelta(minutes=minute + 1)
        out.append((f"in/{f:02d}.csv", landed, rows))
    return out


def staged(wh):
    return sorted(tuple(r) for r in wh.read("stg_events").select(STAGED).collect())


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=4, max_size=30), split=st.integers(1, 3))
def test_split_load_equals_single_load_and_rerun_is_noop(spark, lines, split):
    files = build(lines, 4)
    feed = feed_frame(spark, files)
    whole = Warehouse.new(spark, "prop-whole")
    ing.run_ingest(feed, whole, "one", NOW)
    parts = Warehouse.new(spark, "prop-parts")
    cutoff = files[split - 1][1]
    ing.run_ingest(feed, parts, "first", NOW, cutoff=cutoff)
    ing.run_ingest(feed, parts, "second", NOW)
    assert staged(parts) == staged(whole)
    before = staged(whole)
    rerun = ing.run_ingest(feed, whole, "again", NOW)
    assert rerun.rows_inserted == 0 and staged(whole) == before
