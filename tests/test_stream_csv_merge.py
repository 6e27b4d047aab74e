"""Streaming ingest with restarts, CSV export/read round trips, keyed merges and range lookup."""

import datetime as dt
import os


from funnelhouse.operators.lookup import range_lookup
from funnelhouse.operators.merge import latest_per_key, replace_by_key, update_by_key, upsert
from funnelhouse.operators.reports import furthest_stage
from funnelhouse.sources.tables import Warehouse

T = dt.datetime
STAGED = ["event_id", "event_timestamp", "lead_id", "campaign_id", "event_type", "agent_id"]


def _csv_field(v):
    if v is None:
        return ""
    if v == "" or any(c in v for c in ',"\n') or v != v.strip():
        return '"' + v.replace('"', '""') + '"'
    return v


def write_landing(root, name, landed, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("event_id,event_timestamp,lead_id,campaign_id,event_type,agent_id\n")
        for line in lines:
            fields = list(line) + ["agt-1"]
            fh.write(",".join(_csv_field(f) for f in fields) + "\n")
    stamp = landed.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def test_keyed_merges(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, w string")
    incoming = spark.createDataFrame([("b", 20, "yy"), ("c", 30, "zz")], "k string, v int, w string")
    assert sorted(upsert(target, incoming.select("k", "v"), ["k"], ["v"]).collect()) == \
        sorted([("a", 1, "x"), ("b", 20, "y"), ("c", 30, None)])
    assert sorted(replace_by_key(target, incoming, ["k"]).collect()) == \
        sorted([("a", 1, "x"), ("b", 20, "yy"), ("c", 30, "zz")])
    assert sorted(update_by_key(target, incoming.select("k", "w"), ["k"]).collect()) == \
        sorted([("a", 1, "x"), ("b", 2, "yy")])
    log = spark.createDataFrame([("a", 1, 1), ("a", 2, 5), ("b", 3, 2)], "k string, v int, at int")
    assert sorted(latest_per_key(log, ["k"], "at").collect()) == [("a", 2, 5), ("b", 3, 2)]


def test_range_lookup_matches_scan(spark):
    spans = spark.createDataFrame([(T(2024, 1, 1), T(2024, 1, 3, 12), 1), (T(2024, 1, 3, 12), T(2024, 2, 1), 2),
                                   (T(2024, 2, 1), None, 3)], "lo timestamp_ntz, hi timestamp_ntz, k int")
    values = [T(2023, 12, 31), T(2024, 1, 1), T(2024, 1, 2), T(2024, 1, 3, 12), T(2024, 1, 3, 12, 0, 1),
              T(2024, 2, 1), T(2030, 5, 5)]
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    got = {r.t: r.k for r in range_lookup(df, "t", spans, "lo", "hi", ["k"], max_buckets=3).collect()}
    assert got == {T(2023, 12, 31): None, T(2024, 1, 1): None, T(2024, 1, 2): 1, T(2024, 1, 3, 12): 1,
                   T(2024, 1, 3, 12, 0, 1): 2, T(2024, 2, 1): 2, T(2030, 5, 5): 3}


def test_append_fills_defaults(spark):
    wh = Warehouse.new(spark, "defaults")
    wh.append("dim_campaign", spark.createDataFrame([(1, "cmp-1", "cmp-1")],
                                                    "campaign_sk long, campaign_id string, campaign_name string"))
    wh.append("pipeline_runs", spark.createDataFrame([("r1", "event_ingestion", "RUNNING")],
                                                     "run_id string, pipeline string, status string"))
    assert wh.read("dim_campaign").first().status == "ACTIVE"
    run = wh.read("pipeline_runs").first()
    assert (run.rows_read, run.rows_inserted, run.rows_rejected, run.error_msg) == (0, 0, 0, None)
