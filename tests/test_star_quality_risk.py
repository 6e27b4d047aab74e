"""Star schema keys, quality scores, risk bands and lead history on hand-worked inputs."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelhouse.operators import quality as q
from funnelhouse.operators import risk as r
from funnelhouse.operators.history import apply_segment_changes
from funnelhouse.operators.keys import assign_dense_keys, packed_id, unpacked_id
from funnelhouse.operators.star import first_seen_leads
from funnelhouse.plans import ingest as ing
from funnelhouse.plans.star import build_star
from funnelhouse.schemas import DIM_LEAD, FACT_EVENTS
from funnelhouse.sources.feed import read_feed, read_table
from funnelhouse.sources.tables import Warehouse
from tests.feeds import FILE_1, FILE_3, feed_frame

T = dt.datetime


def test_rebuild_adds_nothing_and_new_keys_go_above(spark, sf0001):
    wh = Warehouse.new(spark, "star")
    feed = read_feed(spark, sf0001)
    accounts = read_table(spark, sf0001, "agent_accounts")
    ing.run_ingest(feed.filter(F.col("landed_at") < T(2025, 10, 20)), wh, "a", T(2025, 10, 20))
    build_star(wh, accounts)
    first = {name: sorted(wh.read(name).collect()) for name in
             ["dim_lead", "dim_campaign", "dim_agent", "dim_date", "fct_agent_events"]}
    build_star(wh, accounts)
    for name, rows in first.items():
        assert sorted(wh.read(name).collect()) == rows, name
    ing.backfill(feed, wh, "b", T(2025, 12, 20))
    build_star(wh, accounts)
    fact = wh.read("fct_agent_events")
    old = {row.event_id: row.event_sk for row in first["fct_agent_events"]}
    now = {row.event_id: row.event_sk for row in fact.collect()}
    assert all(now[k] == v for k, v in old.items())
    new_keys = sorted(v for k, v in now.items() if k not in old)
    assert new_keys == list(range(len(old) + 1, len(now) + 1))
    assert fact.groupBy("event_id").count().filter("count > 1").count() == 0


def test_dense_keys_equal_row_number(spark, sf001):
    staged = ing.ops.validate(read_feed(spark, sf001)).filter("is_valid").select("event_id", "landing_file",
                                                                                 "line_no")
    keyed = assign_dense_keys(staged.repartition(7), "k", ["landing_file", "line_no"], start=10)
    expected = staged.withColumn("k", F.row_number().over(Window.orderBy("landing_file", "line_no")) + 10)
    assert sorted(keyed.collect()) == sorted(expected.select(*keyed.columns).collect())


def test_packed_ids_are_short_and_unpack_to_the_same_text(spark):
    uuid = "0f8fad5b-d9cb-469f-a165-70867728950e"
    # Made-up ids, some of them nearly a UUID or as long as a packed one.
    ids = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "sixteen letters.", "", " ", "é", "\0" * 16, None]
    packed = spark.createDataFrame([(i,) for i in ids], "id string").select("id", packed_id("id").alias("packed"))
    rows = packed.select("id", "packed", unpacked_id("packed").alias("back")).collect()
    assert [r.back for r in rows] == ids
    assert len({r.packed and bytes(r.packed) for r in rows}) == len(ids)
    assert [r.id for r in rows if r.packed and len(r.packed) == 16] == [uuid]


def test_leads_are_shuffled_by_packed_ids(spark):
    events = spark.createDataFrame([("e1", "0f8fad5b-d9cb-469f-a165-70867728950e", T(2024, 1, 1)), ("e2", "L2", T(2024, 1, 2))],
                                   "event_id string, lead_id string, event_timestamp timestamp_ntz")
    [shuffled] = [line for line in first_seen_leads(events)._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert "lead_id" not in shuffled
    assert sorted(r.lead_id for r in first_seen_leads(events).collect()) == ["0f8fad5b-d9cb-469f-a165-70867728950e", "L2"]


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT_EVENTS)


def _clean_rows(n=20):
    return [(i, f"e{i}", 20240101, 1, 1, 1, "INVITE_SENT", T(2024, 1, 1, 9)) for i in range(1, n + 1)]


def _card(spark, rows, leads=(1,)):
    dim = spark.createDataFrame([(k, f"L{k}", "Unknown", T(2024, 1, 1), T(9999, 12, 31, 23, 59, 59), True)
                                 for k in leads], DIM_LEAD)
    return q.scorecard(_fact(spark, rows), dim, T(2024, 2, 1)).first()


def test_quality_scores_on_damaged_facts(spark):
    clean = _card(spark, _clean_rows())
    assert clean.composite_score == 100.0 and clean.status == "PASS"
    rows = _clean_rows()
    for i in range(6):
        rows[i] = rows[i][:6] + ("invite_sent",) + rows[i][7:]
    six = _card(spark, rows)
    assert six.score_validity == 70.0 and abs(six.composite_score - 94.0) < 1e-9 and six.status == "FAIL"
    rows = _clean_rows()
    rows[0] = rows[0][:1] + ("e2",) + rows[0][2:]           # a repeated id
    rows[1] = rows[1][:3] + (None,) + rows[1][4:]           # a null lead
    rows[2] = rows[2][:3] + (7,) + rows[2][4:]              # dangling leads
    rows[3] = rows[3][:3] + (8,) + rows[3][4:]
    rows[4] = rows[4][:4] + (None,) + rows[4][5:]           # a null campaign
    rows[5] = rows[5][:6] + ("PROFILE_VIEWED",) + rows[5][7:]
    for i in range(6, 10):
        rows[i] = rows[i][:7] + (T(2024, 3, 1),)
    card = _card(spark, rows)
    assert (card.score_uniqueness, card.score_referential_integrity, card.score_validity,
            card.score_completeness, card.score_timeliness) == (95.0, 85.0, 95.0, 90.0, 80.0)
    assert abs(card.composite_score - 90.0) < 1e-9 and card.status == "FAIL"
    assert _card(spark, []) is None


# Daily counts (invites, accepts, messages, replies, ghosted) of a hand-worked series.
SERIES = {20240101: (0, 0, 0, 0, 1), 20240102: (10, 8, 4, 1, 0), 20240103: (10, 8, 4, 2, 1),
          20240104: (10, 2, 0, 1, 0), 20240105: (0, 3, 2, 0, 3), 20240106: (10, 3, 5, 1, 1),
          20240107: (10, 12, 5, 0, 0), 20240120: (10, 6, 0, 0, 0), 20240121: (10, 4, 0, 0, 0)}
TYPES = ["INVITE_SENT", "INVITE_ACCEPTED", "MESSAGE_SENT", "REPLY_RECEIVED", "GHOSTED"]


def _series_fact(spark):
    rows, n = [], 0
    for day, counts in SERIES.items():
        for t, c in zip(TYPES, counts):
            for _ in range(c):
                n += 1
                rows.append((n, f"e{n}", day, 1, 1, 1, t, T(2024, 1, 1)))
    return _fact(spark, rows)


def test_risk_bands_and_variants(spark):
    scores = {row.date_sk: row for row in r.risk_scores(_series_fact(spark)).collect()}
    assert scores[20240101].z_score_acceptance == 0.0 and scores[20240101].composite_risk_score == 15
    assert abs(scores[20240104].z_score_acceptance - (-2.666667)) < 1e-6
    assert scores[20240104].risk_status == "CRITICAL: Acceptance Collapse"
    assert scores[20240105].z_score_acceptance is None and scores[20240105].acceptance_rate == 0.0
    assert scores[20240106].composite_risk_score == 50 and scores[20240106].recommended_invite_limit == 25
    assert abs(scores[20240121].rolling_7d_acceptance_avg - 0.583333) < 1e-6
    rated = r.daily_rates(r.daily_counts(_series_fact(spark)))
    calendar = {row.date_sk: row.m for row in
                rated.withColumn("m", F.avg("acceptance_rate").over(r.calendar_days([]))).collect()}
    assert calendar[20240120] == 0.6 and abs(calendar[20240121] - 0.5) < 1e-12


def test_band_edges_use_unrounded_z(spark):
    def day2(rates):
        rows, n = [], 0
        for day, rate in zip([20240101, 20240102], rates):
            accepts = round(rate * 10)
            for t, c in [("INVITE_SENT", 10), ("INVITE_ACCEPTED", accepts)]:
                for _ in range(c):
                    n += 1
                    rows.append((n, f"e{n}", day, 1, 1, 1, t, T(2024, 1, 1)))
        out = {row.date_sk: row for row in r.risk_scores(_fact(spark, rows)).collect()}
        return out[20240102].composite_risk_score
    assert day2([0.3, 0.0]) == 15
    assert day2([0.6, 0.0]) == 50
    assert day2([0.8, 0.5]) == 50


def test_lead_history_versions(spark):
    dim = spark.createDataFrame([(1, "L1", "Unknown", T(2024, 1, 1), T(9999, 12, 31, 23, 59, 59), True)],
                                DIM_LEAD)
    changes = spark.createDataFrame([
        ("L1", "Engineer", T(2024, 1, 5), "crm_sync", T(2024, 1, 5)),
        ("L1", "Engineer", T(2024, 1, 7), "crm_sync", T(2024, 1, 7)),
        ("L1", "Manager", T(2024, 1, 9), "crm_sync", T(2024, 1, 9)),
        ("L1", "Manager", T(2024, 1, 9), "crm_sync", T(2024, 1, 9)),
        ("L9", "Founder", T(2024, 1, 9), "manual_edit", T(2024, 1, 9)),
    ], "lead_id string, target_segment string, changed_at timestamp_ntz, source string, recorded_at timestamp_ntz")
    out = apply_segment_changes(dim, changes)
    rows = sorted((r.valid_from, r.target_segment, r.valid_to, r.is_current, r.lead_sk) for r in out.collect())
    assert rows == [(T(2024, 1, 1), "Unknown", T(2024, 1, 5), False, 1),
                    (T(2024, 1, 5), "Engineer", T(2024, 1, 9), False, 2),
                    (T(2024, 1, 9), "Manager", T(9999, 12, 31, 23, 59, 59), True, 3)]
    again = apply_segment_changes(out, changes)
    assert sorted(again.collect()) == sorted(out.collect())


def test_first_load_star_counts(spark):
    wh = Warehouse.new(spark, "star-small")
    ing.run_ingest(feed_frame(spark, [("f1.csv", T(2024, 1, 5), FILE_1)]), wh, "run-1", T(2024, 2, 1))
    accounts = spark.createDataFrame([("agt-1", "Agent", "1+ Year", 30, 60, T(2023, 1, 1), True)],
                                     "agent_id string, agent_name string, account_age_tier string, "
                                     "daily_invite_limit int, daily_message_limit int, created_at timestamp_ntz, "
                                     "is_active boolean")
    assert build_star(wh, accounts) == 7
    assert wh.read("dim_campaign").count() == 2 and wh.read("dim_date").count() == 2
    leads = {row.lead_id: row.valid_from for row in wh.read("dim_lead").collect()}
    assert leads == {"L1": T(2024, 1, 1, 9), "L2": T(2024, 1, 1, 9, 30), "L3": T(2024, 1, 2, 9)}
    card = q.scorecard(wh.read("fct_agent_events"), wh.read("dim_lead"), T(2024, 2, 1)).first()
    assert abs(card.score_completeness - 85.714286) < 1e-6 and card.status == "FAIL"
    assert abs(card.composite_score - 94.285714) < 1e-6
    assert FILE_3


def test_build_stopped_before_marking_files_adds_nothing_on_rerun(spark, sf0001):
    wh = Warehouse.new(spark, "star-stop")
    ing.run_ingest(read_feed(spark, sf0001), wh, "a", T(2025, 12, 1))
    accounts = read_table(spark, sf0001, "agent_accounts")
    original = wh.append

    def append(name, df):
        if name == "built_files":
            raise RuntimeError("stopped before recording the consumed files")
        original(name, df)

    wh.append = append
    try:
        build_star(wh, accounts)
    except RuntimeError:
        pass
    wh.append = original
    facts = sorted(wh.read("fct_agent_events").collect())
    assert build_star(wh, accounts) == len(facts)
    assert sorted(wh.read("fct_agent_events").collect()) == facts
    assert {r.file for r in wh.read("built_files").collect()} == set(wh.read("stg_events").inputFiles())
