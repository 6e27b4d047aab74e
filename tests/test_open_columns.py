"""Queries with run-specific ids or times, checked on their fixed columns against SQL over the feed."""

import json
import os

import duckdb
import pytest

from funnelhouse.plans import ingest_queries, quality_queries
from funnelhouse.plans.reference_sql import model_ctes

TABLES = ["outreach_feed", "agent_accounts", "campaigns", "segment_changes"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


def sql(con, body):
    ctes = "\n".join(line for line in model_ctes().splitlines() if not line.startswith("--"))
    return con.execute("WITH " + ctes.strip() + "\n" + body).fetchall()


def test_dead_letters_fixed_columns(spark, sf001, duck):
    got = {(r.landing_file, r.line_no): r for r in ingest_queries.dead_letters(spark, sf001).collect()}
    expected = sql(duck, """SELECT landing_file, line_no, reason, event_id, event_timestamp, lead_id, campaign_id,
                                   event_type, agent_id FROM feed_r WHERE reason IS NOT NULL""")
    assert len(got) == len(expected)
    ids = {r.dlq_id for r in got.values()}
    assert len(ids) == len(got)
    for row in expected:
        stored = got[(row[0], row[1])]
        assert stored.reason == row[2] and stored.run_id == "run-0001"
        payload = json.loads(stored.payload)
        assert list(payload) == ["event_id", "event_timestamp", "lead_id", "campaign_id", "event_type", "agent_id"]
        assert tuple(payload.values()) == tuple(row[3:])


def test_run_audit_counters(spark, sf001, duck):
    runs = {r.run_id: r for r in ingest_queries.run_audit(spark, sf001).collect()}
    counts = sql(duck, """, wa AS (SELECT max(event_time) FILTER (WHERE reason IS NULL) AS w FROM feed_r
                                WHERE landed_at <= TIMESTAMP '2025-10-15 00:00:00'),
                          wb AS (SELECT greatest((SELECT w FROM wa), max(event_time) FILTER (WHERE reason IS NULL)) AS w
                                 FROM feed_r WHERE event_time > (SELECT w FROM wa))
        SELECT (SELECT count(*) FROM feed_r WHERE landed_at <= TIMESTAMP '2025-10-15 00:00:00'),
               (SELECT count(*) FILTER (WHERE reason IS NOT NULL) FROM feed_r WHERE landed_at <= TIMESTAMP '2025-10-15 00:00:00'),
               (SELECT count(*) FROM feed_r WHERE event_time IS NULL OR event_time > (SELECT w FROM wa)),
               (SELECT count(*) FILTER (WHERE reason IS NOT NULL) FROM feed_r WHERE event_time IS NULL OR event_time > (SELECT w FROM wa)),
               (SELECT count(*) FROM feed_r WHERE event_time IS NULL OR event_time > (SELECT w FROM wb)),
               (SELECT count(*) FILTER (WHERE reason IS NOT NULL) FROM feed_r WHERE event_time IS NULL OR event_time > (SELECT w FROM wb))""")[0]
    assert (runs["run-a"].rows_read, runs["run-a"].rows_rejected) == counts[0:2]
    assert (runs["run-b"].rows_read, runs["run-b"].rows_rejected) == counts[2:4]
    assert (runs["run-c"].rows_read, runs["run-c"].rows_rejected, runs["run-c"].rows_inserted) == counts[4:6] + (0,)
    staged = ingest_queries.ingest_rerun_restart(spark, sf001)
    assert runs["run-a"].rows_inserted + runs["run-b"].rows_inserted == staged.count()
    for r in runs.values():
        assert r.status == "SUCCESS" and r.pipeline == "event_ingestion" and r.end_time >= r.start_time


def test_alerts_rows(spark, sf001):
    rows = quality_queries.alerts(spark, sf001).collect()
    kinds = sorted((r.run_id, r.alert_type) for r in rows)
    card = quality_queries.dq_scorecard(spark, sf001).first()
    expected = [("dq-0002", "DQ_THRESHOLD_BREACH"), ("run-x", "PIPELINE_CRASH")]
    if card.composite_score < 95.0:
        expected.append(("dq-0001", "DQ_THRESHOLD_BREACH"))
    assert kinds == sorted(expected)
    crash = [r for r in rows if r.alert_type == "PIPELINE_CRASH"][0]
    assert crash.details and crash.alert_time is not None
