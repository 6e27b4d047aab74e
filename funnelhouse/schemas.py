"""Schemas of the feed and of every stored table."""

from __future__ import annotations

from pyspark.sql import types as T

# Flat column types used by the tables.
_TYPES = {
    "STRING": T.StringType(), "BIGINT": T.LongType(), "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(), "BOOLEAN": T.BooleanType(), "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(), "TIMESTAMP": T.TimestampType(),
}


def struct(ddl: str) -> T.StructType:
    """A nullable flat schema from ``"name TYPE, name TYPE, ..."`` (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind.upper()], True))
    return T.StructType(fields)

FEED = struct(
    "event_id STRING, event_timestamp STRING, lead_id STRING, campaign_id STRING, "
    "event_type STRING, agent_id STRING, landing_file STRING, line_no BIGINT, "
    "landed_at TIMESTAMP_NTZ, trailing_fields STRING")

STAGING = struct(
    "event_id STRING, event_timestamp TIMESTAMP_NTZ, lead_id STRING, campaign_id STRING, "
    "event_type STRING, agent_id STRING, run_id STRING, ingested_at TIMESTAMP_NTZ")

DEAD_LETTERS = struct(
    "dlq_id STRING, landing_file STRING, line_no BIGINT, run_id STRING, payload STRING, "
    "reason STRING, created_at TIMESTAMP_NTZ")

# Append-only log; the current watermark of a pipeline is its latest row.
WATERMARKS = struct(
    "pipeline STRING, last_watermark TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ")

# Append-only log; a run's state is its latest row.
PIPELINE_RUNS = struct(
    "run_id STRING, pipeline STRING, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, "
    "rows_read BIGINT, rows_inserted BIGINT, rows_rejected BIGINT, status STRING, "
    "error_msg STRING, logged_at TIMESTAMP_NTZ")

DIM_DATE = struct(
    "date_sk INT, full_date DATE, year INT, month INT, day INT, day_of_week STRING")

DIM_AGENT = struct(
    "agent_sk BIGINT, agent_id STRING, agent_name STRING, account_age_tier STRING, "
    "daily_invite_limit INT, daily_message_limit INT")

DIM_CAMPAIGN = struct(
    "campaign_sk BIGINT, campaign_id STRING, campaign_name STRING, status STRING")

DIM_LEAD = struct(
    "lead_sk BIGINT, lead_id STRING, target_segment STRING, valid_from TIMESTAMP_NTZ, "
    "valid_to TIMESTAMP_NTZ, is_current BOOLEAN")

FACT_EVENTS = struct(
    "event_sk BIGINT, event_id STRING, date_sk INT, lead_sk BIGINT, campaign_sk BIGINT, "
    "agent_sk BIGINT, event_type STRING, event_timestamp TIMESTAMP_NTZ")

DQ_HISTORY = struct(
    "dq_run_id STRING, run_timestamp TIMESTAMP_NTZ, total_records BIGINT, "
    "score_uniqueness DOUBLE, score_completeness DOUBLE, score_validity DOUBLE, "
    "score_timeliness DOUBLE, score_referential_integrity DOUBLE, composite_score DOUBLE, "
    "status STRING")

DAILY_RISK = struct(
    "date_sk INT, total_invites BIGINT, total_messages BIGINT, acceptance_rate DOUBLE, "
    "reply_rate DOUBLE, ghosting_rate DOUBLE, rolling_7d_acceptance_avg DOUBLE, "
    "rolling_7d_acceptance_std DOUBLE, z_score_acceptance DOUBLE, composite_risk_score INT, "
    "recommended_invite_limit INT, recommended_message_limit INT, risk_status STRING")

ALERTS = struct(
    "run_id STRING, alert_type STRING, details STRING, alert_time TIMESTAMP_NTZ")

# The streamed tables are logs of changes; the current row of a key is its latest.
STREAM_DAILY_COUNTS = struct(
    "agent_id STRING, event_date DATE, events BIGINT, invites BIGINT, accepts BIGINT, "
    "messages BIGINT, replies BIGINT, ghosted BIGINT, logged_at TIMESTAMP_NTZ")

STREAM_LEAD_STATES = struct(
    "lead_id STRING, state STRING, stage INT, reached_at TIMESTAMP_NTZ, event_id STRING, "
    "logged_at TIMESTAMP_NTZ")

AGENT_RISK = struct(
    "agent_sk BIGINT, date_sk INT, total_invites BIGINT, total_messages BIGINT, acceptance_rate DOUBLE, "
    "reply_rate DOUBLE, ghosting_rate DOUBLE, rolling_7d_acceptance_avg DOUBLE, "
    "rolling_7d_acceptance_std DOUBLE, z_score_acceptance DOUBLE, composite_risk_score INT, "
    "recommended_invite_limit INT, recommended_message_limit INT, risk_status STRING, "
    "logged_at TIMESTAMP_NTZ")

# One row per landed file that a load has read; its counts never change.
LANDED_FILES = struct(
    "landing_file STRING, landed_at TIMESTAMP_NTZ, run_id STRING, rows_read BIGINT, rows_rejected BIGINT, "
    "rows_inserted BIGINT, first_event_time TIMESTAMP_NTZ, last_event_time TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ")

# What became of each dead letter that a replay checked again; rejected ones stay open.
SETTLED_LETTERS = struct(
    "dlq_id STRING, landing_file STRING, line_no BIGINT, event_id STRING, event_timestamp TIMESTAMP_NTZ, "
    "outcome STRING, reason STRING, run_id STRING, settled_at TIMESTAMP_NTZ")

# Facts that each star build added, counted per day and type; a day's counts are the sum over builds.
DAY_COUNTS = struct(
    "build_id STRING, date_sk INT, invites BIGINT, accepts BIGINT, messages BIGINT, replies BIGINT, "
    "ghosted BIGINT, other_events BIGINT")

# Invites and messages that each micro-batch staged, per account, day and type.
SEND_COUNTS = struct("agent_id STRING, day DATE, event_type STRING, sends BIGINT, epoch BIGINT")

# The event that first took an account over its daily cap.
CAP_ALERTS = struct(
    "agent_id STRING, day DATE, event_type STRING, daily_limit INT, event_id STRING, landing_file STRING, landed_at TIMESTAMP_NTZ")

# Greatest key that a table ever held, so the key of a removed row isn't used again.
KEY_MARKS = struct("table_name STRING, last_key BIGINT")

# Staging files whose rows a star build has already turned into facts.
BUILT_FILES = struct("file STRING, built_at TIMESTAMP_NTZ")

# Folders of the versions that replaced a table; the highest version is current.
TABLE_VERSIONS = struct("table_name STRING, version BIGINT, folder STRING")

TABLES = {
    "built_files": BUILT_FILES,
    "landed_files": LANDED_FILES,
    "settled_letters": SETTLED_LETTERS,
    "fct_day_counts": DAY_COUNTS,
    "key_marks": KEY_MARKS,
    "send_counts": SEND_COUNTS,
    "cap_alerts": CAP_ALERTS,
    "stage_runs": PIPELINE_RUNS,
    "agent_day_counts": STREAM_DAILY_COUNTS,
    "stream_daily_counts": STREAM_DAILY_COUNTS,
    "stream_lead_states": STREAM_LEAD_STATES,
    "agent_risk_scores": AGENT_RISK,
    "stg_events": STAGING,
    "dead_letter_queue": DEAD_LETTERS,
    "watermarks": WATERMARKS,
    "pipeline_runs": PIPELINE_RUNS,
    "dim_date": DIM_DATE,
    "dim_agent": DIM_AGENT,
    "dim_campaign": DIM_CAMPAIGN,
    "dim_lead": DIM_LEAD,
    "fct_agent_events": FACT_EVENTS,
    "dq_results_history": DQ_HISTORY,
    "fct_daily_risk_scores": DAILY_RISK,
    "alerts": ALERTS,
}

# Keys of the tables that are logs of changes.
LOG_KEYS = {
    "pipeline_runs": ["run_id"],
    "stage_runs": ["run_id", "pipeline"],
    "watermarks": ["pipeline"],
    "agent_day_counts": ["agent_id", "event_date"],
    "stream_daily_counts": ["agent_id", "event_date"],
    "stream_lead_states": ["lead_id"],
    "agent_risk_scores": ["agent_sk", "date_sk"],
}

# Column defaults used when a writer omits the column (anything else defaults to null).
DEFAULTS = {
    "pipeline_runs": {"rows_read": 0, "rows_inserted": 0, "rows_rejected": 0},
    "dim_campaign": {"status": "ACTIVE"},
    "dim_lead": {"target_segment": "Unknown", "valid_to": "9999-12-31 23:59:59", "is_current": True},
}
