"""Small landed feeds built inside tests (ids, leads and campaigns are made up)."""

from __future__ import annotations

import datetime as dt

from funnelhouse.schemas import FEED

FIELDS = ["event_id", "event_timestamp", "lead_id", "campaign_id", "event_type", "agent_id"]

# A first landing file of made-up events with a reused id, missing leads and an unknown type.
FILE_1 = [
    ("e01", "2024-01-01 09:00:00", "L1", "C_A", "INVITE_SENT"),
    ("e02", "2024-01-01 09:30:00", "L2", "C_B", "INVITE_SENT"),
    ("e03", "2024-01-01 10:00:00", "", "C_A", "INVITE_SENT"),
    ("e04", "2024-01-01 12:00:00", "L1", "C_A", "INVITE_ACCEPTED"),
    ("e01", "2024-01-01 14:00:00", "L1", "C_A", "MESSAGE_SENT"),
    ("e03", "2024-01-02 09:00:00", "L3", None, "INVITE_SENT"),
    ("e05", "2024-01-02 14:00:00", "L1", "C_A", "MESSAGE_SENT"),
    ("e06", "2024-01-02 17:00:00", "L1", "C_A", "REPLY_RECEIVED"),
    ("e07", "2024-01-02 18:00:00", "L2", "C_B", "PROFILE_VIEWED"),
    ("e02", "2024-01-03 08:00:00", "L2", "C_B", "GHOSTED"),
    ("e08", "2024-01-03 09:00:00", None, "C_B", "INVITE_SENT"),
]

# Rows appended later: one equal to the mark, a late one, a new one and a reused id.
FILE_3 = [
    ("e10", "2024-01-03 08:00:00", "L2", "C_B", "INVITE_ACCEPTED"),
    ("e11", "2024-01-02 20:00:00", "L3", "C_A", "INVITE_ACCEPTED"),
    ("e12", "2024-01-04 10:00:00", "L5", "C_C", "INVITE_SENT"),
    ("e01", "2024-01-04 11:00:00", "L5", "C_C", "INVITE_ACCEPTED"),
]


def feed_rows(files: list[tuple[str, dt.datetime, list[tuple]]], agent: str = "agt-1"):
    rows = []
    for name, landed, lines in files:
        for i, line in enumerate(lines, start=1):
            fields = list(line) + [agent] if len(line) == 5 else list(line)
            trailing = fields[6] if len(fields) > 6 else None
            rows.append(tuple(fields[:6]) + (name, i, landed, trailing))
    return rows


def feed_frame(spark, files, agent: str = "agt-1"):
    return spark.createDataFrame(feed_rows(files, agent), FEED)
