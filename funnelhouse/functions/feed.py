"""Expressions over raw feed text: timestamp parsing, validation and funnel stages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six event fields of a landed line, in file order.
EVENT_FIELDS = ["event_id", "event_timestamp", "lead_id", "campaign_id", "event_type", "agent_id"]

# The five funnel event types, compared as exact text.
FUNNEL_TYPES = ["INVITE_SENT", "INVITE_ACCEPTED", "MESSAGE_SENT", "REPLY_RECEIVED", "GHOSTED"]

# Funnel stage of each event type; reply and ghost are both final.
STAGE_RANKS = {"INVITE_SENT": 1, "INVITE_ACCEPTED": 2, "MESSAGE_SENT": 3,
               "REPLY_RECEIVED": 4, "GHOSTED": 4}

# Lead ids that a pandas CSV reader turns into missing values (exact text).
NULL_LIKE_LEAD_IDS = ["NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "<NA>"]

# Event time text: date, space, time, optional 1-6 digit fraction; nothing else.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

REASON_MALFORMED = "Malformed row"
REASON_MISSING_LEAD = "Missing lead_id"
REASON_MISSING_EVENT = "Missing event_id"
REASON_BAD_TIME = "Invalid event_timestamp"


def event_time(text: str | Column = "event_timestamp") -> Column:
    """Zoneless event time, or null unless the text is a real date and time in the exact form."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def rejection_reason(parsed_time: Column) -> Column:
    """First failing validation rule of a landed line, or null when the line is valid."""
    lead = F.col("lead_id")
    event = F.col("event_id")
    return (F.when(F.col("trailing_fields").isNotNull(), F.lit(REASON_MALFORMED))
            .when(lead.isNull() | (lead == "") | lead.isin(NULL_LIKE_LEAD_IDS), F.lit(REASON_MISSING_LEAD))
            .when(event.isNull() | (event == ""), F.lit(REASON_MISSING_EVENT))
            .when(parsed_time.isNull(), F.lit(REASON_BAD_TIME)))


def stage_rank(event_type: str | Column = "event_type") -> Column:
    """Funnel stage of an event type; null for unknown and null types."""
    event_type = F.col(event_type) if isinstance(event_type, str) else event_type
    expr = None
    for name, rank in STAGE_RANKS.items():
        expr = (F.when(event_type == name, F.lit(rank)) if expr is None
                else expr.when(event_type == name, F.lit(rank)))
    return expr


def type_count(event_type: str, column: str = "event_type") -> Column:
    """Rows whose type is exactly ``event_type``."""
    return F.count_if(F.col(column) == event_type)


def ntz(value) -> Column:
    """A zoneless timestamp literal from a naive ``datetime`` (or its text), independent of
    both the Python process's and the session's time zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
