"""Column expressions shared by the operators (all built-in Spark functions)."""

from funnelhouse.functions.feed import (EVENT_FIELDS, FUNNEL_TYPES, NULL_LIKE_LEAD_IDS,
                                        STAGE_RANKS, event_time, rejection_reason,
                                        stage_rank)
from funnelhouse.functions.scoring import (RISK_BANDS, hours_between, quality_score,
                                           rate, risk_columns)

__all__ = ["EVENT_FIELDS", "FUNNEL_TYPES", "NULL_LIKE_LEAD_IDS", "STAGE_RANKS",
           "event_time", "rejection_reason", "stage_rank", "RISK_BANDS", "hours_between",
           "quality_score", "rate", "risk_columns"]
