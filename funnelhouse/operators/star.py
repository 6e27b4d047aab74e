"""Star-schema operators: dimension members, surrogate-key lookups and fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.operators.keys import assign_dense_keys, max_key, packed_id, unpacked_id
from funnelhouse.operators.merge import new_rows
from funnelhouse.functions.feed import ntz

# Open end of a current dimension version.
OPEN_END = "9999-12-31 23:59:59"
# Segment of a lead before any known change.
DEFAULT_SEGMENT = "Unknown"


def date_key(ts: str = "event_timestamp"):
    """Integer date key ``yyyyMMdd`` of a zoneless timestamp."""
    d = F.to_date(F.col(ts))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def dim_agent_rows(accounts: DataFrame, existing: DataFrame) -> DataFrame:
    """Registry agents not stored yet, keyed above the stored maximum in ``agent_id`` order."""
    fresh = new_rows(existing, accounts.select(
        "agent_id", "agent_name", "account_age_tier",
        F.col("daily_invite_limit").cast("int"), F.col("daily_message_limit").cast("int")), ["agent_id"])
    return assign_dense_keys(fresh, "agent_sk", ["agent_id"], max_key(existing, "agent_sk"))


def dim_campaign_rows(staging: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct non-null staged campaign ids not stored yet; the name is the id, status ACTIVE."""
    ids = staging.filter(F.col("campaign_id").isNotNull()).select("campaign_id").distinct()
    fresh = new_rows(existing, ids, ["campaign_id"]).select(
        "campaign_id", F.col("campaign_id").alias("campaign_name"), F.lit("ACTIVE").alias("status"))
    return assign_dense_keys(fresh, "campaign_sk", ["campaign_id"], max_key(existing, "campaign_sk"))


def first_seen_leads(staging: DataFrame) -> DataFrame:
    """Each staged lead with the time of its earliest staged event."""
    return (staging.filter(F.col("lead_id").isNotNull())
            .groupBy(packed_id("lead_id").alias("_lead")).agg(F.min("event_timestamp").alias("valid_from"))
            .select(unpacked_id("_lead").alias("lead_id"), "valid_from"))


def dim_lead_rows(staging: DataFrame, existing: DataFrame, last_key: int | None = None) -> DataFrame:
    """Leads not stored yet (matched on ``lead_id`` alone), one current version each.

    Keys continue above ``last_key``, by default the greatest stored one.
    """
    fresh = new_rows(existing, first_seen_leads(staging), ["lead_id"]).select(
        "lead_id", F.lit(DEFAULT_SEGMENT).alias("target_segment"), "valid_from",
        ntz(OPEN_END).alias("valid_to"), F.lit(True).alias("is_current"))
    start = max_key(existing, "lead_sk") if last_key is None else last_key
    return assign_dense_keys(fresh, "lead_sk", ["valid_from", "lead_id"], start)


def first_versions(dim_lead: DataFrame) -> DataFrame:
    """Each lead's packed id with the key of its first version, which later segment changes never remove."""
    return dim_lead.groupBy(packed_id("lead_id").alias("_lead")).agg(F.min_by("lead_sk", "valid_from").alias("lead_sk"))


def dim_date_rows(staging: DataFrame, existing: DataFrame) -> DataFrame:
    """Calendar dates of staged events not stored yet, with their parts and weekday."""
    dates = (staging.filter(F.col("event_timestamp").isNotNull())
             .select(F.to_date("event_timestamp").alias("full_date")).distinct()
             .select((F.year("full_date") * 10000 + F.month("full_date") * 100
                      + F.dayofmonth("full_date")).cast("int").alias("date_sk"),
                     "full_date", F.year("full_date").alias("year"), F.month("full_date").alias("month"),
                     F.dayofmonth("full_date").alias("day"),
                     F.date_format("full_date", "EEEE").alias("day_of_week")))
    return new_rows(existing, dates, ["date_sk"])


def fact_rows(events: DataFrame, dim_lead: DataFrame, dim_campaign: DataFrame,
              dim_agent: DataFrame, existing: DataFrame) -> DataFrame:
    """Fact rows for staged events that the fact lacks, natural keys swapped for surrogate keys.

    ``events`` must already exclude stored event ids (see ``new_rows``); keys
    continue above the stored maximum. Unmatched keys stay null. A fact names its lead by the
    key of the first version; ``history.as_of_versions`` finds the one valid at its time. The dimension
    joins are left joins; AQE broadcasts a dimension only when its measured
    size is below the broadcast threshold.
    """
    leads = first_versions(dim_lead)
    campaigns = dim_campaign.select("campaign_id", "campaign_sk")
    agents = dim_agent.select("agent_id", "agent_sk")
    # The lead join shuffles the events, so the smaller dimensions come first, their ids stay behind and the others are packed.
    joined = (events.join(campaigns, "campaign_id", "left").join(agents, "agent_id", "left")
              .select(packed_id("event_id").alias("_event"), packed_id("lead_id").alias("_lead"), "campaign_sk", "agent_sk",
                      "event_type", "event_timestamp")
              .join(leads, "_lead", "left"))
    rows = joined.select(unpacked_id("_event").alias("event_id"), date_key().alias("date_sk"), "lead_sk", "campaign_sk",
                         "agent_sk", "event_type", "event_timestamp")
    keyed = assign_dense_keys(rows, "event_sk", ["event_timestamp", "event_id"], max_key(existing, "event_sk"))
    return keyed.select("event_sk", "event_id", "date_sk", "lead_sk", "campaign_sk", "agent_sk",
                        "event_type", "event_timestamp")
