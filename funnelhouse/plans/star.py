"""Star-schema build: dimensions, then the event fact, all insert-only.

Every table is anti-joined against what is stored, so a rebuild over the same
staging adds nothing and changes no key, and a build after more events were
staged numbers only the new members, above the stored maximum.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.operators import star as ops
from funnelhouse.operators.history import apply_segment_changes
from funnelhouse.operators.keys import max_key
from funnelhouse.operators.merge import new_rows
from funnelhouse.operators.risk import daily_counts
from funnelhouse.plans.ingest import wall_clock
from funnelhouse.sources.tables import Warehouse


def build_dim_agent(wh: Warehouse, accounts: DataFrame) -> None:
    wh.append("dim_agent", ops.dim_agent_rows(accounts, wh.read("dim_agent")))


def build_dim_campaign(wh: Warehouse, staging: DataFrame) -> None:
    wh.append("dim_campaign", ops.dim_campaign_rows(staging, wh.read("dim_campaign")))


def last_lead_key(wh: Warehouse) -> int:
    """Greatest lead key ever stored, also if its version was removed since."""
    marks = wh.read("key_marks").filter(F.col("table_name") == "dim_lead")
    return max(max_key(wh.read("dim_lead"), "lead_sk"), max_key(marks, "last_key"))


def build_dim_lead(wh: Warehouse, staging: DataFrame) -> None:
    wh.append("dim_lead", ops.dim_lead_rows(staging, wh.read("dim_lead"), last_lead_key(wh)))


def write_lead_history(wh: Warehouse, changes: DataFrame) -> None:
    """Correct the stored lead dimension so that it holds the versions all changes so far open.

    Facts name their lead's first version, which stays, so late changes leave none without its
    lead. A repeat changes nothing.
    """
    last = last_lead_key(wh)
    wh.append("key_marks", wh.spark.createDataFrame([("dim_lead", last)], wh.schemas["key_marks"]).coalesce(1))
    wh.overwrite("dim_lead", apply_segment_changes(wh.read("dim_lead"), changes, last))


def build_dim_date(wh: Warehouse, staging: DataFrame) -> None:
    wh.append("dim_date", ops.dim_date_rows(staging, wh.read("dim_date")))


def pending_files(wh: Warehouse) -> list[str]:
    """Files of the staging table that no earlier build has consumed.

    Staging is only ever appended to, and each append writes files with new names, so a
    build reads what was staged since the last one, under whatever run id.
    """
    done = {row.file for row in wh.read("built_files").select("file").collect()}
    return sorted(set(wh.read("stg_events").inputFiles()) - done)


def new_events(wh: Warehouse, files: list[str]) -> DataFrame:
    """Events in these staging files that the fact lacks."""
    reader = wh.spark.read.schema(wh.schemas["stg_events"])
    pending = reader.parquet(*map(unquote, files)) if files else wh.spark.createDataFrame([], wh.schemas["stg_events"])
    facts = wh.read("fct_agent_events").select("event_id")
    if facts.isEmpty():
        return pending
    # Only a build that stopped before it recorded its files leaves events that are facts already.
    known = facts.join(pending.select("event_id"), "event_id", "left_semi").checkpoint(eager=True)
    return pending if known.isEmpty() else new_rows(known, pending, ["event_id"]).checkpoint(eager=True)


def build_fact(wh: Warehouse, events: DataFrame) -> None:
    """Append fact rows for ``events``, which must exclude event ids the fact holds."""
    rows = ops.fact_rows(events, wh.read("dim_lead"), wh.read("dim_campaign"),
                         wh.read("dim_agent"), wh.read("fct_agent_events"))
    wh.append("fct_agent_events", rows)


def build_star(wh: Warehouse, accounts: DataFrame) -> int:
    """Write the four dimensions, then the fact; return the fact's row count.

    Only events the fact lacks are used: every event already in the fact has its
    lead, campaign and date stored (dimensions are written before the fact), so
    new members can only come from the new events, and a lead's earliest staged
    event is among them. Staging files a previous build consumed are not read.
    """
    files = pending_files(wh)
    delta = new_events(wh, files)
    build_dim_agent(wh, accounts)
    build_dim_campaign(wh, delta)
    build_dim_lead(wh, delta)
    build_dim_date(wh, delta)
    build_fact(wh, delta)
    added = daily_counts(delta.withColumn("date_sk", ops.date_key()))
    wh.append("fct_day_counts", added.withColumn("build_id", F.lit(uuid.uuid4().hex)).coalesce(1))
    # Record the files only after their facts are stored; a build stopped earlier
    # simply considers the same files again.
    if files:
        built = wh.spark.createDataFrame([(file, wall_clock()) for file in files], wh.schemas["built_files"])
        wh.append("built_files", built.coalesce(1))
    return wh.read("fct_agent_events").count()
