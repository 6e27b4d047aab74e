"""The default warehouse of a feed folder: one full load and one star build.

Reports and checks read the stored fact and dimensions rather than rebuilding
them, so within one application the model of a folder is built once and kept
in the shared folder.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.plans.ingest import run_ingest
from funnelhouse.plans.star import build_star
from funnelhouse.sources.feed import read_feed, read_table
from funnelhouse.sources.tables import Warehouse

# Run id and clock of the default load.
DEFAULT_RUN_ID = "run-0001"
DEFAULT_NOW = dt.datetime(2025, 12, 1)

_models: dict[tuple[str, str], Warehouse] = {}
_lock = threading.RLock()


def loaded(spark: SparkSession, folder: str, name: str = "load") -> Warehouse:
    """A fresh warehouse holding one full load of the folder's feed."""
    wh = Warehouse.new(spark, name)
    run_ingest(read_feed(spark, folder), wh, DEFAULT_RUN_ID, DEFAULT_NOW)
    return wh


def default_model(spark: SparkSession, folder: str) -> Warehouse:
    """Warehouse with the folder's default load and star schema (built once per app)."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"))
    with _lock:
        if key not in _models:
            wh = loaded(spark, folder, "model")
            build_star(wh, read_table(spark, folder, "agent_accounts"))
            _models[key] = wh
        return _models[key]


def staging(spark: SparkSession, folder: str) -> DataFrame:
    return default_model(spark, folder).read("stg_events")


def fact(spark: SparkSession, folder: str) -> DataFrame:
    return default_model(spark, folder).read("fct_agent_events")


def memo(spark: SparkSession, folder: str, name: str, build):
    """A result built once per application and folder, for queries that only read it."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/") + "#" + name)
    with _lock:
        if key not in _memos:
            _memos[key] = build()
        return _memos[key]


_memos: dict[tuple[str, str], object] = {}
