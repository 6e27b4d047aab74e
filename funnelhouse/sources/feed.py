"""Scans of the landed feed and the registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The landed feed: one row per landed CSV line, all event fields as raw text."""
    return read_table(spark, folder, "outreach_feed")
