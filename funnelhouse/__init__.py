"""Outreach-funnel analytics on Spark.

Loads landed event feeds incrementally (batch or streaming) into a deduplicated
staging table with dead letters, watermarks and run audits; models the events as
a star schema; scores data quality; and turns daily funnel rates into rolling
anomaly scores, risk bands, recommended limits and campaign reports.
"""

__version__ = "0.1.0"
