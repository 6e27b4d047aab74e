"""Every query with reference SQL returns the same rows as the SQL run by DuckDB."""

import os

import duckdb
import pytest

from funnelhouse.plans import (feed_queries, ingest_queries, quality_queries, report_queries,
                               risk_queries, star_queries)
from funnelhouse.plans.reference_sql import all_reference_sql
from tests.compare import assert_same_rows, normalized_rows, spark_rows

MODULES = [feed_queries, ingest_queries, quality_queries, report_queries, risk_queries, star_queries]
TABLES = ["outreach_feed", "agent_accounts", "campaigns", "segment_changes", "campaign_spend", "agent_limits"]


def query_function(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


FOLDERS = os.environ.get("REFERENCE_SQL_FOLDERS", "sf0.01,odd").split(",")


@pytest.fixture(scope="module")
def ducks():
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        for table in TABLES:
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(path, table)}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(all_reference_sql()))
def test_query_matches_reference_sql(spark, ducks, folder, name):
    df = query_function(name)(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    cur = ducks[folder].execute(all_reference_sql()[name])
    expected_columns = [d[0] for d in cur.description]
    expected = normalized_rows(cur.fetchall())
    assert df.columns == expected_columns
    assert_same_rows(spark_rows(df), expected, df.columns)
