"""Test that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from tests.support import assert_same_table, run_sql
from tidepeg.queries import catalogue

QUERIES = {name: query for name, query in catalogue().items() if query.sql}

PERIOD_TOTAL_TOLERANCES = {"usdt_volume": 0.01, "fiat_volume": 0.01, "vwap": 0.0001}
ROUNDING_TOLERANCES = {
    "market_history_load": PERIOD_TOTAL_TOLERANCES,
    "market_request_summary": PERIOD_TOTAL_TOLERANCES,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, tables, name):
    query = QUERIES[name]
    assert_same_table(
        query.run(spark, tables),
        run_sql(tables, query.sql),
        **ROUNDING_TOLERANCES.get(name, {})
    )
