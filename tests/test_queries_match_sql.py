"""Check that every query with a reference SQL statement returns the same rows as that statement."""

import sys

import pytest

from isotherm.queries.catalog import all_queries
from tests.sql_comparison import assert_matches_sql


def _get_reference_sql(query) -> str | None:
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if _get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        _get_reference_sql(QUERIES_WITH_SQL[name]),
        data_dir,
    )
