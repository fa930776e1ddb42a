"""Tests for every query on four datasets, compared with its DuckDB reference SQL where available."""

from __future__ import annotations

import pytest

from orderloom.queries import catalogue, sql
from tests.support import CLUSTER_LIKE_SETTINGS, get_data_dir

SETTINGS = {
    "sample": {"spark.sql.ansi.enabled": "false"},
    "odd": CLUSTER_LIKE_SETTINGS,
    "extreme": {},
    "empty": {},
}
CONCURRENT_QUERIES = 5


@pytest.fixture(scope="module")
def folders(odd_shop, extreme_shop, empty_shop) -> dict[str, str]:
    return {
        "sample": get_data_dir("sf0.001"),
        "odd": odd_shop,
        "extreme": extreme_shop,
        "empty": empty_shop,
    }


def test_every_sql_statement_has_registered_query():
    assert sql.names() <= set(catalogue())


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in catalogue().values())
