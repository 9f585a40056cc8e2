"""Tests that each query with a SQL definition matches that definition's schema and rows."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import swipelake.queries
from swipelake.queries import marts
from tests.comparison import assert_matches_sql


def _collect_sql_definitions():
    """Yield a test case for each query ``name`` whose module defines a ``NAME_SQL`` constant."""
    yield pytest.param(marts.mart_sql, marts.RISKIEST_STATES_SQL, id="mart_sql")
    for module_info in pkgutil.iter_modules(swipelake.queries.__path__):
        members = vars(importlib.import_module(f"swipelake.queries.{module_info.name}"))
        for name, query in members.items():
            if callable(query) and f"{name.upper()}_SQL" in members:
                yield pytest.param(query, members[f"{name.upper()}_SQL"], id=name)


@pytest.mark.parametrize(("query", "sql"), list(_collect_sql_definitions()))
def test_query_matches_sql_definition(spark, data_dir, query, sql):
    row_count = assert_matches_sql(query(spark, data_dir), sql, data_dir)
    assert row_count > 0
