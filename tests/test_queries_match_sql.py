"""Compare each query that has a SQL equivalent against its reference SQL, row by row."""

import inspect
from importlib import import_module

import pytest

from tests.comparing import assert_same_result

AREAS = ("layers", "quality", "live", "monitoring", "training", "serving", "deployed")


def _iter_query_sql_pairs():
    for area in AREAS:
        query_module = import_module(f"cardsift.queries.{area}")
        sql_module = import_module(f"cardsift.queries.{area}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize("query, statement", list(_iter_query_sql_pairs()))
def test_query_matches_reference_sql(spark, data_dir, duck, query, statement):
    expected = duck.sql(statement)
    assert len(expected) > 0
    assert_same_result(query(spark, data_dir), expected)
