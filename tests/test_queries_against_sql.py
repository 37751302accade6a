"""Check that each built-in query with a DuckDB reference statement returns the same columns, types and rows."""

import inspect
import pkgutil
from importlib import import_module

import pytest

from policymill import plans
from tests.support import assert_same_table, run_sql


def _iter_queries_with_sql():
    for module in pkgutil.iter_modules(plans.__path__, "policymill.plans."):
        if module.name.endswith("_sql") and not module.name.endswith("dataset_sql"):
            query_module = import_module(module.name.removesuffix("_sql"))
            sql_module = import_module(module.name)
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                is_query = (
                    query.__module__ == query_module.__name__
                    and not name.startswith("_")
                )
                if is_query and hasattr(sql_module, name.upper()):
                    yield pytest.param(
                        query, getattr(sql_module, name.upper()), id=name
                    )


@pytest.mark.parametrize(("query", "statement"), list(_iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_same_table(query(spark, data_dir), run_sql(statement, data_dir))
