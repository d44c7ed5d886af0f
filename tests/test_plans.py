"""Check that each predefined query matches its reference SQL, where one exists."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql

PLAN_MODULES = ("cleaning", "checks", "loads", "views", "history", "analytics", "steps")


def iter_queries_with_sql():
    for module_name in PLAN_MODULES:
        query_module = import_module(f"shelterlake.plans.{module_name}")
        sql_statements = vars(import_module(f"shelterlake.plans.{module_name}_sql"))
        for name, query in vars(query_module).items():
            is_defined_in_module = (
                getattr(query, "__module__", None) == query_module.__name__
            )
            if is_defined_in_module and name.upper() in sql_statements:
                yield pytest.param(query, sql_statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
