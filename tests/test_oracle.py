"""Every query with SQL beside it gives the SQL's rows on the small and odd table sets."""

import importlib

import pytest

from tests.oracle import assert_matches_sql

MODULES = ["cascades", "stock", "spend", "people", "graph", "quality", "streaming"]


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(f"tidemark.plans.{mod_name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_from_tables"):
                name = attr[: -len("_from_tables")]
                sql = getattr(mod, f"{name.upper()}_SQL", None)
                if sql is not None:
                    yield pytest.param(getattr(mod, attr), sql, id=name)


@pytest.mark.parametrize("query, sql", list(_cases()))
def test_small_tables(spark, small_dir, query, sql):
    assert_matches_sql(query(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("query, sql", list(_cases()))
def test_odd_tables(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
