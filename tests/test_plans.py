"""Plan shapes every table query must keep: no cross products, no row-at-a-time Python."""

import importlib

import pytest

MODULES = ["cascades", "stock", "spend", "people", "graph", "quality"]


def _queries():
    for mod_name in MODULES:
        mod = importlib.import_module(f"tidemark.plans.{mod_name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_from_tables"):
                yield pytest.param(getattr(mod, attr), id=attr[: -len("_from_tables")])


@pytest.mark.parametrize("query", list(_queries()))
def test_plan_shape(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
