"""No job plans a Cartesian product, a nested-loop join or a row-at-a-time Python UDF."""

import pytest

from shopspark.plans import registry
from shopspark.sources import storage

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture()
def captured(monkeypatch):
    plans = []
    original = storage.write_parquet

    def recording(df, path, partition_by=None):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original(df, path, partition_by)

    monkeypatch.setattr(storage, "write_parquet", recording)
    return plans


@pytest.mark.parametrize("name", sorted(registry.JOBS))
def test_plan_has_no_forbidden_operator(spark, data_root, captured, name):
    df = registry.JOBS[name](spark, f"{data_root}/sf0.001")
    plans = captured + [df._jdf.queryExecution().executedPlan().toString()]
    for plan in plans:
        for op in FORBIDDEN:
            assert op not in plan, f"{name} plans {op}:\n{plan}"
