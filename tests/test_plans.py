"""Physical plans of the batch jobs: no Cartesian products, nested-loop joins or row-at-a-time Python UDFs."""

from __future__ import annotations

import os

import pytest

from ridgeline.plans import demographics, fares, files, ratings, trips

JOBS = [
    getattr(module, name)
    for module in (trips, fares, demographics, files, ratings)
    for name in sorted(dir(module))
    if name.endswith("_job")
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_cartesian_product_or_row_udf(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, (job.__name__, node)
