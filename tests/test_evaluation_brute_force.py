"""Hold-out evaluations against straightforward pandas computations on the same split."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from ridgeline.operators import demographics as dem_ops
from ridgeline.session import read_table
from ridgeline.sources.records import names_scan


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _rmse(estimates, test):
    errs = [(estimates[(u, i)] - r) ** 2 for u, i, r in test if (u, i) in estimates]
    return (math.sqrt(sum(errs) / len(errs)) if errs else None), len(errs), len(test) - len(errs)


def _clamp(x, lo, hi):
    return min(hi, max(lo, x))


def test_approximate_distinct_names_are_close(spark, tables_dir):
    names = names_scan(read_table(spark, tables_dir, "name_records"))
    exact = dem_ops.distinct_names(names).collect()[0]["n"]
    approx = dem_ops.approx_distinct_names(names).collect()[0]["n_estimate"]
    assert abs(approx - exact) <= 0.02 * exact
    assert dem_ops.approx_distinct_names(names.union(names).repartition(3)).collect()[0]["n_estimate"] == approx
