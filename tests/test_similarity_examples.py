"""Similarity, recommendation and text operators on small inputs with known answers."""

from __future__ import annotations

import itertools
import re

import pytest
from pyspark.sql import functions as F

from ridgeline.operators import cooccurrence
from ridgeline.operators.cooccurrence import cooccurrence_sums, many_requested_sums, requested_sums

RATINGS = [
    (1, 1, 4.0), (1, 2, 2.0), (1, 3, -2.0),
    (2, 1, 2.0), (2, 2, 1.0), (2, 3, -1.0), (2, 4, 3.0),
    (3, 1, 3.0), (3, 2, -1.0),
    (4, 5, 5.0),
]


@pytest.fixture()
def ratings(spark):
    return spark.createDataFrame(RATINGS, "user_id bigint, item_id bigint, rating double")


def _as_dict(df, a, b, v="sim"):
    return {(r[a], r[b]): r[v] for r in df.collect()}


ITEMS = [(1, "cat dog"), (2, "the cat cat fish"), (3, "bird")]


@pytest.mark.parametrize("place_pairs", [1, 4, 1 << 20])
def test_segments_of_rows_do_not_change_sums(spark, ratings, place_pairs):
    entries = ratings.select("user_id", "item_id", F.col("rating").alias("v"))
    got = cooccurrence_sums(entries, entries, "user_id", "item_id", {"dot": ("v", "v")}, place_pairs=place_pairs)
    dots = {(r["col_a"], r["col_b"]): (r["n"], r["dot"]) for r in got.collect()}
    # brute force over all pairs of entries sharing a user
    expected = {}
    for u1, i1, r1 in RATINGS:
        for u2, i2, r2 in RATINGS:
            if u1 == u2:
                n, d = expected.get((i1, i2), (0, 0.0))
                expected[(i1, i2)] = (n + 1, d + r1 * r2)
    assert dots.keys() == expected.keys()
    for k, (n, d) in expected.items():
        assert dots[k][0] == n and dots[k][1] == pytest.approx(d)


def test_one_row_with_nearly_all_entries(spark):
    entries = spark.range(300).selectExpr("if(id < 290, 0, id) AS row", "id AS col", "cast(id AS double) AS v")
    sums = cooccurrence_sums(entries, entries.where("col % 7 = 0"), "row", "col", {"dot": ("v", "v"), "right": (None, "v")}, place_pairs=50)
    got = {(r["col_a"], r["col_b"]): (r["n"], r["dot"], r["right"]) for r in sums.collect()}
    assert got == {(a, b): (1, a * b, b) for a in range(300) for b in range(0, 300, 7) if a == b or max(a, b) < 290}


def test_requested_sums_equal_those_of_all_pairs(spark, ratings):
    entries = ratings.select("user_id", "item_id", F.col("rating").alias("v"))
    products = {"dot": ("v", "v"), "left": ("v", None)}
    every = cooccurrence_sums(entries, entries, "user_id", "item_id", products)
    asked = spark.createDataFrame([(1, 2), (2, 1), (4, 1), (1, 4), (3, 3), (1, 5), (1, 99)], "col_a bigint, col_b bigint")
    got = requested_sums(asked, entries, entries, "user_id", "item_id", products)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, every.join(asked, ["col_a", "col_b"], "left_semi").collect()))


def test_many_requested_sums_choose_the_way_that_forms_fewer_rows(spark, monkeypatch):
    # a row per column and one that columns 0 and 1 share, but every column has further entries of its own
    entries = spark.createDataFrame([(100 * c + r, c, 1.0) for c in range(20) for r in range(20)] + [(-1, 0, 2.0), (-1, 1, 3.0)], "row bigint, col bigint, v double")
    asked = spark.createDataFrame([(a, b) for a in range(20) for b in range(20) if a != b], "col_a bigint, col_b bigint")
    args = entries, entries, "row", "col", {"dot": ("v", "v")}
    expected = sorted(map(tuple, requested_sums(asked, *args).collect()))
    monkeypatch.setattr(cooccurrence, "requested_sums", lambda *_: pytest.fail("looks up more entries than there are pairs"))
    assert sorted(map(tuple, many_requested_sums(asked, *args).collect())) == expected == [(0, 1, 1, 6.0), (1, 0, 1, 6.0)]


def test_rows_with_one_side_only(spark):
    # rows 1-3 only on the left, rows 4-6 only on the right, 7 on both
    left = spark.createDataFrame([(r, 10 + r % 2, 1.0) for r in (1, 2, 3, 7)], "row bigint, col bigint, v double")
    right = spark.createDataFrame([(r, 20 + r % 3, 2.0) for r in (4, 5, 6, 7)], "row bigint, col bigint, v double")
    got = cooccurrence_sums(left, right, "row", "col", {"dot": ("v", "v")}, place_pairs=1)
    assert [(r["col_a"], r["col_b"], r["n"], r["dot"]) for r in got.collect()] == [(11, 21, 1, 2.0)]


@pytest.mark.parametrize("formed", [1, 50, 1 << 21])
def test_sums_of_pairs_formed_in_blocks(spark, monkeypatch, formed):
    cells = [(row, col, float(row * col % 7 - 3)) for row in range(12) for col in range(40) if (row + col) % 3 or col == 5]
    expected = {}
    for (r, a, v), (s, b, w) in itertools.product(cells, cells):
        if r == s and a % 2 == 0:
            n, dot, right = expected.get((a, b), (0, 0.0, 0.0))
            expected[a, b] = n + 1, dot + v * w, right + w
    monkeypatch.setattr(cooccurrence, "TASK_PAIRS", 400)
    monkeypatch.setattr(cooccurrence, "FORMED", formed)
    entries = spark.createDataFrame(cells, "row long, col long, v double").withColumn("row", F.struct("row"))
    sums = cooccurrence_sums(entries.where("col % 2 = 0"), entries, "row", "col", {"dot": ("v", "v"), "right": (None, "v")})
    # pairs aren't moved to be summed: the only grouping is that of entries by place
    assert "HashAggregate" not in sums._jdf.queryExecution().sparkPlan().toString()
    assert {(r["col_a"], r["col_b"]): (r["n"], r["dot"], r["right"]) for r in sums.collect()} == expected
