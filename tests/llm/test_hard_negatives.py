"""Hard negatives, compared with a sort of all scores."""

import math
import os
import random

import numpy as np
import pytest

from ridgeline.llm import hard_negatives
from ridgeline.session import read_table

SCHEMA = "vec_id bigint, label int, vector array<double>"


@pytest.mark.parametrize("shape", [(1, 1, 1), (0, 5, 3), (64, 64, 64), (131, 77, 301), (200, 33, 90)])
def test_products_are_exact(shape):
    n, k, m = shape
    draw = np.random.default_rng(3)
    for limit in (100, 1 << 28):  # the second is beyond exact sums of doubles
        a, b = draw.integers(-limit, limit, (n, k)), draw.integers(-limit, limit, (k, m))
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def expected(rows, is_anchor):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, vector in usable:
        if not is_anchor(anchor):
            continue
        scores = [(-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in usable]
        for positive in sorted(s for s in scores if s[2] == label and s[1] != anchor)[:5]:
            window = sorted(s for s in scores if s[2] != label and 80 * -positive[0] <= 100 * -s[0] <= 100 * -positive[0])
            found += [(anchor, positive[1], rank, s[1], -positive[0], -s[0]) for rank, s in enumerate(window[:5], 1)]
    return sorted(found)


def found(df):
    return sorted(tuple(r) for r in df.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = read_table(spark, tables, "embeddings").select("vec_id", "label", "embedding").collect()
    if len({r[0] for r in rows}) < len(rows):
        pytest.skip("ids are repeated")
    rows = [(i, (label + 1) % 10 if None not in (i, label) and i % 7 == 0 else label, v) for i, label, v in rows]
    assert found(hard_negatives.hard_negative_report(spark, tables)) == expected(rows, lambda i: i % 100 == 0)


def small_rows():
    pick = random.Random(4)
    rows = [(i, pick.choice([0, 1, 1]), [pick.choice([0.0, 0.25, 0.5, 1.0]) for _ in range(pick.choice([2, 3, 3]))]) for i in range(120)]
    odd = [(None, 1, [1.0, 1.0]), (200, None, [1.0, 1.0]), (201, 1, None), (202, 1, [1.0, None]), (203, 1, [math.nan, 1.0]), (204, 1, [math.inf, 1.0])]
    return rows + odd + [(210, 1, []), (220, 5, [1.0, 1.0, 1.0]), (230, 1, [-1.0, -1.0, -1.0])]


@pytest.mark.parametrize("tile", [None, 7])
def test_ties_nulls_and_vectors_of_any_length(spark, monkeypatch, tile):
    if tile:
        monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", tile)
        monkeypatch.setattr(hard_negatives, "TILE_ROWS", 5 * tile)
        monkeypatch.setattr(hard_negatives, "BATCH", 3)
    rows = spark.createDataFrame(small_rows(), SCHEMA).selectExpr("*", "1 AS a", "2 AS scores", "3 AS rank")
    result = hard_negatives.hard_negatives(rows, rows.where("vec_id % 10 = 0"))
    assert found(result) == expected(small_rows(), lambda i: i % 10 == 0)


def test_repeated_ids(spark):
    rows = spark.createDataFrame([(1, 0, [1.0]), (1, 0, [1.0]), (2, 0, [1.0]), (2, 0, [1.0]), (3, 1, [0.9]), (3, 1, [0.9])], SCHEMA)
    result = found(hard_negatives.hard_negatives(rows, rows.where("vec_id = 1")))
    assert result == [(1, 2, rank, 3, 65536, 58880) for rank in (1, 1, 2, 2)]


def test_no_anchors_or_rows(spark):
    rows = spark.createDataFrame(small_rows(), SCHEMA)
    assert hard_negatives.hard_negatives(rows, rows.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(rows.limit(0), rows.where("vec_id = 10")).count() == 0
    assert hard_negatives.hard_negatives(rows.limit(0), rows.limit(0)).count() == 0
