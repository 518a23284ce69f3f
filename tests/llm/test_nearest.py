"""Nearest codes against a comparison of all pairs: ids, ranks, ties, copies and mixed lengths."""

import random

import numpy as np
import pytest

from ridgeline.llm import byte_text, nearest

CODES = "id bigint, code binary"


def closest(stored, queries, k):
    rows = []
    for query, code in queries:
        if query is None or not code:
            continue
        near = sorted(((int.from_bytes(code) ^ int.from_bytes(c)).bit_count(), i) for i, c in stored if i is not None and c and len(c) == len(code))
        rows += [(query, rank, i, distance) for rank, (distance, i) in enumerate(near[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("inner_bits", [14, 5])
def test_same_as_comparing_all_pairs(spark, monkeypatch, inner_bits):
    monkeypatch.setattr(nearest, "INNER_BITS", inner_bits)
    monkeypatch.setattr(nearest, "BLOCK", 1 << inner_bits)
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    stored = [(i, (rng.getrandbits(64) if i % 3 else centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)).to_bytes(8)) for i in range(600)]
    stored += [(1000 + i, centre.to_bytes(8)) for i in range(200)]  # many copies of one code
    stored += [(7, stored[7][1]), (2000, b"\1\2"), (2001, b"\1\3"), (2002, b""), (2003, None), (None, b"\1\2")]
    queries = stored[::15] + stored[-6:] + [(5000, b"\0" * 8), (5001, b"\1" * 6)]
    found = nearest.nearest(spark.createDataFrame(stored, CODES), spark.createDataFrame(queries, CODES), 5).collect()
    assert sorted(map(tuple, found)) == closest(stored, queries, 5)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], CODES), spark.createDataFrame([(1, b"\1\2")], CODES)
    assert [nearest.nearest(a, b).count() for a, b in ((none, none), (none, one), (one, none), (one, one))] == [0, 0, 0, 1]


def test_codes_of_vectors(spark):
    rows = [([1.0, -1.0, None, 2.0], 1), ([0.5] * 17, 2), ([], 3), (None, 4)]
    found = nearest.with_code(spark.createDataFrame(rows, "v array<float>, id int"), "code", "v").orderBy("id").collect()
    assert [r["code"] and bytes(r["code"]) for r in found] == [b"\x90\0", b"\xff\xff\x80\0", None, None]


def test_common_values_are_compared_in_bounded_parts(monkeypatch):
    monkeypatch.setattr(nearest, "TOGETHER", 1 << 10)
    met = []
    monkeypatch.setattr(nearest, "ragged", lambda starts, lengths: met.append(int(lengths.sum())) or byte_text.ragged(starts, lengths))
    segments = nearest.Segments(8)
    # all codes have the same first byte, which all queries ask for
    stored = np.array([[7, i % 256] for i in range(500)], np.uint8)
    asked = np.array([[7, i] for i in range(200)], np.uint8)
    bucket = int(segments.buckets(asked[:1], 0)[0, 0])
    query, near, distance = nearest.look_up(np.arange(500), stored, asked, np.full(200, 16), bucket, segments, 0, 1)
    assert sum(met) == 500 * 200 and max(met) <= 500 + (1 << 10)
    assert query.tolist() == near.tolist() == list(range(200)) and not distance.any()
