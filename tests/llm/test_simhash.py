"""Groups of close fingerprints, compared with all pairs; the documents that stay."""

import random

import pytest

from ridgeline.llm import simhash


def groups_by_pairs(prints, distance):
    group = {f: f for f in prints}

    def root(f):
        while group[f] != f:
            f = group[f]
        return f

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance:
                group[root(a)] = root(b)
    return {frozenset(g for g in prints if root(g) == r) for r in map(root, prints)}


def close_prints(seed):
    """Chains and clusters of signed 64-bit numbers that differ in few bits."""
    pick, found = random.Random(seed), set()
    for _ in range(12):
        value = pick.getrandbits(64)
        for _ in range(15):
            found.add(value)
            value ^= sum(1 << bit for bit in pick.sample(range(10), pick.randint(1, 5)))
    return sorted(v - (1 << 64) if v >> 63 else v for v in found)


@pytest.mark.parametrize("distance,prints", [(1, close_prints(1)), (2, close_prints(2)), (3, close_prints(3)), (4, close_prints(4)), (3, [222, 246, 400, 464, 478])])
def test_groups_at_every_distance(spark, monkeypatch, distance, prints):
    monkeypatch.setattr(simhash, "BLOCK", 64)
    table = spark.createDataFrame([(i, f) for i, f in enumerate(prints)], "doc_id bigint, fingerprint bigint")
    found = {}
    for row in simhash.grouped(table, distance).collect():
        found.setdefault(row["root"], set()).add(row["fingerprint"])
        assert row["first"] <= prints.index(row["fingerprint"])
    assert {frozenset(g) for g in found.values()} == groups_by_pairs(prints, distance)


def test_first_document_of_each_group_stays(spark):
    # made-up texts: two copies, two without words, one of its own
    rows = [(3, "a b c d e", 0), (1, "a b c  D e", 1), (None, "a b c d e", 2), (5, None, 3), (4, " ", 4), (7, "x" * 200_000, 5), (7, "x" * 200_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _root int")
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.select("doc_id", "_root").collect())) == [(1, 1), (4, 4), (7, 5)]
    assert simhash.first_of_each_group(docs.limit(0)).count() == 0
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
