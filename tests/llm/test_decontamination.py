"""Benchmark passages: shared passages, odd texts and the removal of documents, with rows made up for the tests."""

import numpy as np
import pyarrow as pa

from ridgeline.llm import decontamination
from ridgeline.llm.byte_text import texts_of

DOCS = "_root string, doc_id bigint, text string, item string"


def test_matches_do_not_multiply_with_the_items_that_share_a_passage():
    line = " ".join(f"w{i}" for i in range(12))
    names = [str(i) for i in range(4000)]
    index = decontamination.index_benchmark(names, pa.array([f"{line} own{i}" for i in range(4000)]), 10)
    counts, matches, owners = decontamination.search(texts_of(pa.array([" ".join([line] * 400)])), index)
    assert counts.tolist() == [4800]
    assert matches.shape[1] == 400 and set((matches[2] - matches[1]).tolist()) == {12}
    assert owners.shape[1] == 1 and np.diff(index.set_offsets)[owners[1, 0]] == 4000


def test_longest_matches_and_their_items(spark):
    words = [f"w{i}" for i in range(40)]
    benchmark = [("a", " ".join(words[:15])), ("b", " ".join(words[5:30])), ("c", "Two words"), (None, "lone"), ("d", None), ("e", "")]
    docs = [
        ("x", 1, " ".join(["new", *words[:12], "new", *words[6:30]]), None),
        ("x", 1, " ".join(["new", *words[:12], "new", *words[6:30]]), None),
        (None, None, "these TWO, words", "i"),
        ("y", 2, "a lone wolf", "i"),
        ("y", 3, " ".join(words[:9]), "i"),
        ("y", 4, None, "i"),
        ("y", 5, "", "i"),
    ]
    docs = spark.createDataFrame(docs, DOCS)
    benchmark = spark.createDataFrame(benchmark, "item_id string, text string")
    rows = decontamination.benchmark_matches(docs, benchmark, "found").select("doc_id", "found.*").collect()
    found = sorted(((r["doc_id"] or 0, r["n_words"], sorted(map(tuple, r["matches"])), r["items"]) for r in rows), key=repr)
    long = (1, 38, [(1, 13), (14, 38)], ["a", "b"])
    assert found == [(0, 3, [(1, 3)], ["c"]), long, long, (2, 3, [(1, 2)], [None]), (3, 9, [], []), (4, 0, [], []), (5, 0, [], [])]
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id string, text string")
    assert decontamination.remove_contaminated(docs, items).count() == 0
    one = spark.createDataFrame([("x", 1, "some text", None)], DOCS)
    assert decontamination.remove_contaminated(one, items).count() == 1
