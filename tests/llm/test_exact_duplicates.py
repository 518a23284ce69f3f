"""Groups of equal texts, compared with plain Python."""

import hashlib
import os
import re
from collections import defaultdict

import pytest

from ridgeline.llm import exact_duplicates
from ridgeline.session import read_table


def expected(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()
        groups[digest].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    rows = []
    for digest, group in groups.items():
        group.sort(key=lambda row: row[:3])
        rows += [(row[3], group[0][3], len(group), place == 0, digest) for place, row in enumerate(group)]
    return sorted(rows, key=repr)


def found(df):
    columns = df.selectExpr("doc_id", "keep_id", "group_size", "kept", "lower(hex(digest))")
    return sorted((tuple(r) for r in columns.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_documents(spark, data_root, folder):
    docs = read_table(spark, os.path.join(data_root, folder), "documents").select("doc_id", "text")
    assert found(exact_duplicates.exact_duplicates(docs)) == expected(map(tuple, docs.collect()))


SMALL = [
    (1, "a b"), (2, "ab"), (3, "a  b"), (4, "a\tb\n"), (4, "a\tb\n"),  # equal but for white space; two rows alike
    (5, None), (6, ""), (7, " \r\n"), (None, " \r\n"),  # nothing but white space
    (8, "a b"), (9, "A b"),  # a no-break space is a character
    (10, "x" * 300_000), (11, "x" * 150_000 + " " + "x" * 150_000),
]


def test_small_rows(spark):
    docs = spark.createDataFrame(SMALL, "doc_id bigint, text string")
    assert found(exact_duplicates.exact_duplicates(docs)) == expected(SMALL)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert exact_duplicates.exact_duplicates(docs).count() == 0
    assert exact_duplicates.without_exact_duplicates(docs).count() == 0


def test_one_text_in_most_rows(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "if(id % 3 = 0, cast(id AS string), 'copy') AS text").repartition(7)
    assert found(exact_duplicates.exact_duplicates(docs)) == expected(map(tuple, docs.collect()))


def test_kept_documents_have_their_columns(spark):
    columns = ["doc", "row", "block", "again", "digest", "hash", "keep_id", "kept", "group_size", "doc_id", "length"]
    docs = spark.createDataFrame([(i, *"ab cdefgh"[: len(columns) - 2], "same" if i < 5 else f"text {i}") for i in range(9)], ["id", *columns[: len(columns) - 2], "text"])
    kept = exact_duplicates.without_exact_duplicates(docs, doc_id="id")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(tuple(r) for r in docs.collect() if r["id"] not in (1, 2, 3, 4))
    assert spark.sql("SHOW TABLES").count() == 0


def test_filter_finds_every_repeated_hash(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "BLOCK_BITS", 8)
    monkeypatch.setattr(exact_duplicates, "SEGMENT_KEYS", 500)
    docs = spark.range(4000).selectExpr("id AS doc_id", "cast(id % 3000 AS string) AS text").repartition(5)
    assert found(exact_duplicates.exact_duplicates(docs)) == expected(map(tuple, docs.collect()))
