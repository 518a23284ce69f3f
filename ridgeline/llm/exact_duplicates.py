"""Exact duplicates: a Bloom filter finds the rows that may be repeated, and only these are shuffled.

Documents are stored in blocks that stay where they are. In the first pass every block states the
short keys of its texts, cut into segments by their leading bits; a segment is a Bloom filter of
fixed size that notes which cells were set once and which again. In the second pass the same keys
are looked up, and each block gets one bit per row back: may this text occur elsewhere? Rows
without that bit are unique and pass straight through. The others are grouped by their digest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import materialize, new_output_dir, read_table

#: Rows in a block, as a power of two: their keys are handled together.
BLOCK_BITS = 18
#: Distinct keys that a segment gets on average, and its cells.
SEGMENT_KEYS = 1 << 21
SEGMENT_CELLS = 1 << 25
#: Factors of the filter's two hash functions.
CELL_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B], np.uint32)
#: Groups with more than this share of the rows, fewer than a thousand, are sent to the rows instead.
LARGE_SHARE = 0.001
BLANKS = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, 32 bytes. Null is an empty text."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, "").cast("binary"), 256))


def cells(keys: np.ndarray) -> np.ndarray:
    """The two cells of each key in its segment's filter."""
    return (keys[:, None] * CELL_FACTORS) >> np.uint32(32 - SEGMENT_CELLS.bit_length() + 1)


def segment_of(hashes: np.ndarray, segments: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)


def possibly_repeated(stored: DataFrame) -> DataFrame:
    """(block, again): for each block of ``stored`` one bit per row, set if its hash may occur in another row.

    ``stored`` has the columns block, row (a number whose low ``BLOCK_BITS`` bits count the block's rows)
    and hash. Every repeated hash is found; about one in fifty others is, too.
    """
    segments = stored.count() // SEGMENT_KEYS + 1

    def state(table: pa.Table) -> pa.Table:
        hashes = np.sort(table.column("hash").to_numpy().view(np.uint64))
        again = hashes[1:][hashes[1:] == hashes[:-1]]
        rows = []
        # keys repeated within the block are stated twice, as if by two blocks
        for keys in (np.unique(hashes), np.unique(again)):
            segment = segment_of(keys, segments)
            first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1])[: len(keys)])
            rows += [(int(segment[i]), part.astype(np.uint32).tobytes()) for i, part in zip(first, np.split(keys, first[1:]))]
        block = table.column("block")[0].as_py()
        return pa.table({"segment": pa.array([r[0] for r in rows], pa.int64()), "block": pa.array([block] * len(rows), pa.int64()), "keys": pa.array([r[1] for r in rows], pa.binary())})

    def look_up(table: pa.Table) -> pa.Table:
        seen, again = np.zeros(SEGMENT_CELLS, bool), np.zeros(SEGMENT_CELLS, bool)
        stated = [np.frombuffer(x.as_py(), np.uint32) for x in table.column("keys")]
        for keys in stated:
            at = cells(keys)
            again[at] |= seen[at]
            seen[at] = True
        found = [keys[again[cells(keys)].all(axis=1)].tobytes() for keys in stated]
        answer = table.select(["segment", "block"]).append_column("keys", pa.array(found, pa.binary()))
        return answer.filter(pa.array([len(x) > 0 for x in found], pa.bool_()))

    def mark(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({"block": pa.array([], pa.int64()), "again": pa.array([], pa.list_(pa.int64()))})
        parts = [np.frombuffer(k.as_py(), np.uint32).astype(np.uint64) | np.uint64(s.as_py() << 32) for s, k in zip(answers.column("segment"), answers.column("keys"))]
        hashes = rows.column("hash").to_numpy().view(np.uint64)
        keys = segment_of(hashes, segments) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)
        bits = np.zeros(1 << BLOCK_BITS, bool)
        bits[rows.column("row").to_numpy() & (1 << BLOCK_BITS) - 1] = np.isin(keys, np.concatenate([np.zeros(0, np.uint64), *parts]))
        words = np.packbits(bits, bitorder="little").view(np.int64)
        return pa.table({"block": rows.column("block").slice(0, 1), "again": pa.array([words], pa.list_(pa.int64()))})

    rows = stored.select("block", "row", "hash")
    keys = rows.groupBy("block").applyInArrow(state, "segment bigint, block bigint, keys binary")
    answers = keys.groupBy("segment").applyInArrow(look_up, "segment bigint, block bigint, keys binary")
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(mark, "block bigint, again array<bigint>")


def in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` stored with a row number and its block, in buckets by block: joining facts about the blocks moves no row."""
    spark = rows.sparkSession
    path = new_output_dir(spark, "documents")
    name = "documents_" + path[-12:]
    rows = rows.withColumn("row", F.monotonically_increasing_id()).withColumn("block", F.shiftright("row", BLOCK_BITS))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.option("path", path).bucketBy(buckets, "block").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # takes it from the catalog only: the files were written to a path of their own
    return stored


def marked(docs: DataFrame, doc_id: str, text: str, carried: list[str]) -> DataFrame:
    """(doc, doc_id, digest, keep_id, group_size, kept) for each row, with the ``carried`` columns in the struct doc."""
    rows = docs.select(
        F.struct(F.lit(0).alias("_"), *(F.col(c) for c in carried)).alias("doc"),
        F.col(doc_id).alias("doc_id"),
        text_digest(F.col(text)).alias("digest"),
        F.coalesce(F.char_length(text), F.lit(0)).alias("length"),
    )
    stored = in_blocks(rows.withColumn("hash", F.xxhash64("digest")))
    again = materialize(possibly_repeated(stored), "repeated").hint("shuffle_hash")
    in_block = F.col("row").bitwiseAND((1 << BLOCK_BITS) - 1)
    word = F.get("again", F.shiftright(in_block, 6).cast("int"))
    tested = stored.join(again, "block").withColumn("again", F.bit_get(word, in_block.bitwiseAND(63).cast("int")) == 1)

    columns = ["doc", "doc_id", "digest"]
    unique = tested.where("not again").select(*columns, F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"))
    repeated = tested.where("again")
    best = F.min(F.struct(-F.col("length"), F.isnull("doc_id"), "doc_id", "row")).alias("best")
    groups = materialize(repeated.groupBy("digest").agg(F.count("*").alias("group_size"), best), "groups")
    limit = int(stored.count() * LARGE_SHARE) + 1
    large = F.broadcast(groups.where(F.col("group_size") > limit))
    small = groups.where(F.col("group_size") <= limit)
    met = repeated.join(large, "digest").unionByName(repeated.join(large.select("digest"), "digest", "left_anti").join(small, "digest"))
    return unique.unionByName(met.select(*columns, F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept")))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, digest, keep_id, group_size, kept) for every row: its group of texts that are equal but for white space.

    The longest original text stays, of several the one with the smallest id; null ids come last, and of
    rows alike in both one stays. Null counts as an empty text.
    """
    return marked(docs, doc_id, text, []).drop("doc")


def without_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    return marked(docs, doc_id, text, docs.columns).where("kept").select(*(F.col("doc")[c].alias(c) for c in docs.columns))


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the row that stays of its group of equal texts, and the group's size."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
