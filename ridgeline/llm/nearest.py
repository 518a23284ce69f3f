"""Exact top-k search over binary codes by Hamming distance, with incremental multi-index hashing.

Codes are cut into segments of about log2(number of codes) bits, and each segment has an index of its
own: the codes lie in blocks by segment and the first bits of their value there. In round r every open
query goes to the blocks whose first bits are within r bits of its own, and looks up all values at
exactly that distance. After round r in m segments, every code within m * (r + 1) - 1 bits has been
found, for a code further off differs by more than r bits in each segment; so a query closes once its
k-th verified distance, over all blocks, is no larger than that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.byte_text import ragged
from ridgeline.session import materialize, read_table

NEIGHBOURS = 10
#: Bits of a segment's value that are looked up within a block; the bits before them choose the block.
INNER_BITS = 14
#: Codes in a block at most, and values looked up at the same time.
BLOCK, TOGETHER = 1 << INNER_BITS, 1 << 18
BLOCKS = "bucket bigint, ids binary, codes binary"
FOUND = "asked binary, id bigint, distance int"


def with_code(vectors: DataFrame, output: str, vector: str = "embedding") -> DataFrame:
    """``vectors`` with the sign bits of each vector as the new binary column ``output``, in whole pairs of bytes.

    A missing number counts as 0, whose bit is 0 like that of negative ones. Null and empty vectors
    get a null code.
    """

    def add(batches):
        for batch in batches:
            column = batch.column(vector)
            sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(-(-sizes // 16) * 16)
            bits = np.zeros(int(ends[-1]) if len(ends) else 0, bool)
            positive = pc.greater(pc.fill_null(pc.list_flatten(column), 0), 0)
            bits[ragged(np.append(0, ends)[:-1], sizes)] = positive.to_numpy(zero_copy_only=False)
            offsets = np.append(0, ends // 8).astype(np.int32)
            codes = pa.Array.from_buffers(pa.binary(), len(sizes), [pa.py_buffer(np.packbits(sizes > 0, bitorder="little")), pa.py_buffer(offsets), pa.py_buffer(np.packbits(bits))])
            yield pa.RecordBatch.from_arrays([*batch.columns, codes], [*batch.schema.names, output])

    return vectors.mapInArrow(add, T.StructType([*vectors.schema, T.StructField(output, T.BinaryType())]))


class Segments:
    """How codes are cut, and the buckets of their segments: length in bytes, segment and first bits of its value."""

    def __init__(self, bits: int):
        self.bits, self.outer = bits, max(0, bits - INNER_BITS)

    def count(self, width: int) -> int:
        return -(-8 * width // self.bits)

    def values(self, codes: np.ndarray) -> np.ndarray:
        """The value of each segment (columns) of each code (rows of bytes); the last one is filled up with zeros."""
        n, width = codes.shape
        bits = np.zeros((n, self.count(width) * self.bits), np.uint8)
        bits[:, : 8 * width] = np.unpackbits(codes, axis=1)
        return bits.reshape(n, -1, self.bits) @ (1 << np.arange(self.bits - 1, -1, -1))

    def buckets(self, codes: np.ndarray, radius: int) -> np.ndarray:
        """The buckets (columns) of each code whose first bits differ from the code's by at most ``radius``."""
        values = self.values(codes) >> (self.bits - self.outer)
        masks = np.concatenate([masks_of(self.outer, r) for r in range(min(radius, self.outer) + 1)])
        fixed = codes.shape[1] << 40 | np.arange(values.shape[1]) << 32
        return ((values[:, :, None] ^ masks) | fixed[:, None]).reshape(len(codes), -1)


@cache
def masks_of(bits: int, ones: int) -> np.ndarray:
    """All numbers of so many bits with so many ones."""
    return np.array([sum(1 << b for b in chosen) for chosen in combinations(range(bits), ones)], np.int64)


def bytes_of(codes: list[bytes] | bytes, n: int) -> np.ndarray:
    return np.frombuffer(codes if isinstance(codes, bytes) else b"".join(codes), np.uint8).reshape(n, -1)


def in_blocks(rows: DataFrame, number: str, segments: Segments, radius: int, tasks: int) -> DataFrame:
    """(bucket, ids, codes): the rows (``number``, code) in packed blocks of each bucket within ``radius``.

    Rows come sorted by bucket in partitions of even size, so that a very full bucket makes several blocks.
    """

    def deal(batches):
        for batch in batches:
            lengths = pc.binary_length(batch.column("code")).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                codes = bytes_of(part.column("code").to_pylist(), part.num_rows)
                step = max(1, TOGETHER // segments.buckets(codes[:1], radius).shape[1])
                for start in range(0, part.num_rows, step):
                    some = segments.buckets(codes[start : start + step], radius)
                    row = pa.array(np.repeat(np.arange(start, start + len(some)), some.shape[1]))
                    yield pa.RecordBatch.from_arrays([pa.array(some.ravel()), part.column(number).take(row), part.column("code").take(row)], ["bucket", "id", "code"])

    def pack(batches):
        bucket, ids, codes = None, [], []

        def packed() -> Iterator[pa.RecordBatch]:
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int64()), pa.array([np.array(ids, np.int64).tobytes()]), pa.array([b"".join(codes)])], ["bucket", "ids", "codes"])

        for batch in batches:
            for b, i, code in zip(*(column.to_pylist() for column in batch.columns)):
                if b != bucket or len(ids) == BLOCK:
                    yield from packed()
                    bucket, ids, codes = b, [], []
                ids.append(i)
                codes.append(code)
        yield from packed()

    dealt = rows.select(F.col(number).cast("bigint").alias(number), "code").mapInArrow(deal, "bucket bigint, id bigint, code binary")
    return dealt.repartitionByRange(tasks, "bucket", F.xxhash64("code")).sortWithinPartitions("bucket").mapInArrow(pack, BLOCKS)


def look_up(ids: np.ndarray, stored: np.ndarray, asked: np.ndarray, limits: np.ndarray, bucket: int, segments: Segments, radius: int, k: int) -> tuple[np.ndarray, ...]:
    """Query number, id and distance of the k closest new codes of a block for each query, none beyond its limit.

    A code is new in the round of its closest segment, and counts in the first such segment, so all
    rounds and blocks together find it once.
    """
    segment, inner = bucket >> 32 & 0xFF, segments.bits - segments.outer
    values, wanted = segments.values(stored), segments.values(asked)
    low = values[:, segment] & ((1 << inner) - 1)
    order = np.argsort(low, kind="stable")
    starts = np.searchsorted(low[order], np.arange((1 << inner) + 1))
    outside = np.bitwise_count((wanted[:, segment] >> inner) ^ (bucket & 0xFFFFFFFF)).astype(np.int64)
    found = [[np.zeros(0, np.int64)] * 3]
    for ones in np.unique(radius - outside):
        masks, group = masks_of(inner, int(ones)), np.flatnonzero(radius - outside == ones)
        step = max(1, TOGETHER // max(1, len(masks)))
        for start in range(0, len(group), step):
            some = group[start : start + step]
            value = (wanted[some, segment] & ((1 << inner) - 1))[:, None] ^ masks
            counts = starts[value + 1] - starts[value]
            # values can be common, so queries are also taken by the number of codes that they meet
            sizes = counts.sum(axis=1)
            for part in np.split(np.arange(len(some)), np.flatnonzero(np.diff(np.cumsum(sizes) // TOGETHER)) + 1):
                row, query = order[ragged(starts[value[part]].ravel(), counts[part].ravel())], np.repeat(some[part], sizes[part])
                differing = np.bitwise_count(values[row] ^ wanted[query])
                distance = differing.sum(axis=1, dtype=np.int64)
                new = (distance <= limits[query]) & (differing.argmin(axis=1) == segment) & (differing[:, segment] == radius)
                query, row, distance = query[new], row[new], distance[new]
                best = np.lexsort((ids[row], distance, query))
                query, row, distance = query[best], row[best], distance[best]
                close = np.arange(len(query)) - np.searchsorted(query, query) < k
                found.append([query[close], ids[row[close]], distance[close]])
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest(stored: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, id, distance): the k stored codes closest to each query, ties by the smaller id.

    Both tables have the columns id and code; rows without an id or a code are left out. A query is
    compared with the codes of its own length. One that is stored too finds itself. Repeated ids are
    each found. With fewer than k such codes, all of them are returned.
    """
    queries = queries.select("id", "code").where("id is not null and octet_length(code) > 0")
    # of equal codes only the k smallest ids can be among the k closest of any query
    same = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    stored = stored.select("id", "code").where("id is not null and octet_length(code) > 0").withColumn("same", same).where(F.col("same") <= k)
    stored = materialize(stored.select("id", "code"), "codes")
    n, width = stored.agg(F.count("*"), F.max(F.octet_length("code"))).first()
    segments = Segments(min(30, max(8, round(np.log2(max(1, n))), -(-(width or 0) // 32))))
    index = materialize(in_blocks(stored, "id", segments, 0, n * segments.count(width or 1) // BLOCK + 1), "index")

    best = stored.sparkSession.createDataFrame([], FOUND)
    nearer = Window.partitionBy("asked").orderBy("distance", "id")
    open_ = materialize(queries.select("code", (F.octet_length("code") * 8).alias("limit")).distinct(), "queries")
    for radius in range(segments.bits + 1):
        n_open = open_.count()
        if not n_open or not n:
            break

        def search(batches, radius=radius):
            for batch in batches:
                for bucket, ids, codes, limits, wanted in zip(*(column.to_pylist() for column in batch.columns)):
                    ids, limits = np.frombuffer(ids, np.int64), np.frombuffer(limits, np.int64)
                    asked = bytes_of(wanted, len(limits))
                    query, near, distance = look_up(ids, bytes_of(codes, len(ids)), asked, limits, bucket, segments, radius, k)
                    asked = pa.array([x.tobytes() for x in asked], pa.binary()).take(pa.array(query))
                    yield pa.RecordBatch.from_arrays([asked, pa.array(near), pa.array(distance.astype(np.int32))], ["asked", "id", "distance"])

        visits = in_blocks(open_, "limit", segments, radius, n_open // BLOCK + 1).select("bucket", F.col("ids").alias("limits"), F.col("codes").alias("wanted"))
        found = index.join(visits, "bucket").select("bucket", "ids", "codes", "limits", "wanted").mapInArrow(search, FOUND)
        best = materialize(best.union(found).withColumn("rank", F.row_number().over(nearer)).where(F.col("rank") <= k).drop("rank"), "nearest")
        kth = best.groupBy("asked").agg(F.count("*").alias("n"), F.max("distance").alias("kth")).where(F.col("n") == k)
        covered = F.ceil(F.octet_length("code") * 8 / segments.bits) * (radius + 1) - 1
        open_ = open_.join(kth, F.col("code") == F.col("asked"), "left").where(F.col("kth").isNull() | (F.col("kth") > covered))
        open_ = materialize(open_.select("code", F.coalesce("kth", "limit").alias("limit")), "queries")
    ranked = best.withColumn("rank", F.row_number().over(nearer))
    return queries.withColumnRenamed("id", "query_id").join(ranked, F.col("code") == F.col("asked")).select("query_id", "rank", "id", "distance")


def nearest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten closest embeddings, by sign bits, of every one whose id is divisible by 20."""
    codes = with_code(read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), "embedding"), "code").drop("embedding")
    return nearest(codes, codes.where("id % 20 = 0"))
