"""SimHash near-duplicates: fingerprints of shingles, linked by meeting in the middle.

Two fingerprints within ``max_distance`` bits have a common variant within half that distance of
both. So all variants in that ball around every distinct fingerprint are stated, and fingerprints
that state the same variant are linked.

This is done for a short distance first. In a large group of near-duplicates nearly all are linked by
then, and from there on a group states each variant once, however many of its members are close to
it. Groups with a common variant are each linked to the smallest only: no group is ever expanded
into pairs.

A ball of two bits has 2,081 variants. They are exchanged as packed 32-bit keys, which tell the
blocks of fingerprints which variants occur again; only these are then written out in full.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.byte_text import LOWER, distinct, mixed
from ridgeline.llm.components import components
from ridgeline.llm.exchange import PACKED, bucket_bits, found_again, pack, packed_batch, unpack
from ridgeline.session import materialize, read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Fingerprints in a block, and blocks in a task: their variants take far more room than they do.
BLOCK = 2048
TASK_BLOCKS = 4


def simhash(text: bytes, shingle_words: int) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = text.translate(LOWER.tobytes()).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends = np.append(0, ends[:-1]).tolist(), (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(ends), 1 << 16):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i : i + (1 << 16)], ends[i : i + (1 << 16)])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, output: str, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the SimHash of each text in the new column ``output``. Null is an empty text."""

    def add(batches):
        for batch in batches:
            values = [simhash(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle_words) for x in batch.column(text).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.int64())], [*batch.schema.names, output])

    return docs.mapInArrow(add, T.StructType([*docs.schema, T.StructField(output, T.LongType())]))


def ball(radius: int) -> np.ndarray:
    """All 64-bit masks with at most so many bits."""
    return np.array([sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(64), n)], np.uint64)


def near_links(members: DataFrame, distance: int) -> DataFrame:
    """Links (low, high) between the groups of all fingerprints within ``distance`` bits of each other.

    ``members`` has two numbers a row: different fingerprints, and their groups so far. Groups with a
    common variant are each linked to one of them, so not every close pair has its own link, but each
    has a path.
    """
    # one end of a link is within the shorter half of the distance of the variant, the other within the longer
    masks = ball((distance + 1) // 2)
    shorter = len(ball(distance // 2))

    def blocks(batches):
        for batch in batches:
            values, groups = (column.to_numpy() for column in batch.columns)
            starts = range(0, len(values), BLOCK)
            columns = [[int(values[i]) for i in starts], *([x[i : i + BLOCK].tobytes() for i in starts] for x in (values, groups))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], ["owner", "values", "groups"])

    in_order = members.repartitionByRange(*members.columns[::-1]).sortWithinPartitions(*members.columns[::-1])
    stored = materialize(in_order.mapInArrow(blocks, "owner bigint, values binary, groups binary"), "fingerprints")
    count = stored.agg(F.sum(F.octet_length("values"))).first()[0] or 0
    bits = bucket_bits(count // 8 * len(masks))
    tasks = count // 8 // (TASK_BLOCKS * BLOCK) + 1

    def variants(values: bytes) -> tuple[np.ndarray, np.ndarray]:
        found = (np.frombuffer(values, np.uint64)[:, None] ^ masks).ravel()
        return found, mixed(found) >> np.uint64(32 - bits)

    def numbered(groups: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The block's different groups, and the number of each variant's group among them."""
        groups, number = np.unique(np.frombuffer(groups, np.int64), return_inverse=True)
        return groups, np.repeat(number.astype(np.uint64), len(masks))

    def state(batches):
        width = np.uint64(BLOCK.bit_length())
        for batch in batches:
            for owner, values, groups in zip(*(batch.column(i).to_pylist() for i in range(3))):
                keys = distinct(variants(values)[1] << width | numbered(groups)[1]) >> width  # one for each group
                limits = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(32))
                yield packed_batch([(k, owner, pack(x.astype(np.uint32))) for k, x in enumerate(np.split(keys, limits)) if len(x)])

    again = found_again(stored.repartition(tasks, "owner").mapInArrow(state, PACKED), kind=np.uint32)
    again = again.groupBy("owner").agg(F.collect_list(F.struct("bucket", "keys")).alias("again"))

    def write_out(batches):
        for batch in batches:
            for values, groups, again in zip(*(batch.column(i).to_pylist() for i in range(3))):
                wanted = np.sort(np.concatenate([unpack(x["keys"], np.uint32).astype(np.uint64) | np.uint64(x["bucket"] << 32) for x in again]))
                found, keys = variants(values)
                likely = np.zeros(1 << 24, bool)
                likely[wanted & np.uint64(0xFFFFFF)] = True
                at = np.flatnonzero(likely[keys & np.uint64(0xFFFFFF)])
                at = at[wanted[np.minimum(np.searchsorted(wanted, keys[at]), len(wanted) - 1)] == keys[at]]
                groups, number = numbered(groups)
                rows = np.unique(np.stack([found[at], number[at], at % len(masks) < shorter], axis=1), axis=0)
                columns = [pa.array(rows[:, 0].view(np.int64)), pa.array(groups[rows[:, 1].astype(np.int64)]), pa.array(rows[:, 2] > 0)]
                yield pa.RecordBatch.from_arrays(columns, ["variant", "member", "close"])

    stated = stored.join(again, "owner").repartition(tasks, "owner").select("values", "groups", "again").mapInArrow(write_out, "variant bigint, member bigint, close boolean")
    # no variant has more groups than a ball has members
    least = F.min(F.when(F.col("close"), F.col("member"))).over(Window.partitionBy("variant"))
    return stated.select(least.alias("low"), F.col("member").alias("high")).where("low != high").distinct()


def grouped(prints: DataFrame, max_distance: int) -> DataFrame:
    """(fingerprint, root, first): for each fingerprint of ``prints`` one that names its group, and the group's smallest doc_id."""
    least = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprints")
    members = least.select("fingerprint", F.col("fingerprint").alias("root"))
    for distance in [*range(2, max_distance, 2), max_distance]:
        merged = components(near_links(members, distance)).toDF("root", "onward")
        members = materialize(members.join(merged, "root", "left").select("fingerprint", F.coalesce("onward", "root").alias("root")), "fingerprints")
    members = members.join(least, "fingerprint")
    return members.select("fingerprint", "root").join(members.groupBy("root").agg(F.min("least").alias("first")), "root").select("fingerprint", "root", "first")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component): the smallest id among all documents reachable over close fingerprints.

    Texts without words have fingerprint 0 and are linked like others. Null ids get the smallest
    other id of their component, or null. Repeated ids each have a row.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = materialize(with_fingerprint(docs, "fingerprint", "text", shingle_words).drop("text"), "fingerprints")
    return prints.join(grouped(prints, max_distance), "fingerprint").select("doc_id", "fingerprint", F.col("first").alias("component"))


def first_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that with the smallest id.

    Of several rows with this id one stays. A null id only stays in a group without any other.
    """
    output, root = "_".join(["fingerprint", *docs.columns]), "_".join(["root", *docs.columns])
    stored = materialize(with_fingerprint(docs, output, text, shingle_words), "fingerprints")
    groups = grouped(stored.select(F.col(doc_id).alias("doc_id"), F.col(output).alias("fingerprint")), max_distance)
    groups = groups.select(F.col("fingerprint").alias(output), F.col("root").alias(root), F.col("first").alias(root + "_first"))
    firsts = stored.join(groups, output).where(F.col(doc_id).eqNullSafe(F.col(root + "_first")))
    return firsts.dropDuplicates([root]).select(*docs.columns)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint and the smallest document of its group of near-duplicates."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
