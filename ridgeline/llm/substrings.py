"""Exact substring deduplication: remove every byte covered by a string that starts earlier too.

Suffixes are compared by the hash of their first ``length`` bytes, which prefix sums of a
polynomial hash give for any place in constant time. To keep the number of compared suffixes far
below the number of bytes, the suffixes that share their smallest gram form a span:

1. Spans equal to an earlier one are repeated as a whole. Copies of texts and passages end here.
2. Spans that share their smallest gram with another one may overlap it in part. Their suffixes
   are sorted and compared one by one.

Documents are put in order and kept in chunks of a few megabytes; only hashes move between chunks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ridgeline.llm.byte_text import Texts, distinct, mixed, pieces, prefix_hashes, ragged, range_hashes
from ridgeline.llm.exchange import PACKED, bucket_bits, by_bucket, found_again, pack, packed_batch, unpack
from ridgeline.session import materialize, new_output_dir, read_table

LENGTH = 100
#: Bytes of the grams of which the smallest in each suffix is taken.
GRAM = 32
CHUNK_BYTES = 2 << 20
BUCKET_BYTES = 32 << 20
SPANS = "array<struct<start:int,end:int>>"


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class Spans:
    """The spans of some texts: runs of suffix starts first..last with the same smallest gram."""

    def __init__(self, texts: Texts, length: int):
        self.length, self.sums = length, prefix_hashes(texts.data)
        sizes = np.diff(texts.offsets)
        starts = ragged(texts.offsets[:-1], np.maximum(sizes - length + 1, 0))
        if not len(starts):
            self.first = self.last = np.zeros(0, np.int64)
            self.gram = self.content = np.zeros(0, np.uint64)
            return
        gram = min(GRAM, length)
        places = np.arange(len(texts.data) - gram + 1)
        grams = mixed(range_hashes(self.sums, places, places + gram))
        bits = np.uint64(len(places).bit_length())
        smallest = smallest_within(grams >> bits << bits | places.astype(np.uint64), length - gram + 1)[starts]
        smallest = (smallest & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
        row = np.searchsorted(texts.offsets, starts, "right")
        begins = np.append(True, (np.diff(smallest) != 0) | (np.diff(row) != 0))
        self.first, self.last = starts[begins], starts[np.append(begins[1:], True)]
        self.gram = grams[smallest[begins]]
        self.content = mixed(range_hashes(self.sums, self.first, self.last + length) + (self.last - self.first).astype(np.uint64))

    def suffixes(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all suffixes in the chosen spans, and the hashes of their first bytes."""
        starts = ragged(self.first[chosen], (self.last - self.first + 1)[chosen])
        return starts, mixed(range_hashes(self.sums, starts, starts + self.length))


def first_of_each(keys: np.ndarray) -> np.ndarray:
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def keys_of(rows: list | None, kind: type = np.uint64) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(unpack(x, kind) for x in rows or [])])


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """(doc_id, text binary, removed): the maximal byte ranges covered by earlier strings of ``length`` bytes.

    Earlier means a smaller id, or an earlier start in the same text; null ids come first, and
    texts with one id are ordered by their hash. Strings are judged on the whole input and never
    cross texts. Null is an empty text; texts below ``length`` bytes have nothing to remove.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = size // BUCKET_BYTES + 1
    bits = bucket_bits(size // 16)
    ordered = docs.withColumn("order", F.xxhash64("text")).repartitionByRange(tasks, "doc_id", "order").sortWithinPartitions("doc_id", "order")

    def gather(batches):
        owner = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part, _ in pieces(batch, "text", CHUNK_BYTES):
                owner += 1
                yield pa.RecordBatch.from_arrays([pa.array([owner]), pa.array([part.column("doc_id").to_pylist()], pa.list_(batch.schema.field("doc_id").type)), pa.array([part.column("text").to_pylist()], pa.list_(pa.binary()))], ["owner", "ids", "texts"])

    path = new_output_dir(spark, "chunks")
    chunks = ordered.select("doc_id", "text").mapInArrow(gather, f"owner bigint, ids array<{docs.schema['doc_id'].dataType.simpleString()}>, texts array<binary>")
    # in buckets by owner, so that what the chunks learn about each other comes to them and they stay in place
    name = "chunks_" + path[-12:]
    chunks.write.option("compression", "zstd").option("path", path).bucketBy(tasks, "owner").saveAsTable(name)
    chunks = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # takes it from the catalog only: the files were written to a path of their own

    def each(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                texts = batch.column("texts")[row].values
                offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
                data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
                texts = Texts(data, offsets - offsets[0])
                yield {c: batch.column(c)[row].as_py() for c in batch.schema.names if c != "texts"}, texts, Spans(texts, length)

    def state_spans(batches):
        for row, _, spans in each(batches):
            yield packed_batch(list(by_bucket(row["owner"], distinct(spans.content), bits)))

    def state_grams(batches):
        for row, _, spans in each(batches):
            keys = np.sort(spans.gram[first_of_each(spans.content)]) >> np.uint64(32 - bits)
            limits = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(32))
            yield packed_batch([(k, row["owner"], pack(x.astype(np.uint32))) for k, x in enumerate(np.split(keys, limits)) if len(x)])

    def unresolved(row, spans):
        """Spans that no earlier one equals, but whose gram occurs elsewhere; and those that one does."""
        again = ~first_of_each(spans.content) | np.isin(spans.content, keys_of(row["same"]))
        grams = np.concatenate([np.zeros(0, np.uint64), *(unpack(x["keys"], np.uint32).astype(np.uint64) | np.uint64(x["bucket"] << 32) for x in row["grams"] or [])])
        return np.flatnonzero(~again & np.isin(spans.gram >> np.uint64(32 - bits), grams)), np.flatnonzero(again)

    def state_suffixes(batches):
        for row, _, spans in each(batches):
            yield packed_batch(list(by_bucket(row["owner"], distinct(spans.suffixes(unresolved(row, spans)[0])[1]), bits)))

    def remove(batches):
        for row, texts, spans in each(batches):
            open_, again = unresolved(row, spans)
            starts, hashes = spans.suffixes(open_)
            late = starts[~first_of_each(hashes) | np.isin(hashes, keys_of(row["late"]))]
            change = np.zeros(len(texts.data) + 1, np.int32)
            np.add.at(change, np.append(spans.first[again], late), 1)
            np.add.at(change, np.append(spans.last[again], late) + length, -1)
            covered = np.cumsum(change[:-1]) > 0
            edge = np.zeros(len(texts.data) + 1, bool)
            edge[texts.offsets] = True
            before, after = np.append(False, covered), np.append(covered, False)
            begins, ends = np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))
            at = np.searchsorted(begins, texts.offsets)
            removed = [[{"start": int(b - o), "end": int(e - o)} for b, e in zip(begins[i:j], ends[i:j])] for i, j, o in zip(at, at[1:], texts.offsets)]
            blob = texts.data.tobytes()
            values = [blob[i:j] for i, j in zip(texts.offsets, texts.offsets[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(row["ids"], id_kind), pa.array(values, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], ["doc_id", "text", "removed"])

    id_kind = to_arrow_type(docs.schema["doc_id"].dataType)

    def listed(found: DataFrame, name: str, column) -> DataFrame:
        return found.groupBy("owner").agg(F.collect_list(column).alias(name))

    same = listed(found_again(chunks.drop("ids").mapInArrow(state_spans, PACKED), earlier=True), "same", F.col("keys"))
    grams = listed(found_again(chunks.drop("ids").mapInArrow(state_grams, PACKED), kind=np.uint32), "grams", F.struct("bucket", "keys"))
    known = same.join(grams, "owner", "full")
    known = materialize(known, "spans")
    late = found_again(chunks.drop("ids").join(known, "owner", "left").mapInArrow(state_suffixes, PACKED), earlier=True)
    known = materialize(known.join(listed(late, "late", F.col("keys")), "owner", "full"), "spans")
    return chunks.join(known, "owner", "left").mapInArrow(remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text binary, removed {SPANS}")


def repeated_substring_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, the repeated ones removed, in how many runs, and the hash of what is left."""
    found = repeated_spans(read_table(spark, tables_dir, "documents"))
    kept = F.aggregate(
        "removed",
        F.struct(F.lit(1).alias("at"), F.lit(b"").alias("kept")),
        lambda sofar, r: F.struct((r["end"] + 1).alias("at"), F.concat(sofar["kept"], F.substring("text", sofar["at"], r["start"] + 1 - sofar["at"])).alias("kept")),
        lambda sofar: F.concat(sofar["kept"], F.substring("text", sofar["at"], F.octet_length("text"))),
    )
    return found.select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )
