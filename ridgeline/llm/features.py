"""Sparse text features for linear classifiers, and samples of labelled texts to fit them on."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.byte_text import LOWER, Texts, distinct, mixed, pieces, prefix_hashes, range_hashes, words_of

#: Features are hashed to so many bits.
BITS = 20
#: A feature helps to tell labels apart if it is in so many texts, and so many standard deviations off.
LEAST_TEXTS, CLEARLY = 5, 4
IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def features_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature), sorted: which words, word beginnings and separators occur in each whole text."""
    texts = Texts(LOWER[texts.data], texts.offsets)
    starts, ends, before = words_of(texts, IN_WORD)
    gap_ends = np.append(starts[1:], len(texts.data))
    gap_ends = np.minimum(gap_ends, np.repeat(texts.offsets[1:], np.diff(before)))
    sums = prefix_hashes(texts.data)
    kinds = ((starts, ends), (starts, np.minimum(starts + 4, ends)), (starts, np.minimum(starts + 5, ends)), (ends, np.minimum(ends + 8, gap_ends)))
    rows = np.repeat(np.arange(len(before) - 1), np.diff(before))
    found = [np.zeros(0, np.int64)]
    for kind, (a, b) in enumerate(kinds):
        hashes = mixed(range_hashes(sums, a, b) + np.uint64(kind)) >> np.uint64(64 - BITS)
        found.append(rows << BITS | hashes.astype(np.int64))
    found = distinct(np.concatenate(found))
    return found >> BITS, found & ((1 << BITS) - 1)


def scored(docs: DataFrame, output: str, weights: np.ndarray, finish: Callable[[np.ndarray], np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with the array ``output``: ``finish`` of each text's sums of its features' weights.

    ``weights`` has a row per feature, so its size is fixed, and is sent to the tasks once. The
    last row is added to every text.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches):
        for batch in batches:
            for part, texts in pieces(batch, text):
                rows, columns = features_of(texts)
                sums = np.stack([np.bincount(rows, w[columns], part.num_rows) for w in model.value[:-1].T], axis=1) + model.value[-1]
                values = finish(sums)
                offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(offsets, values.ravel().astype(float))], [*part.schema.names, output])

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField(output, T.ArrayType(T.DoubleType()))]))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: Column, size: int) -> DataFrame:
    """(text, label) of ``size`` labelled documents at most, by the hash of their id.

    The labels are chosen first: so few rows are sent to the documents, whose texts stay in place.
    """
    chosen = labels.select("doc_id", label.alias("label")).where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


class Sample:
    """A bounded number of labelled texts as features, for fitting on the driver.

    ``labelled`` has the columns text and label (a whole number from 0). At most ``size`` rows are
    taken, by the hash of their text, so the same ones at every run.
    """

    def __init__(self, labelled: DataFrame, size: int):
        def gather(batches):
            for batch in batches:
                for part, texts in pieces(batch, "text"):
                    rows, columns = features_of(texts)
                    offsets = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([part.column("label"), pa.ListArray.from_arrays(offsets, columns.astype(np.int32))], ["label", "features"])

        labelled = labelled.where("label is not null").select("text", F.col("label").cast("int").alias("label"))
        chosen = labelled.withColumn("order", F.xxhash64("text")).orderBy("order").limit(size).drop("order").repartition(16)
        table = chosen.mapInArrow(gather, "label int, features array<int>").toArrow().combine_chunks()
        self.labels = table.column("label").to_numpy()
        lists = table.column("features").combine_chunks()
        self.counts = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, np.int64)
        rows, values = np.repeat(np.arange(len(self.labels), dtype=np.int32), self.counts), lists.flatten().to_numpy()
        #: Only features that point to a label: texts with them have it clearly more often than others,
        #: and at least half-way to always. ``names`` maps them back.
        texts = np.bincount(values, minlength=1 << BITS)
        telling = np.zeros(len(texts), bool)
        for label in np.unique(self.labels):
            share = (self.labels == label).mean()
            found, expected = np.bincount(values[(self.labels == label)[rows]], minlength=len(texts)), texts * share
            telling |= (found > expected + CLEARLY * np.sqrt(expected)) & (found >= texts * (1 + share) / 2)
        telling &= texts >= LEAST_TEXTS
        kept = telling[values]
        self.rows, self.columns, self.names = rows[kept], (np.cumsum(telling) - 1)[values[kept]], np.flatnonzero(telling)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], len(self.labels))

    def gradient(self, of_rows: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, of_rows[self.rows], len(self.names))

    def spread(self, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """Weights by feature number, with the bias as the last row."""
        full = np.zeros(((1 << BITS) + 1, weights.shape[1]))
        full[self.names], full[-1] = weights, bias
        return full


class Steps:
    """Gradient steps scaled by each parameter's past gradients, so rare features learn as fast as common ones."""

    def __init__(self, rate: float):
        self.rate, self.seen = rate, 0.0

    def __call__(self, values: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        self.seen = self.seen + gradient**2
        return values - self.rate * gradient / np.sqrt(self.seen + 1e-12)
