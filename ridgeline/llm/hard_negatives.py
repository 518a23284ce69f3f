"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its own kind.

Anchors and candidates are dealt out to tiles, in which all inner products come from one matrix
product by Strassen's method, in whole numbers and therefore exact. A tile keeps the few best
candidates of each anchor; such short lists merge to the best of all tiles. The first pass finds the
positives, the second the negatives within a window below each positive's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.session import materialize, read_table

POSITIVES = 5
NEGATIVES = 5
#: Lowest score of a negative, in percent of the positive's.
WINDOW_PERCENT = 80
#: Components are multiplied by this and rounded down.
SCALE = 256
ANCHOR_EVERY = 100
#: Anchors and candidates of a tile, on average.
TILE_ANCHORS = 1 << 11
TILE_ROWS = 1 << 12
#: Anchors whose scores are ranked at once.
BATCH = 256
#: Matrices with a side of so many numbers are multiplied directly.
LEAF = 32
#: Ranks below every real one.
NONE = np.iinfo(np.int64).min


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices; through doubles where these hold every sum exactly, as that is faster."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices from seven products of their quarters; odd sides get a row or column of zeros."""
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        return exact_product(a, b)
    a, b = np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, m % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    product = np.empty((a.shape[0], b.shape[1]), np.int64)
    (c11, c12), (c21, c22) = (np.hsplit(half, 2) for half in np.vsplit(product, 2))
    part = strassen(a11 + a22, b11 + b22)
    c11[:], c22[:] = part, part
    part = strassen(a21 + a22, b11)
    c21[:] = part
    c22 -= part
    part = strassen(a11, b12 - b22)
    c12[:] = part
    c22 += part
    part = strassen(a22, b21 - b11)
    c11 += part
    c21 += part
    part = strassen(a11 + a12, b22)
    c11 -= part
    c12 += part
    c22 += strassen(a21 - a11, b11 + b12)
    c11 += strassen(a12 - a22, b21 + b22)
    return product[:n, :m]


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy().astype(np.float64)).astype(np.int64)
    return rows


def scored(anchors: pa.Table, rows: pa.Table):
    """The table of candidates by id, and for some anchors at a time their numbers, and whether labels agree and scores."""
    rows = rows.sort_by("vec_id")
    width = max([0, *(t.column("vector").combine_chunks().value_lengths().to_numpy().max(initial=0) for t in (anchors, rows))])
    scores = strassen(matrix(anchors.column("vector"), width), matrix(rows.column("vector"), width).T)
    labels = anchors.column("label").to_numpy()[:, None] == rows.column("label").to_numpy()
    others = anchors.column("vec_id").to_numpy()[:, None] != rows.column("vec_id").to_numpy()
    for i in range(0, anchors.num_rows, BATCH):
        part = slice(i, i + BATCH)
        yield np.arange(anchors.num_rows)[part], labels[part], others[part], scores[part], rows


def best_first(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores in each row; of equal scores the first ones."""
    ranks = np.where(allowed, scores * scores.shape[1] - np.arange(scores.shape[1]), NONE)
    count = min(count, scores.shape[1])
    at = np.argpartition(ranks, -count, axis=1)[:, -count:]
    row, place = np.nonzero(np.take_along_axis(ranks, at, axis=1) != NONE)
    return row, at[row, place]


def tiled(anchors: DataFrame, rows: DataFrame, tile, schema: str) -> DataFrame:
    """``tile`` applied to groups of anchors and groups of rows, each with each."""
    anchor_tiles = anchors.count() // TILE_ANCHORS + 1
    row_tiles = rows.count() // TILE_ROWS + 1

    def every(tiles: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))

    def one_of(tiles: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(tiles)).cast("int")

    anchors = anchors.toDF(*anchors.columns)  # columns of their own, as anchors are often taken from the rows
    anchors = anchors.withColumn("a", one_of(anchor_tiles)).withColumn("b", every(row_tiles))
    rows = rows.withColumn("b", one_of(row_tiles)).withColumn("a", every(anchor_tiles))
    parts = anchor_tiles * row_tiles
    return anchors.repartition(parts, "a", "b").groupBy("a", "b").cogroup(rows.repartition(parts, "a", "b").groupBy("a", "b")).applyInArrow(tile, schema)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, window_percent: int = WINDOW_PERCENT) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor's closest rows.

    Both tables have the columns vec_id, label and vector. Positives are the closest other rows with the
    anchor's label; their negatives are the closest rows of other labels that score at most as high, and
    no less than ``window_percent`` of it. Ties go to the smaller id. Scores are inner products of the
    components times ``SCALE``, rounded down; shorter vectors end in zeros. Rows with a null or a component
    that is no finite number take no part. Of anchors with one id a single one counts; rows with one id
    each count. A tile's scores times its rows must fit 63 bits, which they do for components below a million.
    """

    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return table.select("vec_id", "label", "vector").where(F.isnotnull("vec_id") & F.isnotnull("label") & finite)

    rows = usable(rows)
    anchors = usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")

    def positives_of(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        for numbers, same_label, others, scores, by_id in scored(anchors, rows):
            anchor, row = best_first(scores, same_label & others, positives)
            found.append(pa.table({"anchor_id": anchors.column("vec_id").take(numbers[anchor]), "positive_id": by_id.column("vec_id").take(row), "positive_score": scores[anchor, row]}))
        return pa.concat_tables(found) if found else pa.table({"anchor_id": pa.array([], pa.int64()), "positive_id": pa.array([], pa.int64()), "positive_score": pa.array([], pa.int64())})

    def closest(found: DataFrame, keys: list[str], kind: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    found = tiled(anchors, rows, positives_of, "anchor_id bigint, positive_id bigint, positive_score bigint")
    found = materialize(closest(found, ["anchor_id"], "positive", positives), "positives")
    scores = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_set("positive_score")).alias("scores"))

    def negatives_of(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        for numbers, same_label, _, scores, by_id in scored(anchors, rows):
            limits = anchors.column("scores").take(numbers)
            for place in range(positives):
                limit = np.array([x[place] if place < len(x) else NONE for x in limits.to_pylist()])[:, None]
                in_window = (limit != NONE) & (100 * scores <= 100 * limit) & (100 * scores >= window_percent * limit)
                anchor, row = best_first(scores, in_window & ~same_label, negatives)
                found.append(pa.table({"anchor_id": anchors.column("vec_id").take(numbers[anchor]), "positive_score": limit[anchor, 0], "negative_id": by_id.column("vec_id").take(row), "negative_score": scores[anchor, row]}))
        return pa.concat_tables(found) if found else pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "positive_score", "negative_id", "negative_score")})

    near = tiled(anchors.join(scores, "vec_id"), rows, negatives_of, "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    near = closest(near, ["anchor_id", "positive_score"], "negative", negatives)
    return found.drop("rank").join(near, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negative_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh gets the next label first, as labels are often wrong."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(rows, rows.where(F.col("vec_id") % ANCHOR_EVERY == 0))
