"""Sums over the rows that two columns of a sparse matrix share.

Similarities over sparse data (item cosine over users, user correlation over items, text scores
over terms) are all sums of this kind:

    n(a, b)      = number of rows where both a and b have an entry
    P_fg(a, b)   = sum over those rows of f(row, a) * g(row, b)

``cooccurrence_sums`` computes them for all pairs of columns that share a row, by joining the matrix
with itself on the row. A row with k entries makes k^2 pairs, so one hot row (a heavy rater, a
common term) would become one huge task. Rows with more than a small share of all pairs are
therefore cut into segments, and only pairs of segments meet: an entry is copied once per segment of
its own row, however many columns there are, and a row of any length is dealt out to many tasks.

Where most columns share some row, there are far more pairs than entries, and moving pairs to where
they are summed would take most of the disk. The columns are then dealt out to blocks instead, and
the entries of each two blocks meet in one task, which forms and sums all pairs of these columns:
only entries move. The way that moves fewer rows is taken.

``requested_sums`` computes them for given pairs only, by looking up the entries of the column that
has fewer of them. ``many_requested_sums`` is for so many pairs that this may take more rows than all
pairs do; it then chooses among all sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

#: Share of all pairs that one place may form; fewer than 10,000 rows exceed it.
PLACE_SHARE = 1e-4
#: Pairs that a place may always form, and pairs that a task forms, on average.
PLACE_PAIRS = 1 << 20
TASK_PAIRS = 1 << 22
#: Where two blocks of columns meet: pairs and entries of a place, on average, and pairs formed at a time.
#: An entry is copied once per block of the other side, so larger places move fewer entries.
BLOCK_PAIRS = 1 << 29
BLOCK_ENTRIES = 1 << 23
FORMED = 1 << 20

Products = dict[str, tuple[str | None, str | None]]


def _side(entries: DataFrame, row: str, col: str, prefix: str, features: set[str | None]) -> DataFrame:
    values = [F.col(f).cast("double").alias(f"{prefix}_{f}") for f in sorted(f for f in features if f)]
    return entries.select(F.col(row).alias("row"), F.col(col).alias(f"col_{prefix}"), *values)


def _summed(pairs: DataFrame, products: Products) -> DataFrame:
    def product(f: str | None, g: str | None) -> Column:
        factors = [F.col(f"{side}_{name}") for side, name in (("a", f), ("b", g)) if name]
        return factors[0] * factors[1] if len(factors) == 2 else factors[0] if factors else F.lit(1.0)

    sums = [F.sum(product(*features)).alias(name) for name, features in products.items()]
    return pairs.groupBy("col_a", "col_b").agg(F.count(F.lit(1)).alias("n"), *sums)


def cooccurrence_sums(left: DataFrame, right: DataFrame, row: str, col: str, products: Products, place_pairs: int = PLACE_PAIRS) -> DataFrame:
    """Sums over shared rows for every (left column a, right column b) that share at least one row.

    ``left`` and ``right`` hold entries ``(row, col, features...)``, at most one entry per
    (row, col). ``products`` maps an output name to a pair (left feature, right feature); a
    feature of ``None`` stands for 1 (presence). Returns ``col_a, col_b, n`` plus one double
    column per product. Pairs with ``a == b`` are included when both sides contain them; a filter
    on the two columns is applied before pairs are formed or summed.
    """
    a = _side(left, row, col, "a", {f for f, _ in products.values()})
    b = _side(right, row, col, "b", {g for _, g in products.values()})
    if left is right:
        sizes = a.groupBy("row").agg(F.count(F.lit(1)).alias("a")).withColumn("b", F.col("a"))
    else:
        both = a.select("row", F.lit(1).alias("a"), F.lit(0).alias("b")).unionAll(b.select("row", F.lit(0), F.lit(1)))
        sizes = both.groupBy("row").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    formed = F.col("a").cast("double") * F.col("b")
    total, longest, n_a, n_b = (x or 0 for x in sizes.agg(F.sum(formed), F.max(formed), F.sum("a"), F.sum("b")).first())
    if total > TASK_PAIRS:
        # so many blocks of columns on each side that their entries are copied least
        places = max(total / BLOCK_PAIRS, 4 * n_a * n_b / BLOCK_ENTRIES**2, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        a_blocks = ceil(min(places, max(1.0, (places * n_a / n_b) ** 0.5)))
        b_blocks = ceil(places / a_blocks)
        if n_a * b_blocks + n_b * a_blocks < total:
            return _summed_in_blocks(a, b, a_blocks, b_blocks, products)
    # what follows is cut by the pairs it leads to, not by its own size
    tasks = max(int(total // TASK_PAIRS) + 1, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    limit = max(total * PLACE_SHARE, place_pairs)
    if longest <= limit:  # no row to cut
        return _summed(a.repartition(tasks, "row").join(b.repartition(tasks, "row"), "row"), products)
    parts = [F.ceil(F.col(side) / limit**0.5).alias(f"{side}_parts") for side in ("a", "b")]
    long_rows = F.broadcast(sizes.where(formed > limit).select("row", *parts))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each entry with its segment, once for every segment of the other side's row."""
        own_parts, other_parts = (F.coalesce(f"{s}_parts", F.lit(1)) for s in (own, other))
        placed = side.join(long_rows, "row", "left").select(
            *side.columns, F.pmod(F.xxhash64(f"col_{own}"), own_parts).alias(f"{own}_part"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), other_parts - 1)).alias(f"{other}_part"),
        )
        return placed.repartition(tasks, "row", "a_part", "b_part")

    return _summed(dealt(a, "a", "b").join(dealt(b, "b", "a"), ["row", "a_part", "b_part"]), products)


def _summed_in_blocks(a: DataFrame, b: DataFrame, a_blocks: int, b_blocks: int, products: Products) -> DataFrame:
    """The sums of all pairs of columns, formed where the entries of two blocks of columns meet.

    Pairs are formed and passed on some at a time, so a place holds its entries, but never all of its pairs.
    """
    width = max(len(a.columns), len(b.columns)) - 2
    features = {(s, name.removeprefix(f"{s}_")): f"f{i}" for s, side in (("a", a), ("b", b)) for i, name in enumerate(side.columns[2:])}

    def dealt(side: DataFrame, own: str, blocks: dict[str, int]) -> DataFrame:
        """Each entry, once for every block of the other side."""
        number = {s: F.pmod(F.xxhash64(f"col_{s}"), F.lit(n)) if s == own else F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for s, n in blocks.items()}
        row = F.to_json(F.struct("row")) if isinstance(side.schema["row"].dataType, StructType) else F.col("row")
        values = [*map(F.col, side.columns[2:]), *[F.lit(None).cast("double")] * (width + 2 - len(side.columns))]
        placed = side.where("row is not null").select(*(n.alias(f"{s}_block") for s, n in number.items()), F.lit(own == "a").alias("left"), row.alias("row"), F.col(f"col_{own}").alias("col"), *(v.alias(f"f{i}") for i, v in enumerate(values)))
        return placed.withColumn("place", F.col("a_block") * b_blocks + F.col("b_block")).drop("a_block", "b_block")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = pa.Table.from_batches(batches)
        rows = entries["row"].combine_chunks().dictionary_encode().indices.to_numpy()
        encoded = entries["col"].combine_chunks().dictionary_encode()
        left, col = entries["left"].to_numpy(), encoded.indices.to_numpy().astype(np.int64)
        values = {key: entries[name].fill_null(0).to_numpy() for key, name in features.items()}
        del entries
        # entries of the left by column, so that a column's sums are complete once its pairs are formed
        by_column, by_row = np.flatnonzero(left), np.flatnonzero(~left)
        by_column, by_row = by_column[np.argsort(col[by_column], kind="stable")], by_row[np.argsort(rows[by_row], kind="stable")]
        others, col[by_row] = np.unique(col[by_row], return_inverse=True)
        starts = np.searchsorted(rows[by_row], rows[by_column])
        counts = np.searchsorted(rows[by_row], rows[by_column], side="right") - starts
        full = np.flatnonzero(np.diff(np.append(0, np.cumsum(counts)) // FORMED)) + 1
        at, pair, sums = 0, np.zeros(0, np.int64), [np.zeros(0)] * (len(products) + 1)
        for end in np.unique(np.append(full, len(by_column))):
            n = counts[at:end]
            entry = np.repeat(by_column[at:end], n)
            other = by_row[np.arange(len(entry)) + np.repeat(starts[at:end] - np.cumsum(n) + n, n)]
            at = end
            pair = np.append(pair, col[entry] * len(others) + col[other])
            if not len(pair):
                continue
            terms = [np.ones(len(entry))]
            for f, g in products.values():
                factors = [values[side, name][chosen] for side, name, chosen in (("a", f, entry), ("b", g, other)) if name]
                terms.append(np.prod(factors, axis=0) if factors else terms[0])
            terms = [np.append(before, new) for before, new in zip(sums, terms)]
            least, span = pair.min(), np.ptp(pair) + 1
            if span <= 4 * len(pair):
                pair -= least
                found = np.flatnonzero(np.bincount(pair, minlength=span))
                sums = [np.bincount(pair, term, span)[found] for term in terms]
                pair = found + least
            else:
                order = np.argsort(pair, kind="stable")
                pair = pair[order]
                first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
                pair, sums = pair[first], [np.add.reduceat(term[order], first) for term in terms]
            # the last column may go on in the next pairs
            done = len(pair) if end == len(by_column) else np.searchsorted(pair, col[by_column[end]] * len(others))
            col_a, col_b = np.divmod(pair[:done], len(others))
            ids = [encoded.dictionary.take(pa.array(i)).cast(schema.field(k).type) for k, i in enumerate((col_a, others[col_b]))]
            yield pa.RecordBatch.from_arrays([*ids, pa.array(sums[0][:done].astype(np.int64)), *(pa.array(x[:done]) for x in sums[1:])], schema=schema)
            pair, sums = pair[done:], [x[done:] for x in sums]

    types = StructType([a.schema["col_a"], b.schema["col_b"], StructField("n", LongType()), *(StructField(name, DoubleType()) for name in products)])
    schema = to_arrow_schema(types)
    blocks = {"a": a_blocks, "b": b_blocks}
    return dealt(a, "a", blocks).unionByName(dealt(b, "b", blocks)).repartition(a_blocks * b_blocks, "place").groupBy("place").applyInArrow(meet, types)


def requested_sums(pairs: DataFrame, left: DataFrame, right: DataFrame, row: str, col: str, products: Products) -> DataFrame:
    """The sums of ``cooccurrence_sums`` for the given, different pairs (col_a, col_b) only.

    Pairs that share no row are left out.
    """
    a = _side(left, row, col, "a", {f for f, _ in products.values()})
    b = _side(right, row, col, "b", {g for _, g in products.values()})
    sizes = [side.groupBy(f"col_{s}").agg(F.count(F.lit(1)).alias(f"{s}_size")) for s, side in (("a", a), ("b", b))]
    sized = pairs.select("col_a", "col_b").join(sizes[0], "col_a").join(sizes[1], "col_b")
    from_a = sized.where("a_size <= b_size").select("col_a", "col_b").join(a, "col_a").join(b, ["col_b", "row"])
    from_b = sized.where("a_size > b_size").select("col_a", "col_b").join(b, "col_b").join(a, ["col_a", "row"])
    return _summed(from_a.unionByName(from_b), products)


def many_requested_sums(pairs: DataFrame, left: DataFrame, right: DataFrame, row: str, col: str, products: Products) -> DataFrame:
    """``requested_sums``, or the requested ones of all sums if fewer rows are formed that way. ``pairs`` are read twice."""
    sizes = [side.groupBy(F.col(col).alias(f"col_{s}")).agg(F.count(F.lit(1)).alias(f"{s}_size")) for s, side in (("a", left), ("b", right))]
    looked_up = pairs.join(sizes[0], "col_a").join(sizes[1], "col_b").agg(F.sum(F.least("a_size", "b_size"))).first()[0] or 0
    rows = [side.groupBy(row).agg(F.count(F.lit(1)).cast("double").alias(s)) for s, side in (("a", left), ("b", right))]
    formed = rows[0].join(rows[1], row).agg(F.sum(F.col("a") * F.col("b"))).first()[0] or 0
    if looked_up <= formed:
        return requested_sums(pairs, left, right, row, col, products)
    return cooccurrence_sums(left, right, row, col, products).join(pairs.select("col_a", "col_b"), ["col_a", "col_b"])
