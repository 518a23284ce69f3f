"""Writers for job outputs: tab-separated reports, per-key folders and ranked lists.

All writers are distributed: they never bring the data to the driver. Outputs that must be
ordered are range-partitioned on the order key and sorted within partitions, so the part files
read in name order give the global order.
"""

from __future__ import annotations

import os
import uuid
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lines of a folder that go to one file.
FILE_LINES = 1_000_000


def write_ordered_text(df: DataFrame, value: Column, order: list[str], path: str) -> None:
    """Write one text line per row, globally ordered by ``order`` across the part files."""
    (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(value.alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def write_tsv_report(df: DataFrame, columns: list[str], order: list[str], path: str) -> None:
    """Tab-separated lines of ``columns``, ordered by ``order``."""
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in columns])
    write_ordered_text(df, line, order, path)


def write_partitioned_tsv_reports(
    df: DataFrame, key: str, columns: list[str], order: list[str], path: str
) -> None:
    """One report folder per value of ``key`` (``key=<value>``), each ordered by ``order``."""
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in columns])
    (
        df.repartitionByRange(key, *order)
        .sortWithinPartitions(key, *order)
        .select(F.col(key), line.alias("value"))
        .write.partitionBy(key)
        .mode("errorifexists")
        .text(path)
    )


def write_partitioned_text(df: DataFrame, key: str, value: Column, path: str) -> None:
    """One folder per value of ``key``, holding the text values of its rows."""
    df.select(F.col(key), value.alias("value")).write.partitionBy(key).mode("errorifexists").text(path)


def write_small_folders(df: DataFrame, key: str, spread: str, value: Column, path: str) -> None:
    """One folder ``key=<value>`` for each of very many values of ``key``, a number, holding the text lines of its rows.

    Writing the same rows to ``path`` again replaces the same files. A folder with very many lines is
    dealt out to several files by ``spread``. On a local or mounted file system Hadoop starts a process
    for every file that it creates, which takes far longer than a few lines do, so there the tasks
    write the files themselves.
    """
    spark = df.sparkSession
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() != "file":
        (df.repartitionByRange(key, spread).select(key, value.alias("value"))
         .write.mode("overwrite").partitionBy(key).text(path))
        return
    local = target.toUri().getPath()

    def write(batches):
        name, file = "", None

        def finish() -> None:
            if file:
                file.close()
                os.replace(file.name, name)

        for batch in batches:
            lines = zip(*(column.to_pylist() for column in batch.columns))
            for (folder, part), group in groupby(lines, key=lambda line: line[:2]):
                place = os.path.join(local, f"{key}={folder}")
                if os.path.join(place, f"part-{part:05d}.txt") != name:
                    finish()
                    name = os.path.join(place, f"part-{part:05d}.txt")
                    os.makedirs(place, exist_ok=True)
                    file = open(os.path.join(place, f".{uuid.uuid4().hex}"), "w", encoding="utf-8", newline="")
                file.writelines(f"{line[2]}\n" for line in group)
            yield pa.record_batch({"lines": pa.array([batch.num_rows], pa.int64())})
        finish()

    most = df.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    part = F.pmod(F.xxhash64(spread), F.lit(most // FILE_LINES + 1)).cast("int")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = df.select(key, part.alias("part"), value.alias("value")).repartition(tasks, key, "part").sortWithinPartitions(key, "part")
    lines.mapInArrow(write, "lines bigint").write.format("noop").mode("overwrite").save()


def ranked_list_lines(recs: DataFrame) -> DataFrame:
    """One line per user: ``id<TAB>[item:score,item:score,]``, best first, trailing comma kept.

    The per-user list is at most n entries long (top-n), so collecting it is bounded.
    """
    entries = F.array_sort(F.collect_list(F.struct("rank", "item_id", "score")))
    body = F.array_join(
        F.transform(
            entries,
            lambda e: F.concat(e["item_id"].cast("string"), F.lit(":"), e["score"].cast("string"), F.lit(",")),
        ),
        "",
    )
    return recs.groupBy("user_id").agg(body.alias("_body")).select(
        "user_id",
        F.concat(F.col("user_id").cast("string"), F.lit("\t["), F.col("_body"), F.lit("]")).alias("value"),
    )


def write_ranked_lists(recs: DataFrame, path: str) -> None:
    """Write the ranked lists of ``recs`` (user_id, rank, item_id, score), ordered by user."""
    lines = ranked_list_lines(recs)
    write_ordered_text(lines, F.col("value"), ["user_id"], path)


def write_triangle(sim: DataFrame, path: str) -> None:
    """Write a similarity triangle as CSV text lines ``a,b,sim`` with no header."""
    (
        sim.select(
            F.concat_ws(",", F.col("item_a").cast("string"), F.col("item_b").cast("string"),
                        F.col("sim").cast("string")).alias("value")
        )
        .write.mode("errorifexists")
        .text(path)
    )
