"""Consecutive 1-based positions over a global sort, without a single-partition window.

The rows are range-partitioned on the sort key, sorted within partitions and written as a
Parquet table in the shared folder, one part file per partition (part files carry the
partition number in their name, so that number orders the files by key). Reading it back, each row's index inside its
file is ``_metadata.row_index``; the per-file row counts (one small row per file) give the
offsets, and position = offset of the file + row index + 1.
"""

from __future__ import annotations

import re
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import new_output_dir


def _partition_index(file_name: str) -> tuple[int, str]:
    """Order part files by the partition number in their name ('part-00012-...')."""
    match = re.match(r"part-(\d+)", file_name)
    return (int(match.group(1)) if match else -1, file_name)


def with_positions(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """``df`` plus a bigint column ``name`` numbering the rows 1..n in ``order``.

    ``order`` should be a total order (ties are numbered in an arbitrary but fixed order). The
    result is read back from storage, so its partitions are in no particular order.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, "ordered")
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    stored = spark.read.parquet(path).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_idx")
    )
    counts = stored.groupBy("_file").count().collect()
    sizes = {r["_file"]: r["count"] for r in counts}
    files = sorted(sizes, key=_partition_index)
    starts = [0, *accumulate(sizes[f] for f in files)][:-1]
    offsets = spark.createDataFrame(list(zip(files, starts)), "_file string, _start bigint")
    return (
        stored.join(offsets, "_file")
        .withColumn(name, F.col("_start") + F.col("_idx") + 1)
        .drop("_file", "_idx", "_start")
    )
