"""Session-level helpers: table access and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``. When the session has none (a local run), a fresh folder
    is created and registered as the context's checkpoint folder, and used from then on.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
    else:
        if not sc.getCheckpointDir():
            if not sc.master.startswith("local[") and sc.master != "local":
                raise ValueError("On a cluster, set spark.checkpoint.dir to a folder that the driver and all executors share.")
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridgeline-"))
        path = sc.getCheckpointDir()
    return path.removeprefix("file:")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder below the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "outputs", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return it read back.

    Cuts the lineage (later stages read the table instead of recomputing it, also after an
    executor is lost) and, being columnar and compressed, is cheaper than a row checkpoint.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
