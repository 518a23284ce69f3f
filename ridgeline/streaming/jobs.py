"""Streaming jobs.

* ``ingest``: validate arriving lines into typed readings appended to a Parquet table. The
  file sink commits each micro-batch in its own log, so after a stop and restart every input
  row is in the table exactly once.
* ``running_trip_stats``: per-taxi total, shortest and longest trip time kept in the state
  store. Each micro-batch publishes the taxis that it changed as ``batch_id=<n>`` of the table;
  re-running a batch after a failure rewrites the same rows.
* ``sliding_max``: maximum per key over sliding windows with a watermark, by the time of the
  reading or, as a live monitor sees it, by its time of arrival. Only
  finished windows are emitted (append mode); each micro-batch writes them to a typed Parquet
  table and to one text folder per slide with lines ``(key,max)``, both below a folder named
  after the batch, so a replayed batch rewrites the same files instead of adding duplicates.

Every job runs until the input available at start is consumed (``availableNow``) and can be
started again on the same checkpoint to continue with newly arrived files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.lines import pollution_scan, sensor_scan
from ridgeline.sources.sinks import write_small_folders

WATERMARK = "3 hours"
#: State partitions per core that a new stream has at most.
STATE_TASKS = 3
PARTITIONS = "spark.sql.shuffle.partitions"


def run_to_end(spark: SparkSession, writer, checkpoint: str) -> int:
    """Run a stream to the end of its input.

    Each micro-batch stores files for every partition of the state, even without any rows, so a new
    stream gets no more partitions than keep all cores busy. A restarted one keeps its number.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(before), STATE_TASKS * spark.sparkContext.defaultParallelism))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(PARTITIONS, before)
    query.awaitTermination()
    progress = query.lastProgress
    return int(progress["batchId"]) if progress else -1


def ingest(readings: DataFrame, table: str, checkpoint: str) -> None:
    """Append the (already validated) streaming rows to the Parquet table at ``table``."""
    run_to_end(readings.sparkSession, readings.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)


def running_trip_stats(trips: DataFrame, table: str, checkpoint: str) -> None:
    """Maintain per-medallion total/min/max trip time; each batch publishes the taxis that have changed."""
    t = F.col("trip_time_in_secs")
    stats = trips.groupBy("medallion").agg(
        F.sum(t.cast("bigint")).alias("total_secs"), F.min(t).alias("min_secs"), F.max(t).alias("max_secs")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))

    run_to_end(trips.sparkSession, stats.writeStream.outputMode("update").foreachBatch(publish), checkpoint)


def latest_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """Each taxi's latest statistics written by ``running_trip_stats``."""
    versions = spark.read.parquet(table)
    stats = F.struct("total_secs", "min_secs", "max_secs")
    return versions.groupBy("medallion").agg(F.max_by(stats, "batch_id").alias("stats")).select("medallion", "stats.*")


def sliding_max(
    readings: DataFrame,
    time_col: str,
    key_col: str,
    value_col: str,
    window: str,
    slide: str,
    watermark: str = WATERMARK,
) -> DataFrame:
    """Streaming maximum of ``value_col`` per ``key_col`` over sliding windows of ``time_col``."""
    return (
        readings.withWatermark(time_col, watermark)
        .groupBy(F.window(time_col, window, slide).alias("w"), F.col(key_col))
        .agg(F.max(value_col).alias("max_value"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.col(key_col),
            F.col("max_value"),
        )
    )


def write_finished_windows(windows: DataFrame, key_col: str, out: str, checkpoint: str) -> None:
    """Run ``windows`` to the input's end. Each micro-batch ``n`` writes its finished windows to
    ``out/table/batch_id=n`` (typed rows) and ``out/slides/batch_id=n/slide=<window end, ms>``
    (text lines '(key,max)', one folder per slide). A window is finished, and so written, in
    exactly one batch; a replayed batch overwrites its own folders."""
    table = os.path.join(out, "table")
    slides = os.path.join(out, "slides")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("slide", F.unix_millis("window_end")).persist()
        try:
            rows.drop("slide").write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))
            line: Column = F.concat(F.lit("("), F.col(key_col).cast("string"), F.lit(","),
                                    F.col("max_value").cast("string"), F.lit(")"))
            write_small_folders(rows, "slide", key_col, line, os.path.join(slides, f"batch_id={batch_id}"))
        finally:
            rows.unpersist()

    run_to_end(windows.sparkSession, windows.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint)


def read_finished_windows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "table")).drop("batch_id")


def solar_windows(lines: DataFrame, window: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    """Sliding maximum of solar panel current per station over validated station-log lines."""
    readings = sensor_scan(lines)
    return sliding_max(readings, "event_ts", "station_id", "solar_current", window, slide)


def ozone_windows(lines: DataFrame, window: str = "45 seconds", slide: str = "15 seconds") -> DataFrame:
    """Sliding maximum of ozone per coordinate pair over validated pollution lines with a time."""
    readings = pollution_scan(lines).filter(F.col("event_ts").isNotNull())
    return sliding_max(readings, "event_ts", "station_key", "ozone", window, slide)


def solar_arrival_windows(lines: DataFrame, window: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    """Sliding maximum of solar panel current per station by arrival: a late reading counts when it arrives.

    Lines must be read in the order of their arrival, up to the files that one micro-batch takes.
    """
    return sliding_max(sensor_scan(lines), "received_at", "station_id", "solar_current", window, slide, watermark="0 seconds")
