"""Sensor-log jobs: time-ordered merges and per-station means."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.parse import field, strict_int
from ridgeline.operators.ordering import with_positions
from ridgeline.sources.lines import pollution_fields, sensor_fields


def sensor_merge_sorted(lines: DataFrame, suffix: str = "txt") -> DataFrame:
    """Valid readings of all ``*txt`` files as comma-joined lines, ordered by epoch then text."""
    valid = sensor_fields(lines.filter(F.col("file_name").endswith(suffix)))
    merged = valid.select(
        strict_int(field(F.col("fields"), 7)).cast("bigint").alias("epoch_s"),
        F.array_join("fields", ",").alias("line_out"),
    )
    return with_positions(merged, ["epoch_s", "line_out"]).select("position", "epoch_s", "line_out")


def pollution_merge_sorted(lines: DataFrame, suffix: str = "csv") -> DataFrame:
    """Valid lines of all ``*csv`` files, ordered by the time text (as text) then the line."""
    valid = pollution_fields(lines.filter(F.col("file_name").endswith(suffix)))
    merged = valid.select(
        field(F.col("fields"), 7).alias("ts_text"),
        F.array_join("fields", ",").alias("line_out"),
    )
    return with_positions(merged, ["ts_text", "line_out"]).select("position", "ts_text", "line_out")


def station_means(pairs: DataFrame) -> DataFrame:
    """Mean value and count per station key."""
    return pairs.groupBy("station_id").agg(
        (F.sum("value") / F.count(F.lit(1))).alias("mean_value"), F.count(F.lit(1)).alias("n")
    )


def station_daily_profile(readings: DataFrame) -> DataFrame:
    """Per station and UTC day of the reading: valid readings and min, max, mean solar current."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("epoch_s") / 86400).cast("int")).alias("day")
    return readings.groupBy("station_id", day).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("solar_current").alias("min_solar"),
        F.max("solar_current").alias("max_solar"),
        F.avg("solar_current").alias("mean_solar"),
    )


def pollution_daily_profile(readings: DataFrame) -> DataFrame:
    """Per coordinate pair and UTC day of the reading time: readings and min, max, mean ozone.
    Readings whose time text did not parse are left out."""
    timed = readings.filter(F.col("event_ts").isNotNull())
    day = F.date_add(F.lit("1970-01-01").cast("date"),
                     F.floor(F.unix_seconds("event_ts") / 86400).cast("int")).alias("day")
    return timed.groupBy("station_key", day).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("ozone").alias("min_ozone"),
        F.max("ozone").alias("max_ozone"),
        F.avg("ozone").alias("mean_ozone"),
    )


#: Readings that are compared with their neighbors in one place.
CHUNK = 100_000


def ozone_alerts(readings: DataFrame, threshold: int = 180, run: int = 3) -> DataFrame:
    """station_key, event_ts, ozone of readings above ``threshold`` in a row of at least ``run`` such readings.

    A station's readings follow each other by time, whatever file they came from; of several at one
    time the highest counts. All readings are numbered in order and compared in chunks of equal size
    that overlap at their ends, so a station may have any number of them.
    """
    timed = readings.where("event_ts IS NOT NULL").groupBy("station_key", "event_ts").agg(F.max("ozone").alias("ozone"))
    placed = with_positions(timed, ["station_key", "event_ts"]).withColumn("own", F.floor(F.col("position") / CHUNK))
    chunks = F.array_distinct(F.transform(F.array(F.lit(1 - run), F.lit(0), F.lit(run - 1)), lambda i: F.floor((F.col("position") + i) / CHUNK)))
    order = Window.partitionBy("chunk").orderBy("position")
    high = F.when(F.col("ozone") > threshold, F.col("station_key"))
    met = placed.withColumn("chunk", F.explode(chunks)).withColumn("high", high)
    beside = {i: F.coalesce(F.lead("high", i).over(order) == F.col("high"), F.lit(False)) for i in range(1 - run, run)}
    in_run = reduce(or_, (reduce(and_, (beside[i] for i in range(first, first + run))) for first in range(1 - run, 1)))
    return met.withColumn("alert", in_run).where("alert AND chunk = own").select("station_key", "event_ts", "ozone")
