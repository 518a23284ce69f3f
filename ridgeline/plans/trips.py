"""Taxi trip jobs over the ``trip_data`` table."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import dispatch
from ridgeline.operators import trips as ops
from ridgeline.session import new_output_dir, read_table
from ridgeline.sources.sinks import write_partitioned_tsv_reports, write_tsv_report
from ridgeline.sources.trips import trips_scan

_STATS_COLUMNS = ["medallion", "total_secs", "min_secs", "max_secs"]


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_scan(read_table(spark, tables_dir, "trip_data"))


def _parse_stats_lines(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("value"), "\t")
    return lines.select(
        F.get(parts, 0).alias("medallion"),
        F.get(parts, 1).cast("bigint").alias("total_secs"),
        F.get(parts, 2).cast("int").alias("min_secs"),
        F.get(parts, 3).cast("int").alias("max_secs"),
    )


def trips_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips; the job fails when any row lacks a field the trip jobs use."""
    return _trips(spark, tables_dir)


def trip_duration_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-taxi total/min/max trip time, written as a tab-separated report ordered by taxi.

    Returns the report as read back from the written files.
    """
    stats = ops.trip_duration_stats(_trips(spark, tables_dir))
    out = new_output_dir(spark, "trip_duration_report")
    write_tsv_report(stats, _STATS_COLUMNS, ["medallion"], out)
    return _parse_stats_lines(spark.read.text(out))


def busiest_taxi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.busiest_taxi(_trips(spark, tables_dir), k=1)


def distinct_taxis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_taxis(read_table(spark, tables_dir, "trip_data"))


def approx_distinct_taxis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_taxis(read_table(spark, tables_dir, "trip_data"))


def trip_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.trip_segments(read_table(spark, tables_dir, "trip_data"))


def _in_every_segment(empty: DataFrame, out: str) -> None:
    """Add an output without rows to each of the six segment folders, so that all of them exist."""
    for segment in range(6):
        empty.write.mode("append").format("text" if empty.columns == ["value"] else "parquet").save(f"{out}/segment={segment}")


def trip_segment_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unchanged trip rows into six folders ``segment=0..5`` and read them back."""
    raw = read_table(spark, tables_dir, "trip_data")
    columns = raw.columns
    tagged = ops.with_segments(raw).select("segment", *columns)
    out = new_output_dir(spark, "trip_segment_split")
    tagged.write.partitionBy("segment").mode("errorifexists").parquet(out)
    _in_every_segment(raw.limit(0), out)
    back = spark.read.parquet(out)
    return back.select(F.col("segment").cast("int"), *columns)


def segment_trip_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.segment_trip_counts(read_table(spark, tables_dir, "trip_data"))


def segment_distinct_taxis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.segment_distinct_taxis(read_table(spark, tables_dir, "trip_data"))


def approx_segment_distinct_taxis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_segment_distinct_taxis(read_table(spark, tables_dir, "trip_data"))


def busiest_taxi_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.busiest_taxi_by_segment(read_table(spark, tables_dir, "trip_data"))


def segment_duration_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment and taxi duration statistics, written as one TSV report per segment."""
    stats = ops.segment_duration_stats(read_table(spark, tables_dir, "trip_data"))
    out = new_output_dir(spark, "segment_duration_report")
    write_partitioned_tsv_reports(stats, "segment", _STATS_COLUMNS, ["medallion"], out)
    _in_every_segment(stats.limit(0).select(F.lit("").alias("value")), out)
    return _parse_segment_report(spark.read.text(out))


def taxi_daily_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxi and UTC pickup day: trips, total trip time, first pickup and last dropoff."""
    return ops.taxi_daily_activity(read_table(spark, tables_dir, "trip_data"))


def _parse_segment_report(back: DataFrame) -> DataFrame:
    parts = F.split(F.col("value"), "\t")
    return back.select(
        F.col("segment").cast("int").alias("segment"),
        F.get(parts, 0).alias("medallion"),
        F.get(parts, 1).cast("bigint").alias("total_secs"),
        F.get(parts, 2).cast("int").alias("min_secs"),
        F.get(parts, 3).cast("int").alias("max_secs"),
    )


def driver_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's shifts, with breaks of over six hours between them."""
    return dispatch.driver_shifts(read_table(spark, tables_dir, "trip_data"))


def taxi_stand_sites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty places for taxi stands, close to where passengers are picked up."""
    return dispatch.stand_sites(read_table(spark, tables_dir, "trip_data"))


# Reference SQL (DuckDB) over the input tables, used by the tests -------------------------

_SEGMENTED_TRIPS = """
    SELECT *,
           (pickup_longitude BETWEEN -74.0::DOUBLE AND -73.95::DOUBLE
            AND pickup_latitude BETWEEN 40.75::DOUBLE AND 40.8::DOUBLE
            AND dropoff_longitude BETWEEN -74.0::DOUBLE AND -73.95::DOUBLE
            AND dropoff_latitude BETWEEN 40.75::DOUBLE AND 40.8::DOUBLE) AS in_center,
           CASE WHEN passenger_count = 1 THEN 1 WHEN passenger_count <= 3 THEN 2 ELSE 3 END AS passenger_group
    FROM trip_data WHERE passenger_count > 0
"""

_SEGMENTS = f"""
    SELECT *, CAST(2 * (passenger_group - 1) + CASE WHEN in_center THEN 0 ELSE 1 END AS INTEGER) AS segment
    FROM ({_SEGMENTED_TRIPS})
"""

TRIPS_SCAN_SQL = """
SELECT medallion, passenger_count, trip_time_in_secs, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude
FROM trip_data
"""

TRIP_DURATION_SQL = """
SELECT medallion, CAST(SUM(trip_time_in_secs) AS BIGINT) AS total_secs,
       MIN(trip_time_in_secs) AS min_secs, MAX(trip_time_in_secs) AS max_secs
FROM trip_data GROUP BY medallion
"""

BUSIEST_TAXI_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_secs DESC, max_secs DESC, min_secs DESC, medallion) AS INTEGER) AS rank,
       medallion, total_secs, min_secs, max_secs
FROM ({TRIP_DURATION_SQL}) QUALIFY rank <= 1
"""

DISTINCT_TAXIS_SQL = "SELECT COUNT(DISTINCT medallion) AS n FROM trip_data"

TRIP_SEGMENTS_SQL = f"""
SELECT medallion, passenger_count, trip_time_in_secs, in_center,
       CAST(passenger_group AS INTEGER) AS passenger_group, segment
FROM ({_SEGMENTS})
"""

TRIP_SEGMENT_SPLIT_SQL = f"""
SELECT segment, medallion, hack_license, vendor_id, rate_code, store_and_fwd_flag, pickup_datetime,
       dropoff_datetime, passenger_count, trip_time_in_secs, trip_distance, pickup_longitude,
       pickup_latitude, dropoff_longitude, dropoff_latitude
FROM ({_SEGMENTS})
"""

SEGMENT_TRIP_COUNTS_SQL = f"""
SELECT in_center, CAST(passenger_group AS INTEGER) AS passenger_group, COUNT(*) AS n
FROM ({_SEGMENTED_TRIPS}) GROUP BY ROLLUP (in_center, passenger_group)
"""

SEGMENT_DISTINCT_TAXIS_SQL = f"""
SELECT segment, COUNT(DISTINCT medallion) AS n FROM ({_SEGMENTS}) GROUP BY segment
"""

SEGMENT_DURATION_SQL = f"""
SELECT segment, medallion, CAST(SUM(trip_time_in_secs) AS BIGINT) AS total_secs,
       MIN(trip_time_in_secs) AS min_secs, MAX(trip_time_in_secs) AS max_secs
FROM ({_SEGMENTS}) GROUP BY segment, medallion
"""

BUSIEST_TAXI_BY_SEGMENT_SQL = f"""
SELECT segment, medallion, total_secs, min_secs, max_secs FROM ({SEGMENT_DURATION_SQL})
QUALIFY row_number() OVER (PARTITION BY segment
                           ORDER BY total_secs DESC, max_secs DESC, min_secs DESC, medallion) = 1
"""

TAXI_DAILY_ACTIVITY_SQL = """
SELECT medallion, CAST(DATE '1970-01-01' + CAST(floor(epoch(pickup_datetime) / 86400) AS INTEGER) AS DATE) AS day,
       COUNT(*) AS n_trips, CAST(SUM(trip_time_in_secs) AS BIGINT) AS total_secs,
       MIN(pickup_datetime) AS first_pickup, MAX(dropoff_datetime) AS last_dropoff
FROM trip_data GROUP BY 1, 2
"""

DRIVER_SHIFTS_SQL = """
WITH t AS (
  SELECT hack_license, pickup_datetime AS p, greatest(coalesce(trip_time_in_secs, 0), 0) AS secs
  FROM trip_data WHERE hack_license IS NOT NULL AND pickup_datetime IS NOT NULL),
g AS (
  SELECT *, MAX(p + to_seconds(secs)) OVER (
    PARTITION BY hack_license ORDER BY p RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS ended
  FROM t),
s AS (
  SELECT *, MAX(CASE WHEN ended IS NULL OR p > ended + INTERVAL 6 HOUR THEN p END) OVER (
    PARTITION BY hack_license ORDER BY p) AS shift_start
  FROM g)
SELECT hack_license, shift_start, MAX(p + to_seconds(secs)) AS shift_end, COUNT(*) AS n_trips,
       CAST(SUM(secs) AS BIGINT) AS driving_secs
FROM s GROUP BY hack_license, shift_start
"""
