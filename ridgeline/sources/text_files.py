"""Readers of raw text files: taxi trips and fares as comma-separated lines, items as blocks of lines.

Each reader has its own rule for lines that don't parse: a bad trip line fails the job, as the trip
jobs need every trip; a bad fare line is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.parse import strict_double, strict_int, utc_datetime
from ridgeline.sources.trips import FARE_COORDINATES, TRIP_COLUMNS

TRIP_FIELDS = {
    "medallion": "text", "hack_license": "string", "vendor_id": "string", "rate_code": "int",
    "store_and_fwd_flag": "string", "pickup_datetime": "timestamp", "dropoff_datetime": "timestamp",
    "passenger_count": "int", "trip_time_in_secs": "int", "trip_distance": "double",
    "pickup_longitude": "double", "pickup_latitude": "double", "dropoff_longitude": "double", "dropoff_latitude": "double",
}
FARE_FIELDS = {
    "medallion": "text", "hack_license": "string", "pickup_datetime": "string", "dropoff_datetime": "string",
    "trip_time_in_secs": "int", "trip_distance": "double",
    "pickup_longitude": "double", "pickup_latitude": "double", "dropoff_longitude": "double", "dropoff_latitude": "double",
    "payment_type": "string", "fare_amount": "double", "surcharge": "double", "mta_tax": "double",
    "tip_amount": "double", "tolls_amount": "double", "total_amount": "double",
}

#: How a field is read, by its kind; null where it can't be. Only a ``text`` may be empty.
PARSERS = {
    "text": lambda text: text,
    "string": lambda text: F.nullif(text, F.lit("")),
    "int": strict_int,
    "double": strict_double,
    "timestamp": utc_datetime,
}


def _typed(lines: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """One row per line with its typed fields, and the line with its number of fields."""
    fields = F.split("value", ",")
    return lines.select("value", F.size(fields).alias("n_fields"), *(PARSERS[kind](F.get(fields, i)).alias(name) for i, (name, kind) in enumerate(kinds.items())))


def read_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed trips of all files below ``path``; lines that start with ``medallion,`` are headers.

    The job fails at a line with fewer than 14 fields, or whose passenger count, trip time or
    coordinates are no numbers.
    """
    lines = spark.read.text(path).where(~F.startswith("value", F.lit("medallion,")))
    trips = _typed(lines, TRIP_FIELDS)
    readable = F.col("n_fields") >= len(TRIP_FIELDS)
    for name in TRIP_COLUMNS:
        readable = readable & F.isnotnull(name)
    failure = F.raise_error(F.concat(F.lit("malformed trip line: "), "value"))
    return trips.where(F.when(readable, F.lit(True)).otherwise(failure)).select(*TRIP_FIELDS)


def read_fare_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed fares of all files below ``path``, with their times as written.

    Lines without exactly 17 fields, a real pickup time, coordinates and a total are dropped, headers too.
    """
    fares = _typed(spark.read.text(path), FARE_FIELDS)
    readable: Column = (F.col("n_fields") == len(FARE_FIELDS)) & F.isnotnull(utc_datetime(F.col("pickup_datetime")))
    for name in [*FARE_COORDINATES, "total_amount"]:
        readable = readable & F.isnotnull(name)
    return fares.where(readable).select(*FARE_FIELDS)


def read_item_files(spark: SparkSession, path: str) -> DataFrame:
    """One text per item of the files below ``path``, read in the order of their names.

    A record is a line ``ID:``, the lines of the text and an empty line. Lines are joined without a
    separator; of several records of an item the last one counts. Files are split between tasks at
    empty lines, so a file may have any size.
    """
    records = spark.read.option("lineSep", "\n\n").text(path)
    # records of one part of a file are numbered in order
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id())
    parts = F.split(F.ltrim("value", F.lit("\n")), "\n", 2)
    records = records.select(F.regexp_replace(parts[0], ":$", "").try_cast("bigint").alias("item_id"), F.coalesce(F.get(parts, 1), F.lit("")).alias("body"), place.alias("place"))
    last = records.where("item_id IS NOT NULL").groupBy("item_id").agg(F.max_by("body", "place").alias("body"))
    return last.select("item_id", F.replace("body", F.lit("\n"), F.lit("")).alias("text"))
