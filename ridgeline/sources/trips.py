"""Readers for the taxi trip (14-field) and fare (17-field) records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.parse import utc_datetime

TRIP_COLUMNS = [
    "medallion", "passenger_count", "trip_time_in_secs",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
]

FARE_COORDINATES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


def require_trip_fields(trips: DataFrame) -> DataFrame:
    """Fail the whole job if any row lacks a field the trip jobs use; otherwise pass rows through.

    The check is a filter that calls ``raise_error``, so column pruning cannot remove it.
    """
    malformed = F.lit(False)
    for c in TRIP_COLUMNS:
        malformed = malformed | F.col(c).isNull()
    return trips.filter(
        F.when(malformed, F.raise_error(F.lit("malformed trip record: a required field is missing")))
        .otherwise(F.lit(True))
    )


def trips_scan(trip_data: DataFrame) -> DataFrame:
    """Typed trip rows; one malformed row fails the job. Repeats and odd values are kept."""
    return require_trip_fields(trip_data).select(*TRIP_COLUMNS)


def parsed_fares(fare_data: DataFrame) -> DataFrame:
    """Fare rows whose pickup time, coordinates and total parse, with all columns kept and the
    pickup time added as ``pickup_ts`` (UTC). Other rows are dropped silently."""
    ok = F.col("total_amount").isNotNull()
    for c in FARE_COORDINATES:
        ok = ok & F.col(c).isNotNull()
    return (
        fare_data.withColumn("pickup_ts", utc_datetime(F.col("pickup_datetime")))
        .filter(ok & F.col("pickup_ts").isNotNull())
    )


def fares_scan(fare_data: DataFrame) -> DataFrame:
    """Typed fare rows: medallion, UTC pickup time, the four coordinates and the total."""
    return parsed_fares(fare_data).select(
        "medallion", "pickup_ts", *FARE_COORDINATES, "total_amount"
    )
