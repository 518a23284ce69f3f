"""Taxi trip analytics: duration statistics, segments and distinct taxis.

Segments combine two tags of a trip: whether both ends lie in the central box and the passenger
group (1 for one passenger, 2 for two or three, 3 for four or more). Segment numbers are
``2*(group-1)`` plus 1 for trips outside the center, so 0, 2, 4 are central and 1, 3, 5 not.
Trips with no passengers (or a negative count) have no group and are dropped by the segment jobs.

Every per-taxi aggregate is a plain ``groupBy`` with sum/min/max, which Spark pre-aggregates on
the map side, so a taxi holding a large share of the trips costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.geo import CENTER_BOX, Box


def with_in_center(trips: DataFrame, box: Box = CENTER_BOX) -> DataFrame:
    """Add ``in_center``: both pickup and dropoff inside ``box``, bounds included."""
    return trips.withColumn(
        "in_center",
        box.contains(F.col("pickup_longitude"), F.col("pickup_latitude"))
        & box.contains(F.col("dropoff_longitude"), F.col("dropoff_latitude")),
    )


def with_passenger_group(trips: DataFrame) -> DataFrame:
    """Drop trips with no passengers and add ``passenger_group`` 1, 2 or 3."""
    pc = F.col("passenger_count")
    return trips.filter(pc > 0).withColumn(
        "passenger_group", F.when(pc == 1, 1).when(pc <= 3, 2).otherwise(3)
    )


def with_segments(trips: DataFrame, box: Box = CENTER_BOX) -> DataFrame:
    """Add ``in_center``, ``passenger_group`` and ``segment`` (0-5); drops passenger-less trips."""
    tagged = with_passenger_group(with_in_center(trips, box))
    return tagged.withColumn(
        "segment",
        (F.lit(2) * (F.col("passenger_group") - 1) + F.when(F.col("in_center"), 0).otherwise(1)).cast("int"),
    )


def trip_segments(trips: DataFrame) -> DataFrame:
    return with_segments(trips).select(
        "medallion", "passenger_count", "trip_time_in_secs", "in_center", "passenger_group", "segment"
    )


def _duration_aggs():
    t = F.col("trip_time_in_secs")
    return [
        F.sum(t.cast("bigint")).alias("total_secs"),
        F.min(t).alias("min_secs"),
        F.max(t).alias("max_secs"),
    ]


def trip_duration_stats(trips: DataFrame) -> DataFrame:
    """Per taxi: 64-bit total, shortest and longest trip time over all of its rows."""
    return trips.groupBy("medallion").agg(*_duration_aggs())


def segment_duration_stats(trips: DataFrame) -> DataFrame:
    """Per segment and taxi: total, shortest and longest trip time."""
    return with_segments(trips).groupBy("segment", "medallion").agg(*_duration_aggs())


# Ranking of taxis by time on the road: total, then longest trip, then shortest, then name.
def _busiest_order():
    return [F.desc("total_secs"), F.desc("max_secs"), F.desc("min_secs"), F.asc("medallion")]


def busiest_taxi(trips: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` taxis with the longest total trip time, ranked 1..k (a global top-k)."""
    top = trip_duration_stats(trips).orderBy(*_busiest_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*_busiest_order())).cast("int").alias("rank"),
        "medallion", "total_secs", "min_secs", "max_secs",
    )


def busiest_taxi_by_segment(trips: DataFrame) -> DataFrame:
    """Per segment, the taxi with the longest total trip time there.

    The per-group top-1 filter lets Spark keep one candidate per segment in each task before
    the shuffle (WindowGroupLimit), so only a handful of rows move.
    """
    stats = segment_duration_stats(trips)
    w = Window.partitionBy("segment").orderBy(*_busiest_order())
    return (
        stats.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("segment", "medallion", "total_secs", "min_secs", "max_secs")
    )


def distinct_taxis(trips: DataFrame) -> DataFrame:
    return trips.agg(F.countDistinct("medallion").alias("n"))


def approx_distinct_taxis(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of taxis; mergeable and order-independent."""
    return trips.agg(F.approx_count_distinct("medallion", rsd).cast("bigint").alias("n_estimate"))


def segment_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per (in_center, passenger_group), with zone subtotals and a grand total (rollup)."""
    return (
        with_segments(trips)
        .rollup("in_center", "passenger_group")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def segment_distinct_taxis(trips: DataFrame) -> DataFrame:
    return with_segments(trips).groupBy("segment").agg(F.countDistinct("medallion").alias("n"))


def approx_segment_distinct_taxis(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        with_segments(trips)
        .groupBy("segment")
        .agg(F.approx_count_distinct("medallion", rsd).cast("bigint").alias("n_estimate"))
    )


def taxi_daily_activity(trips: DataFrame) -> DataFrame:
    """Per taxi and UTC day of pickup: trips, 64-bit total trip time, first pickup and last
    dropoff. Late rows land in the day of their own pickup time."""
    day = F.date_add(F.lit("1970-01-01").cast("date"),
                     F.floor(F.unix_seconds("pickup_datetime") / 86400).cast("int"))
    return trips.groupBy("medallion", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(F.col("trip_time_in_secs").cast("bigint")).alias("total_secs"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("dropoff_datetime").alias("last_dropoff"),
    )
