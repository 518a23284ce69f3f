"""Fare cleaning, pickup grid cells and hourly hotspots.

Hours come from the pickup text itself (all dates pooled), so results do not depend on the
session time zone. Money is summed as ``decimal(18,2)`` so totals are exact to the cent and
independent of summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.geo import GRID_BOX, Box, cell_label, grid_x, grid_y
from ridgeline.sources.trips import parsed_fares

FARE_COLUMNS = [
    "medallion", "hack_license", "pickup_datetime", "dropoff_datetime", "trip_time_in_secs",
    "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    "payment_type", "fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount",
    "total_amount",
]


def clean_fares(fare_data: DataFrame, box: Box = GRID_BOX) -> DataFrame:
    """Fares that parse, have a total of at least 0 and both ends inside ``box``.

    Keeps every input column plus the parsed ``pickup_ts``.
    """
    return parsed_fares(fare_data).filter(
        (F.col("total_amount") >= 0)
        & box.contains(F.col("pickup_longitude"), F.col("pickup_latitude"))
        & box.contains(F.col("dropoff_longitude"), F.col("dropoff_latitude"))
    )


def fare_grid_cells(clean: DataFrame) -> DataFrame:
    """Pickup hour (0-23 of the pickup text) and pickup grid cell of each clean fare."""
    x = grid_x(F.col("pickup_longitude"))
    y = grid_y(F.col("pickup_latitude"))
    return clean.select(
        "medallion",
        "pickup_datetime",
        F.substring("pickup_datetime", 12, 2).cast("int").alias("hour"),
        x.alias("cell_x"),
        y.alias("cell_y"),
        cell_label(x, y).alias("cell"),
        "total_amount",
    )


def _cents(c: str):
    return F.col(c).cast("decimal(18,2)")


def hourly_cell_totals(cells: DataFrame) -> DataFrame:
    """Trips and exact revenue per hour of day and pickup cell."""
    return cells.groupBy("hour", "cell_x", "cell_y", "cell").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(_cents("total_amount")).cast("decimal(18,2)").alias("amount"),
    ).select("hour", "cell_x", "cell_y", "cell", "n_trips", "amount")


def hourly_hotspots(totals: DataFrame) -> DataFrame:
    """Per hour: the busiest cell by trips and by revenue, beside the whole hour's totals.

    Ties go to the smallest (cell_x, cell_y); the revenue winner must have a positive sum,
    otherwise its label is NULL. ``total_trips`` and ``total_amount`` cover the whole hour.
    """
    trips_rank = F.struct(F.col("n_trips"), -F.col("cell_x"), -F.col("cell_y"))
    amount_rank = F.struct(F.col("amount"), -F.col("cell_x"), -F.col("cell_y"))
    best = totals.groupBy("hour").agg(
        F.max_by("cell", trips_rank).alias("top_trips_cell"),
        F.sum("n_trips").alias("total_trips"),
        F.max_by("cell", amount_rank).alias("_amount_cell"),
        F.max("amount").alias("_best_amount"),
        F.sum("amount").cast("decimal(18,2)").alias("total_amount"),
    )
    return best.select(
        "hour",
        "top_trips_cell",
        "total_trips",
        F.when(F.col("_best_amount") > 0, F.col("_amount_cell")).alias("top_amount_cell"),
        "total_amount",
    )


def hotspot_report_lines(hotspots: DataFrame) -> DataFrame:
    """The three report lines of each hour, as one text value per hour."""
    amount_cell = F.coalesce(F.col("top_amount_cell"), F.lit(""))
    return hotspots.select(
        "hour",
        F.concat_ws(
            "\n",
            F.format_string("hour: %d", "hour"),
            F.format_string("drives: %s %d", "top_trips_cell", "total_trips"),
            F.concat(F.lit("amount: "), amount_cell, F.lit(" "), F.col("total_amount").cast("string")),
        ).alias("value"),
    )


def payment_mix(clean: DataFrame) -> DataFrame:
    """Per payment type and pickup hour: trips, exact revenue and exact tips over clean fares."""
    return clean.groupBy(
        "payment_type", F.substring("pickup_datetime", 12, 2).cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(_cents("total_amount")).cast("decimal(18,2)").alias("revenue"),
        F.sum(_cents("tip_amount")).cast("decimal(18,2)").alias("tips"),
    )


def tip_share_by_cell(cells_with_fares: DataFrame, payment_type: str = "CRD") -> DataFrame:
    """Per pickup cell, over clean fares paid with ``payment_type``: trips, exact fare and tip
    sums, and tips as a share of fares (NULL when the fares sum to 0)."""
    rows = cells_with_fares.filter(F.col("payment_type") == payment_type)
    sums = rows.groupBy("cell_x", "cell_y", "cell").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(_cents("fare_amount")).cast("decimal(18,2)").alias("fares"),
        F.sum(_cents("tip_amount")).cast("decimal(18,2)").alias("tips"),
    )
    return sums.select(
        "cell_x", "cell_y", "cell", "n_trips", "fares", "tips",
        F.when(F.col("fares") != 0, F.col("tips").cast("double") / F.col("fares").cast("double")).alias("tip_share"),
    )
