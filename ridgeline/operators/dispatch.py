"""Where and when taxis are wanted: shifts, frequent routes, profitable cells, hotspots and stand sites.

Sliding windows end at every multiple of five minutes and hold the trips that ended in the minutes
before. Trips are counted per five-minute slot first, and the slots then go to the windows they lie in.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.geo import GRID_BOX, GRID_CELL_LAT, GRID_CELL_LON, cell_label, grid_x, grid_y
from ridgeline.functions.parse import utc_datetime
from ridgeline.session import materialize

SLOT_SECS = 300
#: Columns and rows of the city grid.
GRID_COLUMNS, GRID_ROWS = 151, 150


def driver_shifts(trips: DataFrame, break_secs: int = 6 * 3600) -> DataFrame:
    """Per driver and shift: first pickup, latest trip end, trips and seconds spent driving.

    A shift begins with a pickup more than ``break_secs`` after every earlier trip of the driver has
    ended. Negative trip times count as 0, and so do missing ones; trips without a driver or a pickup
    time are left out. Trips are joined to pieces of shifts within each day first, so that a license
    with very many trips is spread over its days.
    """
    secs = F.greatest(F.coalesce("trip_time_in_secs", F.lit(0)), F.lit(0)).cast("bigint")
    start = F.unix_micros("pickup_datetime")
    rows = trips.where("hack_license is not null and pickup_datetime is not null").select("hack_license", start.alias("start"), secs.alias("secs"))
    rows = rows.select("hack_license", "start", (F.col("start") + F.col("secs") * 1_000_000).alias("end"), F.lit(1).cast("bigint").alias("n"), "secs")

    def joined(pieces: DataFrame, *by: str | Column) -> DataFrame:
        before = Window.partitionBy("hack_license", *by).orderBy("start").rangeBetween(Window.unboundedPreceding, -1)
        upto = Window.partitionBy("hack_license", *by).orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
        # pieces with the same start aren't before each other, so both see the same gap: count different starts
        begins = F.coalesce(F.col("start") - F.max("end").over(before) > break_secs * 1_000_000, F.lit(True))
        marked = pieces.withColumn("begin", F.when(begins, F.col("start")))
        shift = marked.withColumn("shift", F.max("begin").over(upto))
        return shift.groupBy("hack_license", "shift").agg(F.max("end").alias("end"), F.sum("n").alias("n"), F.sum("secs").alias("secs")).withColumnRenamed("shift", "start")

    shifts = joined(joined(rows, F.floor(F.col("start") / 86_400_000_000)))
    return shifts.select(
        "hack_license",
        F.timestamp_micros("start").alias("shift_start"),
        F.timestamp_micros("end").alias("shift_end"),
        F.col("n").alias("n_trips"),
        F.col("secs").alias("driving_secs"),
    )


def _finished(clean: DataFrame) -> DataFrame:
    """Clean fares with a real dropoff time: both times in seconds, and the grid cells of both ends."""
    rows = clean.withColumn("dropoff", F.unix_seconds(utc_datetime(F.col("dropoff_datetime")))).where("dropoff is not null")
    cells = {f"{end}_{axis}": grid(F.col(f"{end}_{degrees}")) for end in ("pickup", "dropoff") for axis, grid, degrees in (("x", grid_x, "longitude"), ("y", grid_y, "latitude"))}
    return rows.withColumn("pickup", F.unix_seconds("pickup_ts")).withColumns(cells)


def _window_ends(slot: Column, minutes: int) -> Column:
    """The ends, in seconds, of all windows of so many minutes that hold a slot given by its first second."""
    return F.explode(F.sequence(slot + SLOT_SECS, slot + minutes * 60, F.lit(SLOT_SECS).cast("bigint")))


def _slot(secs: Column) -> Column:
    return secs - F.pmod(secs, F.lit(SLOT_SECS))


def frequent_routes(clean: DataFrame, k: int = 10, minutes: int = 30) -> DataFrame:
    """Per window, the ``k`` routes between grid cells that most trips took, ties by the smaller cells."""
    route = ["pickup_x", "pickup_y", "dropoff_x", "dropoff_y"]
    slots = _finished(clean).groupBy(_slot(F.col("dropoff")).alias("slot"), *route).agg(F.count("*").alias("n"))
    counts = slots.select(_window_ends(F.col("slot"), minutes).alias("end"), *route, "n").groupBy("end", *route).agg(F.sum("n").alias("n_trips"))
    rank = F.row_number().over(Window.partitionBy("end").orderBy(F.desc("n_trips"), *route))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.timestamp_seconds("end").alias("window_end"),
        "rank",
        cell_label(F.col("pickup_x"), F.col("pickup_y")).alias("from_cell"),
        cell_label(F.col("dropoff_x"), F.col("dropoff_y")).alias("to_cell"),
        "n_trips",
    )


def profitable_cells(clean: DataFrame, income_minutes: int = 15, empty_minutes: int = 30) -> DataFrame:
    """Per window and cell: median fare and tip of recent trips from there, over the empty taxis there.

    A taxi is empty where it dropped passengers within ``empty_minutes`` and picked nobody up since.
    Its next pickup is looked for within spans of that length, so a busy taxi is spread over its day.
    Trips without a taxi leave none waiting, and those without a fare or tip have no income.
    """
    trips = _finished(clean)
    income = trips.withColumn("income", F.col("fare_amount") + F.col("tip_amount")).where("income is not null")
    income = income.select(_window_ends(_slot(F.col("dropoff")), income_minutes).alias("end"), F.col("pickup_x").alias("x"), F.col("pickup_y").alias("y"), "income")
    income = income.groupBy("end", "x", "y").agg(F.median("income").alias("median_income"))

    span = empty_minutes * 60
    dropoffs = trips.select("medallion", F.floor(F.col("dropoff") / span).alias("span"), F.col("dropoff").alias("at"), F.lit(None).cast("bigint").alias("pickup"), F.col("dropoff_x").alias("x"), F.col("dropoff_y").alias("y"))
    own = F.floor(F.col("pickup") / span)
    pickups = trips.select("medallion", F.explode(F.array(own - 1, own)).alias("span"), F.col("pickup").alias("at"), "pickup", F.lit(None).cast("int").alias("x"), F.lit(None).cast("int").alias("y")).distinct()
    later = Window.partitionBy("medallion", "span").orderBy("at").rangeBetween(1, Window.unboundedFollowing)
    waiting = dropoffs.union(pickups).withColumn("next", F.min("pickup").over(later)).where("x is not null and medallion is not null")
    waiting = waiting.select("medallion", "next", "x", "y", _window_ends(_slot(F.col("at")), empty_minutes).alias("end")).where("next is null or next >= end")
    empty = waiting.groupBy("end", "x", "y").agg(F.count_distinct("medallion").alias("empty_taxis"))
    return income.join(empty, ["end", "x", "y"]).select(
        F.timestamp_seconds("end").alias("window_end"),
        cell_label(F.col("x"), F.col("y")).alias("cell"),
        "median_income",
        "empty_taxis",
        (F.col("median_income") / F.col("empty_taxis")).alias("profitability"),
    )


def significant_hotspots(cells: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` grid cells and days with the highest Getis-Ord statistic of pickups, ranked.

    ``cells`` has cell_x, cell_y and pickup_datetime as ``fare_grid_cells`` gives them. The statistic
    compares the pickups in a cell, its neighbours and the days around with those of an even spread
    over all cells and days. Cells without pickups take part.
    """
    day = F.unix_date(F.to_date(F.substring("pickup_datetime", 1, 10)))
    counts = materialize(cells.groupBy(day.alias("day"), F.col("cell_x").alias("x"), F.col("cell_y").alias("y")).agg(F.count("*").alias("n")), "cells")
    first, last, total, squares = counts.agg(F.min("day"), F.max("day"), F.sum("n"), F.sum(F.col("n") * F.col("n"))).first()
    first, last = (0, -1) if first is None else (first, last)
    size = GRID_COLUMNS * GRID_ROWS * (last - first + 1)
    mean = (total or 0) / max(1, size)
    spread = ((squares or 0) / max(1, size) - mean * mean) ** 0.5

    def around(name: str) -> Column:
        return F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)).alias(name)

    near = counts.select(around("day"), "x", "y", "n").select("day", around("x"), "y", "n").select("day", "x", around("y"), "n")
    near = near.groupBy("day", "x", "y").agg(F.sum("n").alias("near"))
    place = F.col("id") % (GRID_COLUMNS * GRID_ROWS)
    cube = counts.sparkSession.range(size).select(
        (F.floor(F.col("id") / (GRID_COLUMNS * GRID_ROWS)) + first).cast("int").alias("day"),
        (F.floor(place / GRID_ROWS) + 1).cast("int").alias("x"),
        (place % GRID_ROWS + 1).cast("int").alias("y"),
    )

    def within(name: str, low: int, high: int) -> Column:
        return F.least(F.col(name) + 1, F.lit(high)) - F.greatest(F.col(name) - 1, F.lit(low)) + 1

    weight = (within("day", first, last) * within("x", 1, GRID_COLUMNS) * within("y", 1, GRID_ROWS)).cast("double")
    g_star = (F.coalesce("near", F.lit(0)) - mean * weight) / (spread * F.sqrt((size * weight - weight * weight) / (size - 1)))
    order = [F.desc("g_star"), "day", "x", "y"]
    top = cube.join(near, ["day", "x", "y"], "left").withColumn("g_star", g_star).orderBy(*order).limit(k)
    top = top.join(counts, ["day", "x", "y"], "left")
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        F.date_from_unix_date("day").alias("day"),
        cell_label(F.col("x"), F.col("y")).alias("cell"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_trips"),
        "g_star",
    )


def stand_sites(trips: DataFrame, k: int = 20, seeds: tuple[int, ...] = (1, 2)) -> DataFrame:
    """``k`` places for taxi stands, as near as possible to the pickups inside the city grid.

    The best of several k-means clusterings, in kilometres, over the different pickup points with
    their numbers of trips. With no more than ``k`` different points, each is a site.
    """
    x, y = F.col("pickup_longitude"), F.col("pickup_latitude")
    points = trips.where(GRID_BOX.contains(x, y)).groupBy(x.alias("longitude"), y.alias("latitude")).agg(F.count("*").alias("n"))
    # from the grid's corner, so that nearby points differ in more than their last digits
    east, north = (F.col("longitude") - GRID_BOX.west) / GRID_CELL_LON, (F.col("latitude") - GRID_BOX.south) / GRID_CELL_LAT
    points = materialize(points.withColumn("east", east).withColumn("north", north), "points")
    if points.count() <= k:
        sites = points.select("longitude", "latitude", F.col("n").alias("n_trips"), F.lit(0.0).alias("mean_km"))
    else:
        vectors = VectorAssembler(inputCols=["east", "north"], outputCol="features").transform(points)
        models = [KMeans(k=k, seed=seed, maxIter=200, tol=0.05, weightCol="n").fit(vectors) for seed in seeds]
        model = min(models, key=lambda m: m.summary.trainingCost)
        centers = points.sparkSession.createDataFrame([(i, float(e), float(n)) for i, (e, n) in enumerate(model.clusterCenters())], "prediction int, at_east double, at_north double")
        km = F.hypot(F.col("east") - F.col("at_east"), F.col("north") - F.col("at_north"))
        assigned = model.transform(vectors).join(F.broadcast(centers), "prediction")
        sites = assigned.groupBy("at_east", "at_north").agg(F.sum("n").alias("n_trips"), (F.sum(km * F.col("n")) / F.sum("n")).alias("mean_km"))
        sites = sites.withColumn("longitude", F.col("at_east") * GRID_CELL_LON + GRID_BOX.west).withColumn("latitude", F.col("at_north") * GRID_CELL_LAT + GRID_BOX.south)
    site = F.row_number().over(Window.orderBy(F.desc("n_trips"), "longitude", "latitude"))
    return sites.select(site.alias("site"), "longitude", "latitude", "n_trips", "mean_km")
