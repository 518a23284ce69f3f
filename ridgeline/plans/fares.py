"""Fare jobs over the ``fare_data`` table: cleaning, grid cells and hourly hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.geo import cell_label, grid_x, grid_y
from ridgeline.operators import dispatch
from ridgeline.operators import fares as ops
from ridgeline.session import materialize, new_output_dir, read_table
from ridgeline.sources.sinks import write_partitioned_text
from ridgeline.sources.trips import fares_scan


def _fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fare_data")


def fares_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares_scan(_fares(spark, tables_dir))


def fare_cleaning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean fare rows, unchanged, to an output folder and return them read back."""
    clean = ops.clean_fares(_fares(spark, tables_dir)).select(*ops.FARE_COLUMNS)
    out = new_output_dir(spark, "fare_cleaning")
    clean.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def fare_grid_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fare_grid_cells(ops.clean_fares(_fares(spark, tables_dir)))


def hourly_cell_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hourly_cell_totals(ops.fare_grid_cells(ops.clean_fares(_fares(spark, tables_dir))))


def hourly_hotspot_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fares -> clean -> cells -> per-hour hotspots, written as one 3-line report per hour.

    The hotspot table (at most 24 rows) is materialised once, then written and returned.
    """
    totals = ops.hourly_cell_totals(ops.fare_grid_cells(ops.clean_fares(_fares(spark, tables_dir))))
    hotspots = materialize(ops.hourly_hotspots(totals))
    out = new_output_dir(spark, "hourly_hotspot_report")
    lines = ops.hotspot_report_lines(hotspots)
    write_partitioned_text(lines, "hour", F.col("value"), out)
    return hotspots


def fare_payment_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and tips per payment type and pickup hour over clean fares."""
    return ops.payment_mix(ops.clean_fares(_fares(spark, tables_dir)))


def tip_share_by_cell_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip share of fare revenue per pickup cell for card payments over clean fares."""
    clean = ops.clean_fares(_fares(spark, tables_dir))
    x = grid_x(F.col("pickup_longitude"))
    y = grid_y(F.col("pickup_latitude"))
    cells = clean.select("payment_type", "fare_amount", "tip_amount", x.alias("cell_x"), y.alias("cell_y"),
                         cell_label(x, y).alias("cell"))
    return ops.tip_share_by_cell(cells)


def frequent_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every five minutes, the ten most frequent routes of the last half hour."""
    return dispatch.frequent_routes(ops.clean_fares(_fares(spark, tables_dir)))


def profitable_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every five minutes, what an empty taxi can expect to earn in each cell."""
    return dispatch.profitable_cells(ops.clean_fares(_fares(spark, tables_dir)))


def significant_hotspots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 cells and days in which pickups cluster most."""
    return dispatch.significant_hotspots(ops.fare_grid_cells(ops.clean_fares(_fares(spark, tables_dir))))


# Reference SQL (DuckDB) over the input tables, used by the tests -------------------------

_VALID_FARES = """
    SELECT * FROM fare_data
    WHERE regexp_full_match(pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
      AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
      AND total_amount IS NOT NULL
"""

_CLEAN_FARES = f"""
    SELECT * FROM ({_VALID_FARES})
    WHERE total_amount >= 0
      AND pickup_longitude BETWEEN -74.913585::DOUBLE AND -73.117785::DOUBLE
      AND pickup_latitude BETWEEN 40.1274702::DOUBLE AND 41.474937::DOUBLE
      AND dropoff_longitude BETWEEN -74.913585::DOUBLE AND -73.117785::DOUBLE
      AND dropoff_latitude BETWEEN 40.1274702::DOUBLE AND 41.474937::DOUBLE
"""

FARES_SCAN_SQL = f"""
SELECT medallion, CAST(strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS pickup_ts,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, total_amount
FROM ({_VALID_FARES})
"""

FARE_CLEANING_SQL = f"""
SELECT medallion, hack_license, pickup_datetime, dropoff_datetime, trip_time_in_secs, trip_distance,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, payment_type,
       fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount
FROM ({_CLEAN_FARES})
"""

FARE_GRID_CELLS_SQL = f"""
SELECT medallion, pickup_datetime, hour, cell_x, cell_y,
       CAST(cell_x AS VARCHAR) || '.' || CAST(cell_y AS VARCHAR) AS cell, total_amount
FROM (
  SELECT medallion, pickup_datetime, CAST(substr(pickup_datetime, 12, 2) AS INTEGER) AS hour,
         CAST(trunc((pickup_longitude + 74.913585::DOUBLE) / 0.011972::DOUBLE) AS INTEGER) + 1 AS cell_x,
         CAST(trunc((41.474937::DOUBLE - pickup_latitude) / 0.008983112::DOUBLE) AS INTEGER) + 1 AS cell_y,
         total_amount
  FROM ({_CLEAN_FARES}))
"""

HOURLY_CELL_TOTALS_SQL = f"""
SELECT hour, cell_x, cell_y, cell, COUNT(*) AS n_trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
FROM ({FARE_GRID_CELLS_SQL}) GROUP BY hour, cell_x, cell_y, cell
"""

HOURLY_HOTSPOT_SQL = f"""
WITH t AS ({HOURLY_CELL_TOTALS_SQL}),
a AS (SELECT hour, cell AS top_trips_cell FROM t
      QUALIFY row_number() OVER (PARTITION BY hour ORDER BY n_trips DESC, cell_x, cell_y) = 1),
b AS (SELECT hour, CASE WHEN amount > 0 THEN cell END AS top_amount_cell FROM t
      QUALIFY row_number() OVER (PARTITION BY hour ORDER BY amount DESC, cell_x, cell_y) = 1),
h AS (SELECT hour, CAST(SUM(n_trips) AS BIGINT) AS total_trips,
             CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount FROM t GROUP BY hour)
SELECT h.hour, a.top_trips_cell, h.total_trips, b.top_amount_cell, h.total_amount
FROM h JOIN a USING (hour) JOIN b USING (hour)
"""

FARE_PAYMENT_MIX_SQL = f"""
SELECT payment_type, CAST(substr(pickup_datetime, 12, 2) AS INTEGER) AS hour, COUNT(*) AS n_trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(CAST(tip_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS tips
FROM ({_CLEAN_FARES}) GROUP BY 1, 2
"""

TIP_SHARE_BY_CELL_SQL = f"""
SELECT cell_x, cell_y, CAST(cell_x AS VARCHAR) || '.' || CAST(cell_y AS VARCHAR) AS cell, n_trips, fares, tips,
       CASE WHEN fares <> 0 THEN CAST(tips AS DOUBLE) / CAST(fares AS DOUBLE) END AS tip_share
FROM (
  SELECT CAST(trunc((pickup_longitude + 74.913585::DOUBLE) / 0.011972::DOUBLE) AS INTEGER) + 1 AS cell_x,
         CAST(trunc((41.474937::DOUBLE - pickup_latitude) / 0.008983112::DOUBLE) AS INTEGER) + 1 AS cell_y,
         COUNT(*) AS n_trips,
         CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS fares,
         CAST(SUM(CAST(tip_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS tips
  FROM ({_CLEAN_FARES}) WHERE payment_type = 'CRD' GROUP BY 1, 2)
"""

_FINISHED_FARES = f"""
  SELECT medallion, fare_amount + tip_amount AS income,
         CAST(epoch(strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS pickup,
         CAST(epoch(strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS dropoff,
         CAST(trunc((pickup_longitude + 74.913585::DOUBLE) / 0.011972::DOUBLE) AS INTEGER) + 1 AS px,
         CAST(trunc((41.474937::DOUBLE - pickup_latitude) / 0.008983112::DOUBLE) AS INTEGER) + 1 AS py,
         CAST(trunc((dropoff_longitude + 74.913585::DOUBLE) / 0.011972::DOUBLE) AS INTEGER) + 1 AS dx,
         CAST(trunc((41.474937::DOUBLE - dropoff_latitude) / 0.008983112::DOUBLE) AS INTEGER) + 1 AS dy
  FROM ({_CLEAN_FARES})
  WHERE regexp_full_match(dropoff_datetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

FREQUENT_ROUTES_SQL = f"""
WITH w AS (
  SELECT *, unnest(generate_series(dropoff // 300 * 300 + 300, dropoff // 300 * 300 + 1800, 300)) AS t
  FROM ({_FINISHED_FARES})),
c AS (SELECT t, px, py, dx, dy, COUNT(*) AS n_trips FROM w GROUP BY ALL)
SELECT make_timestamp(t * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY t ORDER BY n_trips DESC, px, py, dx, dy) AS INTEGER) AS rank,
       px || '.' || py AS from_cell, dx || '.' || dy AS to_cell, n_trips
FROM c QUALIFY rank <= 10
"""

PROFITABLE_CELLS_SQL = f"""
WITH f AS ({_FINISHED_FARES}),
i AS (
  SELECT t, px AS x, py AS y, median(income) AS median_income
  FROM (SELECT *, unnest(generate_series(dropoff // 300 * 300 + 300, dropoff // 300 * 300 + 900, 300)) AS t FROM f)
  WHERE income IS NOT NULL GROUP BY ALL),
d AS (
  SELECT DISTINCT medallion, dropoff, dx AS x, dy AS y,
         unnest(generate_series(dropoff // 300 * 300 + 300, dropoff // 300 * 300 + 1800, 300)) AS t
  FROM f),
e AS (
  SELECT t, x, y, COUNT(DISTINCT medallion) AS empty_taxis FROM d
  WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.medallion = d.medallion AND f.pickup > d.dropoff AND f.pickup < d.t)
  GROUP BY ALL)
SELECT make_timestamp(t * 1000000) AS window_end, x || '.' || y AS cell, median_income, empty_taxis,
       median_income / empty_taxis AS profitability
FROM i JOIN e USING (t, x, y) WHERE empty_taxis > 0
"""

SIGNIFICANT_HOTSPOTS_SQL = f"""
WITH c AS (
  SELECT CAST(substr(pickup_datetime, 1, 10) AS DATE) - DATE '1970-01-01' AS d, cell_x AS x, cell_y AS y, COUNT(*) AS n
  FROM ({FARE_GRID_CELLS_SQL}) GROUP BY ALL),
b AS (
  SELECT MIN(d) AS first, MAX(d) AS last, 151 * 150 * (MAX(d) - MIN(d) + 1) AS size,
         SUM(n) / size AS m, sqrt(SUM(n * n) / size - m * m) AS s
  FROM c),
cube AS (
  SELECT d.d, x.x, y.y FROM (SELECT unnest(generate_series(first, last)) AS d FROM b) d, range(1, 152) x(x), range(1, 151) y(y)),
near AS (
  SELECT c.d + i.i AS d, c.x + j.j AS x, c.y + k.k AS y, SUM(n) AS h
  FROM c, range(-1, 2) i(i), range(-1, 2) j(j), range(-1, 2) k(k) GROUP BY ALL),
g AS (
  SELECT d, x, y, coalesce(h, 0) AS h,
         CAST((least(d + 1, last) - greatest(d - 1, first) + 1) * (least(x + 1, 151) - greatest(x - 1, 1) + 1)
              * (least(y + 1, 150) - greatest(y - 1, 1) + 1) AS DOUBLE) AS w,
         (h - m * w) / (s * sqrt((size * w - w * w) / (size - 1))) AS g_star
  FROM (SELECT cube.*, coalesce(near.h, 0) AS h FROM cube LEFT JOIN near USING (d, x, y)), b)
SELECT CAST(row_number() OVER (ORDER BY g_star DESC, g.d, g.x, g.y) AS INTEGER) AS rank, DATE '1970-01-01' + CAST(g.d AS INTEGER) AS day,
       g.x || '.' || g.y AS cell, coalesce(n, 0) AS n_trips, g_star
FROM g LEFT JOIN c USING (d, x, y) QUALIFY rank <= 50
"""
