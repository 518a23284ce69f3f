"""Boundary cases with known answers, on rows the tests build.

All records here (trips, fares, log lines, CSV lines, file bytes) are made up for the tests,
including the deliberately malformed ones.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from ridgeline.operators import fares as fare_ops
from ridgeline.operators import trips as trip_ops
from ridgeline.sources.corpus import corpus_counts, corpus_scan
from ridgeline.sources.trips import trips_scan
from ridgeline.streaming.jobs import sliding_max

T0 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)

TRIP_SCHEMA = (
    "medallion string, passenger_count int, trip_time_in_secs int, pickup_longitude double, "
    "pickup_latitude double, dropoff_longitude double, dropoff_latitude double"
)


def test_trips_scan_fails_on_a_missing_field(spark):
    rows = [("m1", 1, 60, -73.97, 40.76, -73.97, 40.76), ("m2", 1, None, -73.97, 40.76, -73.97, 40.76)]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    with pytest.raises(PySparkException):
        trips_scan(df).select("medallion").collect()


def test_center_box_bounds_and_groups(spark):
    rows = [
        ("a", 1, 0, -74.0, 40.75, -73.95, 40.8),      # both ends on the edges: central
        ("b", 2, 120, -74.0, 40.75, -73.94, 40.8),    # one end outside
        ("c", 3, 600, 0.0, 0.0, 0.0, 0.0),            # missing point: outside
        ("d", 4, 5, -73.97, 40.76, -73.97, 40.76),
        ("e", 0, 5, -73.97, 40.76, -73.97, 40.76),    # no passengers: dropped
    ]
    got = {r["medallion"]: r for r in trip_ops.trip_segments(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()}
    assert set(got) == {"a", "b", "c", "d"}
    assert (got["a"]["in_center"], got["a"]["passenger_group"], got["a"]["segment"]) == (True, 1, 0)
    assert (got["b"]["in_center"], got["b"]["passenger_group"], got["b"]["segment"]) == (False, 2, 3)
    assert (got["c"]["passenger_group"], got["c"]["segment"]) == (2, 3)
    assert (got["d"]["passenger_group"], got["d"]["segment"]) == (3, 4)


def test_duration_stats_example(spark):
    rows = [("m", 1, t, 0.0, 0.0, 0.0, 0.0) for t in (0, 120, 600)]
    r = trip_ops.trip_duration_stats(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()[0]
    assert (r["total_secs"], r["min_secs"], r["max_secs"]) == (720, 0, 600)


FARE_SCHEMA = (
    "medallion string, pickup_datetime string, pickup_longitude double, pickup_latitude double, "
    "dropoff_longitude double, dropoff_latitude double, total_amount double"
)


def test_grid_cells_on_the_edges(spark):
    rows = [
        ("a", "2025-02-01 10:00:00", -74.913585, 41.474937, -74.0, 40.7, 5.0),
        ("b", "2025-02-01 23:59:59", -73.98, 40.76, -74.0, 40.7, 0.0),
        ("c", "2025-02-01 00:00:00", -73.117785, 40.1274702, -74.0, 40.7, 1.0),
        ("d", "2025-02-01 00:00:00", -73.98, 40.76, -74.0, 40.7, -0.01),   # negative total
        ("e", "2025-04-31 00:00:00", -73.98, 40.76, -74.0, 40.7, 1.0),     # no such day
        ("f", "2025-02-01 24:00:00", -73.98, 40.76, -74.0, 40.7, 1.0),     # hour 24
        ("g", "2025-2-01 10:00:00", -73.98, 40.76, -74.0, 40.7, 1.0),      # other layout
    ]
    cells = fare_ops.fare_grid_cells(fare_ops.clean_fares(spark.createDataFrame(rows, FARE_SCHEMA)))
    got = {r["medallion"]: (r["hour"], r["cell"]) for r in cells.collect()}
    assert got == {"a": (10, "1.1"), "b": (23, "78.80"), "c": (0, "151.150")}


def test_hotspot_totals_cover_the_whole_hour(spark):
    rows = [
        ("a", "2025-02-01 10:00:00", -73.98, 40.76, -74.0, 40.7, 5.0),
        ("a", "2025-02-01 10:10:00", -73.98, 40.76, -74.0, 40.7, 5.0),
        ("b", "2025-02-01 10:20:00", -74.5, 41.0, -74.0, 40.7, 30.0),
        ("c", "2025-02-01 11:00:00", -74.5, 41.0, -74.0, 40.7, 0.0),
    ]
    clean = fare_ops.clean_fares(spark.createDataFrame(rows, FARE_SCHEMA))
    hot = fare_ops.hourly_hotspots(fare_ops.hourly_cell_totals(fare_ops.fare_grid_cells(clean)))
    got = {r["hour"]: r for r in hot.collect()}
    assert got[10]["top_trips_cell"] == "78.80" and got[10]["total_trips"] == 3
    assert got[10]["top_amount_cell"] == "35.53" and float(got[10]["total_amount"]) == 40.0
    assert got[11]["top_amount_cell"] is None


def test_corpus_lines_and_counts(spark):
    files = [
        ("a/x.txt", b"caf\xe9\r\n\nb\rc"),
        ("e.txt", b""),
        ("y.md", b"not text\n"),
        ("a/_u.txt", b"one\n"),
        ("a/z.TXT", b"upper\n"),
    ]
    df = spark.createDataFrame(files, "path string, content binary")
    got = [(r["path"], r["line_no"], r["line"]) for r in corpus_scan(df).orderBy("path", "line_no").collect()]
    assert got == [("a/_u.txt", 1, "one"), ("a/x.txt", 1, "café"), ("a/x.txt", 2, ""),
                   ("a/x.txt", 3, "b"), ("a/x.txt", 4, "c")]
    counts = corpus_counts(df).collect()[0]
    assert (counts["n_files"], counts["n_lines"]) == (3, 5)


def test_sliding_windows_per_reading(spark):
    one = spark.createDataFrame([(1, dt.datetime(2025, 2, 1, 0, 0, 7, tzinfo=dt.timezone.utc), 2.0)],
                                "k int, ts timestamp, v double")
    assert sliding_max(one, "ts", "k", "v", "60 seconds", "10 seconds").count() == 6
    assert sliding_max(one, "ts", "k", "v", "45 seconds", "15 seconds").count() == 3
    starts = sorted(r["window_start"] for r in sliding_max(one, "ts", "k", "v", "45 seconds", "15 seconds").collect())
    assert starts == [dt.datetime(2025, 1, 31, 23, 59, 30), dt.datetime(2025, 1, 31, 23, 59, 45),
                      dt.datetime(2025, 2, 1, 0, 0, 0)]


def test_approximate_counts_are_close(spark, tables_dir):
    from ridgeline.session import read_table

    trips = read_table(spark, tables_dir, "trip_data")
    exact = trip_ops.distinct_taxis(trips).collect()[0]["n"]
    approx = trip_ops.approx_distinct_taxis(trips).collect()[0]["n_estimate"]
    assert abs(approx - exact) <= 0.02 * exact
    per_exact = {r["segment"]: r["n"] for r in trip_ops.segment_distinct_taxis(trips).collect()}
    per_approx = {r["segment"]: r["n_estimate"] for r in trip_ops.approx_segment_distinct_taxis(trips).collect()}
    assert per_exact.keys() == per_approx.keys()
    for k in per_exact:
        assert abs(per_approx[k] - per_exact[k]) <= 0.02 * per_exact[k]


def test_rating_triples_from_text(spark):
    lines = spark.createDataFrame([("1 10 4.5",), ("",), ("2,11,-3",), ("  3\t12   0.25 ",), ("x 1 2",)], "value string")
    from ridgeline.sources.records import rating_triples

    got = sorted(tuple(r) for r in rating_triples(lines).collect())
    assert got == [(1, 10, 4.5), (2, 11, -3.0), (3, 12, 0.25)]
