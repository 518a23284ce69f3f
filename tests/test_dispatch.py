"""Taxi stand sites: few points, and how well the sites fit many."""

import math
from collections import defaultdict

from ridgeline.functions.geo import GRID_BOX, GRID_CELL_LAT, GRID_CELL_LON
from ridgeline.operators import dispatch
from ridgeline.plans import trips
from ridgeline.session import read_table

POINTS = "pickup_longitude double, pickup_latitude double"


def test_few_points_are_sites_themselves(spark):
    points = [(-74.0, 40.7)] * 2 + [(-73.9, 40.8), (0.0, 0.0), (None, 40.7)]
    found = dispatch.stand_sites(spark.createDataFrame(points, POINTS)).collect()
    assert [tuple(r) for r in found] == [(1, -74.0, 40.7, 2, 0.0), (2, -73.9, 40.8, 1, 0.0)]
    assert dispatch.stand_sites(spark.createDataFrame([], POINTS)).count() == 0


def test_sites_lie_amid_their_pickups(spark, tables_dir):
    sites = trips.taxi_stand_sites_job(spark, tables_dir).collect()
    rows = read_table(spark, tables_dir, "trip_data").select("pickup_longitude", "pickup_latitude").collect()
    points = [(x / GRID_CELL_LON, y / GRID_CELL_LAT) for x, y in rows if GRID_BOX.west <= x <= GRID_BOX.east and GRID_BOX.south <= y <= GRID_BOX.north]
    places = [(r["longitude"] / GRID_CELL_LON, r["latitude"] / GRID_CELL_LAT) for r in sites]
    own = defaultdict(list)
    for p in points:
        own[min(range(len(places)), key=lambda i: math.dist(p, places[i]))].append(p)
    assert [r["site"] for r in sites] == list(range(1, 21)) and sum(r["n_trips"] for r in sites) == len(points)
    for i, r in enumerate(sites):
        mean = [sum(c) / len(own[i]) for c in zip(*own[i])]
        assert abs(len(own[i]) - r["n_trips"]) <= 1 and math.dist(mean, places[i]) < 0.1
        assert math.isclose(r["mean_km"], sum(math.dist(p, places[i]) for p in own[i]) / len(own[i]), rel_tol=1e-2)
