"""Bounding boxes and the pickup grid used by the taxi jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """Longitude/latitude rectangle, bounds included."""

    west: float
    east: float
    south: float
    north: float

    def contains(self, lon: Column, lat: Column) -> Column:
        return lon.between(self.west, self.east) & lat.between(self.south, self.north)


# The central Manhattan box used to tell central trips from the rest.
CENTER_BOX = Box(west=-74.0, east=-73.95, south=40.75, north=40.8)

# The city grid: its north-west corner, cell sizes in degrees, and its extent.
GRID_WEST = -74.913585
GRID_NORTH = 41.474937
GRID_CELL_LON = 0.011972
GRID_CELL_LAT = 0.008983112
GRID_BOX = Box(west=-74.913585, east=-73.117785, south=40.1274702, north=41.474937)


def grid_x(lon: Column) -> Column:
    """1-based grid column, truncated toward zero; the east edge gives 151 (not clamped)."""
    return ((lon - F.lit(GRID_WEST)) / F.lit(GRID_CELL_LON)).cast("int") + 1


def grid_y(lat: Column) -> Column:
    """1-based grid row counted southward from the north edge; the south edge gives 150."""
    return ((F.lit(GRID_NORTH) - lat) / F.lit(GRID_CELL_LAT)).cast("int") + 1


def cell_label(x: Column, y: Column) -> Column:
    """Cell text 'x.y' ('78.80' and '78.8' are different cells)."""
    return F.concat(x.cast("string"), F.lit("."), y.cast("string"))
