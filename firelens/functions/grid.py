"""Grid cells and other per-row geometry helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default bounding box of the study area (latitude, longitude), edges inclusive.
LAT_RANGE = (14.0, 33.0)
LON_RANGE = (-119.0, -86.0)


def cell(c: str | Column, decimals: int = 1) -> Column:
    """Centre of the grid cell holding a coordinate.

    The coordinate is rounded half away from zero as it reads in shortest
    decimal form (17.85 -> 17.9, -93.25 -> -93.3), so cells are centred on
    multiples of 10**-decimals rather than floored.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, decimals)


def with_cell(df, decimals: int = 1, lat: str = "latitude", lon: str = "longitude"):
    """Add ``cell_lat`` and ``cell_lon``."""
    return df.withColumns({"cell_lat": cell(lat, decimals), "cell_lon": cell(lon, decimals)})


def finite(c: str | Column) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def in_box(lat: str | Column = "latitude", lon: str | Column = "longitude", lat_range=LAT_RANGE, lon_range=LON_RANGE) -> Column:
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    return la.between(lat_range[0], lat_range[1]) & lo.between(lon_range[0], lon_range[1])
