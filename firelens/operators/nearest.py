"""The nearest known place for each position, however far away, as joins of cells that shrink step by step.

Positions become points on the unit sphere, in cubic cells. Both sides start in a few large cells. For each cell of
positions, every cell of places stays that could hold the nearest place of any of them, judged by the boxes that the
contents of both cells fill. Then both sides go on to the smaller cells inside. Very dense areas are split among very
many small cells, so no task gets all of a busy site, and far places are left out while they are still a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
#: Cells have sides of 1 / 2**level of the earth's radius, from 800 km to 24 m; each step is an eighth.
LEVELS = tuple(range(3, 19, 3))
#: Distances that differ by less than this many kilometres (a millimetre) count as equal.
SAME_KM_DECIMALS = 6


def distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Great-circle distance by the haversine formula, exactly 0 between equal positions."""
    across = F.sin(F.radians(F.col(other_lat) - F.col(lat)) / 2)
    along = F.sin(F.radians(F.col(other_lon) - F.col(lon)) / 2)
    h = across * across + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * along * along
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _on_sphere(positions: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return positions.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(level: int) -> Column:
    """The number of the cell that holds a point: its three coordinates as digits."""
    number = F.lit(0).cast("long")
    for axis in AXES:
        number = number * 2 ** (level + 2) + F.floor((F.col(axis) + 1) * 2**level)
    return number


def _cells(points: DataFrame, side: str, level: int, above: int | None) -> DataFrame:
    """Occupied cells of a level with the cell above each and the box that their points fill."""
    parent = F.lit(0).cast("long") if above is None else _cell(above)
    box = [f(axis).alias(f"{side}_{end}_{axis}") for axis in AXES for f, end in ((F.min, "low"), (F.max, "high"))]
    return points.groupBy(_cell(level).alias(side), parent.alias(f"{side}_above")).agg(*box)


def _squares(gap) -> Column:
    first, second, third = (gap(axis) * gap(axis) for axis in AXES)
    return first + second + third


def _least_gap(axis: str) -> Column:
    apart = F.greatest(F.col(f"place_low_{axis}") - F.col(f"own_high_{axis}"), F.col(f"own_low_{axis}") - F.col(f"place_high_{axis}"))
    return F.greatest(apart, F.lit(0.0))


def _largest_gap(axis: str) -> Column:
    return F.greatest(F.col(f"place_high_{axis}") - F.col(f"own_low_{axis}"), F.col(f"own_high_{axis}") - F.col(f"place_low_{axis}"))


def _near_cells(pairs: DataFrame | None, mine: DataFrame, theirs: DataFrame) -> DataFrame:
    """Cells of positions with each cell of places that may hold the nearest place of any of them.

    ``pairs`` has the same for the larger cells above, with the square of how far away such a place can be.
    """
    if pairs is None:
        met, together = mine.join(theirs, F.col("own_above") == F.col("place_above")), ["own"]
    else:
        # Cells of positions split up last, when all rows of the larger cell are in one task: the rows that come of it
        # are by far the most, and need not move again. Geometry bounds their number for each larger cell. The number of
        # tasks is fixed, as Spark would otherwise merge them by the size of the rows before that.
        tasks = int(mine.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        met, together = pairs.join(theirs, "place_above").repartition(tasks, "own_above").join(mine, "own_above"), ["own_above", "own"]
        met = met.where(_squares(_least_gap) <= F.col("reach_above") * (1 + 1e-9) + 1e-15)
    met = met.select("own_above", "own", "place", _squares(_least_gap).alias("least"), _squares(_largest_gap).alias("largest"))
    # The margin covers rounding of coordinates, about a nanometre.
    near = met.withColumn("reach", F.min("largest").over(Window.partitionBy(*together))).where("sqrt(least) <= sqrt(reach) + 1e-15")
    return near.selectExpr("own as own_above", "place as place_above", "reach as reach_above")


def nearest_places(positions: DataFrame, places: DataFrame, label: str) -> DataFrame:
    """For each different position, the distance to the nearest place and that place's label.

    Both tables have finite ``latitude`` and ``longitude``. Of several places equally near, the lowest label counts.
    Returns latitude, longitude, ``distance_km`` and the label; no rows if there are no places.
    """
    # Different positions only: neither a detection sent many times nor a site seen every day adds work.
    own = _on_sphere(positions.select("latitude", "longitude").distinct()).checkpoint()
    known = _on_sphere(places.groupBy("latitude", "longitude").agg(F.min(label).alias(label))).checkpoint()

    pairs, above = None, None
    for level in LEVELS:
        pairs = _near_cells(pairs, _cells(own, "own", level, above), _cells(known, "place", level, above)).checkpoint()
        above = level

    last = own.select(_cell(above).alias("own_above"), "latitude", "longitude")
    place = known.select(_cell(above).alias("place_above"), F.col("latitude").alias("place_lat"), F.col("longitude").alias("place_lon"), label)
    found = pairs.drop("reach_above").join(last, "own_above").join(place, "place_above")
    found = found.withColumn("distance_km", distance_km("latitude", "longitude", "place_lat", "place_lon"))
    order = F.struct(F.round("distance_km", SAME_KM_DECIMALS), F.col(label), F.col("distance_km"))
    return found.groupBy("latitude", "longitude").agg(F.min(order).alias("first")).select("latitude", "longitude", "first.distance_km", f"first.{label}")


def nearest_heat_source(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """Each clean feed detection with its distance to the nearest standing heat source of the archive, and its type.

    Standing sources are volcanoes (type 1), other static land sources (2) and offshore ones (3). Distance and type
    are null if the archive has none.
    """
    sources = archive.where(F.col("type").isin(1, 2, 3)).select("latitude", "longitude", F.col("type").alias("source_type"))
    nearest = nearest_places(feed, sources, "source_type")
    columns = ["batch_id", "received_at", "acq_date", "acq_time", "latitude", "longitude"]
    return feed.select(*columns).join(nearest, ["latitude", "longitude"], "left").select(*columns, "distance_km", "source_type")
