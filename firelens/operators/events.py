"""Fire events: detections that touch in space and time, joined however long the chain.

Detections lie on spots, a date with a position of two decimals. Each spot has one number, in which date, latitude and
longitude are digits; spots that touch then differ by one of 26 constants. The lowest number of an event is its first
date with its southernmost, then westernmost spot.

Spots are first joined within blocks of a degree and about a month, of which each shares its last layer of spots with the
next. Events that reach over several blocks are then put together by the shared spots alone, which are few.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firelens.functions import grid
from firelens.operators.components import connected_components
from firelens.session import run_folder, ship_package

#: Hundredths of a degree from one pole to the other and once around, with a free place at either end.
LATS, LONS = 18_003, 36_003
#: Days, and hundredths of a degree of latitude and longitude, of one block.
BLOCK = {"day": 32, "lat": 100, "lon": 100}
#: From a spot to those of its neighbours that have higher numbers.
STEPS = [step for day, lat, lon in product((-1, 0, 1), repeat=3) if (step := (day * LATS + lat) * LONS + lon) > 0]


def _spot(date: Column, lat: Column, lon: Column) -> Column:
    return (F.unix_date(date).cast("long") * LATS + F.rint(lat * 100).cast("long") + 9_001) * LONS + F.rint(lon * 100).cast("long") + 18_001


def _in_blocks(spots: DataFrame) -> DataFrame:
    """Each spot with every block that it lies in, and whether these are several."""
    places = spots.selectExpr("spot", f"pmod(spot, {LONS}) as lon").selectExpr("*", f"(spot - lon) div {LONS} as row")
    places = places.selectExpr("spot", "lon", f"pmod(row, {LATS}) as lat", f"(row - pmod(row, {LATS})) div {LATS} as day")
    for name, size in BLOCK.items():
        own = f"({name} - pmod({name}, {size})) div {size}"
        places = places.withColumn(f"{name}_blocks", F.expr(f"if(pmod({name}, {size}) = 0, array({own} - 1, {own}), array({own}))"))
    several = " or ".join(f"size({name}_blocks) > 1" for name in BLOCK)
    places = places.selectExpr("spot", f"{several} as shared", *(f"{name}_blocks" for name in BLOCK))
    for name in BLOCK:
        places = places.withColumn(f"{name}_block", F.explode(f"{name}_blocks")).drop(f"{name}_blocks")
    return places


def lowest_linked(spots: np.ndarray) -> np.ndarray:
    """For each of some sorted, different spots, the place of the lowest one that a chain of touching spots leads to."""
    pairs = []
    for step in STEPS:
        at = np.minimum(np.searchsorted(spots, spots + step), len(spots) - 1)
        touch = np.flatnonzero(spots[at] == spots + step)
        pairs.append((touch, at[touch]))
    a, b = map(np.concatenate, zip(*pairs))
    lowest = np.arange(len(spots))
    while True:
        new, low = lowest.copy(), np.minimum(lowest[a], lowest[b])
        np.minimum.at(new, lowest[a], low)
        np.minimum.at(new, lowest[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == lowest).all():
            return lowest
        lowest = new


def _join_block(block: pa.Table) -> pa.Table:
    """Spots of one block that touch others there, each with the lowest spot linked with it."""
    block = block.sort_by("spot")
    spots = block["spot"].to_numpy()
    lowest = lowest_linked(spots)
    linked = np.bincount(lowest, minlength=len(spots))[lowest] > 1
    return pa.table({"spot": spots[linked], "first": spots[lowest[linked]], "shared": block["shared"].filter(pa.array(linked))})


def fire_events(clean: DataFrame) -> DataFrame:
    """One row per event: its first and last date, where it started, detections, distinct positions and highest FRP.

    Spots touch if their dates are at most a day apart and their latitudes and longitudes at most 0.01 degrees. Rows
    without a date belong to no event. Steps write their results under the session's checkpoint folder.
    """
    folder = run_folder(clean.sparkSession, "fire-events")
    spot = _spot(F.col("acq_date"), grid.cell("latitude", 2), grid.cell("longitude", 2)).alias("spot")
    spots = clean.where("acq_date is not null").select(spot, "frp").groupBy("spot").agg(F.count("*").alias("n"), F.max("frp").alias("frp"))
    spots.write.parquet(f"{folder}/spots")
    spots = clean.sparkSession.read.parquet(f"{folder}/spots")

    ship_package(clean.sparkSession)
    blocks = _in_blocks(spots.select("spot")).groupBy(*(f"{name}_block" for name in BLOCK))
    blocks.applyInArrow(_join_block, "spot long, first long, shared boolean").write.parquet(f"{folder}/linked")
    linked = clean.sparkSession.read.parquet(f"{folder}/linked")
    roots = connected_components(linked.where("shared").selectExpr("spot as a", "first as b"), folder)
    roots = linked.join(roots.withColumnRenamed("node", "first"), "first", "left").select("spot", F.coalesce("root", "first").alias("root"))

    events = spots.join(roots.groupBy("spot").agg(F.min("root").alias("root")), "spot", "left").withColumn("root", F.coalesce("root", "spot"))
    events = events.groupBy("root").agg(
        F.max(F.expr(f"spot div {LATS * LONS}")).alias("last"), F.sum("n").alias("detections"),
        F.count_distinct(F.col("spot") % (LATS * LONS)).alias("cells"), F.max("frp").alias("max_frp"),
    )
    return events.selectExpr(
        f"date_from_unix_date(cast(root div {LATS * LONS} as int)) as first_date",
        f"(root div {LONS} % {LATS} - 9001) / 100D as start_lat", f"(root % {LONS} - 18001) / 100D as start_lon",
        "date_from_unix_date(cast(last as int)) as last_date", "detections", "cells", "max_frp",
    )
