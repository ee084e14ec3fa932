"""Where detections are dense: cells that stand out from chance, and map cells sized by what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelens.functions import grid


def significant_hotspots(clean: DataFrame, source_type: int = 0) -> DataFrame:
    """Each 0.1-degree cell's detections, those of the cells around it too, and their Getis-Ord Gi* score.

    Only detections of one type count, by default vegetation fires, and only cells that have some. The score is NULL
    where all cells are alike or neighbours. After the first count all work is on cells, so it depends on the area.
    """
    place = [F.rint(grid.cell(name) * 10).cast("int").alias(short) for name, short in (("latitude", "lat"), ("longitude", "lon"))]
    cells = clean.where(F.col("type") == source_type).groupBy(*place).agg(F.count("*").alias("detections"))
    around = cells.selectExpr("explode(sequence(lat - 1, lat + 1)) as lat", "lon", "detections")
    around = around.selectExpr("lat", "explode(sequence(lon - 1, lon + 1)) as lon", "detections")
    around = around.groupBy("lat", "lon").agg(F.sum("detections").alias("nearby_detections"), F.count("*").cast("double").alias("w"))
    exact = F.col("detections").cast("decimal(19,0)")
    totals = cells.agg(F.count("*").cast("decimal(10,0)").alias("n"), F.sum(exact).cast("decimal(19,0)").alias("total"), F.sum(exact * exact).cast("decimal(28,0)").alias("squares"))
    totals = totals.selectExpr("cast(n as double) as n", "total / n as mean", "sqrt(cast(n * squares - total * total as double)) / nullif(cast(n as double), 0D) as spread")
    score = "(nearby_detections - cast(mean as double) * w) / nullif(spread * sqrt((n * w - w * w) / nullif(n - 1, 0D)), 0D)"
    return cells.join(around, ["lat", "lon"]).crossJoin(F.broadcast(totals)).selectExpr(  # one row of totals
        "lat / 10D as cell_lat", "lon / 10D as cell_lon", "detections", "nearby_detections", f"{score} as z_score"
    )


def adaptive_map_cells(
    clean: DataFrame, most: int = 1000, levels: int = 12, lat_range: tuple[float, float] = grid.LAT_RANGE, lon_range: tuple[float, float] = grid.LON_RANGE
) -> DataFrame:
    """Cells that cover all detections, small where these are dense: each holds ``most`` of them, or is of the last level.

    The cell of level 0 is the whole box, and a cell that holds more than ``most`` is cut into four of the next level. A
    detection on the line between cells belongs to the northern or eastern one. Detections are counted once, in cells of the
    last level; the larger ones add these up.
    """
    (south, north), (west, east) = lat_range, lon_range
    side = 1 << levels
    y, x = (
        F.least(F.floor((F.col(name) - low) * side / (high - low)), F.lit(side - 1)).alias(short)
        for name, low, high, short in (("latitude", south, north, "y"), ("longitude", west, east, "x"))
    )
    figures = [F.sum("n").alias("n"), F.sum("frp").alias("frp"), F.max("max_frp").alias("max_frp")]
    finest = clean.groupBy(y, x).agg(F.count("*").alias("n"), F.sum("frp").alias("frp"), F.max("frp").alias("max_frp"))
    cells = finest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
    cells = cells.withColumns({name: F.expr(f"shiftright({name}, {levels} - level)") for name in ("y", "x")}).groupBy("level", "y", "x").agg(*figures)
    cut = cells.where((F.col("n") > most) & (F.col("level") < levels)).selectExpr("level + 1 as level", "y as above_y", "x as above_x")
    cells = cells.where((F.col("n") <= most) | (F.col("level") == levels)).withColumns({"above_y": F.expr("shiftright(y, 1)"), "above_x": F.expr("shiftright(x, 1)")})
    kept = cells.where("level > 0").join(cut, ["level", "above_y", "above_x"], "left_semi").unionByName(cells.where("level = 0"))

    def edge(low: float, high: float, place: str) -> str:
        return f"{low}D + {high - low}D * {place} / shiftleft(1, level)"

    return kept.selectExpr(
        "level", f"{edge(south, north, 'y')} as south", f"{edge(west, east, 'x')} as west",
        f"{edge(south, north, '(y + 1)')} as north", f"{edge(west, east, '(x + 1)')} as east",
        "n as detections", "frp / n as avg_frp", "max_frp",
    )
