"""Approximate summaries with stated error bounds.

- Distinct grid cells per month: HyperLogLog++ (``approx_count_distinct``)
  with a 2% relative standard deviation, well inside a 10% error budget.
- FRP percentiles per year: ``percentile_approx`` with accuracy 10000, whose
  rank error is at most n / 10000.
- Busiest cells in bounded memory: a frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelens.functions import grid


def approx_distinct_cells(clean: DataFrame, decimals: int = 1, rsd: float = 0.02) -> DataFrame:
    """Per year and month: exact detections and an estimate of the distinct cells with rows."""
    cells = grid.with_cell(clean.filter(F.col("acq_date").isNotNull()), decimals)
    return cells.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("detections"),
        F.approx_count_distinct(F.struct("cell_lat", "cell_lon"), rsd).alias("distinct_cells"),
    )


def frp_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per year: exact detections and approximate 50th, 90th and 99th FRP percentiles."""
    q = F.percentile_approx("frp", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.filter(F.col("acq_date").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("detections"), q.alias("q"))
        .select(
            "year",
            "detections",
            F.col("q")[0].alias("p50_frp"),
            F.col("q")[1].alias("p90_frp"),
            F.col("q")[2].alias("p99_frp"),
        )
    )


def approx_hotspots(clean: DataFrame, decimals: int = 1, n: int = 30, counters: int = 10_000) -> DataFrame:
    """The busiest cells, at most ``n``, with estimated detections.

    ``counters`` bounds the cells that are counted at a time, in every task and in the end. An estimate is off by about
    3.5 / ``counters`` of all rows at most.
    """
    scale = 10**decimals
    lat, lon = (F.rint(grid.cell(name, decimals) * scale).cast("long") for name in ("latitude", "longitude"))
    cells = clean.select((lat * (1 << 32) + lon + (1 << 31)).alias("cell"))
    top = cells.agg(F.expr(f"approx_top_k(cell, {n}, {counters})").alias("top")).selectExpr("inline(top)")
    return top.selectExpr(
        f"shiftright(item, 32) / {scale}D as cell_lat", f"((item & 4294967295) - 2147483648) / {scale}D as cell_lon", "count as detections"
    )
