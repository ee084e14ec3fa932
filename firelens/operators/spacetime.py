"""Space-time views of clean detections: per-cell persistence, yearly change, the
cell-month cube and a gap-free daily series.

Every view first aggregates to (cell, day), (cell, year) or (day) keys, so the
work after the first shuffle is bounded by the number of cells and days, not
by the number of detections; hot cells are absorbed by the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firelens.functions import grid
from firelens.functions.rounding import mean_parts, mean_value

def _count():
    return F.count(F.lit(1)).alias("detections")


def _dated_cells(clean: DataFrame, decimals: int) -> DataFrame:
    return grid.with_cell(clean.filter(F.col("acq_date").isNotNull()), decimals)


def cell_month_cube(clean: DataFrame, decimals: int = 1) -> DataFrame:
    """Detections, mean and max FRP per grid cell and month."""
    return (
        _dated_cells(clean, decimals)
        .groupBy("cell_lat", "cell_lon", "year", "month")
        .agg(_count(), *mean_parts("avg_frp", "frp"), F.max("frp").alias("max_frp"))
        .select(
            "cell_lat", "cell_lon", "year", "month", "detections",
            mean_value("avg_frp", 2), "max_frp",
        )
    )


def cell_persistence(clean: DataFrame, decimals: int = 1) -> DataFrame:
    """Per cell: detections, first and last date, active days and the longest run of consecutive days.

    Runs are found with the gaps-and-islands rule: over a cell's distinct days
    in order, ``day - row_number`` is constant within a run of consecutive days.
    The window sees one row per (cell, day), never the raw detections.
    """
    days = (
        _dated_cells(clean, decimals)
        .groupBy("cell_lat", "cell_lon", "acq_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("cell_lat", "cell_lon").orderBy("acq_date")
    islands = days.withColumn("island", F.date_sub(F.col("acq_date"), F.row_number().over(w)))
    runs = islands.groupBy("cell_lat", "cell_lon", "island").agg(
        F.count(F.lit(1)).alias("run_days"),
        F.sum("n").alias("n"),
        F.min("acq_date").alias("first_date"),
        F.max("acq_date").alias("last_date"),
    )
    return runs.groupBy("cell_lat", "cell_lon").agg(
        F.sum("n").cast("long").alias("detections"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("run_days").cast("long").alias("active_days"),
        F.max("run_days").cast("long").alias("longest_run"),
    )


def cell_year_change(clean: DataFrame, decimals: int = 1) -> DataFrame:
    """Detections per cell and year beside the year before, for every year present in the data.

    A cell appears for a year when it has rows that year or the year before;
    the year-after rows are cut to the years present with a join against the
    (tiny) set of those years.
    """
    per_year = _dated_cells(clean, decimals).groupBy("cell_lat", "cell_lon", "year").agg(_count())
    shifted = per_year.select(
        "cell_lat", "cell_lon", (F.col("year") + 1).alias("year"), F.col("detections").alias("prev_detections")
    )
    years = per_year.select("year").distinct()
    both = per_year.join(shifted, ["cell_lat", "cell_lon", "year"], "full_outer").join(years, "year", "left_semi")
    return both.select(
        "cell_lat",
        "cell_lon",
        F.col("year").cast("int").alias("year"),
        F.coalesce("detections", F.lit(0)).cast("long").alias("detections"),
        F.coalesce("prev_detections", F.lit(0)).cast("long").alias("prev_detections"),
        (F.coalesce("detections", F.lit(0)) - F.coalesce("prev_detections", F.lit(0))).cast("long").alias("change"),
    )


def rolling_daily_counts(clean: DataFrame, window_days: int = 7) -> DataFrame:
    """Every calendar date from the first to the last dated row, with its count and trailing total.

    The trailing total is computed without a global window: each day's count
    is sent to the ``window_days`` dates it contributes to and summed there,
    which keeps every step a keyed aggregation.
    """
    per_day = clean.filter(F.col("acq_date").isNotNull()).groupBy("acq_date").agg(_count())
    span = per_day.agg(F.min("acq_date").alias("lo"), F.max("acq_date").alias("hi"))
    calendar = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("acq_date")
    )
    contributions = per_day.select(
        F.explode(
            F.transform(F.sequence(F.lit(0), F.lit(window_days - 1)), lambda i: F.date_add(F.col("acq_date"), i))
        ).alias("acq_date"),
        F.col("detections").alias("part"),
    )
    trailing = contributions.groupBy("acq_date").agg(F.sum("part").alias("trailing"))
    return (
        calendar.join(per_day, "acq_date", "left")
        .join(trailing, "acq_date", "left")
        .select(
            "acq_date",
            F.coalesce("detections", F.lit(0)).cast("long").alias("detections"),
            F.coalesce("trailing", F.lit(0)).cast("long").alias("trailing_7d"),
        )
    )
