"""Datasets the dashboard draws: headline, tier counts and map points.

The tier palette is a lookup of a few rows. It is broadcast only after its
size has been checked; past the bound it is joined by a regular shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PALETTE_BROADCAST_ROWS = 10_000


def bounded_broadcast(df: DataFrame, max_rows: int = PALETTE_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def headline(summary: DataFrame, silhouette: float | None) -> DataFrame:
    """Overall summary figures next to the model's silhouette, one row."""
    return summary.select(
        "detections",
        "first_date",
        "last_date",
        "avg_frp",
        "max_frp",
        F.lit(silhouette).cast("double").alias("silhouette_score"),
    )


def tier_counts(scored: DataFrame, palette: DataFrame) -> DataFrame:
    """Detections per risk tier, ordered by the palette's tier rank."""
    counts = scored.groupBy("risk").agg(F.count(F.lit(1)).alias("detections"))
    ranks = bounded_broadcast(palette.select(F.col("tier").alias("risk"), "tier_rank"))
    return (
        counts.join(ranks, "risk", "left")
        .select("risk", "tier_rank", "detections")
        .orderBy(F.col("tier_rank").asc_nulls_last(), F.col("risk").asc())
    )


def map_points(sample: DataFrame, palette: DataFrame) -> DataFrame:
    """Sample points with the tier's display colour (NULL when the palette lacks the tier)."""
    colours = bounded_broadcast(palette.select(F.col("tier").alias("risk"), "rgba"))
    return sample.join(colours, "risk", "left").select(
        "latitude", "longitude", "risk", "cluster", "frp", "brightness", "acq_date", "rgba"
    )
