"""Cluster profiles, risk ranking and risk labelling of detections.

Risk is a relative rank: clusters are ordered by their rounded mean FRP and
named from the tier list (High, Medium, Low by default); ranks past the list
take its last tier. The ranking has one row per cluster, so it is joined to
the detections as a broadcast of at most k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firelens import schema as S
from firelens.functions.rounding import mean_parts, mean_value, rounded

TIERS = ("High", "Medium", "Low")

PROFILE_MEANS = [
    ("avg_lat", "latitude", 4),
    ("avg_lon", "longitude", 4),
    ("avg_brightness", "brightness", 2),
    ("avg_frp", "frp", 2),
]
SHARE_MEANS = [("avg_confidence", "confidence_level", 2), ("day_share", "is_day", 2)]


def _profile(df: DataFrame, keys: list[str]) -> DataFrame:
    parts = [F.count(F.lit(1)).alias("detections"), F.max("frp").alias("max_frp")]
    for name, col, _ in PROFILE_MEANS + SHARE_MEANS:
        parts += mean_parts(name, col)
    values = [mean_value(name, places) for name, _, places in PROFILE_MEANS]
    shares = [mean_value(name, places) for name, _, places in SHARE_MEANS]
    return (
        df.groupBy(*keys)
        .agg(*parts)
        .select(*keys, "detections", *values, rounded("max_frp", 2).alias("max_frp"), *shares)
        .orderBy(F.col("avg_frp").desc(), *[F.col(k).asc() for k in keys])
    )


def cluster_profile(assigned: DataFrame) -> DataFrame:
    """Per cluster: size, mean position (4 places), mean brightness, mean and max FRP,
    mean confidence level and day share (2 places); ordered by mean FRP descending."""
    return _profile(assigned, ["cluster"])


def risk_ranking(profile: DataFrame, tiers: tuple[str, ...] = TIERS) -> DataFrame:
    """Clusters ranked by rounded mean FRP (ties by cluster id) and named from ``tiers``.

    The window is global but runs over one row per cluster.
    """
    w = Window.orderBy(F.col("avg_frp").desc_nulls_last(), F.col("cluster").asc())
    names = F.array(*[F.lit(t) for t in tiers])
    ranked = profile.select("cluster", "avg_frp").withColumn("tier_rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("risk", F.element_at(names, F.least(F.col("tier_rank"), F.lit(len(tiers)))))


def scored_points(labelled: DataFrame) -> DataFrame:
    """The exported projection of scored detections."""
    return labelled.select(*S.SCORED_POINT_COLUMNS)


def risk_profile(profile: DataFrame, ranking: DataFrame) -> DataFrame:
    """The cluster profile with each cluster's tier, ordered by mean FRP descending."""
    return (
        profile.join(F.broadcast(ranking.select("cluster", "risk")), "cluster")
        .select(
            "cluster", "risk", "detections", "avg_lat", "avg_lon", "avg_brightness", "avg_frp",
            "max_frp", "avg_confidence", "day_share",
        )
        .orderBy(F.col("avg_frp").desc(), F.col("cluster").asc())
    )


def monthly_risk_mix(scored: DataFrame) -> DataFrame:
    """Detections and mean FRP per month and risk tier."""
    return (
        scored.groupBy("year", "month", "risk")
        .agg(F.count(F.lit(1)).alias("detections"), *mean_parts("avg_frp", "frp"))
        .select("year", "month", "risk", "detections", mean_value("avg_frp", 2))
    )


def cell_risk_map(scored: DataFrame, decimals: int = 1, tiers: tuple[str, ...] = TIERS) -> DataFrame:
    """Per grid cell: detections, High points, dominant tier (ties to the higher tier) and its share."""
    cells = scored.withColumns({"cell_lat": F.round("latitude", decimals), "cell_lon": F.round("longitude", decimals)})
    names = [f"tier_{i}" for i in range(len(tiers))]
    per_cell = cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("detections"),
        *[F.count_if(F.col("risk") == t).alias(n) for t, n in zip(tiers, names)],
    )
    counts = [F.col(n) for n in names]
    top = F.greatest(*counts) if len(counts) > 1 else counts[0]
    dominant = None
    for t, c in reversed(list(zip(tiers, counts))):
        dominant = F.when(c == top, F.lit(t)) if dominant is None else F.when(c == top, F.lit(t)).otherwise(dominant)
    return per_cell.select(
        "cell_lat",
        "cell_lon",
        "detections",
        F.col(names[0]).cast("long").alias("high_points"),
        dominant.alias("dominant_risk"),
        (top / F.col("detections")).alias("dominant_share"),
    )
