"""Risk tiers of grid cells, clustered by how many detections they have and how strong these are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firelens.functions import grid
from firelens.operators import cluster as K
from firelens.operators import features as FE
from firelens.operators.risk import TIERS

ZONE_FEATURES = ["log_detections", "avg_brightness", "avg_frp"]


def zone_risk_tiers(clean: DataFrame, k: int = 3, seed: int = 42, tiers: tuple[str, ...] = TIERS) -> DataFrame:
    """One row per grid cell with its figures, its cluster and the cluster's risk tier.

    Each cell is a point of three standardised features. Clusters are ranked by the mean sum of these features.
    """
    cells = grid.with_cell(clean).groupBy("cell_lat", "cell_lon")
    cells = cells.agg(F.count(F.lit(1)).alias("detections"), F.avg("brightness").alias("avg_brightness"), F.avg("frp").alias("avg_frp"))
    cells = cells.withColumn("log_detections", F.log("detections"))
    scaler = FE.fit_scaler(cells, ZONE_FEATURES)
    points = scaler.transform(cells)
    fitted = K.fit_kmeans(points, k=k, seed=seed, z_cols=scaler.z_columns)
    assigned = fitted.assign(points)
    score = sum((F.col(z) for z in scaler.z_columns), F.lit(0.0))
    ranks = assigned.groupBy("cluster").agg(F.avg(score).alias("score"))  # k rows
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "cluster"))
    names = F.array(*map(F.lit, tiers))
    ranks = ranks.select("cluster", F.element_at(names, F.least(rank, F.lit(len(tiers)))).alias("risk"))
    return assigned.join(F.broadcast(ranks), "cluster").select(
        "cell_lat", "cell_lon", "detections", "avg_brightness", "avg_frp", "cluster", "risk"
    )
