"""How far clusters that keep learning from the feed have moved from the archive's, batch by batch.

Each batch moves the centres that the next one is assigned to, which looks like one long chain. Here all batches are
assigned at once, to the centres each would meet if the batches kept their last assignment, and the centres are worked out
anew from the sums of each batch. The first batch is right at once and every pass makes at least one more right, most often
nearly all, as few points lie between two centres. When no point changes its cluster any more, all is as in the chain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firelens.operators.cluster import Z_COLUMNS
from firelens.plans.risk_model import RiskModel
from firelens.session import run_folder, ship_package

FRP = Z_COLUMNS.index("z_frp")


def _nearest(centers: str, k: int) -> Column:
    """Index of the nearest of ``k`` centres that the array column ``centers`` has one behind the other."""
    far = [sum((F.col(z) - F.col(centers)[i * len(Z_COLUMNS) + j]) ** 2 for j, z in enumerate(Z_COLUMNS)) for i in range(k)]
    least = F.least(*far) if k > 1 else far[0]
    return F.coalesce(*(F.when(distance == least, i) for i, distance in enumerate(far)))


def follow_centers(archive: np.ndarray, weights: np.ndarray, decay: float):
    """A function that takes batches in order, with each cluster's count and sums, and tells where the centres go."""
    order = np.argsort(-archive[:, FRP], kind="stable")

    def follow(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centers, w = archive.copy(), weights.astype(float)
        for part in parts:
            out = []
            for received_at, counts, sums in zip(part["received_at"], part["counts"], part["sums"]):
                met, n = centers.ravel().tolist(), np.asarray(counts, float)
                new = decay * w + n
                moved = n > 0
                centers = centers.copy()
                centers[moved] = ((decay * w)[moved, None] * centers[moved] + np.reshape(sums, centers.shape)[moved]) / new[moved, None]
                w, shift = new, np.sqrt(((centers - archive) ** 2).sum(axis=1))
                changed = bool((np.argsort(-centers[:, FRP], kind="stable") != order).any())
                out.append((received_at, int(n.sum()), float(shift.max()), int(shift.argmax()), changed, met))
            yield pd.DataFrame(out, columns=["received_at", "rows", "max_shift", "moved_cluster", "rank_changed", "met"])

    return follow


def cluster_drift(model: RiskModel, points: DataFrame, decay: float = 0.9) -> DataFrame:
    """One row per batch (rows with equal ``received_at``): its rows, and how the centres stand after it.

    ``points`` has the standardised features. ``max_shift`` is the longest way of a centre from its place in the archive
    and ``moved_cluster`` that centre; ``rank_changed`` tells whether the clusters' order by FRP differs from the archive's.
    Only sums of each batch go through one task. Passes write their results under the session's checkpoint folder.
    """
    spark, k = points.sparkSession, len(model.centers)
    ship_package(spark)
    folder = run_folder(spark, "cluster-drift")
    points.select("received_at", *Z_COLUMNS).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    archive, sizes = np.array(model.centers, float), {row[0]: row[1] for row in model.profile_rows}
    follow = follow_centers(archive, np.array([sizes.get(i, 0) for i in range(k)]), decay)
    start = F.array(*map(F.lit, archive.ravel().tolist()))
    # Each pass has the centres that a batch meets now, and those it met in the pass before.
    meeting, turn = points.withColumns({"met": start, "met_before": F.lit(None).cast("array<double>")}), 0
    while True:
        assigned = meeting.withColumn("cluster", _nearest("met", k)).withColumn("moved", ~F.col("cluster").eqNullSafe(_nearest("met_before", k)))
        mine = [F.col("cluster") == i for i in range(k)]
        sums = assigned.groupBy("received_at").agg(
            F.array(*(F.count_if(own) for own in mine)).alias("counts"),
            F.array(*(F.coalesce(F.sum(F.when(own, F.col(z))), F.lit(0.0)) for own in mine for z in Z_COLUMNS)).alias("sums"),
            F.count_if("moved").alias("moved"),
        )
        sums.write.parquet(f"{folder}/sums-{turn}")
        sums = spark.read.parquet(f"{folder}/sums-{turn}")
        in_order = sums.select("received_at", "counts", "sums").repartition(1).sortWithinPartitions("received_at")
        schema = "received_at timestamp, rows long, max_shift double, moved_cluster int, rank_changed boolean, met array<double>"
        in_order.mapInPandas(follow, schema).write.parquet(f"{folder}/path-{turn}")
        now = spark.read.parquet(f"{folder}/path-{turn}")
        if not sums.where("moved > 0").limit(1).count():
            return now.drop("met")
        before = spark.read.parquet(f"{folder}/path-{turn - 1}").select("received_at", "met") if turn else sums.select("received_at", start.alias("met"))
        meeting = points.join(now.select("received_at", "met"), "received_at").join(before.withColumnRenamed("met", "met_before"), "received_at")
        turn += 1
