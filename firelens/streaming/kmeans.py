"""Streaming risk clusters: label arriving detections with the current tiers, then
move the centres towards them, forgetting old data geometrically.

The model starts from the archive fit (scaler, centres, cluster sizes and mean
FRP). New rows of the clean feed table are taken one day of arrival after the
other. A day's rows are standardised with the archive scaler, assigned to the
nearest current centre and labelled with the current tier of that centre (tiers
are re-ranked by decayed mean FRP). Then, for every cluster with n new rows of
z-sum Z and FRP sum R, with old weight w:

    w' = decay * w + n
    c' = (decay * w * c + Z) / w'
    frp' = decay * frp_sum + R

Only k summary rows per day reach the driver. The state after each micro-batch
is stored as a small table under ``state/epoch=<id>``; a replayed one reads the
state of the one before it and rewrites its own outputs, so replays give the
same result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firelens import schema as S
from firelens.operators import cluster as K
from firelens.operators import feed as FD
from firelens.operators.risk import TIERS
from firelens.plans.risk_model import RiskModel
from firelens.session import join_path, list_dirs

STATE_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("frp_sum", T.DoubleType()),
        *[T.StructField(f"c_{i}", T.DoubleType()) for i in range(len(S.FEATURES))],
    ]
)


def initial_state(model: RiskModel) -> list[tuple]:
    sizes = {r[0]: (r[1], r[5]) for r in model.profile_rows}
    out = []
    for i, c in enumerate(model.centers):
        n, avg_frp = sizes.get(i, (0, 0.0))
        out.append((i, float(n), float(n) * float(avg_frp or 0.0), *[float(v) for v in c]))
    return out


def tiers_of(state: list[tuple], tiers: tuple[str, ...] = TIERS) -> dict[int, str]:
    """Tier per cluster, ranking by decayed mean FRP (ties by cluster id)."""
    means = sorted(
        ((-(s[2] / s[1]) if s[1] > 0 else float("inf"), s[0]) for s in state),
    )
    return {cluster: tiers[min(rank, len(tiers) - 1)] for rank, (_, cluster) in enumerate(means)}


class StreamingRiskClusters:
    """foreachBatch function applying one streaming k-means step per day of arrival."""

    def __init__(self, model: RiskModel, root: str, decay: float = 0.9, tiers: tuple[str, ...] = TIERS):
        self.model = model
        self.root = root
        self.decay = decay
        self.tiers = tiers

    def _state_before(self, spark: SparkSession, epoch_id: int) -> list[tuple]:
        epochs = [int(n.split("=", 1)[1]) for n in list_dirs(spark, join_path(self.root, "state")) if n.startswith("epoch=")]
        earlier = [e for e in epochs if e < epoch_id]
        if not earlier:
            return initial_state(self.model)
        path = join_path(self.root, "state", f"epoch={max(earlier)}")
        rows = spark.read.schema(STATE_SCHEMA).parquet(path).orderBy("cluster").collect()
        return [tuple(r) for r in rows]

    def _after(self, state: list[tuple], rows: DataFrame) -> list[tuple]:
        """The state after one more day of rows."""
        assigned = K.nearest_center(rows, [list(s[3:]) for s in state], K.Z_COLUMNS)
        figures = [F.count(F.lit(1)).alias("n"), F.sum("frp").alias("frp"), *[F.sum(z).alias(z) for z in K.Z_COLUMNS]]
        sums = {r["cluster"]: r for r in assigned.groupBy("cluster").agg(*figures).collect()}
        new_state = []
        for cluster, weight, frp_sum, *center in state:
            got = sums.get(cluster)
            n = float(got["n"]) if got else 0.0
            w = self.decay * weight + n
            if got and w > 0:
                center = [(self.decay * weight * c + float(got[z])) / w for c, z in zip(center, K.Z_COLUMNS)]
            new_state.append((cluster, w, self.decay * frp_sum + (float(got["frp"]) if got else 0.0), *center))
        return new_state

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        state = self._state_before(spark, epoch_id)
        complete = FD.clean_feed(batch).dropna(how="any", subset=S.MODEL_INPUT_COLUMNS)
        rows = self.model.standardize(complete).withColumn("day", F.to_date("received_at")).persist(StorageLevel.MEMORY_AND_DISK)
        states = []
        for (day,) in rows.select("day").distinct().orderBy("day").collect():
            tiers = tiers_of(state, self.tiers)
            states.append((day, [list(s[3:]) for s in state], [s[0] for s in state], [tiers[s[0]] for s in state]))
            state = self._after(state, rows.filter(F.col("day") == F.lit(day)))
        days = spark.createDataFrame(states, "day date, centers array<array<double>>, clusters array<int>, tiers array<string>")
        point = F.array(*K.Z_COLUMNS)
        far = F.transform(
            "centers",
            lambda c: F.aggregate(F.zip_with(c, point, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x),
        )
        labelled = rows.join(F.broadcast(days), "day").withColumn("far", far)  # one small row per day
        nearest = F.array_position("far", F.array_min("far")).cast("int")
        labelled.select(
            "batch_id", "received_at", "latitude", "longitude", "brightness", "frp", "acq_date",
            F.element_at("clusters", nearest).alias("cluster"), F.element_at("tiers", nearest).alias("risk"),
        ).write.mode("overwrite").parquet(join_path(self.root, "labels", f"epoch={epoch_id}"))
        rows.unpersist()
        spark.createDataFrame(state, STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            join_path(self.root, "state", f"epoch={epoch_id}")
        )


def start_streaming_clusters(table_stream: DataFrame, model: RiskModel, root: str, checkpoint: str, decay: float = 0.9):
    return (
        table_stream.writeStream.foreachBatch(StreamingRiskClusters(model, root, decay))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(join_path(root, "labels"))
