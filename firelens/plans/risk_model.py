"""The risk model: standardise, cluster, profile, rank and label detections.

Fitting touches the data a fixed number of times (scaler statistics, the
k-means iterations, one profile aggregate); what comes back to the driver is
model state only: 12 scaler numbers, k centres and k profile rows. Scoring is
then a narrow projection with that state inlined, so scored points can be
written in parallel at any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firelens import schema as S
from firelens.operators import cluster as K
from firelens.operators import features as FE
from firelens.operators import risk as RK
from firelens.session import join_path

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.IntegerType()),
        T.StructField("detections", T.LongType()),
        T.StructField("avg_lat", T.DoubleType()),
        T.StructField("avg_lon", T.DoubleType()),
        T.StructField("avg_brightness", T.DoubleType()),
        T.StructField("avg_frp", T.DoubleType()),
        T.StructField("max_frp", T.DoubleType()),
        T.StructField("avg_confidence", T.DoubleType()),
        T.StructField("day_share", T.DoubleType()),
    ]
)
RANKING_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.IntegerType()),
        T.StructField("avg_frp", T.DoubleType()),
        T.StructField("tier_rank", T.IntegerType()),
        T.StructField("risk", T.StringType()),
    ]
)


@dataclass
class RiskModel:
    """Fitted state: scaler, centres, and the per-cluster profile and ranking rows."""

    k: int
    scaler: FE.Scaler
    centers: list[list[float]]
    profile_rows: list[tuple]
    ranking_rows: list[tuple]
    cost: float | None = None
    silhouette: float | None = None

    def profile(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.profile_rows, PROFILE_SCHEMA).orderBy(
            F.col("avg_frp").desc(), F.col("cluster").asc()
        )

    def ranking(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.ranking_rows, RANKING_SCHEMA)

    def standardize(self, inputs: DataFrame) -> DataFrame:
        return self.scaler.transform(inputs)

    def assign(self, z: DataFrame) -> DataFrame:
        return K.nearest_center(z, self.centers, K.Z_COLUMNS)

    def risk_of(self, cluster_col: str = "cluster"):
        """The tier of a cluster id as a literal lookup (k entries)."""
        out = None
        for cluster, _, _, risk in self.ranking_rows:
            cond = F.col(cluster_col) == F.lit(cluster)
            out = F.when(cond, F.lit(risk)) if out is None else out.when(cond, F.lit(risk))
        return out if out is not None else F.lit(None).cast("string")

    def score(self, inputs: DataFrame) -> DataFrame:
        """Standardise, assign and label rows that carry the six features."""
        return self.assign(self.standardize(inputs)).withColumn("risk", self.risk_of())

    def centers_frame(self, spark: SparkSession) -> DataFrame:
        return K.centers_frame(spark, self.centers)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store scaler, centres, profile and ranking as small Parquet tables under ``path``."""
        self.scaler.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(join_path(path, "scaler"))
        self.centers_frame(spark).coalesce(1).write.mode("overwrite").parquet(join_path(path, "centers"))
        self.profile(spark).coalesce(1).write.mode("overwrite").parquet(join_path(path, "profile"))
        self.ranking(spark).coalesce(1).write.mode("overwrite").parquet(join_path(path, "ranking"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "RiskModel":
        scaler = FE.Scaler.from_frame(spark.read.parquet(join_path(path, "scaler")))
        rows = spark.read.parquet(join_path(path, "centers")).collect()
        k = max(r["cluster"] for r in rows) + 1 if rows else 0
        centers = [[0.0] * len(S.FEATURES) for _ in range(k)]
        for r in rows:
            centers[r["cluster"]][S.FEATURES.index(r["feature"])] = float(r["value"])
        profile = [tuple(r) for r in spark.read.schema(PROFILE_SCHEMA).parquet(join_path(path, "profile")).collect()]
        ranking = [tuple(r) for r in spark.read.schema(RANKING_SCHEMA).parquet(join_path(path, "ranking")).collect()]
        return RiskModel(k, scaler, centers, profile, ranking)


def fit_risk_model(
    inputs: DataFrame,
    k: int = 3,
    seed: int = 42,
    tiers: tuple[str, ...] = RK.TIERS,
    max_iter: int = 20,
    tol: float = 1e-4,
    with_silhouette: bool = True,
) -> RiskModel:
    """Fit the risk model on model-input rows (all rows, no hold-out).

    The model-input rows are persisted once and serve the scaler statistics,
    the fit, the profile and the silhouette (standardising them is a narrow
    projection); they are released before returning.
    """
    rows = K.keep(inputs, S.FEATURES)
    try:
        scaler = FE.fit_scaler(rows)
        z = scaler.transform(rows)
        fitted = K.fit_kmeans(z, k=k, seed=seed, max_iter=max_iter, tol=tol)
        assigned = K.nearest_center(z, fitted.centers, K.Z_COLUMNS)
        profile_rows = [tuple(r) for r in RK.cluster_profile(assigned).collect()]
        score = K.silhouette(assigned) if with_silhouette else None
    finally:
        rows.unpersist()
    spark = inputs.sparkSession
    ranking_rows = [
        tuple(r) for r in RK.risk_ranking(spark.createDataFrame(profile_rows, PROFILE_SCHEMA), tiers).collect()
    ]
    return RiskModel(k, scaler, fitted.centers, profile_rows, ranking_rows, fitted.cost, score)


def silhouette_score(model: RiskModel, inputs: DataFrame) -> float | None:
    """Squared-Euclidean silhouette of the model's assignment of ``inputs`` (kept from the fit when present)."""
    if model.silhouette is not None:
        return model.silhouette
    return K.silhouette(model.assign(model.standardize(inputs)))


def metrics_frame(spark: SparkSession, k: int, score: float | None) -> DataFrame:
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("silhouette_score", T.DoubleType())])
    return spark.createDataFrame([(int(k), score)], schema)
