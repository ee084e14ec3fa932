"""K-means clustering of standardised detections, its silhouette and a reproducible variant.

The default model is MLlib's k-means (k-means|| seeding, Lloyd iterations as
distributed aggregates). The silhouette uses the squared-Euclidean form, which
needs only per-cluster sums: one aggregate pass for the k cluster summaries,
one narrow pass for the per-row scores. No pairwise distances are formed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firelens import schema as S

Z_COLUMNS = [f"z_{f}" for f in S.FEATURES]
VECTOR = "z_vector"
#: Bytes of a file that one partition kept in memory comes from, at most (or one row group, if that is larger).
SPLIT_BYTES = 16 << 20


def _assemble(df: DataFrame, z_cols: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=z_cols, outputCol=VECTOR).transform(df)


@dataclass
class FittedKMeans:
    centers: list[list[float]]
    cost: float
    z_columns: list[str]

    def assign(self, df: DataFrame, cluster_col: str = "cluster") -> DataFrame:
        """Add the 0-based index of each row's nearest centre (ties to the lower index)."""
        return nearest_center(df, self.centers, self.z_columns, cluster_col)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the cluster's default parallelism.

    Iterative fits reread their input many times; when it arrives in fewer
    splits than there are cores (a small or unsplittable file), a one-time
    round-robin shuffle lets every iteration use all cores. Each split is dealt
    over as many partitions as there are cores, so these do not grow with the input. Inputs that
    are already wide are left as they are.
    """
    cores, splits = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    return df.repartition(cores * max(splits, 1)) if splits < cores else df


def keep(df: DataFrame, columns: list[str] | None = None, deal: bool = True) -> DataFrame:
    """``df`` kept in memory (spilling to disk) for many passes, in partitions that do not grow with a large input.

    A table that fills all cores is read in splits of ``SPLIT_BYTES``, and only ``columns`` of it are kept. A smaller one
    is spread over the cores if ``deal`` says so, with all its columns, as these decide which rows come together.
    """
    spark = df.sparkSession
    if df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        return (spread(df) if deal else df).persist(StorageLevel.MEMORY_AND_DISK)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    size = spark._jvm.org.apache.hadoop.util.StringUtils.TraditionalBinaryPrefix.string2long(before.lower().rstrip("b"))
    spark.conf.set(key, min(size, SPLIT_BYTES))
    try:
        kept = df.select(*(columns or df.columns)).persist(StorageLevel.MEMORY_AND_DISK)
        kept.rdd.getNumPartitions()  # Spark lays out the splits here, under this setting
        return kept
    finally:
        spark.conf.set(key, before)


def _kmeans(k: int, seed: int, max_iter: int, tol: float) -> KMeans:
    return KMeans(
        featuresCol=VECTOR,
        predictionCol="cluster",
        k=k,
        seed=seed,
        maxIter=max_iter,
        tol=tol,
        initMode="k-means||",
        initSteps=2,
        distanceMeasure="euclidean",
    )


def fit_kmeans(
    df: DataFrame,
    k: int = 3,
    seed: int = 42,
    max_iter: int = 20,
    tol: float = 1e-4,
    z_cols: list[str] = Z_COLUMNS,
) -> FittedKMeans:
    """Fit MLlib k-means on all rows (k-means|| seeding, squared-Euclidean cost).

    The assembled vectors are persisted (memory, spilling to disk) for the
    iterations and released afterwards; a lost executor recomputes its blocks
    from the scan. When the rows hold fewer than k distinct points, MLlib
    cannot seed k centres; the fit then uses as many centres as there are
    distinct points (found with a distinct capped at k rows).
    """
    vectors = _assemble(df.select(*z_cols), z_cols).select(VECTOR)
    vectors = spread(vectors).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        distinct = vectors.limit(100 * k).distinct().limit(k).collect()  # enough in nearly all tables
        if len(distinct) < k:
            distinct = vectors.distinct().limit(k).collect()
        if len(distinct) <= 1:
            centers = [list(map(float, distinct[0][VECTOR]))] if distinct else []
            return FittedKMeans(centers, 0.0, list(z_cols))
        model = _kmeans(len(distinct), seed, max_iter, tol).fit(vectors)
        centers = [list(map(float, c)) for c in model.clusterCenters()]
        return FittedKMeans(centers, float(model.summary.trainingCost), list(z_cols))
    finally:
        vectors.unpersist()


def squared_distance(center: list[float], z_cols: list[str]) -> Column:
    total = None
    for c, v in zip(z_cols, center):
        term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        total = term if total is None else total + term
    return total


def nearest_center(df: DataFrame, centers: list[list[float]], z_cols: list[str], cluster_col: str = "cluster") -> DataFrame:
    """Index of the nearest of the given centres, ties to the lower index.

    The k centres are inlined as literals, so assignment is a narrow projection.
    Distances are columns of their own, so each is worked out once per row.
    With no centres (a fit on no rows) the cluster is NULL.
    """
    if not centers:
        return df.withColumn(cluster_col, F.lit(None).cast("int"))
    far = {f"_far_{i}": squared_distance(c, z_cols) for i, c in enumerate(centers)}
    dists = [F.col(name) for name in far]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    idx = None
    for i in reversed(range(len(dists))):
        idx = F.when(dists[i] == best, F.lit(i)) if idx is None else F.when(dists[i] == best, F.lit(i)).otherwise(idx)
    return df.withColumns(far).withColumn(cluster_col, idx.cast("int")).drop(*far)


def centers_frame(spark: SparkSession, centers: list[list[float]], features: list[str] = S.FEATURES) -> DataFrame:
    """One row per centre and feature: (cluster, feature, value) in standardised units."""
    rows = [(i, f, float(v)) for i, c in enumerate(centers) for f, v in zip(features, c)]
    schema = T.StructType(
        [
            T.StructField("cluster", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("value", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def silhouette(assigned: DataFrame, z_cols: list[str] = Z_COLUMNS, cluster_col: str = "cluster") -> float | None:
    """Mean squared-Euclidean silhouette over all rows; None below two non-empty clusters.

    For a cluster C with n rows, vector sum Y and sum of squared norms Q, the
    mean squared distance from x to C's rows is x.x - 2 x.Y / n + Q / n. Within
    its own cluster the sum excludes x itself (distance 0), so a = that mean
    times n / (n - 1); a singleton scores 0.
    """
    norm2 = None
    for c in z_cols:
        norm2 = F.col(c) * F.col(c) if norm2 is None else norm2 + F.col(c) * F.col(c)
    stats = (
        assigned.groupBy(cluster_col)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(norm2).alias("q"),
            *[F.sum(c).alias(f"y_{i}") for i, c in enumerate(z_cols)],
        )
        .collect()
    )
    if len(stats) < 2:
        return None
    x2 = norm2
    mean_d = {}
    for r in stats:
        n = float(r["n"])
        dot = None
        for i, c in enumerate(z_cols):
            term = F.col(c) * F.lit(float(r[f"y_{i}"]) / n)
            dot = term if dot is None else dot + term
        mean_d[r[cluster_col]] = (x2 - F.lit(2.0) * dot + F.lit(float(r["q"]) / n), r["n"])
    # Mean distances are columns of their own: each is used for every cluster, and Spark compiles only short code well.
    means = {f"_mean_{i}": d for i, (d, _) in enumerate(mean_d.values())}
    mean_d = {cid: (F.col(name), n) for name, (cid, (_, n)) in zip(means, mean_d.items())}
    own = F.col(cluster_col)
    a_expr = None
    b_expr = None
    for cid, (d, n) in mean_d.items():
        a_val = F.lit(0.0) if n == 1 else d * F.lit(n / (n - 1.0))
        a_expr = F.when(own == cid, a_val) if a_expr is None else a_expr.when(own == cid, a_val)
        others = [d2 for c2, (d2, _) in mean_d.items() if c2 != cid]
        b_val = F.least(*others) if len(others) > 1 else others[0]
        b_expr = F.when(own == cid, b_val) if b_expr is None else b_expr.when(own == cid, b_val)
    sizes = {cid: n for cid, (_, n) in mean_d.items()}
    single = None
    for cid, n in sizes.items():
        cond = (own == cid) & F.lit(n == 1)
        single = cond if single is None else single | cond
    scored = assigned.select(cluster_col, *[d.alias(name) for name, d in means.items()]).select(a_expr.alias("a"), b_expr.alias("b"), single.alias("single"))
    s = (
        F.when(F.col("single"), F.lit(0.0))
        .when(F.greatest("a", "b") <= 0, F.lit(0.0))
        .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
    )
    value = scored.agg(F.avg(s)).first()[0]
    return None if value is None else float(value)


def cost(assigned: DataFrame, centers: list[list[float]], z_cols: list[str] = Z_COLUMNS, cluster_col: str = "cluster") -> float:
    """Sum over rows of the squared distance to their own centre; 0 without centres."""
    if not centers:
        return 0.0
    own = None
    for i, c in enumerate(centers):
        d = squared_distance(c, z_cols)
        own = F.when(F.col(cluster_col) == i, d) if own is None else own.when(F.col(cluster_col) == i, d)
    value = assigned.agg(F.sum(own)).first()[0]
    return float(value or 0.0)
