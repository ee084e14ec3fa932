"""Deterministic k-means on quantised z-scores.

Every step is integer arithmetic, so any engine that follows the rules gets
the same centres: z-scores are quantised to ``floor(z * 10000 + 0.5)``; the
initial centres are the distinct points at fixed ranks of their lexicographic
order; rows go to the centre at the smallest integer squared distance (ties to
the lower index); a centre moves to the rounded mean ``floor((2S + n) / (2n))``
of its rows, or stays when it has none.

Rows are first collapsed to distinct points with a weight, so each iteration
is one aggregate over distinct points that returns k rows to the driver.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firelens import schema as S

Z_COLUMNS = [f"z_{f}" for f in S.FEATURES]
Q_COLUMNS = [f"q_{f}" for f in S.FEATURES]
QUANTUM = 10000


def quantise(z: DataFrame, z_cols: list[str] = Z_COLUMNS) -> DataFrame:
    """Integer z-scores ``floor(z * 10000 + 0.5)``, one column per feature."""
    return z.select(
        *[F.floor(F.col(c) * F.lit(float(QUANTUM)) + F.lit(0.5)).cast("long").alias(q) for c, q in zip(z_cols, Q_COLUMNS)]
    )


def weighted_points(q: DataFrame) -> DataFrame:
    """Distinct quantised points with the number of rows at each (``w``)."""
    return q.groupBy(*Q_COLUMNS).agg(F.count(F.lit(1)).alias("w"))


def points_at_ranks(points: DataFrame, ranks: list[int]) -> list[list[int]]:
    """The points at the given 0-based ranks of the lexicographic order.

    The points are range-partitioned and sorted by Spark, and the sorted
    result is checkpointed so its partitions are fixed. Rows are then numbered
    by partition and position inside it; only per-partition counts (one number
    per partition) and the k selected points come back to the driver.
    """
    ordered = points.select(*Q_COLUMNS).orderBy(*Q_COLUMNS).checkpoint(eager=True)
    numbered = ordered.select(
        *Q_COLUMNS,
        F.spark_partition_id().alias("pid"),
        F.monotonically_increasing_id().alias("mid"),
    )
    sizes = {r["pid"]: r["n"] for r in numbered.groupBy("pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, start = {}, 0
    for pid in sorted(sizes):
        offsets[pid] = start
        start += sizes[pid]
    wanted = []
    for rank in ranks:
        for pid in sorted(sizes):
            if offsets[pid] <= rank < offsets[pid] + sizes[pid]:
                wanted.append((pid << 33) + (rank - offsets[pid]))
                break
    found = {r["mid"]: [int(r[q]) for q in Q_COLUMNS] for r in numbered.filter(F.col("mid").isin(wanted)).collect()}
    return [found[m] for m in wanted]


def _int_distance(center: list[int]) -> Column:
    total = None
    for q, c in zip(Q_COLUMNS, center):
        diff = F.col(q) - F.lit(int(c))
        total = diff * diff if total is None else total + diff * diff
    return total


def _assign(points: DataFrame, centers: list[list[int]]) -> DataFrame:
    dists = [_int_distance(c) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    idx = None
    for i in reversed(range(len(dists))):
        idx = F.when(dists[i] == best, F.lit(i)) if idx is None else F.when(dists[i] == best, F.lit(i)).otherwise(idx)
    return points.withColumn("cluster", idx.cast("int"))


def reproducible_kmeans(z: DataFrame, k: int = 3, iterations: int = 10) -> DataFrame:
    """Centres after ``iterations`` integer Lloyd steps, with the rows assigned in the last step."""
    spark = z.sparkSession
    points = weighted_points(quantise(z)).persist(StorageLevel.MEMORY_AND_DISK)
    schema = T.StructType(
        [T.StructField("cluster", T.IntegerType())]
        + [T.StructField(f"c_{f}", T.LongType()) for f in S.FEATURES]
        + [T.StructField("rows", T.LongType())]
    )
    try:
        distinct = points.count()
        if distinct == 0:
            return spark.createDataFrame([], schema)
        ranks = [((2 * i + 1) * distinct) // (2 * k) for i in range(k)]
        centers = points_at_ranks(points, ranks)
        counts = [0] * k
        for _ in range(iterations):
            sums = (
                _assign(points, centers)
                .groupBy("cluster")
                .agg(
                    F.sum("w").alias("n"),
                    *[F.sum((F.col("w") * F.col(q)).cast("decimal(38,0)")).alias(q) for q in Q_COLUMNS],
                )
                .collect()
            )
            counts = [0] * k
            updated = [list(c) for c in centers]
            for r in sums:
                n = int(r["n"])
                counts[r["cluster"]] = n
                updated[r["cluster"]] = [(2 * int(Decimal(r[q])) + n) // (2 * n) for q in Q_COLUMNS]
            centers = updated
        rows = [(i, *[int(v) for v in centers[i]], counts[i]) for i in range(k)]
        return spark.createDataFrame(rows, schema)
    finally:
        points.unpersist()
