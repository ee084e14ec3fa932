"""K-means helpers on inputs of several splits and with many centres. All rows are made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from firelens.operators import cluster as K


def test_spread_makes_more_partitions_of_more_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [K.spread(spark.range(0, 100, 1, splits)).rdd.getNumPartitions() for splits in (1, 3, cores)] == [cores, 3 * cores, cores]


def test_wide_tables_are_kept_in_small_partitions(spark, tmp_path, monkeypatch):
    spark.range(800).selectExpr("id", "id * 2 as other").repartition(8).write.parquet(str(tmp_path / "rows"))
    table, key = spark.read.parquet(str(tmp_path / "rows")), "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    monkeypatch.setattr(K, "SPLIT_BYTES", 4 << 20)  # what Spark counts for opening one file
    kept = K.keep(table, ["id"])
    assert table.rdd.getNumPartitions() == 4 and kept.rdd.getNumPartitions() == 8
    assert kept.columns == ["id"] and kept.count() == 800 and spark.conf.get(key) == before
    kept.unpersist()


def test_code_for_eight_clusters_is_short_enough_to_compile(spark, capsys):
    points = spark.range(400).select(*[((F.col("id") * (i + 3)) % 17 / 4.0).alias(z) for i, z in enumerate(K.Z_COLUMNS)])
    assigned = K.nearest_center(points, [[i + 0.5 * j for j in range(6)] for i in range(8)], K.Z_COLUMNS)
    assigned.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM never compiles longer methods
