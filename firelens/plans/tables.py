"""Stored tables: the year/month-partitioned clean table and the merge of the feed into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens import schema as S
from firelens.operators import feed as FD


def write_partitioned(clean: DataFrame, path: str, source: str) -> None:
    """Write clean rows partitioned by year and month, replacing only the partitions present.

    Dynamic partition overwrite leaves every other (year, month) partition as
    it was; rows without a date go to the partition with both keys NULL.
    """
    # One task per month, or several for a large one, so that not every task writes a file into every month.
    (
        clean.withColumn("source", F.lit(source))
        .hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(path)
    )


def partition_summary(spark: SparkSession, path: str) -> DataFrame:
    """One row per partition: year, month, row count and the run (source) that wrote it last."""
    table = spark.read.parquet(path)
    return (
        table.groupBy("year", "month", "source")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("year").cast("int"), F.col("month").cast("int"), "rows", "source")
    )


def write_merge_target(archive_valid: DataFrame, path: str) -> None:
    """Create the merge target: clean archive rows in raw form, tagged 'archive'."""
    archive_valid.select(*S.RAW_COLUMNS, F.lit(FD.ARCHIVE).alias("origin")).write.mode("errorifexists").parquet(path)


def merge_into(spark: SparkSession, path: str, feed_rows: DataFrame) -> int:
    """Upsert feed rows into the table at ``path`` by detection identity; the table wins.

    Only feed rows whose identity the table lacks are appended. The insert set
    is checkpointed before the append, so it is computed from the table as it
    was, and a second merge of the same rows appends nothing. Returns the
    number of rows inserted.
    """
    table = spark.read.parquet(path)
    keys = FD.identity_keys(FD.archive_matches(table, feed_rows)).distinct()
    source = feed_rows.select(*S.RAW_COLUMNS)
    inserts = (
        source.join(keys, FD.identity_match(), "left_anti")
        .select(*S.RAW_COLUMNS, F.lit(FD.FEED).alias("origin"))
        .checkpoint(eager=True)
    )
    count = inserts.count()
    if count:
        inserts.write.mode("append").parquet(path)
    return count
