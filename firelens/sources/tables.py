"""Readers of the input tables, each with its declared schema bound by column name."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens import schema as S
from firelens.session import table_path

DECLARED = {
    "detections": S.RAW_DETECTION,
    "nrt_detections": S.FEED_DETECTION,
    "feed_batches": S.FEED_BATCH,
    "landing_lines": S.LANDING_LINE,
    "tier_palette": S.TIER_PALETTE,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load ``<folder>/<name>.parquet`` with its declared schema (columns bound by name)."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(folder, name))


def read_detections(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "detections")


def read_detections_csv(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Raw detections from CSV files with a header, bound by header name file by file.

    A file's header is its first line, whatever later lines say. Files with equal headers are read together, so the
    order of columns may differ between files, and each file is loaded once.
    Every column is read as text and converted with ``try_cast``, so a stray
    ``oops`` in a numeric column becomes NULL (and the row is later dropped by
    cleaning) instead of failing the job; ``strict=True`` raises on it instead.
    Columns the header lacks are NULL; extra columns are ignored.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), (F.col("_metadata.file_block_start") == 0).alias("begins"),
        F.monotonically_increasing_id().alias("place"),
    )
    headers = lines.where("begins").groupBy("file").agg(F.min_by("value", "place").alias("value"))
    groups = headers.groupBy("value").agg(F.collect_set("file").alias("files")).orderBy("value").collect()
    frames = [_read_same_header(spark, row["files"], strict) for row in groups]
    return functools.reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], S.RAW_DETECTION)


def _read_same_header(spark: SparkSession, files: list[str], strict: bool) -> DataFrame:
    raw = spark.read.option("header", True).option("inferSchema", False).csv(files)
    present = set(raw.columns)
    cols = []
    for field in S.RAW_DETECTION.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.col(field.name)
        if field.dataType.simpleString() == "string":
            cols.append(text.alias(field.name))
            continue
        converted = text.try_cast(field.dataType)
        if strict:
            converted = F.when(
                text.isNotNull() & converted.isNull(),
                F.raise_error(F.concat(F.lit(f"malformed {field.name}: "), text)),
            ).otherwise(converted).cast(field.dataType)
        cols.append(converted.alias(field.name))
    return raw.select(cols)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The clean detection table written by the ingest job."""
    return spark.read.schema(S.CLEAN_DETECTION).parquet(path)
