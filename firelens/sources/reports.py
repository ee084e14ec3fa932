"""Report files: one CSV file with a header per report, written and read back by name.

Spark writes a folder of part files. A report is written as a single partition
into a staging folder, and its one part file is then renamed to
``<root>/<name>.csv``, replacing the previous file. Reports are aggregated
results (a few to a few thousand rows), so the single write task is cheap;
large results (scored points) are repartitioned to one partition right before
the write, so the work that produces them stays parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firelens.schema import REPORT_SCHEMAS
from firelens.session import join_path, path_exists, publish_single_file

#: How reports are written and read: quotes inside a value are doubled, and blanks and line breaks are part of it.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def report_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.csv")


def write_report(df: DataFrame, root: str, name: str, large: bool = False) -> int:
    """Write ``df`` as ``<root>/<name>.csv`` with a header line, replacing an earlier file.

    Returns the number of data rows written, observed during the write itself.
    """
    spark = df.sparkSession
    staging = join_path(root, "_staging", name)
    one = df.repartition(1) if large else df.coalesce(1)
    seen = Observation(f"rows_{name}")
    (
        one.observe(seen, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .options(**CSV)
        .csv(staging)
    )
    publish_single_file(spark, staging, report_path(root, name))
    return int(seen.get["rows"])


def read_report(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Load ``<root>/<name>.csv`` with its declared schema; a missing file raises."""
    path = report_path(root, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"report {name!r} not found at {path}")
    declared = schema or REPORT_SCHEMAS[name]
    return spark.read.schema(declared).options(**CSV, multiLine=True, mode="FAILFAST").csv(path)


def count_rows(spark: SparkSession, root: str, names: list[str]) -> dict[str, int]:
    """Data rows of small report files, in one job; a value with a line break is part of one row."""
    if not names:
        return {}
    rows = spark.read.options(**CSV, multiLine=True).csv([report_path(root, name) for name in names])
    counts = rows.groupBy(F.element_at(F.split("_metadata.file_name", r"\."), 1).alias("name")).count().collect()
    return dict.fromkeys(names, 0) | {row["name"]: row["count"] for row in counts}
