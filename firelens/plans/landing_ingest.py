"""Incremental, restartable ingest of delivered CSV files into the typed raw table.

Layout under the target folder:

- ``rows/attempt=<token>/``: typed rows of one batch of files,
- ``quarantine/attempt=<token>/``: that batch's bad lines,
- ``_loaded_files/``: the record, one row per loaded file with its attempt token.

A batch writes its rows and quarantine into a fresh attempt folder first and
appends its files to the record last. The record is the commit: readers see
only attempts named in it, and a later run skips the files it lists. A run
stopped before its record append leaves an unreferenced attempt folder that
nothing reads, and the restart loads those files again under a new token, so
every file is loaded exactly once whatever the sequence of stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firelens import schema as S
from firelens.operators import clean as C
from firelens.operators import landing as L
from firelens.session import join_path, run_folder
from firelens.session import path_exists as _exists

RECORD_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("attempt", T.StringType())]
)




def loaded_record(spark: SparkSession, target: str) -> DataFrame:
    path = join_path(target, "_loaded_files")
    if not _exists(spark, path):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def _committed(spark: SparkSession, target: str, part: str) -> DataFrame | None:
    path = join_path(target, part)
    if not _exists(spark, path):
        return None
    attempts = loaded_record(spark, target).select("attempt").distinct()
    return spark.read.parquet(path).join(attempts, "attempt", "left_semi").drop("attempt")


def target_rows(spark: SparkSession, target: str) -> DataFrame:
    """The committed content of the typed raw table."""
    rows = _committed(spark, target, "rows")
    if rows is None:
        empty = L.landing_rows(spark.createDataFrame([], "file_id long, line_no int, line string"))
        return empty
    return rows


def target_quarantine(spark: SparkSession, target: str) -> DataFrame:
    bad = _committed(spark, target, "quarantine")
    if bad is None:
        return spark.createDataFrame([], "file_id long, line_no int, line string")
    return bad


def ingest_increment(
    spark: SparkSession, lines: DataFrame, target: str, files_per_batch: int | None = None
) -> int:
    """Load one batch of not-yet-loaded files; returns how many files it loaded (0 when done).

    With ``files_per_batch`` unset the batch is every pending file: one scan of
    the lines, one commit. A bounded batch size collects at most that many
    file ids to the driver to fix the batch; otherwise the pending ids stay a
    distributed DataFrame that is checkpointed, so the rows, the quarantine
    and the record all see the same set.
    """
    done = loaded_record(spark, target).select("file_id")
    pending = lines.select("file_id").distinct().join(done, "file_id", "left_anti")
    if files_per_batch:
        ids = [r["file_id"] for r in pending.orderBy("file_id").limit(files_per_batch).collect()]
        batch = spark.createDataFrame([(i,) for i in ids], "file_id long")
        count = len(ids)
        subset = lines.join(F.broadcast(batch), "file_id", "left_semi")
    else:
        batch = pending.checkpoint(eager=True)
        count = batch.count()
        subset = lines.join(batch, "file_id", "left_semi")
    if count == 0:
        return 0
    token = uuid.uuid4().hex
    rows, bad = L.parse_lines(subset)
    rows.write.mode("errorifexists").parquet(join_path(target, "rows", f"attempt={token}"))
    bad.write.mode("errorifexists").parquet(join_path(target, "quarantine", f"attempt={token}"))
    batch.select("file_id", F.lit(token).alias("attempt")).write.mode("append").parquet(
        join_path(target, "_loaded_files")
    )
    return count


def ingest_landing(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Load pending files batch by batch until none is left (or ``max_batches`` ran).

    Returns the committed content of the target table.
    """
    runs = 0
    while max_batches is None or runs < max_batches:
        if ingest_increment(spark, lines, target, files_per_batch) == 0:
            break
        runs += 1
    return target_rows(spark, target)


def landing_to_clean(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Parse delivered CSV lines, clean the rows and append them to the clean table under ``root``; return these rows.

    Lines that do not parse are appended to ``quarantine``, rows that cleaning drops to ``rejected`` with their reason.
    The parsed rows are stored first, so all three come from one parse.
    """
    rows, quarantine = L.parse_lines(lines)
    quarantine.write.mode("append").parquet(join_path(root, "quarantine"))
    parsed = run_folder(spark, "parsed-landing")
    rows.select(*S.RAW_COLUMNS).write.parquet(parsed)
    stored = spark.read.schema(S.RAW_DETECTION).parquet(parsed)
    clean = C.clean_detections(stored)
    clean.write.mode("append").parquet(join_path(root, "clean"))
    C.rejected_rows(stored).write.mode("append").parquet(join_path(root, "rejected"))
    return clean
