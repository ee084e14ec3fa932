"""The daily update: each day's feed deliveries taken into the merged table, with an account of every delivered row.

Folders under ``root``:

- ``archive``: the clean archive rows that the merged table starts from
- ``first_copies/run_date=…``: clean feed rows whose detection had not been delivered before, marked if the archive has it
- ``rejected/run_date=…``: delivered rows that cleaning drops, with the reason
- ``reports``: the seven exploratory reports over the merged table
- ``runs``: one row per finished day, written last

A run that stops midway leaves its days out of ``runs``. The next one does them again and replaces what was written.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firelens import schema as S
from firelens.operators import clean as C
from firelens.operators import feed as FD
from firelens.plans import workflow as WF
from firelens.session import join_path, path_exists

RUN_SCHEMA = (
    "run_date date, received_rows bigint, rejected_rows bigint, resent_rows bigint, superseded_rows bigint, "
    "inserted_rows bigint, table_rows bigint"
)
MICROS_A_DAY = 86_400_000_000


def _utc_date(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / MICROS_A_DAY).cast("int"))


def _write_days(rows: DataFrame, path: str) -> None:
    """Store rows by day; days already there are replaced, others stay."""
    rows.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)


def _first_copies(spark: SparkSession, root: str) -> DataFrame:
    fields = [f"{field.name} {field.dataType.simpleString()}" for field in S.RAW_DETECTION.fields]
    schema = ", ".join(["batch_id bigint", "received_at timestamp", *fields, "superseded boolean", "run_date date"])
    path = join_path(root, "first_copies")
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def merged_table(spark: SparkSession, root: str) -> DataFrame:
    """The merged table in raw form: archive rows, and feed rows of detections that the archive lacks."""
    archive = spark.read.schema(S.RAW_DETECTION).parquet(join_path(root, "archive"))
    inserted = _first_copies(spark, root).where("not superseded").select(*S.RAW_COLUMNS, F.lit(FD.FEED).alias("origin"))
    return archive.select(*S.RAW_COLUMNS, F.lit(FD.ARCHIVE).alias("origin")).unionByName(inserted)


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished day: what became of the rows received, and the merged table's size afterwards."""
    path = join_path(root, "runs")
    return spark.read.schema(RUN_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], RUN_SCHEMA)


def update(feed: DataFrame, archive: DataFrame, root: str, until: datetime.date | None = None) -> DataFrame:
    """Take in all days not yet done, up to but without ``until`` (UTC), and return the account of all days.

    ``feed`` and ``archive`` are raw tables; the archive is read in the first run only. Days that wait together are done
    in one pass with the same result as one after the other. A day must be over before it is taken in.
    """
    spark = feed.sparkSession
    base = join_path(root, "archive")
    if not path_exists(spark, join_path(base, "_SUCCESS")):
        C.valid_rows(archive).select(*S.RAW_COLUMNS).write.mode("overwrite").parquet(base)
    stored = spark.read.schema(S.RAW_DETECTION).parquet(base)

    last = read_runs(spark, root).orderBy(F.desc("run_date")).first()
    waiting = feed.withColumn("run_date", _utc_date("received_at")).withColumn("reason", C.rejection_reason())
    if last:
        waiting = waiting.where(F.col("run_date") > F.lit(last.run_date))
    if until:
        waiting = waiting.where(F.col("run_date") < F.lit(until))
    if waiting.isEmpty():
        return read_runs(spark, root)

    columns = ["batch_id", "received_at", *S.RAW_COLUMNS]
    new = FD.earliest_per_identity(waiting.where("reason is null").select(*columns, "run_date"))
    if last:
        known = _first_copies(spark, root).where(F.col("run_date") <= F.lit(last.run_date))
        new = new.join(FD.identity_keys(known), FD.identity_match(), "left_anti")
    in_archive = FD.identity_keys(FD.archive_matches(stored, new), "a_").distinct().withColumn("superseded", F.lit(True))
    marked = new.join(in_archive, FD.identity_match("a_"), "left").withColumn("superseded", F.coalesce("superseded", F.lit(False)))
    _write_days(marked.select(*columns, "superseded", "run_date"), join_path(root, "first_copies"))
    _write_days(waiting.where("reason is not null").select(*columns, "reason", "run_date"), join_path(root, "rejected"))
    WF.export_exploratory_reports(C.derive(merged_table(spark, root).select(*S.RAW_COLUMNS)), root)

    received = waiting.groupBy("run_date").agg(F.count("*").alias("received_rows"), F.count("reason").alias("rejected_rows"))
    kept = _first_copies(spark, root).groupBy("run_date")
    kept = kept.agg(F.count_if("superseded").alias("superseded_rows"), F.count_if(~F.col("superseded")).alias("inserted_rows"))
    days = received.join(kept, "run_date", "left").fillna(0, ["superseded_rows", "inserted_rows"])
    resent = F.expr("received_rows - rejected_rows - superseded_rows - inserted_rows").alias("resent_rows")
    # One row per day, so a running total over all of them is small.
    rows_before = last.table_rows if last else stored.count()
    total = F.sum("inserted_rows").over(Window.orderBy("run_date")) + F.lit(rows_before)
    account = days.select("run_date", "received_rows", "rejected_rows", resent, "superseded_rows", "inserted_rows", total.alias("table_rows"))
    account.coalesce(1).write.mode("append").parquet(join_path(root, "runs"))
    return read_runs(spark, root)
