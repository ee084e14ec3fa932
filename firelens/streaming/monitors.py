"""Streaming monitors over the clean feed table: per-date counts and hotspot alerts.

Both read the feed table as a file stream, so each file appended by the ingest
query is seen once and tells which acquisition dates have changed. The figures
of these dates are then worked out from the table itself, where a detection
counts once, as it was first received. So late rows and deliveries processed
out of order are all accounted for, and a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firelens.functions import grid
from firelens.functions.rounding import mean_parts, mean_value
from firelens.operators import feed as FD
from firelens.session import join_path, list_dirs, path_exists
from firelens.streaming import feed_ingest as FI

ALERT_THRESHOLD = 25
ALERT_SCHEMA = "acq_date date, cell_lat double, cell_lon double, alert_at timestamp"


def changed_rows(batch: DataFrame, table: str) -> DataFrame:
    """The feed table's clean rows of all dates (no date being one too) that occur in ``batch``."""
    spark = batch.sparkSession
    days = batch.select(F.col(FI.PARTITION).alias("changed_day")).distinct()
    first, last = days.agg(F.min("changed_day"), F.max("changed_day")).first()
    # Copies of a detection share its date, so days can be chosen before copies are dropped, and files skipped by their days.
    stored = spark.read.schema(FI.STORED_TABLE).parquet(table)
    stored = stored.where(F.col(FI.PARTITION).between(F.lit(first), F.lit(last)) | F.col(FI.PARTITION).isNull())
    stored = stored.join(F.broadcast(days), F.col(FI.PARTITION).eqNullSafe(F.col("changed_day")), "left_semi")
    return FD.clean_feed(FD.earliest_per_identity(stored.select(*FI.FEED_TABLE.fieldNames())))


# Daily counts ----------------------------------------------------------------------------------


def daily_counts(clean: DataFrame) -> DataFrame:
    """Per acquisition date: count, mean and maximum FRP and latest arrival."""
    return (
        clean.groupBy("acq_date")
        .agg(
            F.count(F.lit(1)).alias("detections"),
            *mean_parts("avg_frp", "frp"),
            F.max("frp").alias("max_frp"),
            F.max("received_at").alias("last_received_at"),
        )
        .select("acq_date", "detections", mean_value("avg_frp", 2), "max_frp", "last_received_at")
    )


class UpdateDailyCounts:
    """foreachBatch function: the figures of the changed dates, and of all others as the epoch before left them."""

    def __init__(self, table: str, out: str):
        self.table = table
        self.out = out

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        new = daily_counts(changed_rows(batch, self.table))
        before = latest_epoch(batch.sparkSession, self.out, epoch_id)
        if before:
            old = batch.sparkSession.read.parquet(before)
            days = batch.select(F.col(FI.PARTITION).alias("changed_day")).distinct()
            new = new.unionByName(old.join(F.broadcast(days), F.col("acq_date").eqNullSafe(F.col("changed_day")), "left_anti"))
        new.write.mode("overwrite").parquet(join_path(self.out, f"epoch={epoch_id}"))


def latest_epoch(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """The folder of the last epoch stored under ``folder``, or of the last one before a given epoch."""
    epochs = [int(name.split("=")[1]) for name in list_dirs(spark, folder) if name.startswith("epoch=")]
    epochs = [epoch for epoch in epochs if before is None or epoch < before]
    return join_path(folder, f"epoch={max(epochs)}") if epochs else None


def start_daily_counts(table_stream: DataFrame, table: str, out: str, checkpoint: str) -> StreamingQuery:
    """Keep the daily counts of ``table`` up to date with what ``table_stream`` reads from it."""
    return _start(table_stream, UpdateDailyCounts(table, out), checkpoint)


def _start(table_stream: DataFrame, function, checkpoint: str) -> StreamingQuery:
    writer = table_stream.writeStream.foreachBatch(function).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current daily counts; no rows before the first epoch."""
    stored = latest_epoch(spark, out)
    return spark.read.parquet(stored) if stored else daily_counts(FD.clean_feed(spark.createDataFrame([], FI.FEED_TABLE)))


# Hotspot alerts --------------------------------------------------------------------------------


def alerts_of(clean: DataFrame, threshold: int = ALERT_THRESHOLD, decimals: int = 1) -> DataFrame:
    """Date and cell pairs with ``threshold`` rows or more, when the threshold was reached, and all their rows.

    Rows are first counted per delivery, so the running total is over few rows even for a very hot cell.
    """
    pair = ["acq_date", "cell_lat", "cell_lon"]
    rows = grid.with_cell(clean.filter(F.col("acq_date").isNotNull()), decimals)
    deliveries = rows.groupBy(*pair, "received_at", "batch_id").agg(F.count(F.lit(1)).alias("rows"))
    so_far = F.sum("rows").over(Window.partitionBy(*pair).orderBy("received_at", "batch_id"))
    return (
        deliveries.withColumn("so_far", so_far)
        .groupBy(*pair)
        .agg(F.min(F.when(F.col("so_far") >= threshold, F.col("received_at"))).alias("alert_at"), F.sum("rows").alias("detections"))
        .filter(F.col("alert_at").isNotNull())
    )


class AppendAlerts:
    """foreachBatch function: alert for the pairs that have reached the threshold and have not alerted before."""

    def __init__(self, table: str, out: str, threshold: int):
        self.table = table
        self.out = out
        self.threshold = threshold

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        new = alerts_of(changed_rows(batch, self.table), self.threshold).drop("detections")
        if path_exists(spark, self.out):
            known = spark.read.schema(ALERT_SCHEMA).parquet(self.out)
            new = new.join(known, ["acq_date", "cell_lat", "cell_lon"], "left_anti")
        new.write.mode("append").parquet(self.out)


def start_alerts(
    table_stream: DataFrame, table: str, out: str, checkpoint: str, threshold: int = ALERT_THRESHOLD
) -> StreamingQuery:
    """Raise alerts over ``table`` as ``table_stream`` reads new rows from it."""
    return _start(table_stream, AppendAlerts(table, out, threshold), checkpoint)


def read_alerts(spark: SparkSession, out: str, feed_table: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Stored alerts with each pair's current count and the time at which its rows reached the threshold.

    That time can be earlier than the stored one where an earlier delivery was processed later.
    """
    alerts = spark.read.schema(ALERT_SCHEMA).parquet(out) if path_exists(spark, out) else spark.createDataFrame([], ALERT_SCHEMA)
    current = alerts_of(FD.clean_feed(feed_table), threshold)
    return current.join(alerts, ["acq_date", "cell_lat", "cell_lon"], "left_semi").select(
        "acq_date", "cell_lat", "cell_lon", "alert_at", "detections"
    )
