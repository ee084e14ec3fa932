"""New fires: grid cells where the feed sees fire again after a long quiet spell.

The list of starts follows the feed table. Each micro-batch names the cells that changed; their starts are then worked
out anew from all their days, so a late row can add a start or withdraw one that it shows to be no start. Every epoch
stores the whole list in a folder of its own: a replayed micro-batch writes the same list again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firelens.functions import grid
from firelens.operators import feed as FD
from firelens.session import join_path
from firelens.streaming import feed_ingest as FI
from firelens.streaming.monitors import latest_epoch

QUIET_DAYS = 30
CELL = ["cell_lat", "cell_lon"]
START_SCHEMA = "acq_date date, cell_lat double, cell_lon double, previous_date date, detections bigint, first_received_at timestamp"


def burning_days(clean: DataFrame) -> DataFrame:
    """The cells and dates with detections; at most one row per cell and day, however many detections there are."""
    return grid.with_cell(clean.where("acq_date is not null")).select(*CELL, "acq_date").distinct()


def fire_starts(feed: DataFrame, archive_days: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Feed dates of a cell before which neither feed nor archive saw fire there for ``quiet_days`` days.

    ``feed`` holds one row per detection, ``archive_days`` what ``burning_days`` gives for the archive.
    """
    seen = grid.with_cell(feed.where("acq_date is not null")).groupBy(*CELL, "acq_date")
    seen = seen.agg(F.count("*").alias("detections"), F.min("received_at").alias("first_received_at"))
    days = seen.unionByName(archive_days, allowMissingColumns=True).groupBy(*CELL, "acq_date")
    days = days.agg(F.max("detections").alias("detections"), F.max("first_received_at").alias("first_received_at"))
    before = F.lag("acq_date").over(Window.partitionBy(*CELL).orderBy("acq_date"))
    starts = days.withColumn("previous_date", before).where("detections is not null")
    quiet = F.col("previous_date").isNull() | (F.date_diff("acq_date", "previous_date") > quiet_days)
    return starts.where(quiet).select("acq_date", *CELL, "previous_date", "detections", "first_received_at")


class UpdateStarts:
    """foreachBatch function: the starts of the changed cells, and of all others as the epoch before left them."""

    def __init__(self, table: str, archive_days: str, out: str, quiet_days: int):
        self.table = table
        self.archive_days = archive_days
        self.out = out
        self.quiet_days = quiet_days

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        changed = grid.with_cell(batch).select(*CELL).distinct()
        stored = grid.with_cell(spark.read.schema(FI.STORED_TABLE).parquet(self.table))
        # Copies of a detection share its position, so choosing cells first leaves all of them together.
        feed = FD.clean_feed(FD.earliest_per_identity(stored.join(changed, CELL, "left_semi").select(*FI.FEED_TABLE.fieldNames())))
        archive = spark.read.parquet(self.archive_days).join(changed, CELL, "left_semi")
        starts = fire_starts(feed, archive, self.quiet_days)
        before = latest_epoch(spark, self.out, epoch_id)
        if before:
            starts = starts.unionByName(spark.read.schema(START_SCHEMA).parquet(before).join(changed, CELL, "left_anti"))
        starts.write.mode("overwrite").parquet(join_path(self.out, f"epoch={epoch_id}"))


def start_fire_starts(
    table_stream: DataFrame, table: str, archive_days: str, out: str, checkpoint: str, quiet_days: int = QUIET_DAYS
) -> StreamingQuery:
    """Keep the list of starts up to date with the rows that ``table_stream`` reads from the feed table ``table``."""
    function = UpdateStarts(table, archive_days, out, quiet_days)
    writer = table_stream.writeStream.foreachBatch(function).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def read_starts(spark: SparkSession, out: str) -> DataFrame:
    """The starts as of the last epoch; no rows before the first one."""
    stored = latest_epoch(spark, out)
    return spark.read.schema(START_SCHEMA).parquet(stored) if stored else spark.createDataFrame([], START_SCHEMA)
