"""Structured Streaming ingest of the near-real-time feed into a clean feed table.

The feed arrives as Parquet files, read as a file stream with a declared
schema. Each micro-batch is cleaned, reduced to the earliest received copy of
each detection identity, and appended to the feed table unless the table
already has a copy received as early. Deliveries may be processed in any
order: a copy that was received earlier but processed later is appended too,
and readers take the earliest received copy of each identity.

The table itself is the de-duplication state, which makes the batch function
idempotent: if a micro-batch is replayed after a failure, the rows it already
appended are found and skipped. Progress lives in the query's checkpoint
folder, so a restarted query resumes at the first unprocessed file.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from firelens import schema as S
from firelens.operators import clean as C
from firelens.functions import timeparts
from firelens.operators import feed as FD
from firelens.session import path_exists as _exists

# The stored feed table: delivery columns and the 15 raw columns (acq_date as delivered text).
FEED_TABLE = T.StructType(
    [S.FEED_DETECTION["batch_id"], S.FEED_DETECTION["received_at"], *S.RAW_DETECTION.fields]
)
# On disk each row also carries its parsed acquisition day (NULL when the text is not a date), and
# every append is sorted by it, so a filter on days skips Parquet row groups by their statistics.
PARTITION = "acq_day"
STORED_TABLE = T.StructType([*FEED_TABLE.fields, T.StructField(PARTITION, T.DateType())])


def feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed at ``path``, one Parquet file, a folder of them or a pattern, as a stream with the declared feed schema."""
    reader = spark.readStream.schema(S.FEED_DETECTION)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A file stream takes no single file, but a pattern that fits just one path finds files and folders alike.
    return reader.parquet(path if any(c in path for c in "*?[{") else f"{path[:-1]}[{path[-1]}]")


def table_stream(spark: SparkSession, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """The clean feed table read back as a stream of the rows appended to it."""
    reader = spark.readStream.schema(STORED_TABLE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(table)


class AppendNewDetections:
    """foreachBatch function: clean, keep the earliest copy per identity, append the new ones.

    The identity check reads only the table's rows between the first and the
    last day of the micro-batch (and rows without a date). The filter is pushed
    into the Parquet scan, and appended files hold ranges of days, so files and
    row groups of other days are skipped by their statistics.
    """

    def __init__(self, table: str):
        self.table = table

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        valid = C.valid_rows(batch).select("batch_id", "received_at", *S.RAW_COLUMNS)
        earliest = (
            FD.earliest_per_identity(valid)
            .withColumn(PARTITION, timeparts.parse_date("acq_date"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        new = earliest
        if _exists(spark, self.table):
            first, last = earliest.agg(F.min(PARTITION), F.max(PARTITION)).first()
            table = spark.read.schema(STORED_TABLE).parquet(self.table)
            table = table.filter(F.col(PARTITION).between(F.lit(first), F.lit(last)) | F.col(PARTITION).isNull())
            known = table.select(*[F.col(c).alias(f"k_{c}") for c in [*S.IDENTITY, "received_at", "batch_id"]])
            as_early = F.struct("k_received_at", "k_batch_id") <= F.struct("received_at", "batch_id")
            new = earliest.join(known, FD.identity_match() & as_early, "left_anti")
        (
            new.select(*STORED_TABLE.fieldNames())
            .repartitionByRange(PARTITION)
            .sortWithinPartitions(PARTITION)
            .write.mode("append")
            .parquet(self.table)
        )
        earliest.unpersist()


def start_feed_ingest(
    source: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Start the ingest query; ``available_now`` drains what has arrived and stops."""
    writer = source.writeStream.foreachBatch(AppendNewDetections(table)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def read_feed_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean feed table with the derived clean-table columns."""
    return FD.clean_feed(read_stored(spark, table))


def read_stored(spark: SparkSession, table: str) -> DataFrame:
    """The feed table in raw form (delivery columns and the 15 raw columns), one row per identity."""
    if not _exists(spark, table):
        return spark.createDataFrame([], FEED_TABLE)
    return FD.earliest_per_identity(spark.read.schema(STORED_TABLE).parquet(table).select(*FEED_TABLE.fieldNames()))


def run_feed_ingest(spark: SparkSession, source: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Drain the feed stream into the table and return the clean feed table."""
    start_feed_ingest(source, table, checkpoint).awaitTermination()
    return read_feed_table(spark, table)

