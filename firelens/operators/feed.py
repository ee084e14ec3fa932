"""Near-real-time feed: de-duplication, delivery reconciliation, latency, and its
relation to the archive (superseded detections, upsert merge).

A detection's identity is (satellite, acq_date text, acq_time, latitude,
longitude) with NULLs equal. Identity joins use null-safe equality, which
Spark plans as an ordinary equi-join on the key columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firelens import schema as S
from firelens.functions import timeparts
from firelens.operators import clean as C

ARCHIVE = "archive"
FEED = "feed"


def identity_keys(df: DataFrame, prefix: str = "k_") -> DataFrame:
    """The identity columns of ``df`` renamed with ``prefix``, for joins against the same lineage."""
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in S.IDENTITY])


def identity_match(prefix: str = "k_", cols: list[str] = S.IDENTITY) -> Column:
    """Null-safe equality of the identity columns with their ``prefix``-ed copies."""
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
        cond = term if cond is None else cond & term
    return cond


def earliest_per_identity(valid_feed: DataFrame) -> DataFrame:
    """Of the feed rows of one identity, the one received first (ties to the lower batch).

    A ``min_by`` aggregate keyed on identity: partial aggregation keeps one
    candidate per identity and split, so a detection re-sent many times does
    not pile up in one task.
    """
    order = F.struct("received_at", "batch_id")
    payload = F.struct(*[c for c in valid_feed.columns])
    kept = valid_feed.groupBy(*S.IDENTITY).agg(F.min_by(payload, order).alias("row"))
    return kept.select("row.*")


def feed_table(feed: DataFrame) -> DataFrame:
    """The de-duplicated clean feed in raw form: batch_id, received_at and the 15 raw columns.

    Rows pass the same validity rules as the archive; of each identity only
    the earliest received copy stays.
    """
    valid = C.valid_rows(feed).select("batch_id", "received_at", *S.RAW_COLUMNS)
    return earliest_per_identity(valid)


def clean_feed(feed_rows: DataFrame) -> DataFrame:
    """Derived (clean-table) columns for feed rows in raw form, keeping batch_id and received_at."""
    return C.derive(feed_rows.select("batch_id", "received_at", *S.RAW_COLUMNS))


def batch_reconciliation(batches: DataFrame, feed: DataFrame) -> DataFrame:
    """Declared against delivered rows per batch, with a status; unlisted batches added."""
    delivered = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("delivered_rows"))
    joined = batches.join(delivered, "batch_id", "full_outer")
    listed = F.col("file_name").isNotNull() | F.col("received_at").isNotNull()
    rows = F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("long")
    status = (
        F.when(~listed, F.lit("unlisted"))
        .when(F.col("declared_rows").isNull(), F.lit("unknown"))
        .when(rows == F.col("declared_rows"), F.lit("ok"))
        .when(rows < F.col("declared_rows"), F.lit("short"))
        .otherwise(F.lit("extra"))
    )
    return joined.select("batch_id", "file_name", "declared_rows", rows.alias("delivered_rows"), status.alias("status"))


def feed_latency(feed: DataFrame) -> DataFrame:
    """Per acquisition date: rows, mean and max delay in hours, late (> 24 h) and early (< 0) rows.

    Only rows with a real date and a real clock time count; no other cleaning.
    """
    date = timeparts.parse_date("acq_date")
    timed = feed.select(
        date.alias("acq_date"),
        "acq_time",
        "received_at",
    ).filter(F.col("acq_date").isNotNull() & timeparts.valid_hhmm("acq_time"))
    delay = (
        F.unix_micros("received_at").cast("double") / 1e6
        - timeparts.epoch_seconds_of_pass("acq_date", "acq_time").cast("double")
    ) / 3600.0
    return (
        timed.withColumn("delay", delay)
        .groupBy("acq_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("delay").alias("avg_delay_hours"),
            F.max("delay").alias("max_delay_hours"),
            F.count_if(F.col("delay") > 24).alias("late_rows"),
            F.count_if(F.col("delay") < 0).alias("early_rows"),
        )
    )


def _archive_min_frp(archive_valid: DataFrame) -> DataFrame:
    """Smallest archive FRP per identity (one row per identity)."""
    return archive_valid.groupBy(*S.IDENTITY).agg(F.min("frp").alias("archive_frp"))


def archive_matches(archive: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """The archive rows whose identity the feed has too.

    The feed is a small part of the archive, so this comes before anything that groups archive rows by identity.
    """
    return archive.join(identity_keys(feed_rows).distinct(), identity_match(), "left_semi")


def superseded(feed_rows: DataFrame, archive_valid: DataFrame) -> DataFrame:
    """Per parsed acquisition date of the feed: feed rows, superseded rows and mean |FRP difference|."""
    arch = _archive_min_frp(archive_matches(archive_valid, feed_rows)).select(*[F.col(c).alias(f"a_{c}") for c in S.IDENTITY], "archive_frp")
    matched = feed_rows.join(arch, identity_match("a_"), "left")
    # Clean archive rows always carry a finite FRP, so a non-NULL minimum marks a match.
    hit = F.col("archive_frp").isNotNull()
    return (
        matched.withColumn("acq_day", timeparts.parse_date("acq_date"))
        .groupBy("acq_day")
        .agg(
            F.count(F.lit(1)).alias("feed_rows"),
            F.count_if(hit).alias("superseded_rows"),
            F.avg(F.when(hit, F.abs(F.col("frp") - F.col("archive_frp")))).alias("mean_abs_frp_diff"),
        )
        .withColumnRenamed("acq_day", "acq_date")
    )


def merge_feed_into_archive(archive_valid: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Archive rows plus the feed rows whose identity the archive lacks, tagged with their origin.

    The insert set is a null-safe anti-join of the feed against the distinct
    archive identities (de-duplicated first, so a heavily repeated detection is
    one key), and running the merge again over its own output inserts nothing.
    """
    target = archive_valid.select(*S.RAW_COLUMNS, F.lit(ARCHIVE).alias("origin"))
    keys = identity_keys(archive_matches(archive_valid, feed_rows)).distinct()
    source = feed_rows.select(*S.RAW_COLUMNS)
    inserted = source.join(keys, identity_match(), "left_anti")
    return target.unionByName(inserted.select(*S.RAW_COLUMNS, F.lit(FEED).alias("origin")))


def coverage_gaps(feed_clean: DataFrame, archive_clean: DataFrame) -> DataFrame:
    """Every date of the feed's window with its feed rows and those that the archive's rows of that date suggest.

    A date is ``missing`` without feed rows, and ``low`` with fewer than half of the expected ones.
    """
    feed = feed_clean.filter(F.col("acq_date").isNotNull()).groupBy("acq_date").agg(F.count(F.lit(1)).alias("feed_rows"))
    archive = archive_clean.filter(F.col("acq_date").isNotNull()).groupBy("acq_date").agg(F.count(F.lit(1)).alias("archive_rows"))
    span = feed.agg(F.min("acq_date").alias("first"), F.max("acq_date").alias("last")).where("first is not null")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("acq_date"))
    days = dates.join(feed, "acq_date", "left").join(archive, "acq_date", "left").fillna(0, ["feed_rows", "archive_rows"])
    totals = days.agg(F.sum("feed_rows").alias("f"), F.sum("archive_rows").alias("a"))  # one row
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("feed_rows", "archive_rows", "f", "a")}
    low = exact["feed_rows"] * 2 * exact["a"] < exact["archive_rows"] * exact["f"]
    return days.crossJoin(F.broadcast(totals)).select(
        "acq_date",
        "feed_rows",
        "archive_rows",
        F.when(F.col("a") > 0, F.col("archive_rows").cast("double") * F.col("f") / F.col("a")).alias("expected_rows"),
        F.when(F.col("feed_rows") == 0, "missing").when(low, "low").otherwise("ok").alias("status"),
    )
