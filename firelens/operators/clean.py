"""Cleaning of raw detections: validity rules, derived columns, audit and quarantine.

All of it is narrow (per-row) work that Spark fuses into the scan's generated
code; the audit is a single aggregate pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firelens import schema as S
from firelens.functions import codes, grid, timeparts

REQUIRED = ["latitude", "longitude", "brightness", "frp"]

# Quarantine reasons, in the order the rules are checked.
MISSING_VALUE = "missing_value"
OUTSIDE_BOX = "outside_box"
NEGATIVE_FRP = "negative_frp"


def has_required(cols: list[str] = REQUIRED) -> Column:
    """All required measures are present and finite (NaN and infinity count as missing)."""
    cond = None
    for c in cols:
        cond = grid.finite(c) if cond is None else cond & grid.finite(c)
    return cond


def keep_condition(lat_range=grid.LAT_RANGE, lon_range=grid.LON_RANGE, min_frp: float = 0.0) -> Column:
    """The full cleaning predicate: required measures, bounding box (edges kept) and FRP floor."""
    return (
        has_required()
        & grid.in_box("latitude", "longitude", lat_range, lon_range)
        & (F.col("frp") >= F.lit(min_frp))
    )


def rejection_reason(lat_range=grid.LAT_RANGE, lon_range=grid.LON_RANGE, min_frp: float = 0.0) -> Column:
    """The first cleaning rule a row fails, or NULL for a clean row."""
    return (
        F.when(~has_required(), F.lit(MISSING_VALUE))
        .when(~grid.in_box("latitude", "longitude", lat_range, lon_range), F.lit(OUTSIDE_BOX))
        .when(F.col("frp") < F.lit(min_frp), F.lit(NEGATIVE_FRP))
    )


def valid_rows(raw: DataFrame, lat_range=grid.LAT_RANGE, lon_range=grid.LON_RANGE, min_frp: float = 0.0) -> DataFrame:
    """Raw rows that pass cleaning, still in raw form (acq_date as text). Repeats stay."""
    return raw.filter(keep_condition(lat_range, lon_range, min_frp))


def derive(valid: DataFrame, strict: bool = False) -> DataFrame:
    """Add the derived columns to valid raw rows and parse ``acq_date`` in place.

    Output columns follow ``schema.CLEAN_DETECTION``; extra input columns
    (such as a feed's ``batch_id``) are kept in front.
    """
    extra = [c for c in valid.columns if c not in S.RAW_COLUMNS]
    out = valid.withColumns(
        {
            "acq_date": timeparts.parse_date("acq_date", strict),
            "acq_hhmm": timeparts.pad_hhmm("acq_time"),
        }
    ).withColumns(
        {
            "year": F.year("acq_date"),
            "month": F.month("acq_date"),
            "day": F.dayofmonth("acq_date"),
            "hour": timeparts.hour_of("acq_hhmm"),
            "confidence_level": codes.confidence_level("confidence"),
            "is_day": codes.is_day("daynight"),
        }
    )
    return out.select(*extra, *[f.name for f in S.CLEAN_DETECTION.fields])


def clean_detections(
    raw: DataFrame,
    lat_range=grid.LAT_RANGE,
    lon_range=grid.LON_RANGE,
    min_frp: float = 0.0,
    strict: bool = False,
) -> DataFrame:
    """Clean raw detections: keep valid rows and derive date, hour and code columns."""
    return derive(valid_rows(raw, lat_range, lon_range, min_frp), strict)


def rejected_rows(raw: DataFrame, lat_range=grid.LAT_RANGE, lon_range=grid.LON_RANGE, min_frp: float = 0.0) -> DataFrame:
    """Every raw row cleaning removes, unchanged, with the first rule it fails."""
    reason = rejection_reason(lat_range, lon_range, min_frp)
    return raw.select(*S.RAW_COLUMNS, reason.alias("reason")).filter(F.col("reason").isNotNull())


def cleaning_audit(raw: DataFrame, lat_range=grid.LAT_RANGE, lon_range=grid.LON_RANGE, min_frp: float = 0.0) -> DataFrame:
    """One row: rows read, kept and removed, counted in a single pass."""
    keep = keep_condition(lat_range, lon_range, min_frp)
    return raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.coalesce(keep, F.lit(False))).alias("rows_kept"),
    ).select("rows_in", "rows_kept", (F.col("rows_in") - F.col("rows_kept")).alias("rows_removed"))


def dedupe_detections(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row with the number of its copies.

    Grouping compares NULL equal to NULL and NaN equal to NaN. The partial
    aggregate collapses copies inside each input split before the shuffle, so
    even a row repeated across a third of the table ships one record per split.
    """
    return raw.groupBy(*S.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def hour_check(clean: DataFrame) -> DataFrame:
    """Per distinct acquisition time: its padding, derived hour, validity and row count."""
    return (
        clean.groupBy("acq_time")
        .agg(F.count(F.lit(1)).alias("detections"))
        .select(
            "acq_time",
            timeparts.pad_hhmm("acq_time").alias("acq_hhmm"),
            timeparts.hour_of(timeparts.pad_hhmm("acq_time")).alias("hour"),
            timeparts.valid_hhmm("acq_time").alias("valid"),
            "detections",
        )
    )
