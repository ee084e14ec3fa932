"""Declared schemas of every table the library reads or writes.

Every read binds columns by name against one of these schemas, so a file with
extra or reordered columns still loads, and nothing relies on inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 columns of a raw detection, in archive order.
RAW_COLUMNS = [
    "latitude",
    "longitude",
    "brightness",
    "scan",
    "track",
    "acq_date",
    "acq_time",
    "satellite",
    "instrument",
    "confidence",
    "version",
    "bright_t31",
    "frp",
    "daynight",
    "type",
]

DOUBLE_COLUMNS = ["latitude", "longitude", "brightness", "scan", "track", "bright_t31", "frp"]
INT_COLUMNS = ["acq_time", "type"]
TEXT_COLUMNS = ["acq_date", "satellite", "instrument", "confidence", "version", "daynight"]

RAW_DETECTION = T.StructType(
    [
        T.StructField(
            name,
            T.DoubleType()
            if name in DOUBLE_COLUMNS
            else T.IntegerType()
            if name in INT_COLUMNS
            else T.StringType(),
        )
        for name in RAW_COLUMNS
    ]
)

FEED_DETECTION = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        *RAW_DETECTION.fields,
    ]
)

FEED_BATCH = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

LANDING_LINE = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

TIER_PALETTE = T.StructType(
    [
        T.StructField("tier", T.StringType()),
        T.StructField("tier_rank", T.IntegerType()),
        T.StructField("rgba", T.ArrayType(T.IntegerType())),
    ]
)

# Columns derived by cleaning, appended after the raw columns.
DERIVED_COLUMNS = ["acq_hhmm", "year", "month", "day", "hour", "confidence_level", "is_day"]

CLEAN_DETECTION = T.StructType(
    [
        T.StructField(f.name, T.DateType() if f.name == "acq_date" else f.dataType)
        for f in RAW_DETECTION.fields
    ]
    + [
        T.StructField("acq_hhmm", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("confidence_level", T.IntegerType()),
        T.StructField("is_day", T.IntegerType()),
    ]
)

# The six clustering features, in model order.
FEATURES = ["latitude", "longitude", "brightness", "frp", "confidence_level", "is_day"]

# Columns carried by the model input next to the features.
MODEL_CARRY = ["acq_date", "year", "month", "day", "hour", "confidence", "daynight"]

MODEL_INPUT_COLUMNS = FEATURES + MODEL_CARRY

# Columns of a scored point, as exported for the map.
SCORED_POINT_COLUMNS = [
    "latitude",
    "longitude",
    "brightness",
    "frp",
    "confidence",
    "daynight",
    "acq_date",
    "year",
    "month",
    "hour",
    "cluster",
    "risk",
]

SCORED_POINT = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("brightness", T.DoubleType()),
        T.StructField("frp", T.DoubleType()),
        T.StructField("confidence", T.StringType()),
        T.StructField("daynight", T.StringType()),
        T.StructField("acq_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("risk", T.StringType()),
    ]
)

# Identity of one detection across the archive and the feed.
IDENTITY = ["satellite", "acq_date", "acq_time", "latitude", "longitude"]


def _base(*extra: T.StructField) -> list[T.StructField]:
    return [
        T.StructField("detections", T.LongType()),
        T.StructField("avg_brightness", T.DoubleType()),
        T.StructField("avg_frp", T.DoubleType()),
        *extra,
    ]


# Declared schemas of the exported reports, used to load them back by name.
REPORT_SCHEMAS: dict[str, T.StructType] = {
    "overall_summary": T.StructType(
        [
            T.StructField("detections", T.LongType()),
            T.StructField("first_date", T.DateType()),
            T.StructField("last_date", T.DateType()),
            T.StructField("avg_brightness", T.DoubleType()),
            T.StructField("avg_frp", T.DoubleType()),
            T.StructField("max_frp", T.DoubleType()),
        ]
    ),
    "yearly_report": T.StructType([T.StructField("year", T.IntegerType()), *_base()]),
    "monthly_report": T.StructType(
        [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()), *_base()]
    ),
    "daynight_report": T.StructType(
        [T.StructField("daynight", T.StringType()), T.StructField("period", T.StringType()), *_base()]
    ),
    "confidence_report": T.StructType(
        [
            T.StructField("confidence", T.StringType()),
            T.StructField("confidence_label", T.StringType()),
            *_base(),
        ]
    ),
    "top_days": T.StructType([T.StructField("acq_date", T.DateType()), *_base()]),
    "grid_hotspots": T.StructType(
        [
            T.StructField("cell_lat", T.DoubleType()),
            T.StructField("cell_lon", T.DoubleType()),
            *_base(T.StructField("max_frp", T.DoubleType())),
        ]
    ),
    "risk_profile": T.StructType(
        [
            T.StructField("cluster", T.IntegerType()),
            T.StructField("risk", T.StringType()),
            T.StructField("detections", T.LongType()),
            T.StructField("avg_lat", T.DoubleType()),
            T.StructField("avg_lon", T.DoubleType()),
            T.StructField("avg_brightness", T.DoubleType()),
            T.StructField("avg_frp", T.DoubleType()),
            T.StructField("max_frp", T.DoubleType()),
            T.StructField("avg_confidence", T.DoubleType()),
            T.StructField("day_share", T.DoubleType()),
        ]
    ),
    "risk_points": SCORED_POINT,
    "model_metrics": T.StructType(
        [T.StructField("k", T.LongType()), T.StructField("silhouette_score", T.DoubleType())]
    ),
}
