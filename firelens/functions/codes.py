"""Encodings and readable labels of the confidence and day/night codes.

Codes compare exactly: case and blanks matter, so ``'H'`` and ``'n '`` are
unknown codes rather than spellings of known ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Confidence code -> model level; anything else, NULL included, is 0.
CONFIDENCE_LEVELS = {"l": 1, "n": 2, "h": 3}
# Confidence code -> report label; anything else is "Unknown".
CONFIDENCE_LABELS = {"l": "Low", "n": "Normal", "h": "High"}
# Day/night code -> model flag; anything else is NULL.
DAY_FLAGS = {"D": 1, "N": 0}
# Day/night code -> report period; anything else is "Unknown".
PERIOD_LABELS = {"D": "Day", "N": "Night"}
UNKNOWN = "Unknown"


def encode(c: str | Column, mapping: dict, default=None) -> Column:
    """Map exact values of ``c`` through ``mapping``; other values get ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for key, value in mapping.items():
        out = (F.when(col == key, F.lit(value))) if out is None else out.when(col == key, F.lit(value))
    return out.otherwise(F.lit(default)) if default is not None else out


def confidence_level(c: str | Column = "confidence") -> Column:
    return encode(c, CONFIDENCE_LEVELS, 0).cast("int")


def is_day(c: str | Column = "daynight") -> Column:
    return encode(c, DAY_FLAGS).cast("int")


def confidence_label(c: str | Column = "confidence") -> Column:
    return encode(c, CONFIDENCE_LABELS, UNKNOWN)


def period(c: str | Column = "daynight") -> Column:
    return encode(c, PERIOD_LABELS, UNKNOWN)
