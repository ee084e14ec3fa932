"""Parsing of delivered CSV files held as lines (file_id, line_no, line).

Each file's first line is its header; values bind to header names, never to
positions, so files with shuffled or extra columns load the same way. A line
is good when it has exactly as many comma-separated fields as its header and
its numeric fields are empty or plain numbers; every other non-blank data line
is quarantined with its file, line number and text.

Headers are joined to their data lines on file_id. The header side is one row
per file; adaptive execution broadcasts it when it is small at run time and
falls back to a shuffle join when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firelens import schema as S

PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
PLAIN_INTEGER = r"\A-?[0-9]+\z"
BYTE_ORDER_MARK = "﻿"


def _text() -> Column:
    """The line without a trailing carriage return, and without a byte-order mark on line 1."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    return F.when(F.col("line_no") == 1, F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")).otherwise(text)


def _field(name: str) -> Column:
    pos = F.col(f"pos_{name}")
    raw = F.when(pos > 0, F.element_at(F.col("fields"), pos))
    return F.when(raw != "", raw)


def _numeric_ok(value: Column, integer: bool) -> Column:
    if integer:
        ok = value.rlike(PLAIN_INTEGER) & value.try_cast("int").isNotNull()
    else:
        ok = value.rlike(PLAIN_DECIMAL)
    return value.isNull() | ok


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered lines into typed detection rows and quarantined lines.

    Returns ``(rows, quarantine)``: rows carry file_id, line_no and the 15 raw
    columns; quarantine carries file_id, line_no and the original line.

    Each line is split once, before the join with its header, and each header
    is reduced to the positions of the detection columns; the validity test
    runs above the join, so the split is never re-evaluated per field.
    """
    prepared = lines.select("file_id", "line_no", "line", _text().alias("text"))
    names = F.split(F.col("text"), ",", -1)
    headers = prepared.filter(F.col("line_no") == 1).select(
        "file_id",
        F.size(names).alias("width"),
        *[F.array_position(names, c).cast("int").alias(f"pos_{c}") for c in S.RAW_COLUMNS],
    )
    data = prepared.filter((F.col("line_no") > 1) & (F.col("text") != "")).select(
        "file_id", "line_no", "line", F.split(F.col("text"), ",", -1).alias("fields")
    )
    joined = data.join(headers, "file_id", "left")
    values = {name: _field(name) for name in S.RAW_COLUMNS}
    good = F.col("width").isNotNull() & (F.size("fields") == F.col("width"))
    for name in S.DOUBLE_COLUMNS:
        good = good & _numeric_ok(values[name], integer=False)
    for name in S.INT_COLUMNS:
        good = good & _numeric_ok(values[name], integer=True)
    checked = joined.withColumn("good", F.coalesce(good, F.lit(False)))
    typed = []
    for field in S.RAW_DETECTION.fields:
        v = values[field.name]
        typed.append((v if field.dataType.simpleString() == "string" else v.cast(field.dataType)).alias(field.name))
    rows = checked.filter(F.col("good")).select("file_id", "line_no", *typed)
    quarantine = checked.filter(~F.col("good")).select("file_id", "line_no", "line")
    return rows, quarantine


def landing_rows(lines: DataFrame) -> DataFrame:
    """The good data lines as typed raw detection rows."""
    return parse_lines(lines)[0]


def landing_quarantine(lines: DataFrame) -> DataFrame:
    """The non-blank data lines that do not parse."""
    return parse_lines(lines)[1]
