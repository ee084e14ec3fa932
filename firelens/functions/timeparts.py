"""Acquisition date and time parsing.

Dates arrive as text. Only text that reads exactly ``YYYY-MM-DD`` and names a
real calendar day becomes a date; anything else becomes NULL, or raises in
strict mode. Times arrive as integers HHMM whose leading zeros were lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(c: str | Column = "acq_date", strict: bool = False) -> Column:
    """``YYYY-MM-DD`` text to a date; other text is NULL, or an error when ``strict``."""
    text = F.col(c) if isinstance(c, str) else c
    # The pattern admits only the exact layout; the cast then rejects days that do not exist.
    parsed = F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))
    if not strict:
        return parsed
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("malformed acquisition date: "), text)),
    ).otherwise(parsed).cast("date")


def pad_hhmm(c: str | Column = "acq_time") -> Column:
    """HHMM text: left-padded with '0' to 4 characters and cut to 4 (5 -> '0005', 12345 -> '1234')."""
    t = F.col(c) if isinstance(c, str) else c
    return F.lpad(t.cast("string"), 4, "0")


def hour_of(hhmm: str | Column = "acq_hhmm") -> Column:
    """The integer written by the first two characters of HHMM text; NULL when they are not one."""
    h = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    return F.substring(h, 1, 2).try_cast("int")


def valid_hhmm(c: str | Column = "acq_time") -> Column:
    """True for a real clock time 0..2359 with minutes 0..59; false otherwise, NULL included."""
    t = F.col(c) if isinstance(c, str) else c
    return F.coalesce((t >= 0) & (t <= 2359) & (t % 100 <= 59), F.lit(False))


def epoch_seconds_of_pass(date_col: str | Column, time_col: str | Column) -> Column:
    """Seconds since the epoch of a UTC acquisition at ``date`` and HHMM ``time``."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.unix_date(d).cast("long") * 86400 + F.floor(t / 100) * 3600 + (t % 100) * 60
