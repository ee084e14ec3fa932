"""Means rounded exactly, half away from zero, at any row count.

A double ``avg`` drifts by roughly sqrt(n) ulps, so once groups hold billions
of rows it can push a mean that lies just below a rounding half over it. These
helpers sum each value as an exact integer number of 1e-8 units, in a decimal
aggregation buffer, and round the quotient with integer division. The result
is the correctly rounded mean of the values read at 8 decimals.

Use them in two steps: ``mean_parts`` inside ``agg`` and ``mean_value`` in the
``select`` that follows. The aggregation stays a plain partial/final hash
aggregate that Spark combines map-side, so hot groups cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE_DIGITS = 8
# Endings of the columns that ``mean_parts`` adds; sums of them make the mean of several groups together.
MEAN_PARTS = ("sum", "huge", "n")


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Values from here on are summed as doubles; as 1e-8 units they could overflow the exact sum.
HUGE = 1.0e18
# Below this magnitude a value's 1e-8 units fit a long; larger values take the decimal path.
LONG_SAFE = 9.0e10


def scaled_units(c: str | Column) -> Column:
    """The value as an integer count of 1e-8 units (decimal(38,0)); NULL for NULL and for huge values.

    Exact for values of at most 8 decimals below 4.5e7 in magnitude, which
    covers coordinates, temperatures, radiative power and 0/1 flags. Ordinary
    magnitudes go through a long (cheap); larger values are converted to
    decimal directly.
    """
    value = _as_col(c).cast("double")
    x = value * F.lit(10.0**SCALE_DIGITS)
    fast = F.rint(x).cast("long").cast("decimal(38,0)")
    wide = F.round(x).cast("decimal(38,0)")
    return F.when(F.abs(value) < F.lit(LONG_SAFE), fast).when(F.abs(value) < F.lit(HUGE), wide)


def mean_parts(name: str, c: str | Column) -> list[Column]:
    """Aggregate expressions holding the exact sum of ``c``, the sum of its huge values and its count."""
    value = _as_col(c).cast("double")
    return [
        F.sum(scaled_units(c)).alias(f"{name}__sum"),
        F.sum(F.when(F.abs(value) >= F.lit(HUGE), value)).alias(f"{name}__huge"),
        F.count(value).alias(f"{name}__n"),
    ]


def mean_value(name: str, places: int) -> Column:
    """The mean built by ``mean_parts``, rounded to ``places`` decimals, half away from zero.

    NULL when no value was counted. With huge values it is an ordinary mean of doubles.
    """
    step = 10 ** (SCALE_DIGITS - places)
    s, n = f"`{name}__sum`", f"CAST(`{name}__n` AS DECIMAL(20,0))"
    return F.expr(
        f"CASE WHEN `{name}__huge` IS NOT NULL THEN "
        f"(`{name}__huge` + coalesce(CAST({s} AS DOUBLE), 0D) / {10.0**SCALE_DIGITS}D) / `{name}__n` "
        f"WHEN `{name}__n` > 0 THEN CAST(sign({s}) * "
        f"((abs({s}) * 2 + {n} * {step}) div ({n} * {2 * step})) / {10.0**places}D AS DOUBLE) END"
    ).alias(name)


def rounded(c: str | Column, places: int) -> Column:
    """A double rounded to ``places`` decimals, half away from zero, as it reads in shortest form."""
    return F.round(_as_col(c), places)
