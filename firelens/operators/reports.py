"""Aggregate reports over clean detections.

Each report is one hash aggregation (partial per input split, then final
after a shuffle on its keys). Keys are dates, months, codes or 0.1-degree
cells, so the aggregated side is small whatever the input size, and every
sort or top-k runs on aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firelens.functions import codes, grid
from firelens.functions.rounding import MEAN_PARTS, mean_parts, mean_value, rounded

def _count():
    return F.count(F.lit(1)).alias("detections")


def _base_parts(brightness: bool = True) -> list[Column]:
    parts = [_count()]
    if brightness:
        parts += mean_parts("avg_brightness", "brightness")
    return parts + mean_parts("avg_frp", "frp")


def _base_values(brightness: bool = True) -> list[Column]:
    cols = [F.col("detections")]
    if brightness:
        cols.append(mean_value("avg_brightness", 2))
    return cols + [mean_value("avg_frp", 2)]


def _top(df: DataFrame, n: int, ties: list[Column]) -> DataFrame:
    """Top ``n`` rows by detections, ties broken by ``ties``; plans as a bounded top-k."""
    return df.orderBy(F.col("detections").desc(), *ties).limit(n)


def overall_summary(clean: DataFrame) -> DataFrame:
    """One row: count, date range, mean brightness and FRP, max FRP. Always one row."""
    return clean.agg(
        _count(),
        F.min("acq_date").alias("first_date"),
        F.max("acq_date").alias("last_date"),
        *mean_parts("avg_brightness", "brightness"),
        *mean_parts("avg_frp", "frp"),
        F.max("frp").alias("max_frp"),
    ).select(
        "detections",
        "first_date",
        "last_date",
        mean_value("avg_brightness", 2),
        mean_value("avg_frp", 2),
        rounded("max_frp", 2).alias("max_frp"),
    )


def yearly_report(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("year")
        .agg(*_base_parts())
        .select("year", *_base_values())
        .orderBy(F.col("year").asc_nulls_first())
    )


def monthly_report(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("year", "month")
        .agg(*_base_parts())
        .select("year", "month", *_base_values())
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def daynight_report(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("daynight")
        .agg(*_base_parts())
        .select("daynight", codes.period("daynight").alias("period"), *_base_values())
        .orderBy(F.col("detections").desc(), F.col("daynight").asc_nulls_first())
    )


def confidence_report(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("confidence")
        .agg(*_base_parts())
        .select(
            "confidence",
            codes.confidence_label("confidence").alias("confidence_label"),
            *_base_values(),
        )
        .orderBy(F.col("detections").desc(), F.col("confidence").asc_nulls_first())
    )


def top_days(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest acquisition dates; a NULL date competes as one group."""
    per_day = clean.groupBy("acq_date").agg(*_base_parts()).select("acq_date", *_base_values())
    return _top(per_day, n, [F.col("acq_date").asc_nulls_first()])


def cell_stats(
    clean: DataFrame, keys: list[str], decimals: int = 1, brightness: bool = True, round_max: bool = True
) -> DataFrame:
    """Detections, means and max FRP per grid cell and any further keys (max rounded to 2 places or not)."""
    cells = grid.with_cell(clean, decimals)
    top = rounded("max_frp", 2) if round_max else F.col("max_frp")
    return (
        cells.groupBy("cell_lat", "cell_lon", *keys)
        .agg(*_base_parts(brightness), F.max("frp").alias("max_frp"))
        .select("cell_lat", "cell_lon", *keys, *_base_values(brightness), top.alias("max_frp"))
    )


def grid_hotspots(clean: DataFrame, decimals: int = 1, n: int = 30) -> DataFrame:
    """The ``n`` grid cells with most detections, with mean brightness, mean and max FRP."""
    return _top(cell_stats(clean, [], decimals), n, [F.col("cell_lat").asc(), F.col("cell_lon").asc()])


def _ranked_within(df: DataFrame, part: str, n: int, ties: list[Column]) -> DataFrame:
    """Rows ranked 1..n by detections within each ``part`` group.

    The input is already aggregated (one row per cell or date and group), so a
    window partition holds at most one row per cell or day of that group.
    """
    w = Window.partitionBy(part).orderBy(F.col("detections").desc(), *ties)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def hotspots_by_year(clean: DataFrame, decimals: int = 1, n: int = 10) -> DataFrame:
    """The ``n`` busiest grid cells of each year."""
    dated = clean.filter(F.col("acq_date").isNotNull())
    stats = cell_stats(dated, ["year"], decimals, brightness=False, round_max=False)
    ranked = _ranked_within(stats, "year", n, [F.col("cell_lat").asc(), F.col("cell_lon").asc()])
    return ranked.select(
        "year", F.col("rank").cast("int").alias("rank"), "cell_lat", "cell_lon", "detections", "avg_frp", "max_frp"
    )


def top_days_by_year(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest dates within each year."""
    per_day = (
        clean.filter(F.col("acq_date").isNotNull())
        .groupBy("year", "acq_date")
        .agg(_count(), *mean_parts("avg_frp", "frp"))
        .select("year", "acq_date", "detections", mean_value("avg_frp", 2))
    )
    ranked = _ranked_within(per_day, "year", n, [F.col("acq_date").asc()])
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "acq_date", "detections", "avg_frp")


def monthly_daynight(clean: DataFrame) -> DataFrame:
    """Monthly detections split by day, night and unknown period."""
    return (
        clean.withColumn("period", codes.period("daynight"))
        .groupBy("year", "month", "period")
        .agg(*_base_parts())
        .select("year", "month", "period", *_base_values())
    )


def hourly_profile(clean: DataFrame) -> DataFrame:
    """Detections and mean FRP by derived hour and period; odd hours kept as they are."""
    return (
        clean.withColumn("period", codes.period("daynight"))
        .groupBy("hour", "period")
        .agg(_count(), *mean_parts("avg_frp", "frp"))
        .select("hour", "period", "detections", mean_value("avg_frp", 2))
    )


def daynight_share(clean: DataFrame) -> DataFrame:
    """Share of all clean detections per period; shares sum to 1.

    The total is a window over the (at most three) aggregated rows.
    """
    per = clean.groupBy(codes.period("daynight").alias("period")).agg(_count())
    total = F.sum("detections").over(Window.partitionBy(F.lit(1)))
    return per.select("period", "detections", (F.col("detections") / total).alias("share"))


def seasonal_series(clean: DataFrame, years: tuple[int, ...] = (2023, 2024, 2025)) -> DataFrame:
    """Monthly counts with one column per year (``d<year>``), 0 where a year has none."""
    in_years = clean.filter(F.col("year").isin(list(years)))
    pivoted = in_years.groupBy("month").pivot("year", list(years)).agg(F.count(F.lit(1)))
    return pivoted.select(
        F.col("month"),
        *[F.coalesce(F.col(str(y)), F.lit(0)).cast("long").alias(f"d{y}") for y in years],
    ).orderBy("month")


def frp_histogram(clean: DataFrame) -> DataFrame:
    """Detections per doubling bin of FRP, with each bin's daytime share.

    Bin 0 holds frp < 1; bin b >= 1 holds 2**(b-1) <= frp < 2**b. The bin is
    found from log2 and then corrected against exact powers of two, so values
    sitting on an edge land in the right bin despite rounding in the logarithm.
    """
    frp = F.col("frp")
    guess = F.floor(F.log2(frp)).cast("int") + 1
    fixed = (
        F.when(F.pow(F.lit(2.0), guess - 1) > frp, guess - 1)
        .when(F.pow(F.lit(2.0), guess) <= frp, guess + 1)
        .otherwise(guess)
    )
    b = F.when(frp < 1, F.lit(0)).otherwise(fixed).cast("int")
    return (
        clean.withColumn("bin", b)
        .groupBy("bin")
        .agg(_count(), F.sum(F.coalesce(F.col("is_day"), F.lit(0))).alias("day_rows"))
        .select(
            "bin",
            F.when(F.col("bin") == 0, F.lit(0.0)).otherwise(F.pow(F.lit(2.0), F.col("bin") - 1)).alias("lower"),
            F.pow(F.lit(2.0), F.col("bin")).alias("upper"),
            "detections",
            (F.col("day_rows") / F.col("detections")).alias("day_share"),
        )
    )


def merged_grid_hotspots(merged: DataFrame, decimals: int = 1, n: int = 30) -> DataFrame:
    """Grid hotspots over the archive merged with the feed, with each cell's feed rows.

    ``merged`` holds raw columns plus ``origin``; dates are parsed as cleaning does.
    """
    from firelens.operators.clean import derive

    clean = derive(merged)
    cells = grid.with_cell(clean, decimals)
    stats = (
        cells.groupBy("cell_lat", "cell_lon")
        .agg(
            *_base_parts(),
            F.max("frp").alias("max_frp"),
            F.count_if(F.col("origin") == "feed").alias("feed_rows"),
        )
        .select(
            "cell_lat", "cell_lon", *_base_values(), rounded("max_frp", 2).alias("max_frp"), "feed_rows"
        )
    )
    return _top(stats, n, [F.col("cell_lat").asc(), F.col("cell_lon").asc()])


REPORT_KEYS = ["year", "month", "daynight", "confidence", "acq_date", "cell_lat", "cell_lon"]
REPORT_SETS = {
    "overall_summary": [],
    "yearly_report": ["year"],
    "monthly_report": ["year", "month"],
    "daynight_report": ["daynight"],
    "confidence_report": ["confidence"],
    "top_days": ["acq_date"],
    "grid_hotspots": ["cell_lat", "cell_lon"],
}


def _grouping_id(keys: list[str]) -> int:
    """The value of ``grouping_id()`` for a grouping set over ``REPORT_KEYS``."""
    n = len(REPORT_KEYS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(REPORT_KEYS) if c not in keys)


def report_groups(clean: DataFrame, decimals: int = 1) -> DataFrame:
    """Every grouping the seven exploratory reports need, from one scan and one shuffle.

    A grouping-sets aggregate expands each row once per grouping set and
    aggregates partially before the shuffle; ``gid`` tells the sets apart
    (NULL keys inside a set stay distinguishable from rolled-up keys). The
    result holds one row per year, month, code, date and cell, so it is small.
    """
    cells = grid.with_cell(clean, decimals)
    return cells.groupingSets(list(REPORT_SETS.values()), *REPORT_KEYS).agg(
        F.grouping_id().alias("gid"),
        _count(),
        F.min("acq_date").alias("first_date"),
        F.max("acq_date").alias("last_date"),
        *mean_parts("avg_brightness", "brightness"),
        *mean_parts("avg_frp", "frp"),
        F.max("frp").alias("max_frp"),
    )


def exploratory_from_groups(groups: DataFrame, n_days: int = 10, n_cells: int = 30) -> dict[str, DataFrame]:
    """The seven exploratory reports, each read off its grouping set."""

    def part(name: str) -> DataFrame:
        return groups.filter(F.col("gid") == _grouping_id(REPORT_SETS[name]))

    # A grouping set yields no row for empty input; a global aggregate over it always yields one.
    overall = part("overall_summary").agg(
        F.coalesce(F.sum("detections"), F.lit(0)).cast("long").alias("detections"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *[F.sum(f"{mean}__{part}").alias(f"{mean}__{part}") for mean in ("avg_brightness", "avg_frp") for part in MEAN_PARTS],
        F.max("max_frp").alias("max_frp"),
    ).select(
        "detections", "first_date", "last_date",
        mean_value("avg_brightness", 2), mean_value("avg_frp", 2), rounded("max_frp", 2).alias("max_frp"),
    )
    return {
        "overall_summary": overall,
        "yearly_report": part("yearly_report").select("year", *_base_values()).orderBy(F.col("year").asc_nulls_first()),
        "monthly_report": part("monthly_report")
        .select("year", "month", *_base_values())
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()),
        "daynight_report": part("daynight_report")
        .select("daynight", codes.period("daynight").alias("period"), *_base_values())
        .orderBy(F.col("detections").desc(), F.col("daynight").asc_nulls_first()),
        "confidence_report": part("confidence_report")
        .select("confidence", codes.confidence_label("confidence").alias("confidence_label"), *_base_values())
        .orderBy(F.col("detections").desc(), F.col("confidence").asc_nulls_first()),
        "top_days": _top(part("top_days").select("acq_date", *_base_values()), n_days, [F.col("acq_date").asc_nulls_first()]),
        "grid_hotspots": _top(
            part("grid_hotspots").select(
                "cell_lat", "cell_lon", *_base_values(), rounded("max_frp", 2).alias("max_frp")
            ),
            n_cells,
            [F.col("cell_lat").asc(), F.col("cell_lon").asc()],
        ),
    }
