"""Space-time views against plain-Python computations on the odd-rows table."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from firelens import jobs
from firelens.operators import spacetime as ST


@pytest.fixture(scope="module")
def dated(spark, odd):
    clean = jobs.clean_rows(spark, odd)
    rows = clean.filter(F.col("acq_date").isNotNull()).select(
        F.round("latitude", 1).alias("a"), F.round("longitude", 1).alias("b"), "acq_date", "year"
    ).collect()
    return clean, rows


def test_cell_persistence(dated):
    clean, rows = dated
    days = defaultdict(Counter)
    for r in rows:
        days[(r["a"], r["b"])][r["acq_date"]] += 1
    got = {(r["cell_lat"], r["cell_lon"]): r for r in ST.cell_persistence(clean).collect()}
    assert set(got) == set(days)
    for cell, per_day in days.items():
        ds = sorted(per_day)
        best = run = 1
        for prev, cur in zip(ds, ds[1:]):
            run = run + 1 if cur - prev == timedelta(days=1) else 1
            best = max(best, run)
        r = got[cell]
        assert (r["detections"], r["first_date"], r["last_date"], r["active_days"], r["longest_run"]) == (
            sum(per_day.values()), ds[0], ds[-1], len(ds), best
        )


def test_rolling_daily_counts(dated):
    clean, rows = dated
    per_day = Counter(r["acq_date"] for r in rows)
    got = ST.rolling_daily_counts(clean).orderBy("acq_date").collect()
    first, last = min(per_day), max(per_day)
    assert len(got) == (last - first).days + 1
    for r in got:
        d = r["acq_date"]
        assert r["detections"] == per_day.get(d, 0)
        assert r["trailing_7d"] == sum(per_day.get(d - timedelta(days=i), 0) for i in range(7))


def test_cell_year_change(dated):
    clean, rows = dated
    per = Counter((r["a"], r["b"], r["year"]) for r in rows)
    years = {r["year"] for r in rows}
    expected = {}
    for (a, b, y), n in per.items():
        for yy in (y, y + 1):
            if yy in years:
                cur, prev = per.get((a, b, yy), 0), per.get((a, b, yy - 1), 0)
                expected[(a, b, yy)] = (cur, prev, cur - prev)
    got = {(r["cell_lat"], r["cell_lon"], r["year"]): (r["detections"], r["prev_detections"], r["change"]) for r in ST.cell_year_change(clean).collect()}
    assert got == expected
