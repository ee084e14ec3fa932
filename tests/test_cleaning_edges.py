"""Cleaning rules and exploratory reports on a hand-built set of boundary rows."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from comparison import same_rows
from firelens import schema as S
from firelens.operators import clean as C
from firelens.operators import reports as R
from firelens.operators.features import model_input

# Made-up detections that sit on the cleaning boundaries: box edges, NULL and
# non-finite measures, negative FRP, odd codes and odd times.
EDGE_ROWS = [
    (14.0, -119.0, 300.0, 0.4, 0.4, "2023-01-01", 5, "N", "VIIRS", "l", "2", 280.0, 0.0, "N", 0),
    (33.0, -86.0, 360.0, 0.4, 0.4, "2023-12-31", 2359, "N", "VIIRS", "h", "2", 300.0, 30.0, "D", 0),
    (17.85, -93.25, 330.0, 0.4, 0.4, "2024-02-29", 730, "N", "VIIRS", "n", "2", 290.0, 10.0, "D", 0),
    (17.94, -93.34, 340.0, 0.4, 0.4, "2024-02-29", 0, "N", "VIIRS", "H", "2", 290.0, 20.0, "D", 0),
    (20.0, -100.0, 310.0, 0.4, 0.4, "2024-05-01", 1200, "N", "VIIRS", None, "2", 290.0, 5.0, "N", 0),
    (20.0, -100.0, 320.0, None, None, "2024-05-01", 1900, "N", "VIIRS", "n", "2", None, 7.0, "U", 0),
    (None, -100.0, 320.0, 0.4, 0.4, "2024-05-01", 100, "N", "VIIRS", "n", "2", 290.0, 1.0, "D", 0),
    (20.0, None, 320.0, 0.4, 0.4, "2024-05-01", 100, "N", "VIIRS", "n", "2", 290.0, 1.0, "D", 0),
    (20.0, -100.0, None, 0.4, 0.4, "2024-05-01", 100, "N", "VIIRS", "n", "2", 290.0, 1.0, "D", 0),
    (20.0, -100.0, 320.0, 0.4, 0.4, "2024-05-01", 100, "N", "VIIRS", "n", "2", 290.0, None, "D", 0),
    (13.99999, -100.0, 320.0, 0.4, 0.4, "2024-05-01", 100, "N", "VIIRS", "n", "2", 290.0, 1.0, "D", 0),
    (20.0, -85.99999, 320.0, 0.4, 0.4, "2024-05-01", 100, "N", "VIIRS", "n", "2", 290.0, 1.0, "D", 0),
    (20.0, -100.0, 320.0, 0.4, 0.4, "2024-05-01", 100, "N", "VIIRS", "n", "2", 290.0, -0.01, "D", 0),
    (20.0, -100.0, 320.0, 0.4, 0.4, "2024-05-01", 100, "N", "VIIRS", "n", "2", 290.0, float("nan"), "D", 0),
    (20.0, -100.0, 320.0, 0.4, 0.4, "2024-05-01", 100, "N", "VIIRS", "n", "2", 290.0, float("inf"), "D", 0),
    (float("nan"), -100.0, 320.0, 0.4, 0.4, "2024-05-01", 100, "N", "VIIRS", "n", "2", 290.0, 1.0, "D", 0),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(EDGE_ROWS, S.RAW_DETECTION)


@pytest.fixture(scope="module")
def clean(raw):
    return C.clean_detections(raw)


def test_kept_rows_and_reasons(raw, clean):
    assert clean.count() == 6
    reasons = [r["reason"] for r in C.rejected_rows(raw).collect()]
    assert sorted(reasons) == sorted(
        ["missing_value"] * 4 + ["outside_box"] * 2 + ["negative_frp"] + ["missing_value"] * 3
    )
    audit = C.cleaning_audit(raw).first()
    assert (audit["rows_in"], audit["rows_kept"], audit["rows_removed"]) == (16, 6, 10)


def test_derived_columns(clean):
    rows = clean.orderBy("brightness").collect()
    by_b = {r["brightness"]: r for r in rows}
    assert [by_b[b]["hour"] for b in (300.0, 360.0, 330.0, 340.0, 310.0, 320.0)] == [0, 23, 7, 0, 12, 19]
    assert [by_b[b]["confidence_level"] for b in (300.0, 360.0, 330.0, 340.0, 310.0, 320.0)] == [1, 3, 2, 0, 0, 2]
    assert [by_b[b]["is_day"] for b in (300.0, 360.0, 330.0, 340.0, 310.0, 320.0)] == [0, 1, 1, 1, 0, None]
    assert by_b[300.0]["acq_hhmm"] == "0005" and by_b[330.0]["acq_hhmm"] == "0730"
    assert by_b[340.0]["acq_date"] == date(2024, 2, 29)


def test_model_input_drops_null_codes(clean):
    kept = sorted(r["brightness"] for r in model_input(clean).collect())
    assert kept == [300.0, 330.0, 340.0, 360.0]


def test_reports(clean):
    summary = R.overall_summary(clean).first()
    assert summary["detections"] == 6
    assert (summary["first_date"], summary["last_date"]) == (date(2023, 1, 1), date(2024, 5, 1))
    assert (summary["avg_brightness"], summary["avg_frp"], summary["max_frp"]) == (326.67, 12.0, 30.0)
    ok, why = same_rows(
        [tuple(r) for r in R.yearly_report(clean).collect()], [(2023, 2, 330.0, 15.0), (2024, 4, 325.0, 10.5)], ordered=True
    )
    assert ok, why
    dn = {r["daynight"]: (r["period"], r["detections"], r["avg_brightness"], r["avg_frp"]) for r in R.daynight_report(clean).collect()}
    assert dn == {"D": ("Day", 3, 343.33, 20.0), "N": ("Night", 2, 305.0, 2.5), "U": ("Unknown", 1, 320.0, 7.0)}
    conf = {r["confidence"]: r for r in R.confidence_report(clean).collect()}
    assert len(conf) == 5 and conf["n"]["detections"] == 2 and conf["n"]["avg_frp"] == 8.5
    assert conf["H"]["confidence_label"] == "Unknown" and conf[None]["confidence_label"] == "Unknown"
    days = [tuple(r) for r in R.top_days(clean).collect()]
    assert days[:2] == [(date(2024, 2, 29), 2, 335.0, 15.0), (date(2024, 5, 1), 2, 315.0, 6.0)]
    cells = {(r["cell_lat"], r["cell_lon"]): r for r in R.grid_hotspots(clean).collect()}
    assert len(cells) == 4
    shared = cells[(17.9, -93.3)]
    assert (shared["detections"], shared["avg_brightness"], shared["avg_frp"], shared["max_frp"]) == (2, 335.0, 15.0, 20.0)


def test_hour_check_values(spark):
    rows = [(t,) for t in (5, 730, 12345, 2460, -5, None, 2359, 60)]
    df = spark.createDataFrame(rows, "acq_time int").withColumn("latitude", F.lit(1.0))
    got = {r["acq_time"]: (r["acq_hhmm"], r["hour"], r["valid"]) for r in C.hour_check(df).collect()}
    assert got[5] == ("0005", 0, True)
    assert got[730] == ("0730", 7, True)
    assert got[12345] == ("1234", 12, False)
    assert got[2460] == ("2460", 24, False)
    assert got[-5] == ("00-5", 0, False)
    assert got[None] == (None, None, False)
    assert got[60] == ("0060", 0, False)


def test_strict_mode_raises_on_bad_date(spark):
    bad = list(EDGE_ROWS[0])
    bad[5] = "2024-02-30"
    df = spark.createDataFrame([tuple(bad)], S.RAW_DETECTION)
    assert C.clean_detections(df).first()["acq_date"] is None
    with pytest.raises(Exception):
        C.clean_detections(df, strict=True).collect()


def test_empty_input_summary(spark):
    empty = C.clean_detections(spark.createDataFrame([], S.RAW_DETECTION))
    row = R.overall_summary(empty).first()
    assert row["detections"] == 0 and row["avg_frp"] is None and row["first_date"] is None


def test_frp_histogram_edges(spark):
    values = [0.0, 0.99, 1.0, 1.99, 2.0, 4.0, 7.99, 8.0, 1024.0]
    df = spark.createDataFrame([(v, 1) for v in values], "frp double, is_day int")
    bins = {r["bin"]: r["detections"] for r in R.frp_histogram(df).collect()}
    assert bins == {0: 2, 1: 2, 2: 1, 3: 2, 4: 1, 11: 1}
    assert all(not math.isnan(r["day_share"]) for r in R.frp_histogram(df).collect())
