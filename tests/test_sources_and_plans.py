"""Raw CSV reading, SQL over a view, previews, partitioning invariance and plan shapes."""

from __future__ import annotations

import pytest

from comparison import same_rows
from firelens import jobs
from firelens.operators import clean as C
from firelens.operators import reports as R
from firelens.operators import spacetime as ST
from firelens.sources.tables import read_detections, read_detections_csv
from firelens.sources.views import preview, sql_over


def test_raw_csv_binds_by_header_name(spark, tmp_path):
    # Made-up CSV file: shuffled header, an extra column, a missing column and a bad number.
    path = tmp_path / "raw.csv"
    path.write_text(
        "frp,longitude,latitude,extra,brightness,acq_date,acq_time,confidence,daynight\n"
        "7.5,-100.0,20.0,x,330.0,2024-05-01,730,n,D\n"
        "oops,-100.0,20.0,x,330.0,2024-05-01,730,n,D\n"
    )
    df = read_detections_csv(spark, str(path))
    rows = df.collect()
    assert df.columns[:3] == ["latitude", "longitude", "brightness"]
    assert (rows[0]["latitude"], rows[0]["longitude"], rows[0]["frp"], rows[0]["acq_time"]) == (20.0, -100.0, 7.5, 730)
    assert rows[0]["scan"] is None and rows[1]["frp"] is None
    assert C.clean_detections(df).count() == 1
    with pytest.raises(Exception):
        read_detections_csv(spark, str(path), strict=True).collect()


def test_sql_over_view_matches_operator(spark, sf001):
    clean = jobs.clean_rows(spark, sf001)
    by_sql = sql_over(clean, "SELECT year, count(*) AS detections FROM clean_detections GROUP BY year")
    by_df = R.yearly_report(clean).select("year", "detections")
    ok, why = same_rows([tuple(r) for r in by_sql.collect()], [tuple(r) for r in by_df.collect()])
    assert ok, why


def test_ordered_preview_is_repeatable(spark, sf001):
    clean = jobs.clean_rows(spark, sf001)
    order = ["acq_date", "acq_time", "latitude", "longitude"]
    a = preview(clean.repartition(5), ["acq_time", "acq_hhmm", "hour"], 10, order).collect()
    b = preview(clean.repartition(2), ["acq_time", "acq_hhmm", "hour"], 10, order).collect()
    assert a == b and len(a) == 10


@pytest.mark.parametrize(
    "build",
    [R.overall_summary, R.monthly_report, R.grid_hotspots, R.top_days, R.hotspots_by_year, ST.cell_persistence, ST.rolling_daily_counts],
)
def test_results_do_not_depend_on_partitioning(spark, sf01, build):
    clean = jobs.clean_rows(spark, sf01)
    a = [tuple(r) for r in build(clean).collect()]
    b = [tuple(r) for r in build(clean.repartition(13, "frp")).collect()]
    ok, why = same_rows(a, b)
    assert ok, why


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["overall_summary", "yearly_report", "monthly_report", "daynight_report", "confidence_report", "top_days",
     "grid_hotspots", "hotspots_by_year", "cell_persistence", "dedupe_detections", "rejected_rows", "csv_landing_ingest"],
)
def test_report_plans_stay_on_the_jvm(spark, sf01, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_cleaning_filters_reach_the_scan(spark, sf01):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(R.grid_hotspots(C.clean_detections(read_detections(spark, sf01))))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(latitude)" in plan
    assert "GreaterThanOrEqual(frp,0.0)" in plan
    assert "ReadSchema: struct<latitude:double,longitude:double,brightness:double,frp:double>" in plan


def test_top_k_plans_as_bounded_sort(spark, sf01):
    plan = _plan(jobs.grid_hotspots(spark, sf01))
    assert "TakeOrderedAndProject" in plan
