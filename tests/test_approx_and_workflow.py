"""Error bounds of the approximate summaries, and the written workflow steps."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from comparison import same_rows
from firelens import jobs
from firelens.operators import approx as AP
from firelens.operators import reports as R
from firelens.plans import tables as TB
from firelens.plans import workflow as WF
from firelens.sources.reports import read_report, write_report
from firelens.sources.tables import read_detections, read_table


@pytest.fixture(scope="module")
def clean(spark, sf01):
    return jobs.clean_rows(spark, sf01)


def test_distinct_cells_within_ten_percent(clean):
    exact = {
        (r["year"], r["month"]): (r["n"], r["cells"])
        for r in clean.filter(F.col("acq_date").isNotNull())
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.round("latitude", 1), F.round("longitude", 1)).alias("cells"))
        .collect()
    }
    got = {(r["year"], r["month"]): (r["detections"], r["distinct_cells"]) for r in AP.approx_distinct_cells(clean).collect()}
    assert set(got) == set(exact)
    for key, (n, cells) in exact.items():
        assert got[key][0] == n
        assert abs(got[key][1] - cells) <= 0.1 * cells


def test_quantiles_within_rank_error(clean):
    values = {}
    for r in clean.filter(F.col("acq_date").isNotNull()).select("year", "frp").collect():
        values.setdefault(r["year"], []).append(r["frp"])
    for r in AP.frp_quantiles(clean).collect():
        vals = sorted(values[r["year"]])
        n = len(vals)
        assert r["detections"] == n
        for q, v in ((0.5, r["p50_frp"]), (0.9, r["p90_frp"]), (0.99, r["p99_frp"])):
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_hotspots_bounds(clean):
    counts = Counter(
        (r["a"], r["b"]) for r in clean.select(F.round("latitude", 1).alias("a"), F.round("longitude", 1).alias("b")).collect()
    )
    n = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    t = ranked[29] if len(ranked) >= 30 else 0
    got = AP.approx_hotspots(clean, counters=200).collect()
    assert len(got) <= 30
    returned = {(r["cell_lat"], r["cell_lon"]) for r in got}
    for r in got:
        c = counts[(r["cell_lat"], r["cell_lon"])]
        assert abs(r["detections"] - c) <= 0.001 * n + n / 201
        assert c >= t - 0.002 * n - n / 201
    for cell, c in counts.items():
        if c > t + 0.002 * n + n / 201:
            assert cell in returned


def test_report_round_trip(spark, clean, tmp_path):
    root = str(tmp_path / "reports")
    hot = R.grid_hotspots(clean)
    write_report(hot, root, "grid_hotspots")
    write_report(hot, root, "grid_hotspots")  # a rerun replaces the file
    back = read_report(spark, root, "grid_hotspots")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in hot.schema]
    ok, why = same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in hot.collect()], ordered=True)
    assert ok, why
    with pytest.raises(FileNotFoundError):
        read_report(spark, root, "top_days")


def test_final_export_reports_missing_results(spark, clean, tmp_path):
    root = str(tmp_path / "run")
    WF.export_exploratory_reports(clean, root)
    status = {r["name"]: (r["status"], r["rows"]) for r in WF.publish_final(spark, root).collect()}
    assert status["risk_points"] == ("missing", None)
    assert status["overall_summary"] == ("published", 1)
    assert status["grid_hotspots"] == ("published", 30)


def test_partitioned_write_replaces_only_feed_months(spark, sf001, tmp_path):
    path = str(tmp_path / "by_month")
    archive = jobs.clean_rows(spark, sf001)
    TB.write_partitioned(archive, path, "archive")
    feed = read_table(spark, sf001, "nrt_detections").drop("batch_id", "received_at")
    from firelens.operators.clean import clean_detections

    feed_clean = clean_detections(feed)
    TB.write_partitioned(feed_clean, path, "feed")
    summary = {(r["year"], r["month"]): (r["rows"], r["source"]) for r in TB.partition_summary(spark, path).collect()}
    feed_months = Counter((r["year"], r["month"]) for r in feed_clean.select("year", "month").collect())
    arch_months = Counter((r["year"], r["month"]) for r in archive.select("year", "month").collect())
    for key, n in feed_months.items():
        assert summary[key] == (n, "feed")
    for key, n in arch_months.items():
        if key not in feed_months:
            assert summary[key] == (n, "archive")


def test_end_to_end_rerun_gives_same_counts(spark, sf001, tmp_path):
    root = str(tmp_path / "all")
    raw, palette = read_detections(spark, sf001), read_table(spark, sf001, "tier_palette")
    first = sorted(tuple(r) for r in WF.run_all(raw, palette, root).collect())
    second = sorted(tuple(r) for r in WF.run_all(raw, palette, root).collect())
    assert first == second
    counts = dict(first)
    assert counts["raw"] >= counts["clean"] >= counts["model_input"] >= counts["sample"]
    assert WF.dashboard_dataset(spark, root, "headline").count() == 1
    assert WF.dashboard_dataset(spark, root, "map_points").count() == counts["sample"]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_grouping_sets_reports_equal_single_reports(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    clean = jobs.clean_rows(spark, tables_dir)
    frames = R.exploratory_from_groups(R.report_groups(clean))
    for name, frame in frames.items():
        single = getattr(jobs, name)(spark, tables_dir)
        ordered = name not in ("top_days", "grid_hotspots")
        ok, why = same_rows([tuple(r) for r in frame.collect()], [tuple(r) for r in single.collect()], ordered=ordered)
        assert ok, f"{name}: {why}"


def test_grouping_sets_overall_on_empty_input(spark):
    from firelens import schema as S
    from firelens.operators.clean import clean_detections

    empty = clean_detections(spark.createDataFrame([], S.RAW_DETECTION))
    row = R.exploratory_from_groups(R.report_groups(empty))["overall_summary"].collect()
    assert len(row) == 1 and row[0]["detections"] == 0
