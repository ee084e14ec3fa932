"""Jobs over landing files, zones and columns, feeds of many files, and edge cases of values. Bad values are made up."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from comparison import same_rows

from firelens import jobs
from firelens import schema as S
from firelens.functions.rounding import mean_parts, mean_value
from firelens.functions.timeparts import parse_date
from firelens.operators import clean as C
from firelens.operators import feed as FD
from firelens.operators import landing as L
from firelens.operators.sampling import sample_exact
from firelens.sources.reports import read_report, write_report
from firelens.sources.tables import read_detections, read_detections_csv, read_table
from firelens.streaming import feed_ingest as FI
from firelens.streaming import monitors as MO


@pytest.fixture(scope="module")
def feed_in_parts(spark, sf001, tmp_path_factory):
    """The table folder with the feed as three part files, dealt out at random, so deliveries are mixed."""
    folder = tmp_path_factory.mktemp("tables")
    read_table(spark, sf001, "nrt_detections").repartition(3).write.parquet(str(folder / "nrt_detections.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [jobs.nrt_stream_ingest, jobs.stream_daily_counts])
def test_feeds_of_many_files_give_the_same(spark, sf001, feed_in_parts, job):
    one, many = ([tuple(r) for r in job(spark, folder).collect()] for folder in (sf001, feed_in_parts))
    ok, why = same_rows(many, one)
    assert one and ok, why


def test_deliveries_in_reverse_order(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "nrt_detections")
    middle = sorted(r[0] for r in feed.select("received_at").collect())[feed.count() // 2]
    table, counts = str(tmp_path / "table"), str(tmp_path / "counts")
    for i, part in enumerate([feed.where(feed.received_at > middle), feed.where(feed.received_at <= middle)]):
        part.write.parquet(str(tmp_path / "in" / f"late-{i}"))
        FI.run_feed_ingest(spark, FI.feed_stream(spark, str(tmp_path / "in" / "*")), table, str(tmp_path / "ck"))
        MO.start_daily_counts(FI.table_stream(spark, table), table, counts, str(tmp_path / "ck-counts")).awaitTermination()
    expected = FD.feed_table(feed)
    columns = ["batch_id", "received_at", *S.IDENTITY]
    ok, why = same_rows(*([tuple(r) for r in rows.select(*columns).collect()] for rows in (FI.read_stored(spark, table), expected)))
    assert ok, why
    daily = MO.daily_counts(FD.clean_feed(expected))
    ok, why = same_rows(*([tuple(r) for r in rows.collect()] for rows in (MO.read_daily_counts(spark, counts), daily)))
    assert ok, why


def test_blanks_stay_in_reports(spark, tmp_path):
    rows = [(" D", 1), ("n ", 2), ("n", 3)]
    write_report(spark.createDataFrame(rows, "code string, n int"), str(tmp_path), "codes")
    back = read_report(spark, str(tmp_path), "codes", spark.createDataFrame(rows, "code string, n int").schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_line_breaks_are_part_of_a_value(spark):
    dates = spark.createDataFrame([("2024-05-01",), ("2024-05-01\n",), ("2024-02-30",)], "acq_date string")
    assert [r[0] is not None for r in dates.select(parse_date("acq_date")).collect()] == [True, False, False]
    header = ",".join(S.RAW_COLUMNS)
    good = "20.1,-100.2,330.5,0.4,0.4,2024-05-01,512,N,VIIRS,n,2,290.1,5.5,D,0"
    lines = spark.createDataFrame([(1, 1, header), (1, 2, good + "\r"), (1, 3, good + "\r\r"), (1, 4, good + "\n")], S.LANDING_LINE)
    assert [r["line_no"] for r in L.landing_rows(lines).collect()] == [2]
    assert sorted(r["line_no"] for r in L.landing_quarantine(lines).collect()) == [3, 4]


def test_means_of_huge_values(spark):
    rows = spark.createDataFrame([("a", 1e31), ("a", 1.0), ("b", 0.125), ("b", None), ("c", None)], "k string, x double")
    found = dict(map(tuple, rows.groupBy("k").agg(*mean_parts("m", "x")).select("k", mean_value("m", 2)).collect()))
    assert math.isclose(found["a"], 5e30) and found["b"] == 0.13 and found["c"] is None


def test_sample_tells_nulls_apart(spark):
    rows = [(i, None) for i in range(500)] + [(None, i) for i in range(500)]
    drawn = Counter(map(tuple, sample_exact(spark.createDataFrame(rows, "a int, b int"), 900).collect()))
    assert sum(drawn.values()) == 900 and max(drawn.values()) == 1


def test_csv_files_with_different_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("latitude,longitude,frp\n20.5,-100.25,5\n")
    (tmp_path / "b.csv").write_text("frp,source,longitude,latitude\n7,x,-99.5,21.5\n")
    rows = read_detections_csv(spark, str(tmp_path)).select("latitude", "longitude", "frp").collect()
    assert sorted(map(tuple, rows)) == [(20.5, -100.25, 5.0), (21.5, -99.5, 7.0)]


def test_landing_to_clean_keeps_what_cleaning_keeps(spark, sf001):
    parsed = L.landing_rows(read_table(spark, sf001, "landing_lines")).select(*S.RAW_COLUMNS)
    ok, why = same_rows(*([tuple(r) for r in rows.collect()] for rows in (jobs.landing_to_clean(spark, sf001), C.clean_detections(parsed))))
    assert ok, why


def test_column_profile_equals_a_plain_count(spark, odd):
    columns = defaultdict(list)
    for row in read_detections(spark, odd).collect():
        for name, value in row.asDict().items():
            columns[name].append(value)
    for row in jobs.raw_column_profile(spark, odd).collect():
        values = [v for v in columns.pop(row["column_name"]) if v is not None]
        finite = [v for v in values if not isinstance(v, float) or math.isfinite(v)]
        numeric = bool(finite) and not isinstance(finite[0], str)
        assert row["non_finite"] == len(values) - len(finite) and row["distinct_values"] == len(set(finite))
        assert (row["min_value"], row["max_value"]) == ((min(finite), max(finite)) if numeric else (None, None))
    assert not columns


def test_zones_and_default_query_cover_every_row(spark, sf001):
    clean = jobs.clean_rows(spark, sf001).count()
    zones = jobs.zone_risk_tiers(spark, sf001).collect()
    assert sum(r["detections"] for r in zones) == clean
    assert len({(r["cluster"], r["risk"]) for r in zones}) == len({r["cluster"] for r in zones}) == 3
    assert sum(r["detections"] for r in jobs.sql_over_clean(spark, sf001).collect()) == clean
    assert jobs.sql_over_clean(spark, sf001, "SELECT count(*) AS n FROM clean_detections").first()["n"] == clean


def test_coverage_statuses(spark, sf001):
    rows = jobs.feed_coverage_gaps(spark, sf001).orderBy("acq_date").collect()
    feed, archive = (sum(r[c] for r in rows) for c in ("feed_rows", "archive_rows"))
    for r in rows:
        low = 2 * r["feed_rows"] * archive < r["archive_rows"] * feed
        assert r["status"] == ("missing" if r["feed_rows"] == 0 else "low" if low else "ok")
    assert rows[0]["status"] != "missing" and rows[-1]["status"] != "missing"
    assert (rows[-1]["acq_date"] - rows[0]["acq_date"]).days == len(rows) - 1


def test_cluster_profile_equals_a_plain_recount(spark, sf001):
    points = jobs.risk_points(spark, sf001).collect()
    groups = defaultdict(list)
    for p in points:
        groups[p["cluster"]].append(p)
    profile = {r["cluster"]: r.asDict() for r in jobs.risk_profile(spark, sf001).collect()}
    assert profile.keys() == groups.keys()
    for cluster, own in groups.items():
        assert {p["risk"] for p in own} == {profile[cluster]["risk"]}
        assert len(own) in profile[cluster].values()
        assert max(p["frp"] for p in own) in profile[cluster].values()
