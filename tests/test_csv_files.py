"""CSV files and reports with awkward contents. All rows are made up, with line breaks and header words in odd places."""

from __future__ import annotations

from firelens import jobs
from firelens import schema as S
from firelens.plans import workflow as WF
from firelens.sources.reports import count_rows, read_report, write_report
from firelens.sources.tables import read_detections_csv

HEADER = "latitude,longitude,brightness,acq_date,acq_time,frp,version\n"
TEXTS = ["a\nb", "a\r\nb", 'say "so"', "back\\slash", "end\\", '"', " , ", "\n", None]


def test_reports_keep_line_breaks_and_quotes(spark, tmp_path):
    rows = [(text, i) for i, text in enumerate(TEXTS)]
    written = spark.createDataFrame(rows, "code string, n int")
    assert write_report(written, str(tmp_path), "codes") == len(rows)
    assert [tuple(row) for row in read_report(spark, str(tmp_path), "codes", written.schema).collect()] == rows
    write_report(written.limit(0), str(tmp_path), "none")
    assert count_rows(spark, str(tmp_path), ["codes", "none"]) == {"codes": len(rows), "none": 0}


def test_published_counts_are_rows_not_lines(spark, tmp_path):
    codes = spark.createDataFrame([("N\nN", "Unknown", 1, 2.0, 3.0), ("D", "Day", 4, 5.0, 6.0)], S.REPORT_SCHEMAS["daynight_report"])
    write_report(codes, str(tmp_path / "reports"), "daynight_report")
    status = {row.name: (row.status, row.rows) for row in WF.publish_final(spark, str(tmp_path)).collect()}
    assert status.pop("daynight_report") == ("published", 2)
    assert set(status.values()) == {("missing", None)}


def test_each_file_is_read_once_by_its_first_line(spark, tmp_path):
    row = "20.0,-100.0,330.0,2024-05-01,730,7.5,"
    (tmp_path / "a.csv").write_text(HEADER + row + "latitude and longitude checked\n" + row + "2\n")
    (tmp_path / "b.csv").write_text("frp,latitude,longitude,brightness\r\n1.5,21.0,-101.0,300.0\r\n")
    (tmp_path / "c.csv").write_text("latitude,frp\n22.0,9.0\n")  # no longitude: read, and dropped by cleaning
    (tmp_path / "d.csv").write_text("")
    rows = read_detections_csv(spark, str(tmp_path)).select("latitude", "longitude", "frp", "version").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(20.0, -100.0, 7.5, "latitude and longitude checked"), (20.0, -100.0, 7.5, "2"), (21.0, -101.0, 1.5, None), (22.0, None, 9.0, None)], key=str
    )
    clean = jobs.load_csv_files(spark, str(tmp_path))
    assert clean.columns == S.CLEAN_DETECTION.fieldNames() and clean.count() == 3
