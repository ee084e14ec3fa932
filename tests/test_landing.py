"""CSV landing lines: header binding, quarantine, and the incremental restartable ingest."""

from __future__ import annotations

import re

from comparison import same_rows
from firelens import schema as S
from firelens.operators import landing as L
from firelens.plans import landing_ingest as LI
from firelens.sources.tables import read_table

HEADER = ",".join(S.RAW_COLUMNS)
SHUFFLED = "type,frp,latitude,longitude,brightness,scan,track,acq_date,acq_time,satellite,instrument,confidence,version,bright_t31,daynight,source"

# Made-up delivered files: a byte-order mark, carriage returns, a blank line,
# junk text, a truncated line, a bad number and a shuffled header with an extra column.
LINES = [
    (1, 1, "﻿" + HEADER + "\r"),
    (1, 2, "20.5,-100.25,330.1,0.4,0.5,2024-05-01,5,N,VIIRS,n,2,290.0,7.25,D,0\r"),
    (1, 3, "\r"),
    (1, 4, "just some text, not data"),
    (1, 5, "20.5,-100.25,oops,0.4,0.5,2024-05-01,5,N,VIIRS,n,2,290.0,7.25,D,0"),
    (1, 6, "20.5,-100.25,330.1,0.4,0.5,2024-05-01,5,N,VIIRS,n,2,290.0,7.25,D"),
    (1, 7, "-20.5,,330,0.4,0.5,bad-date,,N,VIIRS,,2,290.0,-1,D,"),
    (2, 1, SHUFFLED),
    (2, 2, "2,3.5,18.4,-92.7,340.0,0.4,0.4,2023-04-02,1830,N,VIIRS,h,2,295.0,D,extra"),
    (2, 3, "2,1.5e3,18.4,-92.7,340.0,0.4,0.4,2023-04-02,1830,N,VIIRS,h,2,295.0,D,extra"),
    (2, 4, "2,Infinity,18.4,-92.7,340.0,0.4,0.4,2023-04-02,1830,N,VIIRS,h,2,295.0,D,extra"),
    (2, 5, "99999999999,1,18.4,-92.7,340.0,0.4,0.4,2023-04-02,1830,N,VIIRS,h,2,295.0,D,extra"),
]


def test_parse_small_files(spark):
    lines = spark.createDataFrame(LINES, S.LANDING_LINE)
    rows, bad = L.parse_lines(lines)
    got = {(r["file_id"], r["line_no"]): r for r in rows.collect()}
    assert sorted(got) == [(1, 2), (1, 7), (2, 2)]
    first = got[(1, 2)]
    assert (first["latitude"], first["frp"], first["acq_time"], first["daynight"], first["type"]) == (20.5, 7.25, 5, "D", 0)
    odd = got[(1, 7)]
    assert odd["longitude"] is None and odd["acq_time"] is None and odd["confidence"] is None and odd["frp"] == -1.0
    assert odd["acq_date"] == "bad-date"
    moved = got[(2, 2)]
    assert (moved["latitude"], moved["longitude"], moved["frp"], moved["type"]) == (18.4, -92.7, 3.5, 2)
    assert sorted((r["file_id"], r["line_no"]) for r in bad.collect()) == [(1, 4), (1, 5), (1, 6), (2, 3), (2, 4), (2, 5)]


def _brute_parse(records):
    """A plain-Python reading of the same rules, line by line."""
    headers, good, bad = {}, {}, set()
    for fid, no, line in records:
        if no == 1:
            headers[fid] = re.sub("^﻿", "", re.sub("\r$", "", line)).split(",")
    number = re.compile(r"-?[0-9]+(\.[0-9]+)?")
    integer = re.compile(r"-?[0-9]+")
    for fid, no, line in records:
        text = re.sub("\r$", "", line)
        if no == 1 or text == "":
            continue
        names, fields = headers.get(fid), text.split(",")
        if names is None or len(fields) != len(names):
            bad.add((fid, no))
            continue
        value = {c: (fields[names.index(c)] if c in names else "") or None for c in S.RAW_COLUMNS}
        ok = all(value[c] is None or number.fullmatch(value[c]) for c in S.DOUBLE_COLUMNS) and all(
            value[c] is None or (integer.fullmatch(value[c]) and -(2**31) <= int(value[c]) < 2**31) for c in S.INT_COLUMNS
        )
        if ok:
            good[(fid, no)] = value
        else:
            bad.add((fid, no))
    return good, bad


def test_parse_matches_plain_python_on_odd_table(spark, odd):
    lines = read_table(spark, odd, "landing_lines")
    records = [tuple(r) for r in lines.collect()]
    good, bad = _brute_parse(records)
    rows, quarantine = L.parse_lines(lines)
    got = {(r["file_id"], r["line_no"]): r for r in rows.collect()}
    assert set(got) == set(good)
    assert {(r["file_id"], r["line_no"]) for r in quarantine.collect()} == bad
    for key, value in good.items():
        row = got[key]
        for c in S.RAW_COLUMNS:
            expected = value[c]
            if expected is not None and c in S.DOUBLE_COLUMNS:
                expected = float(expected)
            elif expected is not None and c in S.INT_COLUMNS:
                expected = int(expected)
            assert row[c] == expected, (key, c)


def test_incremental_ingest_survives_a_stop(spark, odd, tmp_path):
    lines = read_table(spark, odd, "landing_lines")
    target = str(tmp_path / "landing")
    first = LI.ingest_landing(spark, lines, target, files_per_batch=3, max_batches=1).count()
    # A stopped run: one batch written without its record entry is ignored and redone.
    pending = lines.select("file_id").distinct().orderBy("file_id").collect()[3:6]
    subset = lines.join(spark.createDataFrame([(r[0],) for r in pending], "file_id long"), "file_id", "left_semi")
    L.parse_lines(subset)[0].write.parquet(str(tmp_path / "landing" / "rows" / "attempt=abandoned"))
    final = LI.ingest_landing(spark, lines, target)
    expected, expected_bad = L.parse_lines(lines)
    ok, why = same_rows([tuple(r) for r in final.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why
    assert 0 < first < final.count()
    quarantined = LI.target_quarantine(spark, target)
    ok, why = same_rows([tuple(r) for r in quarantined.collect()], [tuple(r) for r in expected_bad.collect()])
    assert ok, why
    # Running again loads nothing new.
    assert LI.ingest_increment(spark, lines, target) == 0
