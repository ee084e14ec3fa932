"""Nearest heat sources, new fires, daily updates and forecasts against plain Python. All detections are made up."""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter, defaultdict

import pytest
from comparison import same_rows
from pyspark.sql import functions as F

from firelens import schema as S
from firelens.operators import clean as C
from firelens.operators import feed as FD
from firelens.operators import nearest
from firelens.plans import daily_update, forecast
from firelens.streaming import feed_ingest, fire_starts

DAY = datetime.date(2024, 5, 1)


def _km(a, b):
    la, lo, other_la, other_lo = map(math.radians, (*a, *b))
    h = math.sin((other_la - la) / 2) ** 2 + math.cos(la) * math.cos(other_la) * math.sin((other_lo - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_nearest_places_equal_a_look_at_all(spark):
    rng = random.Random(8)
    places = [(rng.uniform(-80, 80), rng.uniform(-180, 180), rng.randint(1, 3)) for _ in range(150)]
    places += [(20 + rng.randrange(300) / 1e5, -100 + rng.randrange(300) / 1e5, 2) for _ in range(300)]  # one busy site
    places += [(10.0, 20.0, 3), (10.0, 20.0, 1), (0.0, 179.99, 2), (5.0, 50.0, 3), (5.0, 52.0, 2)] * 2
    own = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)] + [(10.0, 20.0), (0.0, -179.99), (5.0, 51.0), (90.0, 0.0)]
    own += [(20 + rng.randrange(300) / 1e5, -100 + rng.randrange(300) / 1e5) for _ in range(150)]
    expected = []
    for at in set(own):
        near = [(round(_km(at, place[:2]), 6), place[2]) for place in places]
        expected.append((*at, *min(near)))
    positions = spark.createDataFrame(own + own[:9], "latitude double, longitude double")
    known = spark.createDataFrame(places, "latitude double, longitude double, kind int")
    found = nearest.nearest_places(positions, known, "kind").withColumn("distance_km", F.round("distance_km", 6))
    ok, why = same_rows([tuple(row) for row in found.collect()], expected, tol=2e-6)
    assert ok, why
    assert nearest.nearest_places(positions, known.limit(0), "kind").collect() == []


def test_rows_of_split_cells_stay_where_they_are(spark, capsys):
    places = nearest._on_sphere(spark.range(500).selectExpr("id % 25 + 0.5 as latitude", "id / 9 as longitude"))
    pairs = nearest._near_cells(None, nearest._cells(places, "own", 3, None), nearest._cells(places, "place", 3, None)).checkpoint()
    nearest._near_cells(pairs, nearest._cells(places, "own", 6, 3), nearest._cells(places, "place", 6, 3)).explain()
    plan = capsys.readouterr().out
    window, join = plan.index("Window"), plan.index("Join")
    assert window < join and "Exchange" not in plan[window:join]


def _raw(spark, rows, feed: bool):
    """Raw detections from (batch, received, date, time, latitude, longitude, frp)."""
    fields = S.FEED_DETECTION if feed else S.RAW_DETECTION
    given = []
    for batch, received, date, time, lat, lon, frp in rows:
        row = dict.fromkeys(fields.fieldNames()) | {"latitude": lat, "longitude": lon, "brightness": 300.0, "frp": frp, "acq_date": date}
        row |= {"acq_time": time, "satellite": "N", "confidence": "n", "daynight": "D", "type": 0} | ({"batch_id": batch, "received_at": received} if feed else {})
        given.append(tuple(row[name] for name in fields.fieldNames()))
    return spark.createDataFrame(given, fields)


@pytest.fixture(scope="module")
def deliveries():
    """Feed rows with late, repeated and unusable ones, and archive rows that share some of their detections."""
    rng = random.Random(3)
    rows = []
    for i in range(700):
        day = DAY + datetime.timedelta(rng.randrange(90))
        late = rng.choice([0, 0, 0, 1, 2, 50])
        received = datetime.datetime.combine(day, datetime.time(23, 30)) + datetime.timedelta(days=late, minutes=rng.randrange(50))
        spot = rng.randrange(25)
        text = str(day) if i % 50 else None
        rows.append((i % 97, received, text, rng.choice([5, 1200]), 20.0 + spot / 10, -100.0, 5.0 if i % 23 else -1.0))
    again = [(batch, received + datetime.timedelta(days=rng.randrange(3)), *rest) for batch, received, *rest in rows[::9]]
    old = [(0, None, str(DAY - datetime.timedelta(rng.randrange(1, 70))), 5, 20.0 + rng.randrange(25) / 10, -100.0, 1.0) for _ in range(12)]
    return rows + again + again[:5], old + rows[::11]


def test_new_fires_follow_late_rows(spark, deliveries, tmp_path):
    feed, archive = deliveries
    source, table, days, out = (str(tmp_path / name) for name in ("source", "table", "days", "starts"))
    fire_starts.burning_days(C.clean_detections(_raw(spark, archive, feed=False))).write.parquet(days)
    sizes = []
    for part in range(3):  # deliveries in an arbitrary order, each followed by an update
        _raw(spark, feed[part::3], feed=True).coalesce(1).write.mode("append").parquet(source)
        feed_ingest.run_feed_ingest(spark, feed_ingest.feed_stream(spark, source), table, str(tmp_path / "ingest"))
        fire_starts.start_fire_starts(feed_ingest.table_stream(spark, table), table, days, out, str(tmp_path / "follow")).awaitTermination()
        sizes.append({tuple(row)[:3] for row in fire_starts.read_starts(spark, out).collect()})

    first, seen = {}, defaultdict(set)
    for batch, received, date, time, lat, _, frp in feed:
        if date and frp >= 0:
            first[date, time, lat] = min(first.get((date, time, lat), received), received)
    counts, arrival = Counter(), {}
    for (date, _, lat), received in first.items():
        key = round(lat, 1), datetime.date.fromisoformat(date)
        counts[key] += 1
        arrival[key] = min(arrival.get(key, received), received)
        seen[key[0]].add(key[1])
    for _, _, date, _, lat, _, frp in archive:
        if date and frp >= 0:
            seen[round(lat, 1)].add(datetime.date.fromisoformat(date))
    expected = []
    for (lat, day), n in counts.items():
        before = max((other for other in seen[lat] if other < day), default=None)
        if before is None or (day - before).days > 30:
            expected.append((day, lat, -100.0, before, n, arrival[lat, day]))
    ok, why = same_rows([tuple(row) for row in fire_starts.read_starts(spark, out).collect()], expected)
    assert ok and expected, why
    assert sizes[0] - sizes[2], "a late row must withdraw a start"


def test_daily_update_is_the_same_in_one_pass_day_by_day_and_after_a_stop(spark, deliveries, tmp_path):
    feed_rows, archive_rows = deliveries
    feed, archive = _raw(spark, feed_rows, feed=True), _raw(spark, archive_rows, feed=False)
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    account = sorted(map(tuple, daily_update.update(feed, archive, whole).collect()))

    daily_update.update(feed, archive, parts, until=DAY + datetime.timedelta(20))
    with pytest.MonkeyPatch.context() as patch:  # a run that stops after it has stored its rows
        patch.setattr(daily_update.WF, "export_exploratory_reports", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily_update.update(feed, archive, parts, until=DAY + datetime.timedelta(60))
    daily_update.update(feed, archive, parts, until=DAY + datetime.timedelta(40))
    daily_update.update(feed, archive, parts)
    assert sorted(map(tuple, daily_update.update(feed, archive, parts).collect())) == account

    known, archived, fates = set(), {row[2:6] for row in archive_rows if row[6] >= 0}, defaultdict(Counter)
    for row in sorted(feed_rows, key=lambda row: row[1]):
        identity = row[2:6]
        fate = "rejected" if row[6] < 0 else "resent" if identity in known else "superseded" if identity in archived else "inserted"
        fates[row[1].date()][fate] += 1
        known |= {identity} if row[6] >= 0 else set()
    table, expected = sum(row[6] >= 0 for row in archive_rows), []
    for day, n in sorted(fates.items()):
        table += n["inserted"]
        expected.append((day, n.total(), n["rejected"], n["resent"], n["superseded"], n["inserted"], table))
    assert account == expected
    merged = FD.merge_feed_into_archive(C.valid_rows(archive), FD.feed_table(feed))
    for root in (whole, parts):
        stored = daily_update.merged_table(spark, root)
        assert stored.exceptAll(merged).isEmpty() and merged.exceptAll(stored).isEmpty()
    assert spark.read.parquet(f"{parts}/rejected").count() == sum(row[2] for row in account)


def test_forecasts_learn_seasons_and_use_no_later_rows(spark, tmp_path):
    rng = random.Random(4)
    rows = []
    for cell in range(90):
        for at in range(2022 * 12, 2025 * 12 - 3):
            season = 0.8 if at % 12 in (3, 4) else 0.1
            if rng.random() < season * (0.1, 0.4, 1.2)[cell % 3]:
                rows.append((datetime.date(at // 12, at % 12 + 1, rng.randint(1, 28)), 20.0 + cell / 10, -100.0))
    clean = spark.createDataFrame(rows, "acq_date date, latitude double, longitude double")
    found = forecast.monthly_fire_forecast(clean, str(tmp_path / "all")).collect()
    burned = {(row[0].year, row[0].month, round(row[1], 1)) for row in rows}
    cells = {round(row[1], 1) for row in rows if row[0].year < 2024}
    last = max(row[0] for row in rows)
    assert {(row.month, row.cell_lat) for row in found} == {(month, cell) for month in range(1, last.month + 1) for cell in cells}
    assert all(row.burned == ((2024, row.month, row.cell_lat) in burned) and 0 <= row.probability <= 1 for row in found)
    share = {month: sum((2023, month, cell) in burned for cell in cells) / len(cells) for month in range(1, 13)}
    error = sum((row.probability - row.burned) ** 2 for row in found)
    assert error <= 0.95 * sum((share[row.month] - row.burned) ** 2 for row in found)
    following = spark.read.parquet(str(tmp_path / "all" / "next_month"))
    assert {(row.year, row.month) for row in following.collect()} == {(2024, last.month + 1)}

    early = forecast.monthly_fire_forecast(clean.where("acq_date < '2024-05-01'"), str(tmp_path / "early")).collect()
    later = {(row.month, row.cell_lat): row.probability for row in found}
    assert early and all(abs(later[row.month, row.cell_lat] - row.probability) < 1e-9 for row in early)
    assert forecast.monthly_fire_forecast(clean.where("year(acq_date) = 2022"), str(tmp_path / "one")).collect() == []
    assert forecast.monthly_fire_forecast(clean.limit(0), str(tmp_path / "none")).collect() == []
    short = forecast.monthly_fire_forecast(clean.where("acq_date >= '2023-12-01'"), str(tmp_path / "short")).collect()
    assert {row.probability for row in short} == {0.5}
