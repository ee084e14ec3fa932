"""Fire events, dense cells and drifting clusters against plain Python. All detections are made up."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from comparison import same_rows

from firelens import schema as S
from firelens.operators import density, events
from firelens.operators.cluster import Z_COLUMNS
from firelens.plans import drift
from firelens.plans.risk_model import RiskModel

DAY = datetime.date(2024, 2, 27)


def _clean(spark, rows):
    names = ["acq_date", "latitude", "longitude", "frp", "type"]
    return spark.createDataFrame(rows, "acq_date date, latitude double, longitude double, frp double, type int").select(*names)


def test_events_equal_a_search_from_spot_to_spot(spark):
    rng = random.Random(2)
    rows = [(DAY + datetime.timedelta(rng.randrange(12)), 20 + rng.randrange(250) / 1000, -100 - rng.randrange(250) / 1000, rng.random(), 0) for _ in range(1500)]
    rows += [(DAY + datetime.timedelta(i), 30.0, -90.0, 1.0, 0) for i in range(300)]  # a long chain of one place
    rows += [(DAY, 15.005 + i / 100, -86.0, 2.0, 0) for i in range(0, 90, 2)] + rows[:40] + [(None, 20.0, -100.0, 9.0, 0)] * 3

    def number(value: float) -> int:
        return int((Decimal(repr(value)) * 100).quantize(Decimal(1), rounding=ROUND_HALF_UP))

    spots = defaultdict(list)
    for date, lat, lon, frp, _ in rows:
        if date:
            spots[date.toordinal(), number(lat), number(lon)].append(frp)
    expected, left = [], set(spots)
    while left:
        event, new = set(), [left.pop()]
        while new:
            day, lat, lon = at = new.pop()
            event.add(at)
            near = {(day + i, lat + j, lon + k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)} & left
            left -= near
            new += near
        first, frps = min(event), [frp for at in event for frp in spots[at]]
        last = datetime.date.fromordinal(max(event)[0])
        expected.append((datetime.date.fromordinal(first[0]), first[1] / 100, first[2] / 100, last, len(frps), len({at[1:] for at in event}), max(frps)))
    found = [tuple(row) for row in events.fire_events(_clean(spark, rows).repartition(5)).collect()]
    assert sorted(found) == sorted(expected) and len(expected) > 50
    assert events.fire_events(_clean(spark, rows[-2:])).collect() == []


def test_only_spots_between_blocks_are_linked_across_tasks(spark, monkeypatch):
    edges = []
    monkeypatch.setattr(events, "connected_components", lambda rows, folder, join=events.connected_components: edges.append(rows.count()) or join(rows, folder))
    rows = [(DAY, 20 + i // 40 / 100, -100 + i % 40 / 100, 1.0, 0) for i in range(1600)]
    (event,) = events.fire_events(_clean(spark, rows)).collect()
    assert event.detections == event.cells == 1600 and edges[0] < 400


def test_scores_are_null_where_cells_are_alike(spark):
    rows = [(DAY, 20.0, -100.0 + i, 1.0, 0) for i in range(4)] + [(DAY, 20.0, -100.0, 1.0, 2)]
    found = density.significant_hotspots(_clean(spark, rows)).collect()
    assert [(row.detections, row.nearby_detections, row.z_score) for row in found] == [(1, 1, None)] * 4
    assert density.significant_hotspots(_clean(spark, rows[-1:])).collect() == []


def test_map_cells_on_lines_and_edges(spark):
    rows = [(DAY, lat, lon, 1.0, 0) for lat in (0.0, 4.0, 8.0) for lon in (0.0, 2.0, 8.0)]
    cells = density.adaptive_map_cells(_clean(spark, rows), most=2, levels=2, lat_range=(0.0, 8.0), lon_range=(0.0, 8.0))
    found = {tuple(row)[:6] for row in cells.collect()}
    assert found == {
        (1, 0.0, 4.0, 4.0, 8.0, 1), (1, 4.0, 4.0, 8.0, 8.0, 2), (1, 0.0, 0.0, 4.0, 4.0, 2),
        (2, 4.0, 0.0, 6.0, 2.0, 1), (2, 4.0, 2.0, 6.0, 4.0, 1), (2, 6.0, 0.0, 8.0, 2.0, 1), (2, 6.0, 2.0, 8.0, 4.0, 1),
    }


def test_drift_equals_taking_one_batch_after_the_other(spark):
    rng = np.random.default_rng(6)
    centers, weights = rng.normal(0, 1, (3, 6)), [40, 25, 0]
    batches = [rng.normal(0.04 * i, 1, (rng.integers(1, 30), 6)) for i in range(60)]
    model = RiskModel(3, None, centers.tolist(), [(i, n) for i, n in enumerate(weights) if n], [])
    start = datetime.datetime(2024, 1, 1)
    rows = [(start + datetime.timedelta(hours=i), *map(float, point)) for i, batch in enumerate(batches) for point in batch]
    random.Random(1).shuffle(rows)

    now, w, expected, frp = centers.copy(), np.array(weights, float), [], S.FEATURES.index("frp")
    for i, batch in enumerate(batches):
        nearest = ((batch[:, None] - now) ** 2).sum(axis=2).argmin(axis=1)
        n = np.bincount(nearest, minlength=3)
        for c in np.flatnonzero(n):
            now[c] = (0.9 * w[c] * now[c] + batch[nearest == c].sum(axis=0)) / (0.9 * w[c] + n[c])
        w = 0.9 * w + n
        shift = np.sqrt(((now - centers) ** 2).sum(axis=1))
        expected.append((start + datetime.timedelta(hours=i), len(batch), shift.max(), int(shift.argmax()), [*np.argsort(-now[:, frp])] != [*np.argsort(-centers[:, frp])]))
    points = spark.createDataFrame(rows, "received_at timestamp, " + ", ".join(f"{z} double" for z in Z_COLUMNS))
    ok, why = same_rows([tuple(row) for row in drift.cluster_drift(model, points).collect()], expected)
    assert ok, why
    assert {row[4] for row in expected} == {True, False}
    assert drift.cluster_drift(model, points.limit(0)).collect() == []
