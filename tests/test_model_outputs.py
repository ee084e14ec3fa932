"""Every column of the risk model's outputs and of the dashboard's datasets, worked out again in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from comparison import same_rows

from firelens import jobs
from firelens import schema as S
from firelens.operators import cluster as K
from firelens.operators import dashboard as DB
from firelens.operators import reports as R
from firelens.operators import risk as RK
from firelens.plans import risk_model as RM
from firelens.sources.tables import read_table

TIERS = ("High", "Medium", "Low")


def _mean(values, places: int) -> float:
    total = sum((Decimal(repr(float(v))) for v in values), Decimal(0)) / len(values)
    return float(total.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    inputs = jobs.model_input(spark, sf001)
    model = RM.fit_risk_model(inputs)
    return model, model.assign(model.standardize(inputs)).collect(), model.score(inputs)


@pytest.fixture(scope="module")
def profile(fitted):
    clusters = defaultdict(list)
    for row in fitted[1]:
        clusters[row.cluster].append(row)
    level, day = {"l": 1, "n": 2, "h": 3}, {"D": 1, "N": 0}
    out = {}
    for cluster, rows in clusters.items():
        means = [_mean([row[c] for row in rows], places) for c, places in (("latitude", 4), ("longitude", 4), ("brightness", 2), ("frp", 2))]
        days = [day[row.daynight] for row in rows if row.daynight in day]
        out[cluster] = (
            len(rows), *means, round(max(row.frp for row in rows), 2),
            _mean([level.get(row.confidence, 0) for row in rows], 2), _mean(days, 2) if days else None,
        )
    return out


def test_cluster_and_risk_profiles(spark, fitted, profile):
    model = fitted[0]
    assert {row.cluster: tuple(row)[1:] for row in model.profile(spark).collect()} == profile
    order = sorted(profile, key=lambda c: (-profile[c][4], c))
    rows = RK.risk_profile(model.profile(spark), model.ranking(spark)).collect()
    assert {row.cluster: row.risk for row in rows} == dict(zip(order, TIERS))
    assert {row.cluster: tuple(row[name] for name in RM.PROFILE_SCHEMA.names[1:]) for row in rows} == profile


def test_centres_and_metrics(spark, fitted):
    model, assigned, _ = fitted
    found = {(row.cluster, row.feature): row.value for row in model.centers_frame(spark).collect()}
    assert set(found) == {(c, f) for c in range(3) for f in S.FEATURES}
    sums, sizes = defaultdict(float), Counter(row.cluster for row in assigned)
    for row in assigned:
        for feature, z in zip(S.FEATURES, K.Z_COLUMNS):
            sums[row.cluster, feature] += row[z]
    for (cluster, feature), value in found.items():  # a settled fit has its centres at the means, within the tolerance
        assert value == pytest.approx(sums[cluster, feature] / sizes[cluster], abs=0.05)
    points = np.array([[row[z] for z in K.Z_COLUMNS] for row in assigned])
    labels, scores = np.array([row.cluster for row in assigned]), []
    for point, own in zip(points, labels):
        far = ((points - point) ** 2).sum(axis=1)
        mean = [far[labels == c].sum() / (sizes[c] - (c == own)) for c in range(3)]
        a, b = mean[own], min(m for c, m in enumerate(mean) if c != own)
        scores.append((b - a) / max(a, b))
    row = RM.metrics_frame(spark, model.k, RM.silhouette_score(model, jobs.model_input)).first()
    assert (row.k, row.silhouette_score) == (3, pytest.approx(np.mean(scores), abs=1e-9))


def test_dashboard_datasets(spark, sf001, fitted):
    palette = read_table(spark, sf001, "tier_palette")
    colours = {row.tier: list(row.rgba) for row in palette.collect()}
    scored = RK.scored_points(fitted[2])
    points = scored.collect()
    counts = Counter(row.risk for row in points)
    assert [(row.risk, row.detections) for row in DB.tier_counts(scored, palette).collect()] == [(tier, counts[tier]) for tier in TIERS]

    drawn = DB.map_points(scored, palette)
    expected = [tuple(colours[row.risk] if name == "rgba" else row[name] for name in drawn.columns) for row in points]
    ok, why = same_rows([tuple(row) for row in drawn.collect()], expected)
    assert ok and "rgba" in drawn.columns, why

    clean = jobs.clean_rows(spark, sf001)
    rows = clean.select("acq_date", "frp").collect()
    dates = [row.acq_date for row in rows if row.acq_date]
    head = DB.headline(R.overall_summary(clean), 0.5).first()
    assert sorted(map(str, head)) == sorted(map(str, (len(rows), min(dates), max(dates), _mean([r.frp for r in rows], 2), round(max(r.frp for r in rows), 2), 0.5)))
