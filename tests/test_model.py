"""Rounding, standardisation, silhouette, k-means laws, reproducible k-means and risk ranking."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from firelens.functions.rounding import mean_parts, mean_value
from firelens.operators import cluster as K
from firelens.operators import features as FE
from firelens.operators import reproducible as RP
from firelens.operators import risk as RK


def _exact_mean(values, places):
    s = sum(Decimal(repr(v)) for v in values)
    q = Decimal(1).scaleb(-places)
    return float((s / Decimal(len(values))).quantize(q, rounding=ROUND_HALF_UP))


def test_rounded_mean_is_exact(spark):
    rng = random.Random(7)
    groups = []
    for g in range(60):
        n = rng.randint(1, 40)
        groups.append([round(rng.uniform(-120, 400), 2) for _ in range(n)])
    # Means that sit exactly on a rounding half, where a double average can fall either side.
    groups.append([1.005, 1.005])
    groups.append([2.675])
    groups.append([-93.25, -93.25])
    groups.append([0.125, 0.125, 0.125, 0.125])
    rows = [(g, v) for g, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {
        r["g"]: (r["m2"], r["m1"])
        for r in df.groupBy("g").agg(*mean_parts("m2", "x"), *mean_parts("m1", "x")).select(
            "g", mean_value("m2", 2), mean_value("m1", 1)
        ).collect()
    }
    for g, vals in enumerate(groups):
        assert got[g] == (_exact_mean(vals, 2), _exact_mean(vals, 1)), (g, vals)


def test_standardisation_small_case(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    scaler = FE.fit_scaler(df, ["a", "b"])
    got = sorted((r["z_a"], r["z_b"]) for r in scaler.transform(df).collect())
    assert got == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]


def _brute_silhouette(points, labels):
    points = np.asarray(points, dtype=float)
    labels = np.asarray(labels)
    clusters = sorted(set(labels))
    if len(clusters) < 2:
        return None
    scores = []
    for i, x in enumerate(points):
        d = ((points - x) ** 2).sum(axis=1)
        own = labels == labels[i]
        n = own.sum()
        if n == 1:
            scores.append(0.0)
            continue
        a = d[own].sum() / (n - 1)
        b = min(d[labels == c].mean() for c in clusters if c != labels[i])
        scores.append((b - a) / max(a, b))
    return float(np.mean(scores))


@pytest.mark.parametrize(
    "values,labels,expected",
    [
        ([0, 1, 10, 11], [0, 0, 1, 1], 0.9899502512437189),
        ([0, 1, 10], [0, 0, 1], 0.6592181069958848),
        ([0, 1], [0, 0], None),
    ],
)
def test_silhouette_small_cases(spark, values, labels, expected):
    df = spark.createDataFrame([(float(v), c) for v, c in zip(values, labels)], "z_a double, cluster int")
    got = K.silhouette(df, ["z_a"])
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, abs=1e-12)


def test_silhouette_matches_pairwise_definition(spark):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(c, 1.0, size=(40, 3)) for c in (0.0, 4.0, 9.0)])
    pts = np.vstack([pts, pts[:5]])  # repeated rows count separately
    labels = [int(np.argmin([((p - c) ** 2).sum() for c in (np.zeros(3), np.full(3, 4.0), np.full(3, 9.0))])) for p in pts]
    df = spark.createDataFrame([(*map(float, p), l) for p, l in zip(pts, labels)], "z_a double, z_b double, z_c double, cluster int")
    assert K.silhouette(df, ["z_a", "z_b", "z_c"]) == pytest.approx(_brute_silhouette(pts, labels), abs=1e-9)


def test_kmeans_laws(spark):
    rng = np.random.default_rng(11)
    pts = np.vstack([rng.normal(c, 0.5, size=(60, 6)) for c in (0.0, 3.0, -3.0)])
    pts = np.vstack([pts, pts[:10]])
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], ", ".join(f"{c} double" for c in K.Z_COLUMNS))
    fitted = K.fit_kmeans(df, k=3, seed=42)
    assigned = fitted.assign(df).collect()
    centers = np.asarray(fitted.centers)
    for r in assigned:
        x = np.asarray([r[c] for c in K.Z_COLUMNS])
        d = ((centers - x) ** 2).sum(axis=1)
        assert d[r["cluster"]] <= d.min() + 1e-12
    by_point = {}
    for r in assigned:
        key = tuple(r[c] for c in K.Z_COLUMNS)
        by_point.setdefault(key, set()).add(r["cluster"])
    assert all(len(v) == 1 for v in by_point.values())


def test_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([(v,) + (0.0,) * 5 for v in (1.0, 1.0, 2.0, 2.0)], ", ".join(f"{c} double" for c in K.Z_COLUMNS))
    fitted = K.fit_kmeans(df, k=3, seed=42)
    assert len(fitted.centers) <= 3
    assert {r["cluster"] for r in fitted.assign(df).collect()} <= set(range(len(fitted.centers)))


def _brute_reproducible(z_rows, k, iterations):
    q = [tuple(int(np.floor(v * 10000 + 0.5)) for v in row) for row in z_rows]
    distinct = sorted(set(q))
    centers = [list(distinct[((2 * i + 1) * len(distinct)) // (2 * k)]) for i in range(k)]
    counts = [0] * k
    for _ in range(iterations):
        sums = [[0] * 6 for _ in range(k)]
        counts = [0] * k
        for p in q:
            d = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centers]
            j = d.index(min(d))
            counts[j] += 1
            sums[j] = [s + a for s, a in zip(sums[j], p)]
        centers = [
            [(2 * s + n) // (2 * n) for s in sums[j]] if (n := counts[j]) else centers[j] for j in range(k)
        ]
    return [(i, *centers[i], counts[i]) for i in range(k)]


def test_reproducible_kmeans_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    z = np.vstack([rng.normal(c, 0.7, size=(50, 6)) for c in (0.0, 2.0, -2.5)]).round(3)
    z = np.vstack([z, z[:20]])
    rows = [tuple(map(float, r)) for r in z]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in RP.Z_COLUMNS)).repartition(5)
    got = sorted(tuple(r) for r in RP.reproducible_kmeans(df, k=3, iterations=10).collect())
    assert got == sorted(_brute_reproducible(rows, 3, 10))


def test_risk_ranking_ties_and_extra_clusters(spark):
    profile = spark.createDataFrame([(0, 5.0), (1, 9.0), (2, 9.0), (3, 1.0)], "cluster int, avg_frp double")
    got = {r["cluster"]: (r["tier_rank"], r["risk"]) for r in RK.risk_ranking(profile).collect()}
    assert got == {1: (1, "High"), 2: (2, "Medium"), 0: (3, "Low"), 3: (4, "Low")}


def test_cell_risk_map_dominant_tie_goes_to_higher_tier(spark):
    rows = [(20.01, -100.01, "Low"), (20.02, -100.02, "Medium"), (20.03, -100.0, "High"), (20.0, -100.03, "Low")]
    df = spark.createDataFrame(rows, "latitude double, longitude double, risk string")
    got = RK.cell_risk_map(df).first()
    assert (got["detections"], got["high_points"], got["dominant_risk"], got["dominant_share"]) == (4, 1, "Low", 0.5)
    df2 = spark.createDataFrame(rows[:3], "latitude double, longitude double, risk string")
    assert RK.cell_risk_map(df2).first()["dominant_risk"] == "High"


def test_score_round_trip_of_stored_model(spark, tmp_path, sf001):
    from firelens import jobs
    from firelens.plans.risk_model import RiskModel, fit_risk_model

    inputs = jobs.model_input(spark, sf001)
    model = fit_risk_model(inputs)
    model.save(spark, str(tmp_path / "model"))
    again = RiskModel.load(spark, str(tmp_path / "model"))
    a = model.score(inputs).select("cluster", "risk").collect()
    b = again.score(inputs).select("cluster", "risk").collect()
    assert a == b


def test_rounded_mean_of_huge_values(spark):
    df = spark.createDataFrame([(1e12,), (3.0,), (-2.5e13,)], "x double")
    got = df.agg(*mean_parts("m", "x")).select(mean_value("m", 2)).first()["m"]
    assert got == _exact_mean([1e12, 3.0, -2.5e13], 2)
