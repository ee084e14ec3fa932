"""Exact-size sampling: size, sub-multiset, repeatability under repartitioning, hot copies."""

from __future__ import annotations

from collections import Counter

from firelens.operators.sampling import sample_exact


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_short_input_is_returned_whole(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(6)], "a int, b int")
    assert _rows(sample_exact(df, n=50000, seed=42)) == _rows(df)


def test_exact_size_subset_and_repeatable(spark):
    # One row repeated across a third of the input, plus distinct rows.
    rows = [(i, float(i) / 7) for i in range(4000)] + [(-1, 0.5)] * 2000
    df = spark.createDataFrame(rows, "a int, b double")
    first = _rows(sample_exact(df.repartition(3), n=700, seed=42))
    second = _rows(sample_exact(df.repartition(11, "a"), n=700, seed=42))
    assert sum(first.values()) == 700
    assert first == second
    source = Counter(rows)
    assert all(source[k] >= v for k, v in first.items())
    # The hot row is drawn about in proportion to its share (one third).
    assert 150 <= first[(-1, 0.5)] <= 320


def test_seed_changes_the_sample(spark):
    df = spark.createDataFrame([(i,) for i in range(3000)], "a int")
    assert _rows(sample_exact(df, n=100, seed=1)) != _rows(sample_exact(df, n=100, seed=2))


def test_uniform_inclusion(spark):
    df = spark.createDataFrame([(i,) for i in range(2000)], "a int")
    hits = Counter()
    for seed in range(20):
        for r in sample_exact(df, n=500, seed=seed).collect():
            hits[r["a"] // 500] += 1
    # Each quarter of the rows holds about a quarter of the picks.
    assert all(2000 < hits[q] < 3000 for q in range(4))
