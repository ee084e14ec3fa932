"""Exact-size, seeded, uniform sampling without replacement.

``DataFrame.sample`` takes a fraction, so its size varies, and its choice
depends on how rows are partitioned. This sampler returns exactly
``min(n, rows)`` rows and the same rows for the same input and seed under any
partitioning.

How it works. Every row is identified by a 128-bit hash of its content and the
seed. Identical rows (copies) share a hash, so rows are first counted per hash;
the map-side partial aggregate collapses copies before the shuffle, so a row
repeated across a third of the table costs one record per split. Each copy of
a hash then gets an independent uniform key, and the sample is the ``n``
copies with the smallest keys. Keys are only generated below a threshold that
keeps about ``n`` candidates: for a hash with ``c`` copies the keys are drawn
as successive order statistics of ``c`` uniforms, so a hot hash costs work in
proportion to its picks, not its copies. Finally one representative row per
picked hash is fetched (a broadcast semi-join of at most ``n`` hashes) and
repeated as often as it was picked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelens.session import ship_package

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser: a well-spread 64-bit value per input."""
    with np.errstate(over="ignore"):
        z = x + _GOLDEN
        z = (z ^ (z >> np.uint64(30))) * _M1
        z = (z ^ (z >> np.uint64(27))) * _M2
        return z ^ (z >> np.uint64(31))


def _uniform(h1: np.ndarray, h2: np.ndarray, j: np.ndarray) -> np.ndarray:
    """A uniform in (0, 1) drawn from the row hash and the copy number ``j``."""
    with np.errstate(over="ignore"):
        bits = _mix(h1.astype(np.uint64) ^ _mix(h2.astype(np.uint64) + j.astype(np.uint64) * _GOLDEN))
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _candidate_keys(threshold: float):
    def generate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            h1 = pdf["h1"].to_numpy(dtype=np.int64).view(np.uint64)
            h2 = pdf["h2"].to_numpy(dtype=np.int64).view(np.uint64)
            c = pdf["copies"].to_numpy(dtype=np.int64)
            # First order statistic of c uniforms: 1 - (1 - V)^(1/c).
            j = np.ones(len(c), dtype=np.int64)
            key = -np.expm1(np.log1p(-_uniform(h1, h2, j)) / c)
            out_h1, out_h2, out_key = [], [], []
            active = key < threshold
            while active.any():
                idx = np.nonzero(active)[0]
                out_h1.append(h1[idx].view(np.int64))
                out_h2.append(h2[idx].view(np.int64))
                out_key.append(key[idx])
                more = idx[j[idx] < c[idx]]
                if len(more) == 0:
                    break
                j[more] += 1
                left = (c[more] - j[more] + 1).astype(np.float64)
                v = _uniform(h1[more], h2[more], j[more])
                # Next order statistic of the remaining uniforms above the current key.
                key[more] = 1.0 - (1.0 - key[more]) * np.exp(np.log1p(-v) / left)
                active = np.zeros(len(c), dtype=bool)
                active[more] = key[more] < threshold
            if out_key:
                yield pd.DataFrame(
                    {"h1": np.concatenate(out_h1), "h2": np.concatenate(out_h2), "key": np.concatenate(out_key)}
                )

    return generate


def sample_exact(df: DataFrame, n: int = 50000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df``, uniform without replacement, repeatable for ``seed``.

    Passes over the input: a row count (answered from file metadata when
    ``df`` is a stored table), one aggregation of copies per content hash that
    feeds the candidate keys, and one scan to fetch the picked rows. Only the
    at most ``n`` chosen keys are kept in memory.
    """
    ship_package(df.sparkSession)
    cols = df.columns
    total = df.count()
    if total <= n:
        return df
    nulls = F.array(*[F.col(f"`{c}`").isNull() for c in cols])  # the hash itself passes over NULLs
    hashed = df.withColumns(
        {
            "h1": F.xxhash64(F.lit(seed), F.lit("a"), *cols, nulls),
            "h2": F.xxhash64(F.lit(seed), F.lit("b"), *cols, nulls),
        }
    )
    copies = hashed.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("copies"))
    slack = n + 10.0 * math.sqrt(n) + 100.0
    threshold = min(1.0, slack / total)
    while True:
        keys = copies.mapInPandas(_candidate_keys(threshold), "h1 long, h2 long, key double")
        chosen = keys.orderBy("key", "h1", "h2").limit(n).persist(StorageLevel.MEMORY_AND_DISK)
        if chosen.count() >= n or threshold >= 1.0:
            break
        chosen.unpersist()
        threshold = min(1.0, threshold * 2.0)
    picks = chosen.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("picks"))
    # At most n picked hashes: a bounded broadcast.
    reps = (
        hashed.join(F.broadcast(picks), ["h1", "h2"], "inner")
        .groupBy("h1", "h2")
        .agg(F.any_value(F.struct(*cols)).alias("row"), F.first("picks").alias("picks"))
    )
    return reps.select(F.explode(F.array_repeat(F.col("row"), F.col("picks").cast("int"))).alias("row")).select("row.*")
