"""Helpers that compare the rows of two results, and DuckDB views over the test tables."""

from __future__ import annotations

import math


def duck(folder: str, tables=("detections", "nrt_detections", "feed_batches", "landing_lines", "tier_palette")):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    try:
        import pandas as pd

        if v is pd.NA or v is pd.NaT:
            return None
    except ImportError:
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:19] if " " in str(v) or "T" in str(v) else str(v)[:10]
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def rows_of(records) -> list[tuple]:
    out = []
    for r in records:
        out.append(tuple(_norm(v) for v in r))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if isinstance(v, str) else (2, v) for v in row)


def same_rows(got, expected, tol: float = 1e-9, ordered: bool = False) -> tuple[bool, str]:
    """Compare two lists of row tuples as multisets (or in order), floats within ``tol``."""
    g, e = rows_of(got), rows_of(expected)
    if len(g) != len(e):
        return False, f"row counts differ: {len(g)} vs {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    for i, (a, b) in enumerate(zip(g, e)):
        if len(a) != len(b):
            return False, f"row {i} widths differ"
        for x, y in zip(a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                if x == y or (math.isinf(x) and math.isinf(y) and (x > 0) == (y > 0)):
                    continue
                if abs(x - y) <= tol * max(1.0, abs(y)):
                    continue
                return False, f"row {i}: {a} vs {b}"
            if x != y:
                return False, f"row {i}: {a} vs {b}"
    return True, ""


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return con.execute(sql).fetchall()
