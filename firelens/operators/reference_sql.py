"""Reference SQL for the deterministic reports, in plain DuckDB-compatible SQL.

Each ``<name>.sql`` file beside this module states what one report returns,
over views named after the input tables. They serve as independent checks of
the DataFrame code: the tests run them in DuckDB and compare rows.

Two shorthands keep the files readable and are expanded on load:

- ``{clean}`` is the cleaning rule (``clean_detections.sql``) as a subquery,
  and ``{clean_feed}`` the same rule over the feed table.
- ``MEAN(col, places)`` is the mean of ``col`` rounded half away from zero,
  computed exactly from integer sums of 1e-8 units.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_MEAN = re.compile(r"MEAN\(\s*([A-Za-z_][A-Za-z0-9_.]*)\s*,\s*(\d)\s*\)")


def _mean_sql(match: re.Match) -> str:
    col, places = match.group(1), int(match.group(2))
    step = 10 ** (8 - places)
    units = f"CAST(round({col} * 1e8) AS HUGEINT)"
    return (
        f"(CASE WHEN count({col}) > 0 THEN CAST(sign(sum({units})) * "
        f"((abs(sum({units})) * 2 + count({col}) * {step}) // (count({col}) * {2 * step})) AS DOUBLE) "
        f"/ {10 ** places}.0 END)"
    )


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "clean_detections")


def load(name: str) -> str:
    """The expanded SQL text of ``name``."""
    text = (HERE / f"{name}.sql").read_text()
    clean = (HERE / "clean_detections.sql").read_text().strip().rstrip(";")
    text = text.replace("{clean}", f"({clean})")
    text = text.replace("{clean_feed}", f"({clean.replace('FROM detections', 'FROM nrt_detections')})")
    return _MEAN.sub(_mean_sql, text).strip().rstrip(";")
