"""SQL over named views, and ordered previews of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sql_over(df: DataFrame, query: str, view: str = "clean_detections") -> DataFrame:
    """Register ``df`` as the temporary view ``view`` and run ``query`` against it.

    The query goes through the same optimizer as the DataFrame operators, so
    filters and projections written in SQL still reach the scan.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)


def preview(df: DataFrame, cols: list[str], n: int = 10, order: list[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows of a projection; with ``order`` the rows are repeatable (a bounded top-k)."""
    out = df.select(*cols)
    if order:
        out = out.orderBy(*[F.col(c) if isinstance(c, str) else c for c in order])
    return out.limit(n)
