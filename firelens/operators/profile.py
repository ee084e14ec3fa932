"""Column profile of a raw table, to judge a new download before it is cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(raw: DataFrame) -> DataFrame:
    """One row per column: missing and non-finite rows, exact number of other values, and their range if numeric.

    Rows are first counted per column and value, so common values are summed up before they are moved.
    """
    entries = []
    for field in raw.schema.fields:
        value = F.col(f"`{field.name}`")
        numeric = isinstance(field.dataType, T.NumericType)
        number = (value.cast("double") + F.lit(0.0)) if numeric else F.lit(None).cast("double")  # -0 becomes 0
        finite = F.lit(True)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            finite = ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
        text = F.lit(None).cast("string") if numeric else value.cast("string")
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                value.isNull().alias("null"),
                F.coalesce(finite, F.lit(True)).alias("finite"),
                number.alias("number"),
                text.alias("text"),
            )
        )
    counted = raw.select(F.inline(F.array(*entries))).groupBy("column_name", "null", "finite", "number", "text").count()
    usable = ~F.col("null") & F.col("finite")
    found = counted.groupBy("column_name").agg(
        F.sum(F.when(F.col("null"), F.col("count")).otherwise(0)).alias("missing"),
        F.sum(F.when(~F.col("null") & ~F.col("finite"), F.col("count")).otherwise(0)).alias("non_finite"),
        F.count_if(usable).alias("distinct_values"),
        F.min(F.when(usable, F.col("number"))).alias("min_value"),
        F.max(F.when(usable, F.col("number"))).alias("max_value"),
    )
    names = raw.sparkSession.createDataFrame([(name,) for name in raw.columns], "column_name string")
    return names.join(found, "column_name", "left").fillna(0, ["missing", "non_finite", "distinct_values"])
