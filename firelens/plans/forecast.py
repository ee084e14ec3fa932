"""Which grid cells will burn next month: a model of past months, tested on the latest year.

The basis is one row per cell and month, so its size is bounded by the study area and the calendar. What the model knows
of a month is taken from earlier months only, by windows that end one month before.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firelens.functions import grid
from firelens.session import join_path

CELL = ["cell_lat", "cell_lon"]
SIGNS = ["burned_share", "rows_before", "rows_last_quarter", "burned_last_month", "rows_year_ago", "burned_year_ago", "season"]
FORECAST_SCHEMA = "year int, month int, cell_lat double, cell_lon double, burned boolean, probability double"


def _log_odds(share) -> F.Column:
    """Log odds of a share, kept finite; 0 where it is unknown."""
    inside = F.greatest(F.least(share, F.lit(0.999)), F.lit(0.001))
    return F.coalesce(F.log(inside / (1 - inside)), F.lit(0.0))


def monthly_signs(clean: DataFrame) -> DataFrame:
    """Per cell and month, up to the month after the last detection: rows, and what earlier months say about it.

    Months are counted from year 0 (``at``). A cell appears from the month after its first detection.
    """
    at = (F.year("acq_date") * 12 + F.month("acq_date") - 1).alias("at")
    active = grid.with_cell(clean.where("acq_date is not null")).groupBy(*CELL, at).agg(F.count("*").alias("n"))
    span = active.agg(F.min("at").alias("first"), F.max("at").alias("last"))  # one row
    cells = active.groupBy(*CELL).agg(F.min("at").alias("since")).crossJoin(F.broadcast(span))
    months = cells.select(*CELL, "since", "first", F.explode(F.sequence("since", F.col("last") + 1)).alias("at"))
    months = months.join(active, [*CELL, "at"], "left").fillna(0, ["n"]).withColumn("burned", (F.col("n") > 0).cast("double"))

    by_month = Window.partitionBy(*CELL).orderBy("at")

    def past(column: str, start: int, end: int):
        return F.coalesce(F.sum(column).over(by_month.rangeBetween(start, end)), F.lit(0))

    ever = Window.unboundedPreceding
    signs = months.withColumns(
        {
            "burned_share": past("burned", ever, -1) / F.greatest(F.col("at") - F.col("first"), F.lit(1)),
            "rows_before": F.log1p(past("n", ever, -1)),
            "rows_last_quarter": F.log1p(past("n", -3, -1)),
            "burned_last_month": past("burned", -1, -1),
            "rows_year_ago": F.log1p(past("n", -13, -11)),
            "burned_year_ago": past("burned", -12, -12),
        }
    ).where("at > since")
    shares = signs.groupBy("at").agg(F.avg("burned").alias("share"))  # one row per month
    year_ago = shares.select((F.col("at") + 12).alias("at"), F.col("share").alias("share_year_ago"))
    signs = signs.join(F.broadcast(year_ago), "at", "left").withColumn("season", _log_odds(F.col("share_year_ago")))
    return signs.select(*CELL, "at", "since", "first", "burned", *SIGNS)


def _forecast(model: PipelineModel, signs: DataFrame) -> DataFrame:
    """The model's probabilities as a plain column expression, which Spark compiles with the rest of the query."""
    fitted = model.stages[-1]
    score = F.lit(float(fitted.intercept))
    for name, weight in zip(SIGNS, fitted.coefficients):
        score = score + F.col(name) * float(weight)
    return signs.select(
        F.expr("cast(at div 12 as int)").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"), *CELL,
        (F.col("burned") > 0).alias("burned"), (1 / (1 + F.exp(-score))).alias("probability"),
    )


def monthly_fire_forecast(clean: DataFrame, root: str) -> DataFrame:
    """Forecasts for the months of the latest year, by a model fitted on the years before; no rows without such years.

    Stores under ``root`` the fitted ``model``, the ``forecasts`` returned, and those for the month after the last
    detection as ``next_month``.
    """
    spark = clean.sparkSession
    monthly_signs(clean).write.parquet(join_path(root, "signs"))
    signs = spark.read.parquet(join_path(root, "signs"))
    first, last = signs.agg(F.min("first"), F.max("at") - 1).first()
    if last is None or first >= last // 12 * 12:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    test_year = last // 12 * 12
    earlier = signs.where(F.col("at") < test_year)
    # Months of the first year lack a year before them; they serve only if there are no others.
    seasoned = earlier.where(F.col("at") >= first + 13)
    learned = seasoned if not seasoned.isEmpty() else earlier
    if learned.isEmpty():
        # A single earlier month teaches nothing: both outcomes are equally likely.
        learned = spark.createDataFrame([(outcome, *[0.0] * len(SIGNS)) for outcome in (0.0, 1.0)], ["burned", *SIGNS])
    steps = [VectorAssembler(inputCols=SIGNS, outputCol="features"), LogisticRegression(labelCol="burned", regParam=0.001, family="binomial")]
    model = Pipeline(stages=steps).fit(learned.select("burned", *SIGNS))
    model.write().save(join_path(root, "model"))
    tested = signs.where(F.col("at").between(test_year, last) & (F.col("since") < test_year))
    _forecast(model, tested).write.parquet(join_path(root, "forecasts"))
    _forecast(model, signs.where(F.col("at") == last + 1)).drop("burned").write.parquet(join_path(root, "next_month"))
    return spark.read.schema(FORECAST_SCHEMA).parquet(join_path(root, "forecasts"))
