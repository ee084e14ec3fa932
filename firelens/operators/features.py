"""Model input and standardisation of the six clustering features.

The scaler is fitted with one aggregate pass (mean and sample deviation of each
feature); only those 12 numbers reach the driver. Applying it is a narrow
projection with the statistics inlined as literals, so scoring new rows needs
no join against the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firelens import schema as S


def model_input(clean: DataFrame) -> DataFrame:
    """Complete-case rows: the six features plus date, time parts and raw codes, none NULL."""
    return clean.select(*S.MODEL_INPUT_COLUMNS).dropna(how="any")


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and sample standard deviation (None when undefined)."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]

    def z_name(self, feature: str) -> str:
        return f"z_{feature}"

    @property
    def z_columns(self) -> list[str]:
        return [self.z_name(f) for f in self.features]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``z_<feature>`` = (x - mean) / std, or 0 where std is 0 or undefined."""
        cols = {}
        for f, m, s in zip(self.features, self.means, self.stds):
            if m is None or s is None or s == 0.0:
                cols[self.z_name(f)] = F.lit(0.0)
            else:
                cols[self.z_name(f)] = (F.col(f).cast("double") - F.lit(m)) / F.lit(s)
        return df.withColumns(cols)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, m, s) for f, m, s in zip(self.features, self.means, self.stds)]
        schema = T.StructType(
            [
                T.StructField("feature", T.StringType()),
                T.StructField("mean", T.DoubleType()),
                T.StructField("std", T.DoubleType()),
            ]
        )
        return spark.createDataFrame(rows, schema)

    @staticmethod
    def from_frame(df: DataFrame, features: list[str] = S.FEATURES) -> "Scaler":
        stats = {r["feature"]: (r["mean"], r["std"]) for r in df.collect()}
        return Scaler(
            tuple(features),
            tuple(stats[f][0] for f in features),
            tuple(stats[f][1] for f in features),
        )


def fit_scaler(df: DataFrame, features: list[str] = S.FEATURES) -> Scaler:
    """Mean and sample standard deviation (divisor n - 1) of each feature, in one pass."""
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_samp(F.col(f).cast("double")).alias(f"s_{f}")]
    row = df.agg(*aggs).first()
    means, stds = [], []
    for f in features:
        m, s = row[f"m_{f}"], row[f"s_{f}"]
        means.append(None if m is None else float(m))
        stds.append(None if s is None or s != s else float(s))
    return Scaler(tuple(features), tuple(means), tuple(stds))


def standardized_features(inputs: DataFrame, scaler: Scaler | None = None) -> DataFrame:
    """Model-input rows with six z-score columns added."""
    scaler = scaler or fit_scaler(inputs)
    return scaler.transform(inputs)
