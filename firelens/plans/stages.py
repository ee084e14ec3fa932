"""Row counts at each stage of the workflow, taken in one pass over the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelens import schema as S
from firelens.operators import clean as C


def stage_counts(raw: DataFrame, sample_size: int = 50_000) -> DataFrame:
    """Rows at the raw, clean, model-input and map-sample stages.

    Clean and model-input rows are counted with conditional counts over the
    same scan; the sample holds ``min(sample_size, model-input rows)``.
    """
    derived = C.derive(raw)
    keep = F.coalesce(C.keep_condition(), F.lit(False))
    complete = keep
    for c in S.MODEL_INPUT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    c = derived.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(keep).alias("clean"),
        F.count_if(complete).alias("model_input"),
    ).first()
    raw_n = c["raw"]
    sample = min(sample_size, c["model_input"])
    return raw.sparkSession.createDataFrame(
        [("raw", raw_n), ("clean", c["clean"]), ("model_input", c["model_input"]), ("sample", sample)],
        "stage string, rows bigint",
    )
