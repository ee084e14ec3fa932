"""Scoring new detections with a stored risk model, without refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firelens import schema as S
from firelens.plans.risk_model import RiskModel


def score_feed(model: RiskModel, clean_feed: DataFrame) -> DataFrame:
    """Standardise, assign and label clean feed rows that are complete for the model.

    Rows with a NULL in any of the 13 model-input columns are left out, as
    they are when the model is trained.
    """
    complete = clean_feed.dropna(how="any", subset=S.MODEL_INPUT_COLUMNS)
    scored = model.score(complete)
    return scored.select(
        "batch_id", "received_at", "latitude", "longitude", "brightness", "frp", "acq_date", "cluster", "risk"
    )
