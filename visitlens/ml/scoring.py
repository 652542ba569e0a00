"""Scoring of visit requests with a saved quick-model bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.config import SegmentLists
from visitlens.ml import features as feat
from visitlens.ml import models
from visitlens.ml.requests import request_base


def score_requests(requests: DataFrame, bundle: models.Bundle, lists: SegmentLists) -> DataFrame:
    """Prediction, probability and decision per request, or status 'error' for invalid ones.

    One row-wise pass: invalid requests go through the model with placeholder
    inputs and have their outputs nulled, so batch and stream share the plan.
    """
    base = request_base(requests, lists)
    filled = base.select(
        "request_id",
        "valid",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in feat.FAST_NUMERIC],
        *[feat.category_filled(c).alias(c) for c in feat.CATEGORY_COLUMNS],
    )
    scored = models.conversion_probability(bundle.model, filled)
    ok = F.col("valid")
    prediction = F.when(ok, (F.col("probability") > F.lit(0.5)).cast("int"))
    return scored.select(
        "request_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        prediction.alias("prediction"),
        F.when(ok, F.col("probability")).alias("probability"),
        F.when(ok, prediction == 1).alias("will_convert"),
    )
