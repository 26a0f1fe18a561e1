"""Evaluate models on a time-based holdout split of the courses."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.functions.parsing import date_of
from courselens.plans.kinds import get_course_ids
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions for all courses, with test set scores for the model and a constant baseline."""

    predictions: DataFrame
    metric: str
    test_rows: int
    score: float | None
    baseline: float | None


def has_role(role: str) -> Column:
    """Return a predicate matching courses with the given role: ``train``, ``test`` or ``unlabelled``."""
    return F.col("row_role") == role


def split_courses(catalog: Catalog, labels_df: DataFrame, label_col: str) -> DataFrame:
    """Join each course to its label and assign a ``row_role``. Labelled courses without a date are used for training."""
    creation_dates_df = catalog.channels.groupBy("channel_id").agg(
        F.min(date_of("created_at")).alias("created_on")
    )
    is_holdout = F.col("created_on") >= catalog.settings.holdout_from
    role = (
        F.when(F.isnull(label_col), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    courses_df = (
        get_course_ids(catalog)
        .join(labels_df, "channel_id", "left")
        .join(creation_dates_df, "channel_id", "left")
    )
    return materialize(
        courses_df.select("channel_id", label_col, role.alias("row_role"))
    )


def evaluate(
    predictions_df: DataFrame, metric: str, score: Column, baseline: Column
) -> EvaluationResult:
    """Average the model's ``score`` and the ``baseline`` score over the test set.

    Both are logged and stored in the last column's metadata, so they are persisted with the predictions.
    """
    predictions_df = materialize(predictions_df)
    means = [
        F.avg(value.cast("double")).alias(name)
        for name, value in (("score", score), ("baseline", baseline))
    ]
    metrics = (
        predictions_df.filter(has_role("test"))
        .agg(F.count("*").alias("test_rows"), *means)
        .first()
    )
    logger.info("%s on %d test courses: %s (baseline %s)", metric, *metrics)
    annotated_df = predictions_df.withMetadata(
        predictions_df.columns[-1], {"metric": metric, **metrics.asDict()}
    )
    return EvaluationResult(annotated_df, metric, *metrics)
