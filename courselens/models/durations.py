"""Estimate each course's duration from its content."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courselens.functions.text import is_missing
from courselens.models.holdout import (
    EvaluationResult,
    evaluate,
    has_role,
    split_courses,
)
from courselens.models.wording import tokenize
from courselens.operators.joins import lookup_join
from courselens.plans.channels import get_channel_minutes
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import new_scratch_path

# L2 regularization strength, equivalent to this many zero-duration courses per word containing only that word.
_PRIOR_COURSES = 0.02


def estimate_durations(catalog: Catalog, features: int = 1 << 16) -> EvaluationResult:
    """Compute ``predicted_minutes`` from each course's content and evaluate it against ``duration_minutes``.

    A course's duration is modelled as the sum over its items, whose names indicate their type, such as
    video or workshop. A linear regression learns the minutes contributed by each word, using courses with
    a known duration created before the holdout date. All words are hashed into a vector of size
    ``features``. The baseline predicts the median training duration.
    """
    durations_df = get_channel_minutes(catalog).withColumnRenamed(
        "minutes", "duration_minutes"
    )
    courses_df = split_courses(catalog, durations_df, "duration_minutes")
    train_df = courses_df.filter(has_role("train"))
    median, stddev = train_df.agg(
        F.median("duration_minutes"), F.stddev_pop("duration_minutes")
    ).first()
    baseline = F.lit(median).cast("double")
    predictions_df = (
        _predict_durations(catalog, courses_df, features)
        if stddev
        else courses_df.withColumn("predicted_minutes", baseline)
    )
    errors = (
        F.abs(prediction - F.col("duration_minutes"))
        for prediction in (F.col("predicted_minutes"), baseline)
    )
    return evaluate(predictions_df, "mean absolute error in minutes", *errors)


def _predict_durations(
    catalog: Catalog, courses_df: DataFrame, features: int
) -> DataFrame:
    features_df = _with_features(
        courses_df, _feature_counts(catalog, courses_df, features), features
    )
    train_df = features_df.filter(has_role("train"))
    weight = F.col("weight")
    minutes = F.col("duration_minutes").cast("double")
    weight_sum, label_sum, label_sq_sum = train_df.agg(
        F.sum(weight), F.sum(weight * minutes), F.sum(weight * minutes**2)
    ).first()
    # Spark averages the loss over the weights, and divides the penalty by the label's standard deviation.
    reg_param = (
        _PRIOR_COURSES
        / weight_sum
        * abs(label_sq_sum / weight_sum - (label_sum / weight_sum) ** 2) ** 0.5
    )
    regression = LinearRegression(
        labelCol="duration_minutes",
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        solver="l-bfgs",
    )
    predictions_df = regression.fit(train_df).transform(features_df)
    return predictions_df.select(
        *courses_df.columns,
        F.greatest("prediction", F.lit(0.0)).alias("predicted_minutes"),
    )


def _feature_counts(
    catalog: Catalog, courses_df: DataFrame, features: int
) -> DataFrame:
    """Return each course's item ``counts`` per ``feature``, sorted by feature index. Feature 0 counts all items."""
    assignments_df = catalog.assignments.filter(~is_missing("content_id")).select(
        "channel_id", "content_id", "content_name"
    )
    feature_indices = F.transform(
        tokenize("name"),
        lambda word: (1 + F.pmod(F.xxhash64(word), F.lit(features - 1))).cast("int"),
    )
    return (
        lookup_join(assignments_df, courses_df.select("channel_id"), "channel_id")
        .groupBy("channel_id", "content_id")
        .agg(F.coalesce(F.min("content_name"), F.lit("")).alias("name"))
        .select(
            "channel_id",
            F.explode(F.array_union(F.array(F.lit(0)), feature_indices)).alias(
                "feature"
            ),
        )
        .groupBy("channel_id", "feature")
        .agg(F.count("*").cast("double").alias("items"))
        .groupBy("channel_id")
        .agg(F.sort_array(F.collect_list(F.struct("feature", "items"))).alias("counts"))
    )


def _with_features(
    courses_df: DataFrame, feature_counts_df: DataFrame, features: int
) -> DataFrame:
    """Add a sample ``weight`` and a sparse ``features`` vector to each course.

    No built-in function creates sparse vectors, so write the underlying struct to Parquet and read
    it back as a ``VectorUDT``.
    """
    counts = F.coalesce("counts", F.array())
    fields = [
        F.lit(0).cast("byte"),
        F.lit(features),
        counts["feature"],
        counts["items"],
    ]
    vector_struct = F.struct(
        *(field.alias(name) for field, name in zip(fields, VectorUDT.sqlType().names))
    )
    # Errors grow with the item count, so a few very large courses would dominate an unweighted fit.
    weight = F.pow(F.zeroifnull(F.get(counts, 0)["items"]) + 1, -2)
    df = courses_df.join(feature_counts_df, "channel_id", "left")
    df = df.select(
        *courses_df.columns, weight.alias("weight"), vector_struct.alias("features")
    )
    df.write.parquet(path := new_scratch_path(df.sparkSession))
    return df.sparkSession.read.schema(
        StructType(df.schema.fields[:-1]).add("features", VectorUDT())
    ).parquet(path)
