"""Predict each course's main category from its text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.functions.lists import main_category
from courselens.models.holdout import (
    EvaluationResult,
    evaluate,
    has_role,
    split_courses,
)
from courselens.models.wording import extract_course_words, deterministic_sum
from courselens.operators.joins import lookup_join, spread_join
from courselens.operators.ranking import first_per_key
from courselens.session import pairs_per_task, get_shuffle_partitions
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import materialize, materialize_all

_SMOOTHING = 0.5


def suggest_categories(catalog: Catalog) -> EvaluationResult:
    """Predict each course's main category (``predicted``) and evaluate it against the actual one (``label``).

    Trains a naive Bayes classifier on the names, descriptions and content names of labelled courses
    created before the holdout date. The baseline predicts the majority class, which is also the
    fallback for courses with no in-vocabulary words.
    """
    labels_df = (
        catalog.assignments.select("channel_id", "channel_categories")
        .distinct()
        .groupBy("channel_id")
        .agg(
            F.min(
                main_category("channel_categories", catalog.settings.category_noise)
            ).alias("label")
        )
    )
    courses_df = split_courses(catalog, labels_df, "label")
    class_counts_df = (
        courses_df.filter(has_role("train"))
        .groupBy(F.col("label").alias("predicted"))
        .count()
    )
    majority_row = class_counts_df.orderBy(F.desc("count"), "predicted").first()
    majority_class = F.lit(majority_row and majority_row.predicted).cast("string")
    words_df = materialize(extract_course_words(catalog, courses_df, with_content=True))
    predictions_df = courses_df.join(
        _classify(words_df, class_counts_df), "channel_id", "left"
    )
    predictions_df = predictions_df.withColumn(
        "predicted", F.coalesce("predicted", majority_class)
    )
    return evaluate(
        predictions_df,
        "category accuracy",
        F.col("label") == F.col("predicted"),
        F.col("label") == majority_class,
    )


def _classify(words_df: DataFrame, class_counts_df: DataFrame) -> DataFrame:
    """Return the most likely category for each course with at least one in-vocabulary word.

    The model is a table of counts by word and category, so it supports any number of either. Each course
    is first scored as if all its words were unseen in the category, then gets a bonus for each seen word.
    """
    word_counts = words_df.filter(has_role("train")).groupBy(
        "word", F.col("label").alias("predicted")
    )
    word_counts = materialize(word_counts.agg(F.count("*").alias("uses")))
    vocab_df = materialize(
        word_counts.groupBy("word").agg(
            F.sum("uses").alias("uses"), F.count("*").alias("entries")
        )
    )
    unseen_log_prob = F.log(
        _SMOOTHING / (F.sum("uses") + _SMOOTHING * vocab_df.count())
    )
    categories_df = (
        word_counts.groupBy("predicted")
        .agg(unseen_log_prob.alias("unseen"))
        .join(class_counts_df, "predicted")
    )

    is_common, words_df = F.col("uses") > _rare_word_threshold(
        vocab_df
    ), words_df.select("channel_id", "word")
    common_vocab_df = F.broadcast(vocab_df.filter(is_common).select("word"))
    common_words_df, common_counts_df = (
        df.join(common_vocab_df, "word", "left_semi") for df in (words_df, word_counts)
    )
    rare_words_df, rare_counts_df = (
        df.join(common_vocab_df, "word", "left_anti") for df in (words_df, word_counts)
    )
    in_vocab_df = common_words_df.unionByName(
        lookup_join(rare_words_df, vocab_df.select("word"), "word")
    )
    categories_df, in_vocab_df = materialize_all(
        categories_df,
        in_vocab_df.groupBy("channel_id").agg(F.count("*").alias("known_words")),
    )

    bonuses_df = _compute_bonuses(
        common_words_df,
        common_counts_df,
        spread_join(rare_words_df, rare_counts_df, "word"),
    )
    scored_df = lookup_join(
        lookup_join(bonuses_df, in_vocab_df, "channel_id"), categories_df, "predicted"
    )
    scored_df = scored_df.select(
        "channel_id", (_base_cost() - F.col("bonus")).alias("cost"), "predicted"
    )
    no_bonus_df = lookup_join(
        in_vocab_df, _best_without_bonus(categories_df, in_vocab_df), "known_words"
    ).select(scored_df.columns)
    return first_per_key(
        scored_df.union(no_bonus_df), ["channel_id"], ["cost", "predicted"]
    ).drop("cost")


def _rare_word_threshold(vocab_df: DataFrame) -> int:
    """Return the lowest frequency such that the model entries of all more frequent words can be broadcast.

    With n total occurrences there are fewer than sqrt(2n) distinct frequencies, which bounds the
    number of rows collected to the driver.
    """
    broadcast_budget = pairs_per_task(vocab_df.sparkSession) // 10
    for frequency, num_entries in sorted(
        vocab_df.groupBy("uses").sum("entries").collect(), reverse=True
    ):
        broadcast_budget -= num_entries
        if broadcast_budget < 0:
            return frequency
    return 0


def _compute_bonuses(
    common_words_df: DataFrame, common_counts_df: DataFrame, rare_pairs_df: DataFrame
) -> DataFrame:
    """Compute the log-likelihood ``bonus`` for each course and category that share a word.

    Common words occur in nearly every category, so they are repartitioned by course before the
    broadcast join. The joined rows can then be aggregated without being shuffled.
    """
    bonus = deterministic_sum(F.log1p(F.col("uses") / _SMOOTHING))
    rare_bonuses_df = rare_pairs_df.groupBy(
        "channel_id", F.col("predicted").alias("rare_category")
    ).agg(bonus.alias("rare_bonus"))
    return (
        common_words_df.unionByName(rare_bonuses_df, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(rare_bonuses_df.sparkSession), "channel_id")
        .join(F.broadcast(common_counts_df), "word", "left")
        .groupBy(
            "channel_id", F.coalesce("predicted", "rare_category").alias("predicted")
        )
        .agg((F.zeroifnull(bonus) + F.zeroifnull(F.max("rare_bonus"))).alias("bonus"))
    )


def _best_without_bonus(categories_df: DataFrame, in_vocab_df: DataFrame) -> DataFrame:
    """Return the category with the lowest base cost for each ``known_words`` count.

    No other category can be predicted without sharing a word with the course. Among categories of equal
    size, only the one with the highest unseen-word probability is a candidate. With n labelled courses
    there are fewer than sqrt(2n) distinct sizes, which bounds the candidate list.
    """
    categories_df = categories_df.withColumn("strictness", -F.col("unseen"))
    candidates_df = first_per_key(categories_df, ["count"], ["strictness", "predicted"])
    candidate_array = candidates_df.agg(
        F.collect_list(F.struct("predicted", "count", "unseen"))
    ).scalar()
    doc_lengths_df = (
        in_vocab_df.select("known_words")
        .distinct()
        .withColumn("contenders", candidate_array)
    )
    costs_df = doc_lengths_df.select("known_words", F.inline("contenders")).withColumn(
        "cost", _base_cost()
    )
    return first_per_key(costs_df, ["known_words"], ["cost", "predicted"])


def _base_cost() -> Column:
    return -F.log("count") - F.col("known_words") * F.col("unseen")
