"""Cluster courses into topics based on their names and descriptions.

Co-occurring words form a topic, and each course is assigned to the topic where its words have the
highest total weight. The number of topics is determined by the data. Every step is an aggregation,
a join or a connected components pass, so the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.text import is_one_of
from courselens.models.wording import extract_course_words, deterministic_sum
from courselens.operators.graphs import connected_components
from courselens.operators.joins import lookup_join, generate_ordered_pairs
from courselens.operators.ranking import first_per_key, top_n_per_key
from courselens.operators.sets import DistinctSets
from courselens.plans.profiles import get_course_identities
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import materialize

_NUM_TOP_TERMS = 5
# Relative weight of an unclustered word. Kept low so it only decides the topic of courses with no clustered words.
_LONE_WORD = 0.1


def course_topic_groups(
    catalog: Catalog, min_company: float = 0.1, closeness: float = 0.75
) -> DataFrame:
    """Return each course with its ``topic_id``, representative ``topic_terms`` and ``topic_size``.

    This groups overlapping courses even if they share no content or name. Two words belong to the same
    topic if their :func:`compute_word_cooccurrence` score is at least ``min_company`` and at least
    ``closeness`` times the highest score of either word. A topic's id is its lowest course id.
    Courses that share no words with any other course have no topic.
    """
    courses_df = materialize(
        get_course_identities(catalog).select("channel_id", "course_name")
    )
    is_stop_word = is_one_of(
        "word", StopWordsRemover.loadDefaultStopWords(catalog.settings.language)
    )
    words_df = materialize(
        extract_course_words(catalog, courses_df.select("channel_id")).filter(
            ~is_stop_word
        )
    )
    doc_freq_df = (
        words_df.groupBy("word")
        .agg(F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    words_df = materialize(lookup_join(words_df, doc_freq_df, "word"))
    num_courses = courses_df.count()

    pairs_df = materialize(
        compute_word_cooccurrence(words_df, num_courses).filter(
            F.col("company") >= min_company
        )
    )
    weight = F.log((num_courses + 1) / F.col("users")) * F.when(
        F.isnull("component"), _LONE_WORD
    ).otherwise(1.0)
    word_weights_df = materialize(
        lookup_join(
            words_df, _cluster_words(pairs_df, closeness), "word", "left"
        ).select(
            "channel_id",
            "word",
            F.coalesce("component", "word").alias("subject"),
            weight.alias("weight"),
        )
    )
    topic_scores_df = word_weights_df.groupBy("channel_id", "subject").agg(
        (-deterministic_sum("weight")).alias("against")
    )
    course_topics_df = materialize(
        first_per_key(topic_scores_df, ["channel_id"], ["against", "subject"]).drop(
            "against"
        )
    )

    topics_df = course_topics_df.groupBy("subject").agg(
        F.min("channel_id").alias("topic_id"), F.count("*").alias("topic_size")
    )
    topics_df = topics_df.join(
        _format_topic_terms(
            lookup_join(word_weights_df, course_topics_df, ["channel_id", "subject"])
        ),
        "subject",
    )
    return (
        courses_df.join(
            lookup_join(course_topics_df, topics_df, "subject"), "channel_id", "left"
        )
        .select(*courses_df.columns, "topic_id", "topic_terms", "topic_size")
        .fillna(1, ["topic_size"])
    )


def compute_word_cooccurrence(words_df: DataFrame, num_courses: int) -> DataFrame:
    """Score each (``word_1``, ``word_2``) pair by how much more often it co-occurs than expected by chance.

    The score, ``company``, is at most 1. One co-occurrence per pair is discounted as noise. Identical
    word sets are deduplicated before generating pairs.
    """
    word_sets_df = DistinctSets.of(
        words_df, "channel_id", "word"
    ).items.withColumnRenamed("item", "word")
    pairs_df = generate_ordered_pairs(
        word_sets_df.drop("set_size"), ["set_id", "copies"], "word"
    )
    pairs_df = (
        pairs_df.groupBy("word_1", "word_2")
        .agg(F.sum("copies").alias("meetings"))
        .filter(F.col("meetings") > 1)
    )
    doc_freq_df = words_df.select("word", "users").distinct()
    for side in (1, 2):
        pairs_df = lookup_join(
            pairs_df, doc_freq_df.toDF(f"word_{side}", f"users_{side}"), f"word_{side}"
        )
    freq_product = F.col("users_1").cast("double") * F.col("users_2")
    score = (F.col("meetings") - 1 - freq_product / max(num_courses, 1)) / F.sqrt(
        freq_product
    )
    return pairs_df.select("word_1", "word_2", score.alias("company"))


def _cluster_words(pairs_df: DataFrame, closeness: float) -> DataFrame:
    """Map each ``word`` that strongly co-occurs with another to the connected ``component`` identifying its topic."""
    word_scores_df = pairs_df.select(
        F.explode(F.array("word_1", "word_2")).alias("word"), "company"
    )
    max_scores_df = word_scores_df.groupBy("word").agg(F.max("company"))
    for side in (1, 2):
        pairs_df = lookup_join(
            pairs_df, max_scores_df.toDF(f"word_{side}", f"best_{side}"), f"word_{side}"
        )
    edges_df = pairs_df.filter(
        F.col("company") >= closeness * F.greatest("best_1", "best_2")
    )
    return connected_components(
        edges_df.select("word_1", "word_2").toDF("node", "neighbour")
    ).toDF("word", "component")


def _format_topic_terms(word_weights_df: DataFrame) -> DataFrame:
    totals_df = word_weights_df.groupBy("subject", "word").agg(
        deterministic_sum("weight").alias("weight")
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    top_terms_df = top_n_per_key(
        totals_df, ["subject"], [F.desc("weight"), "word"], _NUM_TOP_TERMS, "place"
    )
    return top_terms_df.groupBy("subject").agg(
        F.array_join(sorted_terms, ", ").alias("topic_terms")
    )
