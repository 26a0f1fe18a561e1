"""Recommend courses for each trail based on the other courses its learners take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.text import is_missing
from courselens.operators.joins import lookup_join, generate_ordered_pairs
from courselens.operators.ranking import first_per_key, top_n_per_key
from courselens.operators.sets import DistinctSets
from courselens.plans.evidence import summarize_certificates
from courselens.plans.trails import TrailContents
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import materialize


def suggest_trail_courses(
    catalog: Catalog, count: int = 5, min_confidence: float = 0.02
) -> DataFrame:
    """Return the top ``count`` recommended courses for each trail, excluding those it already contains.

    Duplicate courses are grouped into one offer, represented by the course with the most certificates.
    An offer's ``score`` is the sum of its affinities (see :func:`compute_association_rules`) with the
    offers that the trail fully contains. ``closest_course_id`` identifies the largest contributor.
    """
    contents = TrailContents.of(catalog)
    certificates_df = lookup_join(
        catalog.certificates.filter(~is_missing("user_id")),
        contents.courses,
        "channel_id",
    )
    user_offers_df = materialize(
        certificates_df.select("user_id", F.col("group_id").alias("offer")).distinct()
    )
    scores_df = (
        lookup_join(
            contents.contained.toDF("trail_id", "offer"),
            compute_association_rules(user_offers_df, min_confidence),
            "offer",
        )
        .groupBy("trail_id", "related")
        .agg(
            # Decimal sums are order-independent, which keeps tie-breaking deterministic.
            F.sum(F.col("affinity").cast("decimal(8, 7)"))
            .cast("double")
            .alias("score"),
            F.max(F.struct("affinity", "offer"))["offer"].alias("closest"),
        )
        .join(
            contents.contained.toDF("trail_id", "related"),
            ["trail_id", "related"],
            "left_anti",
        )
    )
    representatives_df = _get_most_certified_course_per_group(catalog, contents.courses)
    candidates_df = lookup_join(
        scores_df, representatives_df.toDF("related", "course_id"), "related"
    )
    suggestions_df = top_n_per_key(
        candidates_df,
        ["trail_id"],
        [F.desc("score"), "course_id"],
        count,
        "suggestion_rank",
    )
    return lookup_join(
        suggestions_df,
        representatives_df.toDF("closest", "closest_course_id"),
        "closest",
    ).select("trail_id", "suggestion_rank", "course_id", "score", "closest_course_id")


def compute_association_rules(
    user_offers_df: DataFrame, min_confidence: float
) -> DataFrame:
    """Compute association rules of the form "learners who take ``offer`` also take ``related``".

    ``user_offers_df`` has one row per ``user_id`` and ``offer`` and is scanned multiple times. All pairs
    of a learner's offers are counted. Identical offer sets are deduplicated before generating pairs, and
    very large sets are split across tasks. Rules below ``min_confidence`` are dropped. ``affinity`` is the
    cosine similarity of the two offers' learner sets, which down-weights courses mandatory for everyone.
    """
    itemsets_df = DistinctSets.of(user_offers_df, "user_id", "offer").items.drop(
        "set_size"
    )
    support_df = (
        generate_ordered_pairs(itemsets_df, ["set_id", "copies"], "item")
        .groupBy("item_1", "item_2")
        .agg(F.sum("copies").alias("learners"))
        .select(
            F.stack(F.lit(2), "item_1", "item_2", "item_2", "item_1").alias(
                "offer", "related"
            ),
            "learners",
        )
    )
    learner_counts_df = user_offers_df.groupBy("offer").agg(
        F.count("*").alias("audience")
    )
    rules_df = lookup_join(support_df, learner_counts_df, "offer").filter(
        F.col("learners") >= min_confidence * F.col("audience")
    )
    affinity = F.col("learners") / F.sqrt("audience") / F.sqrt("related_audience")
    return lookup_join(
        rules_df, learner_counts_df.toDF("related", "related_audience"), "related"
    ).select("offer", "related", affinity.alias("affinity"))


def _get_most_certified_course_per_group(
    catalog: Catalog, courses_df: DataFrame
) -> DataFrame:
    certificate_counts_df = courses_df.join(
        summarize_certificates(catalog), "channel_id"
    )
    most_certified_df = first_per_key(
        certificate_counts_df, ["group_id"], [-F.col("certificate_rows"), "channel_id"]
    )
    return most_certified_df.select("group_id", "channel_id")
