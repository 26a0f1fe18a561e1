"""Detect duplicate courses by name or by content."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.text import is_missing, name_key, unquote
from courselens.operators.edit_distance import find_similar_text_pairs
from courselens.operators.graphs import cluster_by_shared_keys
from courselens.operators.joins import lookup_join, generate_ordered_pairs, spread_join
from courselens.operators.key_bounds import materialize_with_bounds, sketch_bound_metric
from courselens.operators.sets import (
    DistinctSets,
    compute_set_fingerprints,
    find_similar_sets,
)
from courselens.plans.evidence import (
    summarize_certificates,
    get_names_by_external_id,
    with_evidence,
)
from courselens.plans.kinds import (
    get_course_ids,
    get_course_rows,
    get_channel_items,
    get_teaching_items,
)
from courselens.plans.profiles import get_scoped_course_identities
from courselens.plans.scope import get_course_scope
from courselens.session import run_concurrently
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import materialize


def find_same_name_pairs(catalog: Catalog) -> DataFrame:
    """Find pairs of in-scope courses with the same name, listing the lower external id first.

    A name used n times produces n(n-1)/2 rows. :func:`find_same_name_groups` reports the same in n rows.
    """
    names = materialize(
        get_names_by_external_id(
            catalog, get_course_rows(catalog), get_course_scope(catalog)
        )
    )
    pairs = generate_ordered_pairs(names, "name_key", "external_id")
    return pairs.select("external_id_1", "external_id_2", "name_1", "name_2")


def find_same_name_groups(catalog: Catalog) -> DataFrame:
    """Find in-scope courses that share a name, with each group's lowest id and size."""
    group_key = name_key("course_name", catalog.settings.name_collation)
    courses = materialize(
        get_scoped_course_identities(catalog).withColumn("name_key", group_key)
    )
    groups = courses.groupBy("name_key").agg(
        F.min("channel_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(
        courses, groups.filter(F.col("group_size") > 1), "name_key"
    ).select(
        "channel_id", "channel_external_id", "course_name", "group_id", "group_size"
    )


def find_accent_variant_names(catalog: Catalog) -> DataFrame:
    """Find in-scope courses whose names match when ignoring accents but are distinct under the duplicate rule.

    Each row has its group's lowest id and size, and the number of ``spellings`` that the rule distinguishes.
    """
    key_columns = {
        "sound": name_key("course_name", "UNICODE_CI_AI"),
        "spelling": name_key("course_name", catalog.settings.name_collation),
    }
    courses = materialize(get_scoped_course_identities(catalog)).withColumns(
        key_columns
    )
    groups = courses.groupBy("sound").agg(
        F.min("channel_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_distinct("spelling").alias("spellings"),
    )
    return lookup_join(courses, groups.filter(F.col("spellings") > 1), "sound").select(
        "channel_id", "course_name", "group_id", "group_size", "spellings"
    )


def find_near_duplicate_names(catalog: Catalog) -> DataFrame:
    """Find pairs of course names with an edit distance of one or two, with the course count for each name."""
    name_counts = materialize(
        get_course_rows(catalog)
        .groupBy(name_key(unquote("channel_name")).alias("name"))
        .agg(F.count_distinct("channel_id").alias("courses"))
        .filter(F.col("name") != "")
    )
    pairs = find_similar_text_pairs(name_counts, "name").toDF(
        "name_1", "name_2", "distance"
    )
    for side in (1, 2):
        pairs = lookup_join(
            pairs, name_counts.toDF(f"name_{side}", f"courses_{side}"), f"name_{side}"
        )
    return pairs.select("name_1", "name_2", "distance", "courses_1", "courses_2")


def find_identical_content_courses(catalog: Catalog) -> DataFrame:
    """Find courses with identical sets of teaching items, grouped under their lowest id."""
    fingerprints = materialize(
        compute_set_fingerprints(
            get_teaching_items(catalog, get_course_ids(catalog)),
            "channel_id",
            "content_id",
        )
    )
    groups = fingerprints.groupBy("set_id").agg(
        F.min("channel_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(
        fingerprints, groups.filter(F.col("group_size") > 1), "set_id"
    ).select(
        "channel_id", "group_id", "group_size", F.col("set_size").alias("item_count")
    )


def find_similar_content_courses(
    catalog: Catalog, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Find all pairs of courses whose item sets have a Jaccard similarity of at least ``threshold``.

    Identical item sets are deduplicated before comparison, and only matching pairs are expanded to courses.
    """
    item_sets = DistinctSets.of(
        materialize(get_channel_items(catalog, get_course_ids(catalog))),
        "channel_id",
        "content_id",
    )
    duplicate_sets = (
        item_sets.items.filter(F.col("copies") > 1)
        .select("set_id", "set_size")
        .distinct()
    )
    self_pairs = duplicate_sets.select("set_id", "set_id", "set_size", "set_size")
    pairs = find_similar_sets(item_sets, threshold).union(self_pairs)
    owners, (pairs, first_set_bound, second_set_bound) = run_concurrently(
        catalog.spark,
        partial(materialize, item_sets.owners),
        partial(
            materialize_with_bounds,
            pairs,
            sketch_bound_metric("set_id_1"),
            sketch_bound_metric("set_id_2"),
        ),
    )
    for side, bound in (1, first_set_bound), (
        2,
        second_set_bound.fanned_out(item_sets.owners_per_set),
    ):
        courses = owners.select(
            F.col("set_id").alias(f"set_id_{side}"),
            F.col("channel_id").alias(f"id_{side}"),
        )
        pairs = spread_join(
            pairs, courses, f"set_id_{side}", (bound, item_sets.owners_per_set)
        )
    return pairs.filter(
        (F.col("set_id_1") != F.col("set_id_2")) | (F.col("id_1") < F.col("id_2"))
    ).select(
        F.least("id_1", "id_2").alias("course_1"),
        F.greatest("id_1", "id_2").alias("course_2"),
        "shared_items",
        "all_items",
        (F.col("shared_items") / F.col("all_items")).alias("similarity"),
    )


def cluster_duplicate_courses(catalog: Catalog) -> DataFrame:
    """Cluster courses by shared name or external id, choosing the one with the most certificates as ``keep_id``."""
    course_name = unquote("channel_name")
    external_id = unquote("channel_external_id")

    def build_match_key(name_column: Column, id_column: Column) -> Column:
        return F.struct(
            name_key(name_column, catalog.settings.name_collation).alias("name"),
            id_column.alias("code"),
        )

    match_keys = [
        F.when(
            ~is_missing(F.trim(course_name)), build_match_key(course_name, F.lit(""))
        ),
        F.when(~is_missing(external_id), build_match_key(F.lit(""), external_id)),
    ]
    course_keys = (
        get_course_rows(catalog)
        .select("channel_id", "channel_name", "channel_external_id")
        .distinct()
    )
    course_keys = materialize(
        course_keys.select(
            "channel_id", F.explode(F.array_compact(F.array(*match_keys))).alias("key")
        )
    )
    courses = materialize(
        with_evidence(
            cluster_by_shared_keys(course_keys, "channel_id", "key"),
            summarize_certificates(catalog),
        )
    )
    clusters = courses.groupBy("component").agg(
        F.min(F.struct(-F.col("certificate_rows"), "channel_id"))["channel_id"].alias(
            "keep_id"
        ),
        F.count("*").alias("cluster_size"),
    )
    return lookup_join(courses, clusters, "component").select(
        "channel_id", "certificate_rows", "keep_id", "cluster_size"
    )
