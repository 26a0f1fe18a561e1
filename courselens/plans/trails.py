"""Trail composition metrics, derived from the teaching items that trails share with courses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.text import flag
from courselens.operators.joins import lookup_join, spread_join
from courselens.operators.key_bounds import materialize_with_bounds, sketch_bound_metric
from courselens.operators.reach import aggregate_reachable_targets
from courselens.operators.sets import DistinctSets, find_supersets
from courselens.plans.certificates import get_learners_by_channel
from courselens.plans.channels import get_channel_minutes
from courselens.plans.findings import flag_rule_violations
from courselens.plans.kinds import classify_channels, get_teaching_items, get_trail_ids
from courselens.plans.scope import get_scoped_trail_ids
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import materialize, materialize_all


@dataclass(frozen=True)
class TrailContents:
    """Mapping from each trail to the courses it fully contains.

    Courses with identical teaching items are grouped, so a trail has one row for all copies of a
    course. A course that is also a trail gets its own group so that self-matches can be excluded.
    """

    courses: DataFrame
    """The ``channel_id`` and ``group_id`` of every course that has teaching items."""

    contained: DataFrame
    """The (``trail_id``, ``group_id``) pairs where the trail contains all of the group's items."""

    @classmethod
    def of(cls, catalog: Catalog) -> TrailContents:
        items = materialize(_get_course_and_trail_items(catalog))
        item_sets = DistinctSets.of(
            items.filter("is_course"), "channel_id", "content_id"
        )
        dual_kind_channels = items.filter("is_course AND is_trail").select(
            "channel_id", F.col("channel_id").alias("own_id")
        )
        courses, supersets = materialize_all(
            item_sets.owners.join(dual_kind_channels.distinct(), "channel_id", "left"),
            find_supersets(
                item_sets,
                _filter_items_by_kind(items, "trail"),
                "trail_id",
                "content_id",
            ),
        )
        courses = courses.withColumn("group_id", F.concat_ws("/", "set_id", "own_id"))
        groups = courses.select("set_id", "own_id", "group_id").distinct()
        contained = supersets.join(groups, "set_id").filter(
            ~F.col("trail_id").eqNullSafe(F.col("own_id"))
        )
        return cls(
            courses.select("channel_id", "group_id"),
            contained.select("trail_id", "group_id"),
        )


def trail_course_coverage(catalog: Catalog) -> DataFrame:
    """Compute the fraction of a course's teaching items covered by a trail, for every overlapping pair."""
    bound_metrics = (
        sketch_bound_metric("content_id", where=F.col(kind))
        for kind in ("is_trail", "is_course")
    )
    items, *key_bounds = materialize_with_bounds(
        _get_course_and_trail_items(catalog), *bound_metrics
    )
    trail_items = _filter_items_by_kind(items, "trail")
    course_items = _filter_items_by_kind(items, "course")
    shared_counts = (
        spread_join(trail_items, course_items, "content_id", key_bounds)
        .filter(F.col("trail_id") != F.col("course_id"))
        .groupBy("trail_id", "course_id")
        .agg(F.count("*").alias("shared_items"))
    )
    course_sizes = course_items.groupBy("course_id").agg(
        F.count("*").alias("course_items")
    )
    coverage = F.col("shared_items") / F.col("course_items")
    return lookup_join(shared_counts, course_sizes, "course_id").select(
        *shared_counts.columns, "course_items", coverage.alias("coverage")
    )


def compute_trail_readiness(catalog: Catalog) -> DataFrame:
    """For each scoped trail, aggregate the audit findings of the scoped courses it shares content with."""
    findings = F.col("course_findings")
    audited_courses = flag_rule_violations(catalog).select("channel_id", findings)
    trails = get_scoped_trail_ids(catalog)
    trail_items, course_items = materialize_all(
        get_teaching_items(catalog, trails),
        get_teaching_items(catalog, audited_courses),
    )
    totals = aggregate_reachable_targets(
        trail_items,
        course_items.withColumns(
            {"faulty": flag(findings > 0), "worst": F.struct(-findings, "channel_id")}
        ),
        source="channel_id",
        link="content_id",
        target="channel_id",
        sums=["faulty", "course_findings"],
        minima=["worst"],
        exclude_self=True,
    )
    return trails.join(totals, "channel_id", "left").select(
        F.col("channel_id").alias("trail_id"),
        F.zeroifnull("reached").alias("courses"),
        F.zeroifnull("faulty").alias("faulty_courses"),
        F.zeroifnull(findings).alias("findings"),
        F.when(findings > 0, F.col("worst.channel_id")).alias("worst_course_id"),
    )


def compute_trail_duration_gap(catalog: Catalog) -> DataFrame:
    """Compare each trail's declared duration with the total duration of the courses it fully contains."""
    contents = TrailContents.of(catalog)
    durations = get_channel_minutes(catalog)
    aggregates = {
        "courses": F.count("*"),
        "untimed_courses": F.count_if(F.isnull("minutes")),
        "course_minutes": F.sum("minutes"),
    }
    group_totals = (
        contents.courses.join(durations, "channel_id", "left")
        .groupBy("group_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    trail_totals = (
        lookup_join(contents.contained, group_totals, "group_id")
        .groupBy("trail_id")
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
    is_comparable = (F.col("courses") > 0) & (F.col("untimed_courses") == 0)
    return (
        get_trail_ids(catalog)
        .join(durations, "channel_id", "left")
        .toDF("trail_id", "declared_minutes")
        .join(trail_totals, "trail_id", "left")
        .fillna(0, list(aggregates))
        .withColumn(
            "gap_minutes",
            F.when(is_comparable, F.col("declared_minutes") - F.col("course_minutes")),
        )
    )


def compute_trail_completion(catalog: Catalog) -> DataFrame:
    """Count the learners certified in any (``started``) and all (``finished``) of each trail's certifying courses."""
    contents = TrailContents.of(catalog)
    certifications = materialize(
        lookup_join(get_learners_by_channel(catalog), contents.courses, "channel_id")
    )
    group_course_counts = certifications.groupBy("group_id").agg(
        F.count_distinct("channel_id").alias("courses")
    )
    user_course_counts = certifications.groupBy("group_id", "user_id").agg(
        F.count("*").alias("taken")
    )
    required_groups, progress = materialize_all(
        lookup_join(contents.contained, group_course_counts, "group_id"),
        lookup_join(user_course_counts, group_course_counts, "group_id"),
    )
    started_counts = aggregate_reachable_targets(
        required_groups, progress, source="trail_id", link="group_id", target="user_id"
    )

    # A learner has finished a trail when their completed groups are a superset of its required groups.
    required_sets = DistinctSets.of(required_groups, "trail_id", "group_id")
    completed_groups = progress.filter(F.col("taken") == F.col("courses"))
    finished_per_set = (
        find_supersets(required_sets, completed_groups, "user_id", "group_id")
        .groupBy("set_id")
        .count()
    )
    finished_counts = lookup_join(
        required_sets.owners, finished_per_set, "set_id"
    ).select("trail_id", F.col("count").alias("finished"))
    return (
        required_groups.groupBy("trail_id")
        .agg(F.sum("courses").alias("required_courses"))
        .join(started_counts.withColumnRenamed("reached", "started"), "trail_id")
        .join(finished_counts, "trail_id", "left")
        .fillna(0)
        .withColumn("completion_rate", F.col("finished") / F.col("started"))
    )


def _get_course_and_trail_items(catalog: Catalog) -> DataFrame:
    channels = (
        classify_channels(catalog).filter("is_course OR is_trail").drop("is_class")
    )
    return get_teaching_items(catalog, channels)


def _filter_items_by_kind(items: DataFrame, kind: str) -> DataFrame:
    return items.filter(f"is_{kind}").select(
        F.col("channel_id").alias(f"{kind}_id"), "content_id"
    )
