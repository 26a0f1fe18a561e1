"""Certified learners and certificate counts per course."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselens.functions.parsing import date_of
from courselens.functions.text import is_missing
from courselens.operators.joins import lookup_join, spread_join
from courselens.operators.sets import compute_set_fingerprints
from courselens.plans.kinds import get_class_rows, get_course_rows, get_external_ids
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import materialize, materialize_all


def get_learners_by_channel(catalog: Catalog) -> DataFrame:
    """Return the distinct (``channel_id``, ``user_id``) pairs with a certificate, excluding missing ids."""
    valid_certificates = catalog.certificates.filter(
        F.isnotnull("channel_id") & ~is_missing("user_id")
    )
    return valid_certificates.select("channel_id", "user_id").distinct()


def get_dated_certificates(certificates: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming ``certificates`` and add ``issued_on``, dropping rows without a valid date."""
    dated_certificates = certificates.filter(
        F.isnotnull(date_of("issued_at"))
    ).distinct()
    return dated_certificates.withColumn("issued_on", date_of("issued_at"))


def count_monthly_course_certificates(catalog: Catalog) -> DataFrame:
    """Count certificates per course and month, issued in the course itself and in the classes copied from it."""
    monthly_counts, course_external_ids, class_masters = materialize_all(
        get_dated_certificates(catalog.certificates)
        .groupBy("channel_id", F.trunc("issued_on", "month").alias("issued_month"))
        .agg(F.count("*").alias("issued")),
        get_external_ids(get_course_rows(catalog)),
        get_external_ids(get_class_rows(catalog), "master_external_id"),
    )
    direct_counts = lookup_join(
        monthly_counts,
        course_external_ids.select("channel_id").distinct(),
        "channel_id",
    )
    combined_counts = direct_counts.withColumnRenamed("issued", "direct").unionByName(
        _count_class_certificates(monthly_counts, course_external_ids, class_masters),
        allowMissingColumns=True,
    )
    # Each window partition has one row per calendar month, regardless of the course's certificate count.
    running_total_window = Window.partitionBy("course_id").orderBy("issued_month")
    return (
        combined_counts.fillna(0)
        .groupBy(F.col("channel_id").alias("course_id"), "issued_month")
        .agg(
            F.sum("direct").alias("direct_certificates"),
            F.sum("issued").alias("class_certificates"),
        )
        .withColumn(
            "running_total",
            F.sum(F.col("direct_certificates") + F.col("class_certificates")).over(
                running_total_window
            ),
        )
    )


def _count_class_certificates(
    monthly_counts: DataFrame, course_external_ids: DataFrame, class_masters: DataFrame
) -> DataFrame:
    """Return partial ``issued`` counts that sum to the class certificate total for each course and month.

    Classes with the same set of masters are pre-aggregated into a pool before the course join, so an
    external id shared by many courses does not produce a cross product of courses and classes.
    """
    class_pools = compute_set_fingerprints(
        class_masters, "channel_id", "external_id"
    ).select("channel_id", F.col("set_id").alias("pool"))
    pool_masters = materialize(
        lookup_join(class_masters, class_pools, "channel_id")
        .select("pool", "external_id")
        .distinct()
    )
    class_counts = lookup_join(monthly_counts, class_pools, "channel_id")
    pool_courses, pool_counts = materialize_all(
        spread_join(course_external_ids, pool_masters, "external_id")
        .select("pool", "channel_id")
        .distinct(),
        class_counts.groupBy("pool", "issued_month").agg(
            F.sum("issued").alias("issued")
        ),
    )
    # A course that references itself as master is in its own pool, so subtract its own certificates.
    self_adjustments = class_counts.join(
        pool_courses, ["pool", "channel_id"]
    ).withColumn("issued", -F.col("issued"))
    return (
        spread_join(pool_courses, pool_counts, "pool")
        .unionByName(self_adjustments)
        .drop("pool")
    )
