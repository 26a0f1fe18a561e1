"""Build and publish learner training transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.parsing import date_of
from courselens.functions.text import is_missing
from courselens.operators.joins import lookup_join
from courselens.plans.channels import get_channel_minutes
from courselens.plans.classes import find_class_master_roots
from courselens.plans.kinds import get_class_rows, get_course_rows, get_external_ids
from courselens.plans.people import with_person_name
from courselens.sources.catalog import Catalog
from courselens.storage.publishing import publish
from courselens.storage.scratch import materialize, scratch_scope


def publish_transcripts(catalog: Catalog, output_dir: str) -> DataFrame:
    """Publish and return ``learner_transcripts``, with one row per learner and course they are certified in.

    Certificates that cannot be credited are deduplicated and written to ``uncredited_certificates``, with a
    ``reason`` of ``no_learner`` (which takes precedence) or ``no_course``.
    """
    with scratch_scope(catalog.spark):
        reason = F.when(is_missing("user_id"), "no_learner").when(
            F.isnull("course_id"), "no_course"
        )
        joined_df = lookup_join(
            catalog.certificates.distinct(),
            resolve_credited_courses(catalog),
            "channel_id",
            "left",
        )
        certificates_df = materialize(joined_df.withColumn("reason", reason))
        results = {
            "learner_transcripts": _build_transcripts(
                catalog, certificates_df.filter(F.isnull("reason"))
            ),
            "uncredited_certificates": certificates_df.filter(
                F.isnotnull("reason")
            ).drop("course_id"),
        }
        return publish(catalog.spark, results, output_dir)["learner_transcripts"]


def resolve_credited_courses(catalog: Catalog) -> DataFrame:
    """Map each channel to the ``course_id`` that its certificates are credited to.

    A course maps to itself. A class maps to the root course of its master chain, with ties broken by lowest id.
    """
    external_ids_df = materialize(get_external_ids(get_course_rows(catalog)))
    course_lookup_df = external_ids_df.groupBy(
        F.col("external_id").alias("root_external_id")
    ).agg(F.min("channel_id").alias("course_id"))
    roots_df = lookup_join(
        find_class_master_roots(catalog), course_lookup_df, "root_external_id"
    )
    roots_df = roots_df.select(
        F.col("class_external_id").alias("external_id"), "course_id"
    )
    candidates_df = lookup_join(
        get_external_ids(get_class_rows(catalog)), roots_df, "external_id"
    ).unionByName(
        external_ids_df.withColumn("own_id", F.col("channel_id")),
        allowMissingColumns=True,
    )
    return candidates_df.groupBy("channel_id").agg(
        F.coalesce(F.min("own_id"), F.min("course_id")).alias("course_id")
    )


def _build_transcripts(catalog: Catalog, certificates_df: DataFrame) -> DataFrame:
    issued_on = date_of("issued_at")
    summary_df = certificates_df.groupBy("user_id", "course_id").agg(
        F.count("*").alias("certificate_count"),
        F.min(issued_on).alias("first_issued_on"),
        F.max(issued_on).alias("last_issued_on"),
    )
    durations_df = get_channel_minutes(catalog).toDF("course_id", "duration_minutes")
    transcripts_df = materialize(
        lookup_join(summary_df, durations_df, "course_id", "left")
    )
    learners_df = transcripts_df.groupBy("user_id").agg(
        F.zeroifnull(F.sum("duration_minutes")).alias("learner_minutes")
    )
    return lookup_join(
        transcripts_df,
        with_person_name(learners_df, catalog, "user_id", "learner_name"),
        "user_id",
    ).select(
        "user_id",
        "course_id",
        "learner_name",
        *summary_df.columns[2:],
        "duration_minutes",
        "learner_minutes",
    )
