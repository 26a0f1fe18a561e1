"""Named queries, each taking a Spark session and a folder of Parquet exports.

These are the entry points for notebooks, schedulers and ``courselens query``. The default settings pin
the audit date to the export date, so results are reproducible on any later day.
Jobs and monitors write to ``output_dir`` and resume from it; if it is omitted, they use a scratch directory.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courselens.jobs import fixes, reports, retirement, transcripts
from courselens.jobs.audit_refresh import LibraryFlags
from courselens.jobs.channel_typing import type_channels
from courselens.jobs.database_run import run_in_database
from courselens.jobs.log_merge import ContentItems, Placements
from courselens.models import categories, durations, topics, trail_suggestions
from courselens.plans import assessment_reach as reach_plans
from courselens.plans import assessments as assessment_plans
from courselens.plans import (
    audiences,
    audit,
    certificates,
    channels,
    checks,
    classes,
    duplicates,
    estimates,
    findings,
    history,
    library,
    listing,
    periods,
    profiles,
    quality,
    replay,
    scope,
    sharing,
    trails,
    workspaces,
)
from courselens.plans import trail_catalog as trail_report
from courselens.plans.rules import Mode
from courselens.settings import Settings
from courselens.sources.catalog import open_catalog
from courselens.storage.database import Database
from courselens.storage.scratch import new_scratch_path
from courselens.streaming.alerts import TemplateAlerts, WithdrawalAlerts
from courselens.streaming.certificates import CertificateStatus, DailyCertificates
from courselens.streaming.drafts import UnpublishedCourses
from courselens.streaming.sessions import EditSessions
from courselens.streaming.stale_tests import StaleTestAlerts

AS_EXPORTED = Settings(audit_date=date(2024, 3, 1))


# Reports


def trail_catalog(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return the team's trails with cleaned metadata, creator and last editor, newest first."""
    return trail_report.trail_catalog(open_catalog(spark, folder, settings))


def trail_assessments(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return the assessments linked to each of the team's trails through shared teaching content."""
    return assessment_plans.trail_assessments(open_catalog(spark, folder, settings))


def trail_assessments_repaired(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return the distinct trail-to-assessment paths, without the duplicates caused by repeated rows."""
    return assessment_plans.distinct_trail_assessments(
        open_catalog(spark, folder, settings)
    )


def course_content_listing(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """List the library content in each of the team's courses."""
    return listing.course_content_listing(open_catalog(spark, folder, settings))


def course_audit(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Audit the team's courses against the curation rules as written."""
    return audit.course_audit(open_catalog(spark, folder, settings))


def course_audit_repaired(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Audit the team's courses against the curation rules, with the five defective rules repaired."""
    return audit.course_audit(open_catalog(spark, folder, settings), Mode.REPAIRED)


# Intermediate datasets used by the reports


def scoped_trails(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return the content rows of the team's trails."""
    return scope.get_scoped_trail_content(open_catalog(spark, folder, settings))


def scoped_courses(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return the content rows of the team's courses."""
    return scope.get_scoped_course_content(open_catalog(spark, folder, settings))


def course_profiles(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return one row of metadata for each of the team's courses."""
    return profiles.build_course_profiles(open_catalog(spark, folder, settings))


def assessments(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return the assessments in the content library."""
    return assessment_plans.get_assessments(open_catalog(spark, folder, settings))


def library_placements(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return each library item with every channel that contains it."""
    return library.get_library_placements(open_catalog(spark, folder, settings))


def survey_placements(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return every placement of the closing survey."""
    return library.get_survey_placements(open_catalog(spark, folder, settings))


def course_assessments(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return each library assessment with the team's courses that contain it."""
    return assessment_plans.get_course_assessments(
        open_catalog(spark, folder, settings)
    )


def teaching_content(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return the teaching content of the team's courses that have an assessment."""
    return assessment_plans.get_teaching_content(open_catalog(spark, folder, settings))


def content_reuse(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Rank the placements of each library item in the team's courses."""
    return listing.content_reuse(open_catalog(spark, folder, settings))


def same_name_pairs(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find pairs of the team's courses with the same name."""
    return duplicates.find_same_name_pairs(open_catalog(spark, folder, settings))


# Individual rule checks


def certificate_check(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Check which of the team's courses have issued a certificate."""
    return checks.check_certificates(open_catalog(spark, folder, settings))


def survey_check(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Check which of the team's courses lack the closing survey or contain a survey template."""
    return checks.check_surveys(open_catalog(spark, folder, settings))


def publication_check(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Check which of the team's courses contain unpublished library content, and identify a contact."""
    return checks.check_publication(open_catalog(spark, folder, settings))


def shared_content_check(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Check which of the team's courses reuse library content."""
    return checks.check_shared_content(open_catalog(spark, folder, settings))


def library_content_check(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Check which of the team's courses have no library content, or an item with a blank id."""
    return checks.check_library_content(open_catalog(spark, folder, settings))


def description_check(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Check which of the team's courses have a description without exactly four fields."""
    return checks.check_descriptions(open_catalog(spark, folder, settings))


def duration_check(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Check which of the team's courses have a duration that is not in HH:MM format."""
    return checks.check_durations(open_catalog(spark, folder, settings))


def segment_check(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Check which of the team's courses are not visible to exactly the required segments."""
    return checks.check_segments(open_catalog(spark, folder, settings))


def cover_check(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Check which of the team's courses have no cover image."""
    return checks.cover_check(open_catalog(spark, folder, settings))


def duplicate_name_check(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Check which of the team's courses have a duplicate name."""
    return checks.check_duplicate_names(open_catalog(spark, folder, settings))


def stale_test_check(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Check which of the team's test courses are past the staleness threshold."""
    return checks.check_stale_tests(open_catalog(spark, folder, settings))


def library_last_publisher(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return a single library-wide contact for the courses with unpublished content."""
    return checks.get_library_last_publisher(open_catalog(spark, folder, settings))


# Audit follow-up


def audit_findings(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """List the audit findings, one row per course and violated rule."""
    return findings.list_audit_findings(open_catalog(spark, folder, settings))


def creator_scorecard(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Aggregate the audit findings by course creator."""
    return findings.build_creator_scorecard(open_catalog(spark, folder, settings))


def audit_monthly_trend(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Compute how often each rule is violated, by course creation month."""
    return findings.compute_audit_monthly_trend(open_catalog(spark, folder, settings))


def rule_repair_impact(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return the flags that would change if the audit switched to the repaired rules."""
    return findings.compute_rule_repair_impact(open_catalog(spark, folder, settings))


# Export data quality


def load_catalog_tables(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Profile every export column, counting nulls, blanks and literal NULL strings."""
    return quality.profile_columns(open_catalog(spark, folder, settings))


def broken_references(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find ids and usernames with no match in the table they reference."""
    return quality.find_broken_references(open_catalog(spark, folder, settings))


def key_conflicts(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find duplicate lookup keys."""
    return quality.find_key_conflicts(open_catalog(spark, folder, settings))


def external_id_conflicts(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find external ids shared by multiple channels."""
    return quality.find_external_id_conflicts(open_catalog(spark, folder, settings))


def scope_exclusions(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find channels that may belong to the team but are excluded from every report, with the reason."""
    return scope.find_scope_exclusions(open_catalog(spark, folder, settings))


def repeated_placements(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find library content placed more than once in one of the team's courses."""
    return listing.find_repeated_placements(open_catalog(spark, folder, settings))


def misspelt_segments(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find channels that are not visible to a required segment because of a typo."""
    return audiences.find_misspelt_segments(open_catalog(spark, folder, settings))


def stale_content_names(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find items whose placement name differs from the item name."""
    return quality.find_stale_content_names(open_catalog(spark, folder, settings))


def publisher_resolution(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find mismatches between publisher lookups by staff number and by username."""
    return quality.resolve_publishers(open_catalog(spark, folder, settings))


def description_fields(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Parse every well-formed description into four cleaned fields."""
    return channels.parse_description_fields(open_catalog(spark, folder, settings))


def leftover_markup(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find the tags and entities that remain in descriptions after cleaning."""
    return channels.find_leftover_markup(open_catalog(spark, folder, settings))


# Duplicates and shared content


def same_name_groups(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find the team's courses that share a name, one row per course rather than per pair."""
    return duplicates.find_same_name_groups(open_catalog(spark, folder, settings))


def hidden_namesakes(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find the team's courses whose names differ only in accents or Unicode composition."""
    return duplicates.find_accent_variant_names(open_catalog(spark, folder, settings))


def near_duplicate_names(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find pairs of course names with an edit distance of one or two."""
    return duplicates.find_near_duplicate_names(open_catalog(spark, folder, settings))


def identical_content_courses(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find groups of courses with identical teaching content."""
    return duplicates.find_identical_content_courses(
        open_catalog(spark, folder, settings)
    )


def similar_content_courses(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find pairs of courses with near-duplicate content."""
    return duplicates.find_similar_content_courses(
        open_catalog(spark, folder, settings)
    )


def duplicate_course_clusters(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Cluster courses that share a name or external id, and pick the canonical course of each cluster."""
    return duplicates.cluster_duplicate_courses(open_catalog(spark, folder, settings))


def content_sharing_groups(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find groups of courses connected by shared teaching content."""
    return sharing.content_sharing_groups(open_catalog(spark, folder, settings))


def content_bundles(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find pairs and triples of teaching items that frequently co-occur in courses."""
    return sharing.find_content_bundles(open_catalog(spark, folder, settings))


# Trails


def trail_course_coverage(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Compute how much of each course's content a trail covers."""
    return trails.trail_course_coverage(open_catalog(spark, folder, settings))


def trail_readiness(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Roll up the audit findings to the team's trails."""
    return trails.compute_trail_readiness(open_catalog(spark, folder, settings))


def trail_duration_gap(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Compare each trail's declared duration with the duration of its courses."""
    return trails.compute_trail_duration_gap(open_catalog(spark, folder, settings))


def trail_completion(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Report the learners who started and completed each trail."""
    return trails.compute_trail_completion(open_catalog(spark, folder, settings))


def trail_audience_gaps(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find segments that can see one of the team's trails but not one of its courses."""
    return audiences.find_trail_audience_gaps(open_catalog(spark, folder, settings))


def assessment_reach(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Count the team's courses and trails linked to each assessment."""
    return reach_plans.compute_assessment_reach(open_catalog(spark, folder, settings))


# Classes, library and audiences


def class_content_drift(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return the content that each class added or removed relative to its master."""
    return classes.compute_class_content_drift(open_catalog(spark, folder, settings))


def class_master_roots(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Resolve each class to its root channel, reporting cycles and missing masters."""
    return classes.find_class_master_roots(open_catalog(spark, folder, settings))


def monthly_course_certificates(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Count certificates per course and month, including those of the course's classes."""
    return certificates.count_monthly_course_certificates(
        open_catalog(spark, folder, settings)
    )


def workspace_usage(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Summarize how much of each workspace's content is used, unused or unpublished."""
    return workspaces.summarize_workspace_usage(open_catalog(spark, folder, settings))


def workspace_overlap(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return every pair of workspaces with the courses that use content from both."""
    return workspaces.compute_workspace_overlap(open_catalog(spark, folder, settings))


def top_reused_content(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return the ten most reused items of each workspace."""
    return workspaces.get_top_reused_content(open_catalog(spark, folder, settings))


def unpublished_content_impact(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Report the channels and learners affected by each unpublished library item."""
    return workspaces.compute_unpublished_content_impact(
        open_catalog(spark, folder, settings)
    )


def segment_category_coverage(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Summarize the courses offered by audience segment and category, with subtotals."""
    return audiences.compute_segment_category_coverage(
        open_catalog(spark, folder, settings)
    )


def approx_segment_learners(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Estimate the number of learners certified in each segment's channels."""
    return estimates.estimate_segment_learners(open_catalog(spark, folder, settings))


def approx_content_age_quantiles(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Estimate quantiles of content age (time since the latest version) for each workspace."""
    return estimates.estimate_content_age_quantiles(
        open_catalog(spark, folder, settings)
    )


def approx_heavy_content(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Estimate the heavy hitters: items placed so often that they dominate the reports."""
    return estimates.estimate_content_heavy_hitters(
        open_catalog(spark, folder, settings)
    )


# History


def publication_history(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return the periods in which each item was published or unpublished."""
    return history.publication_history(open_catalog(spark, folder, settings))


def placed_while_unpublished(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find the changes that added an item while it was unpublished."""
    return history.find_unpublished_additions(open_catalog(spark, folder, settings))


def finding_periods(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return the periods in which each of the team's courses violated a library rule."""
    return periods.compute_finding_periods(open_catalog(spark, folder, settings))


def current_course_audit(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Run the full course audit after replaying both change logs onto the catalog."""
    return audit.course_audit(
        replay.replay_changes(open_catalog(spark, folder, settings))
    )


def trail_assessment_changes(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Return the assessments that the logged changes added to or removed from each of the team's trails."""
    return replay.trail_assessment_changes(open_catalog(spark, folder, settings))


# Jobs


def course_curation_run(
    spark: SparkSession,
    folder: str,
    settings: Settings = AS_EXPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the content listing and the course audit together, and return their totals."""
    return reports.run_curation(
        open_catalog(spark, folder, settings), output_dir or new_scratch_path(spark)
    )


def publish_catalog_reports(
    spark: SparkSession,
    folder: str,
    settings: Settings = AS_EXPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the four reports and return their totals."""
    return reports.publish_reports(
        open_catalog(spark, folder, settings), output_dir or new_scratch_path(spark)
    )


def catalog_database_run(
    spark: SparkSession,
    folder: str,
    settings: Settings = AS_EXPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the exports and the four reports in the configured database or a new one, and return their totals."""
    database = Database(
        spark,
        settings.database or f"courselens_{uuid.uuid4().hex}",
        output_dir or new_scratch_path(spark),
    )
    return run_in_database(open_catalog(spark, folder, settings), database)


def apply_audit_fixes(
    spark: SparkSession,
    folder: str,
    settings: Settings = AS_EXPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corrected catalog and return the survey templates and durations that were fixed."""
    return fixes.apply_audit_fixes(
        open_catalog(spark, folder, settings), output_dir or new_scratch_path(spark)
    )


def typed_channels(
    spark: SparkSession,
    folder: str,
    settings: Settings = AS_EXPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the channel export cast to typed columns, with the validation errors of quarantined rows."""
    return type_channels(
        open_catalog(spark, folder, settings), output_dir or new_scratch_path(spark)
    )


def retire_test_courses(
    spark: SparkSession,
    folder: str,
    settings: Settings = AS_EXPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the catalog without the archived test courses and return each stale test course's archive status."""
    return retirement.retire_test_courses(
        open_catalog(spark, folder, settings), output_dir or new_scratch_path(spark)
    )


def retirement_blockers(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Find the certificates, external ids and items that block the retirement of each stale test course."""
    return retirement.find_retirement_blockers(open_catalog(spark, folder, settings))


def learner_transcripts(
    spark: SparkSession,
    folder: str,
    settings: Settings = AS_EXPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the courses each learner is certified in, directly or through a class, and their training time."""
    return transcripts.publish_transcripts(
        open_catalog(spark, folder, settings), output_dir or new_scratch_path(spark)
    )


def content_items_upsert(
    spark: SparkSession,
    folder: str,
    settings: Settings = AS_EXPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the update log into the export and return the current content items."""
    return ContentItems(
        open_catalog(spark, folder, settings), output_dir or new_scratch_path(spark)
    ).catch_up()


def placements_merge(
    spark: SparkSession,
    folder: str,
    settings: Settings = AS_EXPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the change log into the export and return each channel's current placements."""
    return Placements(
        open_catalog(spark, folder, settings), output_dir or new_scratch_path(spark)
    ).catch_up()


def audit_refresh(
    spark: SparkSession,
    folder: str,
    settings: Settings = AS_EXPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the library findings that the change logs opened or closed."""
    return LibraryFlags(
        open_catalog(spark, folder, settings), output_dir or new_scratch_path(spark)
    ).catch_up()


# Streaming monitors, run until all available input is processed


def stream_daily_certificates(
    spark: SparkSession,
    folder: str,
    settings: Settings = AS_EXPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Count distinct certificates per channel and day."""
    return DailyCertificates(
        open_catalog(spark, folder, settings), output_dir or new_scratch_path(spark)
    ).catch_up()


def stream_certificate_check(
    spark: SparkSession,
    folder: str,
    settings: Settings = AS_EXPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Report whether and when each of the team's courses has issued certificates."""
    return CertificateStatus(
        open_catalog(spark, folder, settings), output_dir or new_scratch_path(spark)
    ).catch_up()


def stream_unpublished_courses(
    spark: SparkSession,
    folder: str,
    settings: Settings = AS_EXPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the team's courses that contain unpublished library content after all updates."""
    return UnpublishedCourses(
        open_catalog(spark, folder, settings), output_dir or new_scratch_path(spark)
    ).catch_up()


def stream_template_alerts(
    spark: SparkSession,
    folder: str,
    settings: Settings = AS_EXPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the survey templates that were placed in the team's courses without being cloned."""
    return TemplateAlerts(
        open_catalog(spark, folder, settings), output_dir or new_scratch_path(spark)
    ).catch_up()


def stream_edit_sessions(
    spark: SparkSession,
    folder: str,
    settings: Settings = AS_EXPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Group each channel's changes into edit sessions."""
    return EditSessions(
        open_catalog(spark, folder, settings), output_dir or new_scratch_path(spark)
    ).catch_up()


def stream_withdrawn_after_placement(
    spark: SparkSession,
    folder: str,
    settings: Settings = AS_EXPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the content that was saved as unpublished within a day of being placed."""
    return WithdrawalAlerts(
        open_catalog(spark, folder, settings), output_dir or new_scratch_path(spark)
    ).catch_up()


def stream_stale_test_alerts(
    spark: SparkSession,
    folder: str,
    settings: Settings = AS_EXPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the team's test courses that are stale as of the latest date in the change log."""
    return StaleTestAlerts(
        open_catalog(spark, folder, settings), output_dir or new_scratch_path(spark)
    ).catch_up()


# Models


def suggest_categories(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Predict each course's main category from its text."""
    return categories.suggest_categories(
        open_catalog(spark, folder, settings)
    ).predictions


def estimate_durations(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Predict each course's duration from its content."""
    return durations.estimate_durations(
        open_catalog(spark, folder, settings)
    ).predictions


def suggest_trail_courses(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Recommend courses to add to each trail, based on certificates earned by the same learners."""
    return trail_suggestions.suggest_trail_courses(
        open_catalog(spark, folder, settings)
    )


def course_topic_groups(
    spark: SparkSession, folder: str, settings: Settings = AS_EXPORTED
) -> DataFrame:
    """Cluster courses by the text of their names and descriptions."""
    return topics.course_topic_groups(open_catalog(spark, folder, settings))
