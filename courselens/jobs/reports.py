"""Build and publish the catalog reports.

Each report is written to its own subdirectory of the output directory. If a database is configured, each is
instead published as a view over a versioned directory, which avoids renames and keeps the report available.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.plans.assessments import distinct_trail_assessments, trail_assessments
from courselens.plans.audit import Curation
from courselens.plans.rules import Mode
from courselens.plans.trail_catalog import trail_catalog
from courselens.session import run_concurrently
from courselens.sources.catalog import Catalog
from courselens.storage.database import Database
from courselens.storage.publishing import publish
from courselens.storage.scratch import scratch_scope


def run_curation(
    catalog: Catalog, output_dir: str, mode: Mode = Mode.AS_WRITTEN
) -> DataFrame:
    """Publish the content listing and the course audit, and return a summary row for each.

    Both are derived from the same course profiles, so their course counts must match.
    """
    catalog.open_all()
    with scratch_scope(catalog.spark):
        published = _write_reports(
            catalog, _build_curation_reports(catalog, mode), output_dir
        )

    lacks_library = {
        "course_content_listing": F.isnull("content_id"),
        "course_audit": F.col("no_library_content") == 1,
    }
    summaries = (
        report_df.agg(
            F.lit(name).alias("result_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("channel_id").alias("course_count"),
            F.count_if(lacks_library[name]).alias("courses_without_library"),
        )
        for name, report_df in published.items()
    )
    return reduce(DataFrame.union, summaries)


def publish_reports(
    catalog: Catalog, output_dir: str, mode: Mode = Mode.AS_WRITTEN
) -> DataFrame:
    """Publish all four reports, and return a summary row for each, computed from the written output."""
    with scratch_scope(catalog.spark):
        published = _write_reports(
            catalog, build_catalog_reports(catalog, mode), output_dir
        )
    return reduce(
        DataFrame.union,
        (_summarize_report(name, report_df) for name, report_df in published.items()),
    )


def build_catalog_reports(
    catalog: Catalog, mode: Mode = Mode.AS_WRITTEN
) -> dict[str, DataFrame]:
    """Build the four reports from a single snapshot of the sources, keyed by report name."""
    catalog.open_all()
    trail_reports, curation_reports = run_concurrently(
        catalog.spark,
        partial(_build_trail_reports, catalog, mode),
        partial(_build_curation_reports, catalog, mode),
    )
    return trail_reports | curation_reports


def _write_reports(
    catalog: Catalog, reports: dict[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    if catalog.settings.database:
        return Database(catalog.spark, catalog.settings.database, output_dir).publish(
            reports
        )
    return publish(catalog.spark, reports, output_dir)


def _build_trail_reports(catalog: Catalog, mode: Mode) -> dict[str, DataFrame]:
    build_assessments = (
        distinct_trail_assessments if mode == Mode.REPAIRED else trail_assessments
    )
    return {
        "trail_catalog": trail_catalog(catalog),
        "trail_assessments": build_assessments(catalog),
    }


def _build_curation_reports(catalog: Catalog, mode: Mode) -> dict[str, DataFrame]:
    curation = Curation.of(catalog)
    return {
        "course_content_listing": curation.content_listing(),
        "course_audit": curation.audit(mode),
    }


def _summarize_report(name: str, report_df: DataFrame) -> DataFrame:
    nulls_in_row = sum(F.isnull(column).cast("int") for column in report_df.columns)
    return (
        report_df.groupBy(report_df.columns)
        .count()
        .agg(
            F.lit(name).alias("report"),
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.zeroifnull(F.sum(F.col("count") * nulls_in_row)).alias("null_cells"),
        )
    )
