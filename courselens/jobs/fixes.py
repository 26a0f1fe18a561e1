"""Automatically fix audit findings that need no manual review."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.functions.parsing import (
    format_duration,
    minutes_of,
    parse_duration_minutes,
)
from courselens.operators.joins import multiset_join, lookup_join
from courselens.plans import rules
from courselens.plans.library import is_survey, is_survey_template
from courselens.plans.scope import get_scoped_course_ids
from courselens.session import run_concurrently
from courselens.sources.catalog import Catalog
from courselens.storage.publishing import publish
from courselens.storage.scratch import materialize, scratch_scope


def apply_audit_fixes(catalog: Catalog, output_dir: str) -> DataFrame:
    """Write three corrected tables to ``catalog/``, and return the ``changes``: one row per course and old value.

    For in-scope courses, each survey template is replaced by a clone ``<course>/<template>`` with the course as
    its origin, and parseable durations in other formats are normalized to ``HH:MM``. All other data is unchanged.
    """
    clone_id = F.when(is_survey(catalog) & is_survey_template(catalog), _clone_id())
    duration = F.when(
        F.isnull(minutes_of("duration")),
        format_duration(parse_duration_minutes("duration")),
    )
    with scratch_scope(catalog.spark):
        courses = materialize(get_scoped_course_ids(catalog))
        survey_fix, duration_fix = run_concurrently(
            catalog.spark,
            partial(
                _Fix.of,
                rules.survey_not_cloned,
                catalog.assignments,
                "content_id",
                clone_id,
                courses,
            ),
            partial(
                _Fix.of,
                rules.bad_duration,
                catalog.channels,
                "duration",
                duration,
                courses,
            ),
        )
        tables = {
            "assignments": survey_fix.corrected,
            "channels": duration_fix.corrected,
            "content_items": catalog.content_items.unionByName(
                _build_clones(catalog, survey_fix.changes)
            ),
        }
        results = {f"catalog/{name}.parquet": df for name, df in tables.items()}
        results["changes"] = survey_fix.changes.union(duration_fix.changes)
        return publish(
            catalog.spark, results, output_dir, sparing=map(catalog.table, tables)
        )["changes"]


@dataclass(frozen=True)
class _Fix:
    """The result of fixing one column: the ``corrected`` table and a summary of the ``changes``."""

    corrected: DataFrame
    changes: DataFrame

    @classmethod
    def of(
        cls,
        rule: rules.Rule,
        df: DataFrame,
        column: str,
        replacement: Column,
        courses: DataFrame,
    ) -> _Fix:
        """Set ``column`` to ``replacement`` for rows that belong to ``courses`` and have a non-null replacement.

        Only rows that have a replacement are joined to the courses. The rest pass through without a shuffle.
        """
        candidates = df.filter(replacement.isNotNull())
        candidates = lookup_join(
            candidates,
            courses.withColumn("in_scope", F.lit(True)),
            "channel_id",
            "left",
        )
        staged = materialize(
            candidates.withColumn("new_value", F.when(F.col("in_scope"), replacement))
        )
        updated = staged.withColumn(column, F.coalesce("new_value", column)).select(
            df.columns
        )
        changes = (
            staged.filter(F.isnotnull("new_value"))
            .withColumns(
                {"rule_name": F.lit(rule.__name__), "old_value": F.col(column)}
            )
            .groupBy("channel_id", "rule_name", "old_value", "new_value")
            .agg(F.count("*").alias("changed_rows"))
        )
        return cls(df.filter(replacement.isNull()).union(updated), changes)


def _build_clones(catalog: Catalog, survey_changes: DataFrame) -> DataFrame:
    placements = survey_changes.select(
        "channel_id", F.col("old_value").alias("content_id")
    )
    clones = multiset_join(
        placements,
        catalog.content_items.filter(is_survey_template(catalog)),
        "content_id",
    )
    return clones.withColumns(
        {"content_id": _clone_id(), "origin_channel_id": F.col("channel_id")}
    ).drop("channel_id")


def _clone_id() -> Column:
    return F.concat("channel_id", F.lit("/"), "content_id")
