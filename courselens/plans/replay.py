"""Point-in-time catalog snapshots, built by replaying change logs and usable by every report and rule.

The exports are never rewritten. The logs are compacted to their net changes and only those are materialized.
Each table is its export minus the changed keys, unioned with the new rows. This preserves predicate pushdown
and column pruning on the export scans, and unchanged rows are rarely shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.functions.parsing import timestamp_ntz_literal
from courselens.operators.differences import diff_rows
from courselens.operators.joins import lookup_join
from courselens.operators.key_sets import KeySet
from courselens.operators.ranking import first_per_key
from courselens.plans.assessments import distinct_trail_assessments
from courselens.plans.logs import PLACEMENT_KEY, get_latest_changes, latest_updates
from courselens.session import run_concurrently
from courselens.sources.catalog import Catalog
from courselens.sources.schemas import LOG_SCHEMAS
from courselens.storage.scratch import materialize


def replay_changes(catalog: Catalog, until: datetime | None = None) -> Catalog:
    """Return the catalog with logged changes applied up to and including ``until`` (all changes by default).

    The cutoff uses event time, so late-arriving changes are included. Unapplied changes stay in the returned
    catalog's logs, so an incremental replay gives the same placements and items as a single replay.
    """
    return Catalog(_ReplayedSource(catalog, until), catalog.settings)


def trail_assessment_changes(
    catalog: Catalog, until: datetime | None = None
) -> DataFrame:
    """Return the assessments that each of the team's trails has ``gained`` or ``lost`` since the export.

    An unedited trail can be affected by an edit to a course that shares an item with it. As in the report,
    trails are identified by external id, and those without one are excluded.
    """

    def get_assessments(snapshot: Catalog) -> DataFrame:
        return distinct_trail_assessments(
            snapshot, ["trail_external_id", "assessment_id"]
        ).dropna()

    catalog.open_all()
    assessment_dfs = run_concurrently(
        catalog.spark,
        partial(get_assessments, catalog),
        partial(get_assessments, replay_changes(catalog, until)),
    )
    outcome = F.when(F.col("rows_after") > 0, "gained").otherwise("lost")
    return diff_rows(*assessment_dfs).select(
        "trail_external_id", "assessment_id", outcome.alias("outcome")
    )


@dataclass(frozen=True)
class _ReplayedSource:
    exported: Catalog
    until: datetime | None

    @property
    def spark(self) -> SparkSession:
        return self.exported.spark

    def read(self, table: str) -> DataFrame:
        df = self.exported.table(table)
        if table == "assignments":
            return _apply_assignment_changes(
                df, self.exported.assignment_changes.filter(self._has_happened())
            )
        if table == "content_items":
            return _upsert_items(
                df, self.exported.content_updates.filter(self._has_happened())
            )
        return self._remaining(table, df)

    def stream(self, table: str) -> DataFrame:
        return self._remaining(table, self.exported.source.stream(table))

    def _remaining(self, table: str, df: DataFrame) -> DataFrame:
        return df.filter(~self._has_happened()) if table in LOG_SCHEMAS else df

    def _has_happened(self) -> Column:
        return (
            F.lit(True)
            if self.until is None
            else F.col("changed_at") <= timestamp_ntz_literal(self.until)
        )


def _apply_assignment_changes(export: DataFrame, changes: DataFrame) -> DataFrame:
    """Delete all rows of removed placements and insert one row per added placement that does not exist yet.

    The log has no channel attributes, so new rows copy them from the channel's row with the lowest content
    id, as the course profiles do. The attributes are null if the channel has no exported rows.
    """
    latest_changes = materialize(get_latest_changes(changes, "content_name"))
    added = latest_changes.filter("present")
    removed = latest_changes.filter(~F.col("present"))
    added_count, removed_count = latest_changes.agg(
        F.count_if("present"), F.count_if(~F.col("present"))
    ).first()
    retained_rows = KeySet(removed.select(PLACEMENT_KEY), removed_count).others(export)

    channel_rows = KeySet(
        added.select("channel_id").distinct(), added_count
    ).candidates(export.drop("content_name"))
    attribute_columns = [
        name for name in channel_rows.columns if name not in PLACEMENT_KEY
    ]
    channels = first_per_key(
        channel_rows, ["channel_id"], ["content_id", *attribute_columns]
    ).drop("content_id")
    existing_keys = KeySet(added.select(PLACEMENT_KEY), added_count).candidates(
        export.select(PLACEMENT_KEY)
    )
    new_placements = lookup_join(
        added.select(*PLACEMENT_KEY, "content_name"),
        existing_keys.distinct(),
        PLACEMENT_KEY,
        "left_anti",
    )
    inserted_rows = materialize(
        lookup_join(new_placements, channels, "channel_id", "left").select(
            export.columns
        )
    )
    return retained_rows.select(export.columns).union(inserted_rows)


def _upsert_items(export: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each item, replacing all of its existing rows."""
    updated = materialize(latest_updates(updates).select(export.columns))
    return (
        KeySet(updated.select("content_id"), updated.count())
        .others(export)
        .unionByName(updated)
    )
