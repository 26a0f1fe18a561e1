"""Incrementally refresh the audit's three library rules from the change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.text import flag
from courselens.operators.joins import lookup_join
from courselens.plans import rules
from courselens.plans.evidence import summarize_sharing, with_evidence
from courselens.plans.library import (
    count_placements,
    is_library_item,
    is_unpublished,
    build_library_index,
)
from courselens.plans.logs import PLACEMENT_KEY, get_latest_changes, latest_updates
from courselens.plans.scope import get_scoped_course_ids
from courselens.sources.catalog import Catalog
from courselens.storage.keyed_table import KeyedTable
from courselens.storage.scratch import materialize, materialize_all, scratch_scope
from courselens.streaming.monitor import Monitor

_RULES = (rules.has_unpublished, rules.no_library_content, rules.shares_content)
_COUNTS = ("library_items", "unpublished_items", "exclusive_items")

_FLAGS_TYPE = (
    "STRUCT<has_unpublished: INT, no_library_content: INT, shares_content: INT>"
)
_COUNTS_TYPE = (
    "STRUCT<library_items: BIGINT, unpublished_items: BIGINT, exclusive_items: BIGINT>"
)

# For a placement, `state` is 1 while active and null otherwise. For an item, it is 1 for a draft, 0 for any
# other library item, and null if it is not in the library. `earlier` is the state before the row's commit.
_STATE_FIELDS = "state INT, earlier INT, changed_at TIMESTAMP_NTZ"
_PLACEMENT_SCHEMA = (
    f"channel_id STRING, content_id STRING, {_STATE_FIELDS}, change_id BIGINT"
)
_LIBRARY_SCHEMA = f"content_id STRING, {_STATE_FIELDS}, update_id BIGINT"

# Columns from the two change logs that the rules depend on.
_LOG_COLUMNS = [
    "is_update",
    "changed_at",
    "change_id",
    "change_type",
    "update_id",
    "origin_channel_id",
    "is_published",
]


class LibraryFlags(Monitor):
    """Incrementally maintained table of library rule flags, with one row per in-scope course.

    The rules use counts to which each item contributes independently. Each micro-batch of the two change logs
    therefore computes before and after counts for the affected items only, and adds the delta to the stored
    counts. It reads only the stored rows for those items and their courses, and never rescans the exports.
    Late-arriving entries are supported, and replaying an entry is idempotent.
    """

    schema = f"channel_id STRING, flags {_FLAGS_TYPE}, export_flags {_FLAGS_TYPE}, counts {_COUNTS_TYPE}"
    keys = found_by = ["channel_id"]

    def __init__(self, catalog: Catalog, folder: str):
        super().__init__(catalog, folder)
        item_key = ["content_id"]
        self.held = KeyedTable(
            catalog.spark,
            f"{folder}/held",
            _PLACEMENT_SCHEMA,
            PLACEMENT_KEY,
            found_by=item_key,
        )
        self.library = KeyedTable(
            catalog.spark,
            f"{folder}/library",
            _LIBRARY_SCHEMA,
            item_key,
            found_by=item_key,
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return one row per course and rule whose finding has ``opened`` or ``closed`` since the export."""
        rule_names = [rule.__name__ for rule in _RULES]
        return (
            self.table.read(among)
            .withColumns(
                {
                    name: F.col("flags")[name] - F.col("export_flags")[name]
                    for name in rule_names
                }
            )
            .unpivot("channel_id", rule_names, "rule_name", "step")
            .filter(F.col("step") != 0)
            .select(
                "channel_id",
                "rule_name",
                F.when(F.col("step") > 0, "opened")
                .otherwise("closed")
                .alias("outcome"),
            )
        )

    def _prepare(self) -> None:
        """Initialize the placements, the library, and the derived flags and counts on the first run."""
        if self.table.exists():
            return
        null_cols = dict.fromkeys(
            ["earlier", "changed_at", "change_id", "update_id"], F.lit(None)
        )
        with scratch_scope(self.catalog.spark):
            courses = materialize(get_scoped_course_ids(self.catalog))
            self.held.create(
                count_placements(self.catalog.assignments, courses).withColumns(
                    null_cols | {"state": F.lit(1)}
                )
            )
            self.library.create(
                build_library_index(self.catalog).withColumns(
                    null_cols | {"state": F.col("is_draft")}
                )
            )
            course_counts = with_evidence(
                courses, _counts(self.held.read(), self.library.read(), "state")
            )
            self.table.create(
                self._with_flags(course_counts).withColumn(
                    "export_flags", F.col("flags")
                )
            )

    def _stream(self) -> DataFrame:
        changes = self.catalog.source.stream("assignment_changes").withColumn(
            "is_update", F.lit(False)
        )
        updates = self.catalog.source.stream("content_updates").withColumn(
            "is_update", F.lit(True)
        )
        return changes.unionByName(updates, allowMissingColumns=True).select(
            *PLACEMENT_KEY, *_LOG_COLUMNS
        )

    def _merge(self, batch: DataFrame, version: int) -> None:
        item_state = F.when(is_library_item(self.catalog), flag(is_unpublished()))
        changes, updates = materialize_all(
            get_latest_changes(batch.filter(~F.col("is_update"))).withColumn(
                "state", F.when(F.col("present"), 1)
            ),
            latest_updates(batch.filter("is_update")).withColumn("state", item_state),
        )
        courses = self.table.read(among=changes.select("channel_id").distinct())
        changes = materialize(lookup_join(changes, courses, "channel_id", "left_semi"))
        for table, entries, log_id_col in (self.held, changes, "change_id"), (
            self.library,
            updates,
            "update_id",
        ):
            table.commit(_filter_newer_entries(table, entries, log_id_col), version)

        # Derive deltas from the commits, so a batch replayed after a failure between them counts each exactly once.
        deltas = materialize(self._differences(version))
        stored = self.table.read(among=deltas.select("channel_id"))
        counts = {name: F.col(f"counts.{name}") + F.col(name) for name in _COUNTS}
        self.table.commit(
            self._with_flags(stored.join(deltas, "channel_id").withColumns(counts)),
            version,
        )

    def _differences(self, version: int) -> DataFrame:
        """Return the count deltas for each course affected by the commits of ``version``."""
        placed_ids, updated_ids = (
            table.changes(version).select("content_id")
            for table in (self.held, self.library)
        )
        affected_ids = placed_ids.union(updated_ids).distinct()

        def with_previous_state(table: KeyedTable) -> DataFrame:
            changed_keys = table.changes(version).select(
                *table.keys, F.lit(True).alias("is_new")
            )
            before = F.when(F.col("is_new"), F.col("earlier")).otherwise(F.col("state"))
            return (
                table.read(among=affected_ids)
                .join(changed_keys, table.keys, "left")
                .withColumn("before", before)
            )

        placements, library = materialize_all(
            with_previous_state(self.held), with_previous_state(self.library)
        )
        retractions = _counts(placements, library, "before").withColumns(
            {name: -F.col(name) for name in _COUNTS}
        )
        signed_counts = _counts(placements, library, "state").union(retractions)
        return signed_counts.groupBy("channel_id").agg(
            *(F.sum(name).alias(name) for name in _COUNTS)
        )

    def _with_flags(self, counts: DataFrame) -> DataFrame:
        flags = [
            rules.build_rule_flag(rule, self.catalog.settings, rules.Mode.REPAIRED)
            for rule in _RULES
        ]
        return counts.withColumns(
            {"flags": F.struct(*flags), "counts": F.struct(*_COUNTS)}
        )


def _filter_newer_entries(
    table: KeyedTable, entries: DataFrame, log_id_col: str
) -> DataFrame:
    """Filter ``entries`` (one per key) to those newer than the stored row, adding the stored state as ``earlier``."""
    stored = table.read(among=entries.select(table.keys)).select(
        *table.keys, F.struct("*").alias("stored")
    )
    # Null struct fields sort first, so any entry counts as newer if the stored row is missing or from the export.
    is_newer = F.struct("changed_at", log_id_col) > F.struct(
        "stored.changed_at", f"stored.{log_id_col}"
    )
    return (
        entries.join(stored, table.keys, "left")
        .filter(is_newer)
        .withColumn("earlier", F.col("stored.state"))
    )


def _counts(placements: DataFrame, library: DataFrame, state_col: str) -> DataFrame:
    library = library.filter(F.isnotnull(state_col)).select(
        "content_id", (F.col(state_col) == 1).alias("is_draft")
    )
    placements = lookup_join(
        placements.filter(F.isnotnull(state_col)).select(PLACEMENT_KEY),
        library,
        "content_id",
    )
    item_counts = placements.groupBy("channel_id").agg(
        F.count("*").alias("library_items"),
        F.count_if("is_draft").alias("unpublished_items"),
    )
    return with_evidence(item_counts, summarize_sharing(placements)).select(
        "channel_id", *_COUNTS
    )
