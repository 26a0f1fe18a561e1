"""Tables initialised from an export and updated incrementally from a change log."""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.parsing import (
    date_of,
    date_desc_sort_key,
    timestamp_ntz_literal,
)
from courselens.operators.ranking import first_per_key
from courselens.plans.logs import (
    PLACEMENT_KEY,
    is_usable_change,
    get_latest_changes,
    latest_updates,
)
from courselens.session import run_concurrently
from courselens.sources.catalog import Catalog
from courselens.sources.schemas import SCHEMAS
from courselens.storage.keyed_table import KeyedTable
from courselens.streaming.monitor import Monitor


class ChangeLogTable(Monitor):
    """A persisted table in which each row tracks the log entry that last updated it.

    The log is read as a stream, so Spark's checkpoint tracks which files have been processed. The latest
    entry per key wins regardless of write order, so a batch only appends its own latest entries and never
    reads the table. Merges are idempotent: batches may arrive out of order, overlap or be replayed after
    a restart. Entries that cannot be applied are written to ``<folder>/rejected``.

    Each micro-batch is split into ``periods`` batches, which are applied in order of log time.
    """

    log_name: str
    log_id: str

    def __init__(self, catalog: Catalog, folder: str, periods: int = 3):
        super().__init__(catalog, folder)
        self.periods = periods
        self.rejected = KeyedTable(
            catalog.spark, f"{folder}/rejected", SCHEMAS[self.log_name], [self.log_id]
        )

    @abstractmethod
    def unusable(self, log_df: DataFrame) -> DataFrame:
        """Return the invalid entries that :meth:`apply` must skip."""

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Merge a batch of log entries into the table in a single commit."""

    def _stream(self) -> DataFrame:
        return self.catalog.source.stream(self.log_name)

    def _merge(self, batch_df: DataFrame, version: int) -> None:
        def apply_periods_in_order() -> None:
            for period_df in split_by_arrival_time(batch_df, self.periods):
                self.apply(period_df)

        commit_rejected = partial(
            self.rejected.commit, self.unusable(batch_df).distinct(), version
        )
        run_concurrently(self.catalog.spark, apply_periods_in_order, commit_rejected)


class ContentItems(ChangeLogTable):
    """The current version of every content item. An update replaces all of an item's values."""

    schema = """content_id STRING, name STRING, origin_channel_id STRING, is_published STRING,
                publisher_username STRING, last_version_at STRING, update_id BIGINT, changed_at TIMESTAMP_NTZ"""
    keys = found_by = ["content_id"]
    log_name = "content_updates"
    log_id = "update_id"
    # Export rows have a null timestamp, so they rank as older than any update.
    resolve = staticmethod(latest_updates)

    def __init__(self, catalog: Catalog, folder: str, periods: int = 3):
        super().__init__(catalog, folder, periods)
        self.rejected_export = KeyedTable(
            catalog.spark, f"{folder}/rejected_export", SCHEMAS["content_items"], []
        )

    def unusable(self, log_df: DataFrame) -> DataFrame:
        return log_df.filter(F.isnull("content_id"))

    def apply(self, batch_df: DataFrame) -> None:
        self.table.commit(latest_updates(batch_df))

    def read(self, among: DataFrame | None = None) -> DataFrame:
        return self.table.read(among).drop("changed_at")

    def _prepare(self) -> None:
        export_df = self.catalog.content_items
        newest_first = [
            date_desc_sort_key(date_of("last_version_at")),
            *export_df.columns,
        ]
        items_df = first_per_key(
            export_df.filter(F.isnotnull("content_id")), self.keys, newest_first
        )
        self.table.create(
            items_df.withColumns({"update_id": F.lit(None), "changed_at": F.lit(None)})
        )
        self.rejected_export.create(self.unusable(export_df))


class Placements(ChangeLogTable):
    """The current content assignments of each channel.

    A removed channel-content pair is kept as a tombstone (``present`` is false), so that a late-arriving
    addition from before the removal cannot restore it.
    """

    schema = """channel_id STRING, content_id STRING, change_id BIGINT, in_export BOOLEAN,
                present BOOLEAN, changed_at TIMESTAMP_NTZ"""
    keys = PLACEMENT_KEY
    found_by = ["channel_id"]
    log_name = "assignment_changes"
    log_id = "change_id"

    @staticmethod
    def resolve(df: DataFrame) -> DataFrame:
        """Return the latest row per placement key, with ``in_export`` set if any row for that key has it."""
        latest = F.max(F.struct("changed_at", "change_id", "present")).alias("latest")
        placements_df = df.groupBy(PLACEMENT_KEY).agg(
            F.bool_or("in_export").alias("in_export"), latest
        )
        return placements_df.select(*PLACEMENT_KEY, "in_export", "latest.*")

    def unusable(self, log_df: DataFrame) -> DataFrame:
        return log_df.filter(~is_usable_change())

    def apply(self, batch_df: DataFrame) -> None:
        self.table.commit(
            get_latest_changes(batch_df).withColumn("in_export", F.lit(False))
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        return self.table.read(among).filter("present").drop("present", "changed_at")

    def _prepare(self) -> None:
        initial_values = {
            "change_id": None,
            "changed_at": None,
            "in_export": True,
            "present": True,
        }
        placements_df = self.catalog.assignments.select(self.keys).dropna().distinct()
        self.table.create(
            placements_df.withColumns(
                {name: F.lit(value) for name, value in initial_values.items()}
            )
        )


def split_by_arrival_time(log_df: DataFrame, num_periods: int) -> list[DataFrame]:
    """Split ``log_df`` into ``num_periods`` equal intervals of ``logged_at``. An empty log gives an empty list."""
    earliest, latest = log_df.agg(F.min("logged_at"), F.max("logged_at")).first()
    if earliest is None:
        return []
    span = latest - earliest + timedelta(seconds=1)
    bounds = [
        timestamp_ntz_literal(earliest + span * index / num_periods)
        for index in range(num_periods + 1)
    ]
    return [
        log_df.filter((F.col("logged_at") >= start) & (F.col("logged_at") < end))
        for start, end in pairwise(bounds)
    ]
