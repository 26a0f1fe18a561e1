"""Streaming monitor for unpublished library content in the team's courses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.text import flag
from courselens.operators.joins import lookup_join
from courselens.plans.library import (
    count_placements,
    is_library_item,
    is_unpublished,
    build_library_index,
)
from courselens.plans.logs import PLACEMENT_KEY
from courselens.plans.scope import get_scoped_course_ids
from courselens.sources.catalog import Catalog
from courselens.storage.keyed_table import DELETED_COLUMN, KeyedTable
from courselens.streaming.monitor import Monitor


class UnpublishedCourses(Monitor):
    """Maintain the number of drafts (unpublished library items) in each of the team's courses.

    The stream tracks the latest update per item. Only changes in draft status are propagated to
    the course counts, as a delta of +1 or -1. A course is deleted when its count reaches zero.
    """

    schema = "channel_id STRING, unpublished_items BIGINT"
    keys = found_by = ["channel_id"]

    def __init__(self, catalog: Catalog, folder: str):
        super().__init__(catalog, folder)
        placement_schema = "channel_id STRING, content_id STRING"
        item_key = ["content_id"]
        self.held = KeyedTable(
            catalog.spark,
            f"{folder}/held",
            placement_schema,
            PLACEMENT_KEY,
            found_by=item_key,
        )
        self.drafts = KeyedTable(
            catalog.spark,
            f"{folder}/drafts",
            "content_id STRING",
            item_key,
            found_by=item_key,
        )

    def _prepare(self) -> None:
        self.held.create(
            count_placements(
                self.catalog.assignments, get_scoped_course_ids(self.catalog)
            )
        )
        self.drafts.create(build_library_index(self.catalog).filter("is_draft"))
        draft_placements = self.held.read(among=self.drafts.read())
        self.table.create(
            draft_placements.groupBy("channel_id").agg(
                F.count("*").alias("unpublished_items")
            )
        )

    def _stream(self) -> DataFrame:
        is_draft = flag(is_library_item(self.catalog) & is_unpublished()).alias(
            "is_draft"
        )
        return (
            self.catalog.source.stream("content_updates")
            .filter(F.isnotnull("content_id"))
            .groupBy("content_id")
            .agg(
                F.max(F.struct("changed_at", "update_id", is_draft))["is_draft"].alias(
                    "is_draft"
                )
            )
        )

    def _merge(self, batch: DataFrame, version: int) -> None:
        existing_drafts = self.drafts.read(among=batch.select("content_id")).withColumn(
            "was_draft", F.lit(1)
        )
        status_changes = batch.join(existing_drafts, "content_id", "left").filter(
            F.col("is_draft") != F.zeroifnull("was_draft")
        )
        self.drafts.commit(status_changes, version, deleted=F.col("is_draft") == 0)

        # Read back the committed status changes so none are lost if the job stops between the two commits.
        status_changes = self.drafts.changes(version)
        deltas = (
            lookup_join(
                self.held.read(among=status_changes.select("content_id")),
                status_changes,
                "content_id",
            )
            .groupBy("channel_id")
            .agg(F.sum(F.when(F.col(DELETED_COLUMN), -1).otherwise(1)).alias("step"))
        )
        counts = deltas.join(
            self.table.read(among=deltas.select("channel_id")), "channel_id", "left"
        ).withColumn(
            "unpublished_items", F.zeroifnull("unpublished_items") + F.col("step")
        )
        self.table.commit(counts, version, deleted=F.col("unpublished_items") == 0)
