"""Streaming monitors that raise alerts for suspect content placements."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.functions.parsing import timestamp_ntz_literal
from courselens.operators.joins import lookup_join, spread_join
from courselens.plans.library import is_survey_template, is_unpublished
from courselens.plans.logs import is_addition
from courselens.plans.people import build_name_lookup
from courselens.plans.scope import get_scoped_course_ids
from courselens.sources.catalog import Catalog
from courselens.storage.keyed_table import KeyedTable
from courselens.storage.scratch import materialize_all
from courselens.streaming.monitor import Monitor


class TemplateAlerts(Monitor):
    """Alert when a survey template, rather than a clone of it, is placed in one of the team's courses.

    The stream is deduplicated by ``change_id``, so each commit only appends new alerts.
    """

    schema = "change_id BIGINT, channel_id STRING, template_name STRING, editor_name STRING, changed_at TIMESTAMP_NTZ"
    keys = ["change_id"]

    def _prepare(self) -> None:
        self._courses, self._editors = materialize_all(
            get_scoped_course_ids(self.catalog),
            build_name_lookup(self.catalog, "external_id").toDF(
                "editor_id", "editor_name"
            ),
        )

    def _stream(self) -> DataFrame:
        template_names = F.create_map(
            *(
                F.lit(value)
                for template in self.catalog.survey_templates
                for value in template
            )
        )
        return (
            self.catalog.source.stream("assignment_changes")
            .filter(is_addition() & is_survey_template(self.catalog))
            .withColumn(
                "template_name",
                template_names.cast("map<string, string>")[F.col("content_id")],
            )
            .select(
                "change_id", "channel_id", "template_name", "editor_id", "changed_at"
            )
            .dropDuplicates(["change_id"])
        )

    def _merge(self, batch_df: DataFrame, version: int) -> None:
        # Filter to the batch's editors first, so a small batch does not shuffle all users.
        editors = self._editors.join(
            batch_df.select("editor_id").distinct(), "editor_id", "left_semi"
        )
        self.table.commit(
            lookup_join(
                lookup_join(batch_df, self._courses, "channel_id"),
                editors,
                "editor_id",
                "left",
            ),
            version,
        )


class WithdrawalAlerts(Monitor):
    """Alert when content is saved as unpublished during the ``within`` interval after its placement.

    A stream-stream join without a watermark would keep both logs in state indefinitely and send all
    entries for a popular item to one task. Instead, entries are stored in a table, and each micro-batch
    is matched against the surrounding time range of that table with a skew join that splits hot keys.
    """

    schema = """change_id BIGINT, update_id BIGINT, channel_id STRING, content_id STRING,
                placed_at TIMESTAMP_NTZ, withdrawn_at TIMESTAMP_NTZ"""
    keys = ["change_id", "update_id"]
    within = timedelta(hours=24)

    def __init__(self, catalog: Catalog, folder: str):
        super().__init__(catalog, folder)
        self.entries = KeyedTable(
            catalog.spark,
            f"{folder}/entries",
            "is_placement BOOLEAN, entry_id BIGINT, channel_id STRING, content_id STRING, changed_at TIMESTAMP_NTZ",
            ["is_placement", "entry_id", "changed_at"],
        )

    def _stream(self) -> DataFrame:
        placements = self.catalog.source.stream("assignment_changes").filter(
            is_addition()
        )
        withdrawals = self.catalog.source.stream("content_updates").filter(
            is_unpublished()
        )
        return (
            placements.select(
                F.lit(True), "change_id", "channel_id", "content_id", "changed_at"
            )
            .union(
                withdrawals.select(
                    F.lit(False), "update_id", F.lit(None), "content_id", "changed_at"
                )
            )
            .toDF(*self.entries.schema.names)
            .filter(F.isnotnull("content_id"))
            .dropDuplicates(["is_placement", "entry_id"])
        )

    def _merge(self, batch_df: DataFrame, version: int) -> None:
        min_ts, max_ts = batch_df.agg(F.min("changed_at"), F.max("changed_at")).first()
        interval = F.lit(self.within)
        history_df = self.entries.read().filter(
            F.col("changed_at").between(
                timestamp_ntz_literal(min_ts) - interval,
                timestamp_ntz_literal(max_ts) + interval,
            )
        )
        alerts = self._matches(batch_df, batch_df.union(history_df)).union(
            self._matches(history_df, batch_df)
        )
        # Commit the entries last, so a replayed batch never produces alerts by matching its own stored entries.
        self.table.commit(alerts, version)
        self.entries.commit(batch_df, version)

    def _matches(self, placements: DataFrame, withdrawals: DataFrame) -> DataFrame:
        """Join on content ID and time bucket, so only entries close in time are compared."""
        placed_at = F.col("placed_at")
        withdrawn_at = F.col("withdrawn_at")
        time_bucket = self._period()
        bucketed_placements = (
            placements.filter("is_placement")
            .withColumn("period", time_bucket)
            .withColumnsRenamed({"entry_id": "change_id", "changed_at": "placed_at"})
        )
        bucketed_withdrawals = withdrawals.filter(~F.col("is_placement")).select(
            F.col("entry_id").alias("update_id"),
            "content_id",
            F.col("changed_at").alias("withdrawn_at"),
            F.explode(F.array(time_bucket - 1, time_bucket)).alias("period"),
        )
        candidate_pairs = spread_join(
            bucketed_placements, bucketed_withdrawals, ["content_id", "period"]
        )
        is_within_interval = (placed_at < withdrawn_at) & (
            withdrawn_at <= placed_at + F.lit(self.within)
        )
        return candidate_pairs.filter(is_within_interval).select(
            self.table.schema.names
        )

    def _period(self) -> Column:
        seconds = F.timestamp_diff(
            "SECOND", F.lit("0001-01-01").cast("timestamp_ntz"), "changed_at"
        )
        return F.floor(seconds / self.within.total_seconds())
