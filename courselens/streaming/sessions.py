"""Streaming monitor for editing sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselens.plans.logs import is_addition, is_removal
from courselens.streaming.monitor import Monitor

_COUNT_COLUMNS = ("changes", "additions", "removals")


class EditSessions(Monitor):
    """Sessionize each channel's changes, ending a session when inactivity exceeds ``gap``.

    A late event can extend a stored session or merge two sessions. Spark's built-in session windows
    only support this within the watermark, so each batch is merged with its channels' stored sessions.
    """

    schema = """channel_id STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ,
                changes BIGINT, additions BIGINT, removals BIGINT"""
    keys = ["channel_id", "started_at"]
    found_by = ["channel_id"]
    gap = timedelta(minutes=30)

    def _stream(self) -> DataFrame:
        return (
            self.catalog.source.stream("assignment_changes")
            .filter(F.isnotnull("channel_id"))
            .select("change_id", "channel_id", "change_type", "changed_at")
            .dropDuplicates(["change_id"])
        )

    def _merge(self, batch: DataFrame, version: int) -> None:
        existing_sessions = self.table.read(
            among=batch.select("channel_id").distinct()
        ).withColumn("is_new", F.lit(False))
        spans = self._with_session_start(
            existing_sessions.union(
                self._spans(batch).withColumn("is_new", F.lit(True))
            )
        )
        upserts = (
            spans.groupBy("channel_id", F.col("session_start").alias("started_at"))
            .agg(
                F.max("ended_at").alias("ended_at"),
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                F.bool_or("is_new").alias("is_new"),
            )
            .filter("is_new")
        )
        superseded_sessions = spans.filter(
            ~F.col("is_new") & (F.col("started_at") != F.col("session_start"))
        )
        self.table.commit(
            upserts.union(superseded_sessions.drop("session_start")),
            version,
            deleted=~F.col("is_new"),
        )

    def _spans(self, changes: DataFrame) -> DataFrame:
        """Pre-aggregate changes by channel and tumbling window.

        The window duration equals the session gap, so a window never contains two sessions. This also
        bounds the rows per channel and day that sessionization has to sort, regardless of event volume.
        """
        tumbling_window = F.window(
            "changed_at", f"{int(self.gap.total_seconds())} seconds"
        )
        return (
            changes.groupBy("channel_id", tumbling_window)
            .agg(
                F.min("changed_at").alias("started_at"),
                F.max("changed_at").alias("ended_at"),
                F.count("*").alias("changes"),
                F.count_if(is_addition()).alias("additions"),
                F.count_if(is_removal()).alias("removals"),
            )
            .drop("window")
        )

    def _with_session_start(self, spans: DataFrame) -> DataFrame:
        channel_window = Window.partitionBy("channel_id").orderBy("started_at")
        last_activity = F.max("ended_at").over(
            channel_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = last_activity.isNull() | (
            F.col("started_at") > last_activity + F.lit(self.gap)
        )
        marked_spans = spans.withColumn(
            "session_start", F.when(is_session_start, F.col("started_at"))
        )
        return marked_spans.withColumn(
            "session_start", F.max("session_start").over(channel_window)
        )
