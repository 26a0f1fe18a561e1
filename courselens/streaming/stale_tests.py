"""Streaming monitor for stale test courses."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from courselens.functions.text import contains
from courselens.plans.profiles import get_channel_details, get_course_identities
from courselens.sources.catalog import Catalog
from courselens.storage.folders import Folder
from courselens.storage.scratch import materialize, scratch_scope
from courselens.streaming.monitor import Monitor

_MILLISECONDS_PER_DAY = 24 * 60 * 60 * 1000


class StaleTestAlerts(Monitor):
    """Emit one alert for each of the team's test courses on ``due_on``, the date it becomes stale.

    The watermark starts at the audit date and advances to the latest date in the placement change log.
    Change events only advance the watermark and are dropped before any shuffle. Each course that is not
    yet due at startup is kept in state with an event-time timeout for its due date, so its alert fires
    even if no change references it. Courses without a creation date never trigger an alert.
    """

    schema = "channel_id STRING, course_name STRING, created_on DATE, due_on DATE"
    keys = ["channel_id"]

    def __init__(self, catalog: Catalog, folder: str):
        super().__init__(catalog, folder)
        self._waiting = Folder(catalog.spark, f"{folder}/waiting")

    def _prepare(self) -> None:
        if self.table.exists():
            # Timeouts only fire during a batch. Trigger one with an empty file to flush those due when the last run stopped.
            self.table.read().limit(0).write.parquet(self._waiting.path, mode="append")
            return
        with scratch_scope(self.catalog.spark):
            courses = materialize(compute_due_dates(self.catalog))
            is_due = F.col("due_on") <= self.catalog.settings.audit_date
            courses.where(~is_due).write.parquet(self._waiting.path, mode="append")
            self.table.create(courses.where(is_due))

    def _stream(self) -> DataFrame:
        watermark_events = self.catalog.source.stream("assignment_changes").select(
            _utc_start_of_day(F.col("changed_at").cast("date"))
        )
        self._waiting.create()
        pending_courses = self.catalog.spark.readStream.schema(self.schema).parquet(
            self._waiting.path
        )
        columns = self.table.schema.names
        timeout_conf = GroupStateTimeout.EventTimeTimeout
        return (
            pending_courses.select(
                "*", _utc_start_of_day(F.lit(self.catalog.settings.audit_date))
            )
            .unionByName(watermark_events, allowMissingColumns=True)
            .withWatermark("clock", "0 seconds")
            # The filter must reference the clock column, or Spark would push it down below the watermark.
            .dropna(subset=["channel_id", "clock"])
            .groupBy(columns)
            .applyInPandasWithState(
                _make_alert_state_handler(columns),
                self.schema,
                "due BIGINT",
                "update",
                timeout_conf,
            )
        )

    def _merge(self, batch: DataFrame, version: int) -> None:
        if not batch.isEmpty():
            self.table.commit(batch, version)


def compute_due_dates(catalog: Catalog) -> DataFrame:
    """Return the team's test courses with the date on which each becomes stale."""
    settings = catalog.settings
    courses = get_course_identities(catalog).where(
        contains("course_name", settings.test_marker)
    )
    due_on = F.date_add("created_on", settings.stale_after_days + 1).alias("due_on")
    courses_with_dates = courses.join(
        get_channel_details(catalog, "created_on"), "channel_id"
    )
    return courses_with_dates.select("channel_id", "course_name", "created_on", due_on)


def _utc_start_of_day(date_col: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC, independent of the session time zone."""
    return F.timestamp_millis(
        F.unix_date(date_col).cast("long") * _MILLISECONDS_PER_DAY
    ).alias("clock")


def _make_alert_state_handler(
    columns: list[str],
) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    # Nested functions are pickled by value, so executors do not need this library installed.
    def update_course_state(
        course_key: tuple, _: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        due_ms = (course_key[-1] - date(1970, 1, 1)).days * _MILLISECONDS_PER_DAY
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame([course_key], columns=columns)
        else:
            state.update((due_ms,))
            # Subtract 1 ms because a timeout only fires once the watermark exceeds it.
            state.setTimeoutTimestamp(due_ms - 1)

    return update_course_state
