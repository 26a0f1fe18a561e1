"""Test stale alerts for synthetic test courses as change log event time advances, including crash recovery."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from courselens import open_catalog, queries
from courselens.storage.keyed_table import KeyedTable
from courselens.streaming.stale_tests import StaleTestAlerts
from tests.small_catalog import SETTINGS
from tests.support import (
    SimulatedCrash,
    append_rows,
    to_multiset,
    stop_at,
    write_tables,
)

# Each course is named after the day in March on which it becomes stale.
CREATION_DATES = {
    "first": "2024-02-14",
    "second": "2024-02-15",
    "tenth": "2024-02-23",
    "last": "2024-03-15T23:59",
}
CREATION_DATES |= {"far off": "9999-01-01", "undated": "NULL"}


class Platform:
    def __init__(self, spark, base_dir):
        self.spark = spark
        self.exports = base_dir / "exports"
        self.state = base_dir / "state"
        course_names = dict.fromkeys(CREATION_DATES, "'Um TESTE'") | {
            "no test": "Faturas"
        }
        creation_dates = CREATION_DATES | {"no test": "2024-02-15"}
        tables = {
            "assignments": [
                (channel_id, channel_id, name, "course", None, "NULL", "m1", "Aula")
                for channel_id, name in course_names.items()
            ]
            * 2,
            "channels": [
                (channel_id, *[None] * 4, "10", created_on, None, None, None)
                for channel_id, created_on in creation_dates.items()
            ],
        }
        write_tables(self.exports, tables)

    def monitor(self):
        return StaleTestAlerts(
            open_catalog(self.spark, self.exports, SETTINGS), str(self.state)
        )

    def log(self, *timestamps):
        append_rows(
            self.exports,
            "assignment_changes",
            [(1, *[None] * 5, ts, ts) for ts in timestamps],
        )

    def alerts_written(self):
        """Return the course ID of every alert, reading the data files directly to expose duplicates."""
        files = self.monitor().read().inputFiles()
        return sorted(
            row.channel_id
            for path in files
            for row in self.spark.read.parquet(path).collect()
        )


def test_running_monitor_appends_alerts_regardless_of_session_time_zone(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    platform = Platform(session, tmp_path)
    streaming_query = platform.monitor().start(every="100 milliseconds")
    steps = [
        ([datetime(2024, 3, 1, 23, 59, 59), datetime(1960, 1, 1)], ["first"]),
        ([datetime(2024, 3, 2)], ["first", "second"]),
        ([datetime(2024, 3, 12), datetime(2024, 3, 3)], ["first", "second", "tenth"]),
    ]
    try:
        for timestamps, expected in steps:
            platform.log(*timestamps)
            streaming_query.processAllAvailable()
            assert platform.alerts_written() == expected
    finally:
        streaming_query.stop()
    # Only the four pending courses are written to the state store; change events never are.
    assert (
        sum(
            batch.stateOperators[0].numRowsUpdated
            for batch in streaming_query.recentProgress
            if batch.stateOperators
        )
        == 4
    )


def test_alerts_are_emitted_exactly_once_across_restarts_and_match_audit(
    spark, tmp_path
):
    platform = Platform(spark, tmp_path)
    with stop_at(KeyedTable, "create"), pytest.raises(SimulatedCrash):
        platform.monitor().catch_up()
    platform.log(datetime(2024, 3, 9, 23))
    platform.monitor().catch_up()
    assert platform.alerts_written() == ["first", "second"]

    platform.log(datetime(2024, 3, 31))
    with stop_at(KeyedTable, "commit"), pytest.raises(StreamingQueryException):
        platform.monitor().catch_up()
    platform.log(datetime(2024, 3, 5))
    alerts = platform.monitor().catch_up().collect()
    assert platform.alerts_written() == ["first", "last", "second", "tenth"]
    assert all(
        row[1:] == ("Um TESTE", row.created_on, row.created_on + timedelta(16))
        for row in alerts
    )
    audit_df = queries.stale_test_check(
        spark, platform.exports, replace(SETTINGS, audit_date=date(2024, 3, 31))
    )
    assert to_multiset(row[:1] for row in alerts) == to_multiset(
        audit_df.filter("stale_test_course = 1").select("channel_id")
    )


def test_restart_between_watermark_advance_and_state_timeout_loses_no_alerts(
    spark, tmp_path
):
    # With no-data micro-batches disabled, a run ends after the watermark advances but before timeouts fire.
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    platform = Platform(session, tmp_path)
    platform.log(datetime(2024, 3, 2))
    platform.monitor().catch_up()
    assert platform.alerts_written() == ["first"]
    platform.monitor().catch_up()
    assert platform.alerts_written() == ["first", "second"]
