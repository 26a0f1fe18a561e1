"""Tests that streaming monitors match the batch result despite out-of-order micro-batches and restarts."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from courselens import Catalog, open_catalog
from courselens.jobs.audit_refresh import LibraryFlags
from courselens.jobs.log_merge import ContentItems, Placements
from courselens.sources.readers import FolderSource
from courselens.storage.keyed_table import KeyedTable
from courselens.streaming.alerts import TemplateAlerts, WithdrawalAlerts
from courselens.streaming.certificates import CertificateStatus, DailyCertificates
from courselens.streaming.drafts import UnpublishedCourses
from courselens.streaming.sessions import EditSessions
from courselens.streaming.stale_tests import StaleTestAlerts
from tests.messy_catalog import generate_messy_catalog
from tests.support import (
    append_rows,
    to_multiset,
    run_spec_query,
    stop_at,
    write_tables,
)

STREAMED_TABLES = ("certificates", "assignment_changes", "content_updates")

QUERIES = {
    DailyCertificates: "stream_daily_certificates",
    CertificateStatus: "stream_certificate_check",
    UnpublishedCourses: "stream_unpublished_courses",
    TemplateAlerts: "stream_template_alerts",
    EditSessions: "stream_edit_sessions",
    WithdrawalAlerts: "stream_withdrawn_after_placement",
    StaleTestAlerts: "stream_stale_test_alerts",
    ContentItems: "content_items_upsert",
    Placements: "placements_merge",
    LibraryFlags: "audit_refresh",
}


class MicroBatchFeed:
    """Test source whose streaming tables start empty and receive overlapping, out-of-order micro-batches."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.exports = base_dir / "exports"
        self.state = base_dir / "state"
        tables = generate_messy_catalog(seed=2)
        self.rows = {
            name: Random(1).sample(tables[name], len(tables[name]))
            for name in STREAMED_TABLES
        }
        write_tables(self.exports, tables | dict.fromkeys(STREAMED_TABLES, []))

    def deliver(self, start_fraction, end_fraction):
        for name, rows in self.rows.items():
            append_rows(
                self.exports,
                name,
                rows[int(start_fraction * len(rows)) : int(end_fraction * len(rows))],
            )

    def catch_up(self, monitor_cls):
        result_df = monitor_cls(
            open_catalog(self.spark, self.exports), str(self.state)
        ).catch_up()
        assert to_multiset(result_df) == to_multiset(
            run_spec_query(self.exports, QUERIES[monitor_cls])
        )


@pytest.mark.parametrize("kind", QUERIES)
def test_monitor_recovers_when_restart_replays_written_batch(spark, tmp_path, kind):
    feed = MicroBatchFeed(spark, tmp_path)
    feed.deliver(0, 0.5)
    feed.catch_up(kind)
    # Without its commit file, Spark treats the batch as incomplete and reprocesses it.
    for commit_file in (feed.state / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    feed.deliver(0, 1)
    feed.catch_up(kind)


@pytest.mark.parametrize("kind", [UnpublishedCourses, WithdrawalAlerts])
def test_monitor_recovers_from_failure_between_table_writes(hot_spark, tmp_path, kind):
    feed = MicroBatchFeed(hot_spark, tmp_path)
    feed.deliver(0, 0.5)
    feed.catch_up(kind)
    feed.deliver(0.4, 1)
    with stop_at(KeyedTable, "_write", call=2), pytest.raises(StreamingQueryException):
        feed.catch_up(kind)
    feed.catch_up(kind)


def test_late_event_merges_two_sessions_in_running_monitor(spark, tmp_path):
    def at(hour, minute):
        return datetime(2024, 3, 1, hour, minute)

    def make_change_row(change_id, change_type, timestamp):
        return change_id, change_type, "c1", "m1", "Aula", "10", timestamp, timestamp

    append_rows(
        tmp_path,
        "assignment_changes",
        [make_change_row(1, "add", at(9, 0)), make_change_row(2, "remove", at(10, 0))],
    )
    monitor = EditSessions(open_catalog(spark, tmp_path), str(tmp_path / "state"))
    streaming_query = monitor.start(every="1 second")
    try:
        streaming_query.processAllAvailable()
        assert to_multiset(monitor.read()) == to_multiset(
            [("c1", at(9, 0), at(9, 0), 1, 1, 0), ("c1", at(10, 0), at(10, 0), 1, 0, 1)]
        )
        append_rows(
            tmp_path,
            "assignment_changes",
            [
                make_change_row(3, "rename", at(9, 30)),
                make_change_row(1, "add", at(9, 0)),
            ],
        )
        streaming_query.processAllAvailable()
        assert to_multiset(monitor.read()) == to_multiset(
            [("c1", at(9, 0), at(10, 0), 3, 1, 1)]
        )
    finally:
        streaming_query.stop()


def test_processes_backlog_in_bounded_batches(spark, tmp_path):
    feed = MicroBatchFeed(spark, tmp_path)
    feed.deliver(0, 0.5)
    feed.deliver(0.5, 1)
    monitor = DailyCertificates(
        Catalog(FolderSource(spark, str(feed.exports), max_batch_bytes=1)),
        str(feed.state),
    )
    assert to_multiset(monitor.catch_up()) == to_multiset(
        run_spec_query(feed.exports, "stream_daily_certificates")
    )
    assert monitor.table.last_version() == 3
