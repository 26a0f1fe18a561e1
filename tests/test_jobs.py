"""Tests for batch job outputs, including crash recovery and reruns."""

from __future__ import annotations

import os
from datetime import datetime
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from courselens import open_catalog
from courselens.jobs.audit_refresh import LibraryFlags
from courselens.jobs.channel_typing import type_channels
from courselens.jobs.log_merge import ContentItems, Placements, split_by_arrival_time
from courselens.jobs.reports import publish_reports, run_curation
from courselens.queries import AS_EXPORTED
from courselens.sources.schemas import SCHEMAS, SourceError
from courselens.storage.folders import Folder
from courselens.storage.keyed_table import KeyedTable
from courselens.storage.publishing import RETIRED_FOLDER
from courselens.storage.scratch import get_shared_folder
from tests.messy_catalog import generate_messy_catalog
from tests.small_catalog import SETTINGS, TABLES
from tests.support import (
    SimulatedCrash,
    append_rows,
    to_multiset,
    create_df,
    run_sql,
    run_spec_query,
    stop_at,
    write_tables,
)

LOGGED_TABLES = [
    pytest.param(ContentItems, "content_items_upsert", id="items"),
    pytest.param(Placements, "placements_merge", id="placements"),
]


@pytest.fixture
def catalog(spark, messy_dir):
    return open_catalog(spark, messy_dir, AS_EXPORTED)


def test_publishes_each_complete_report_to_its_own_folder(catalog, messy_dir, tmp_path):
    publish_reports(catalog, str(tmp_path))
    reports = sorted(path.name for path in tmp_path.iterdir())
    assert reports == [
        "course_audit",
        "course_content_listing",
        "trail_assessments",
        "trail_catalog",
    ]
    for report in reports:
        assert to_multiset(pq.read_table(tmp_path / report)) == to_multiset(
            run_spec_query(messy_dir, report)
        )
    assert (
        pq.read_table(tmp_path / "trail_catalog").to_pylist()
        == run_spec_query(messy_dir, "trail_catalog").to_pylist()
    )


def test_writes_nothing_if_source_column_is_missing(spark, tmp_path):
    exports = write_tables(tmp_path / "exports", TABLES)
    pq.write_table(
        pa.table({"channel_id": ["c1"]}),
        f"{exports}/certificates.parquet/part-0.parquet",
    )
    with pytest.raises(
        SourceError, match="table certificates has no column user_id, issued_at"
    ):
        publish_reports(
            open_catalog(spark, exports, SETTINGS), str(tmp_path / "reports")
        )
    assert not (tmp_path / "reports").exists()


def test_curation_recovers_from_crash_between_outputs(
    spark, catalog, messy_dir, tmp_path
):
    scratch_before = get_shared_folder(spark).names()
    with stop_at(Folder, "move_to", call=2), pytest.raises(SimulatedCrash):
        run_curation(catalog, str(tmp_path))
    assert to_multiset(run_curation(catalog, str(tmp_path))) == to_multiset(
        run_spec_query(messy_dir, "course_curation_run")
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        RETIRED_FOLDER,
        "course_audit",
        "course_content_listing",
    ]
    assert get_shared_folder(spark).names() == scratch_before


def test_every_channel_row_is_typed_or_quarantined_with_raw_values(
    spark, catalog, tmp_path
):
    type_channels(catalog, str(tmp_path))
    typed_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / f"{name}_channels"))
        for name in ("typed", "quarantined")
    )
    source_rows = to_multiset(catalog.channels)
    quarantined_rows = to_multiset(quarantined_df.select("raw.*"))
    assert quarantined_rows <= source_rows
    assert to_multiset(typed_df.select("channel_id")) == to_multiset(
        row[:1] for row in (source_rows - quarantined_rows).elements()
    )
    assert quarantined_df.filter("problems = ''").isEmpty()


@pytest.mark.parametrize("kind, query", LOGGED_TABLES)
def test_merge_handles_overlapping_and_out_of_order_batches(
    spark, catalog, messy_dir, tmp_path, kind, query
):
    log_entries = catalog.table(kind.log_name).collect()
    Random(1).shuffle(log_entries)
    exports = write_tables(
        tmp_path / "exports", generate_messy_catalog(seed=2) | {kind.log_name: []}
    )
    table = kind(open_catalog(spark, exports), str(tmp_path / "table"))
    table.catch_up()
    table.apply(create_df(spark, log_entries[50:], SCHEMAS[kind.log_name]))
    table.table.compact()
    for batch in (log_entries[:70], log_entries):
        table.apply(create_df(spark, batch, SCHEMAS[kind.log_name]))
        assert to_multiset(table.read()) == to_multiset(
            run_spec_query(messy_dir, query)
        )


@pytest.mark.parametrize("kind, query", LOGGED_TABLES)
def test_merge_does_not_read_target_table(catalog, messy_dir, tmp_path, kind, query):
    table = kind(catalog, str(tmp_path))
    with patch.object(KeyedTable, "read", side_effect=AssertionError):
        table.start().awaitTermination()
    assert table.table.last_version() == 3
    lookup_key = "m9" if kind is ContentItems else "c3"
    matches_df = table.read(
        among=create_df(catalog.spark, [(lookup_key,)], f"{kind.found_by[0]} STRING")
    )
    assert (
        to_multiset(matches_df)
        == to_multiset(
            row
            for row in to_multiset(run_spec_query(messy_dir, query))
            if row[0] == lookup_key
        )
        != to_multiset([])
    )


@pytest.mark.parametrize("kind, query", LOGGED_TABLES)
def test_sync_recovers_from_crash(catalog, messy_dir, tmp_path, kind, query):
    with stop_at(kind, "apply", call=2), pytest.raises(StreamingQueryException):
        kind(catalog, str(tmp_path)).catch_up()
    table = kind(catalog, str(tmp_path))
    assert to_multiset(table.catch_up()) == to_multiset(
        run_spec_query(messy_dir, query)
    )

    reject_condition = "content_id IS NULL"
    if kind is Placements:
        reject_condition += " OR channel_id IS NULL OR coalesce(lower(change_type), '') NOT IN ('add', 'remove')"
    expected_rejected = run_sql(
        messy_dir, f"SELECT DISTINCT * FROM {kind.log_name} WHERE {reject_condition}"
    )
    assert to_multiset(table.rejected.read()) == to_multiset(expected_rejected)


def test_arrival_batches_contain_each_entry_exactly_once(catalog):
    batches = [
        to_multiset(batch)
        for batch in split_by_arrival_time(catalog.content_updates, 4)
    ]
    assert all(batches)
    assert sum(batches, to_multiset([])) == to_multiset(catalog.content_updates)


def test_flag_refresh_applies_new_log_entries_and_ignores_duplicates(spark, tmp_path):
    exports = write_tables(tmp_path / "exports", TABLES)
    flags = LibraryFlags(
        open_catalog(spark, exports, SETTINGS), str(tmp_path / "flags")
    )

    def refresh(*change_types):
        timestamps = [datetime(2024, 3, 2)] * 2
        changes = [
            (change_id, change_type, "c3", "q1", "Avaliação", "10", *timestamps)
            for change_id, change_type in enumerate(change_types)
        ]
        append_rows(tmp_path / "exports", "assignment_changes", changes)
        return to_multiset(flags.catch_up())

    outcomes = {
        "has_unpublished": "opened",
        "shares_content": "opened",
        "no_library_content": "closed",
    }
    expected_after_add = to_multiset(
        ("c3", rule, outcome) for rule, outcome in outcomes.items()
    )
    assert refresh("add") == expected_after_add
    assert refresh("add") == expected_after_add
    assert flags.table.changes(flags.table.last_version()).isEmpty()
    assert refresh("add", "remove") == to_multiset([])


def test_sync_reads_only_new_log_files(spark, tmp_path, monkeypatch):
    def make_change(change_id, change_type, day):
        return (
            change_id,
            change_type,
            "c3",
            "q1",
            "Aula",
            "10",
            datetime(2024, 3, day),
            datetime(2024, 3, day),
        )

    def sync():
        merged_df = Placements(
            open_catalog(spark, exports), str(tmp_path / "table"), periods=1
        ).catch_up()
        return to_multiset(merged_df.filter("change_id IS NOT NULL"))

    applied_batches = []
    original_apply = Placements.apply
    monkeypatch.setattr(
        Placements,
        "apply",
        lambda self, batch: applied_batches.append(to_multiset(batch))
        or original_apply(self, batch),
    )
    exports = write_tables(
        tmp_path / "the exports",
        TABLES | {"assignment_changes": [make_change(5, "remove", 5)]},
    )
    assert sync() == to_multiset([])
    # This change must be applied even though its id is lower than the last applied id and its file mtime is years old.
    append_rows(
        tmp_path / "the exports", "assignment_changes", [make_change(2, "add", 6)]
    )
    os.utime(f"{exports}/assignment_changes.parquet/part-1.parquet", (1e9, 1e9))
    assert sync() == sync() == to_multiset([("c3", "q1", 2, False)])
    assert applied_batches == [
        to_multiset([make_change(5, "remove", 5)]),
        to_multiset([make_change(2, "add", 6)]),
    ]


@pytest.mark.parametrize("commits_before_the_stop", [1, 2])
def test_refresh_recovers_from_crash_after_new_log_entries_arrive(
    spark, tmp_path, commits_before_the_stop
):
    tables = generate_messy_catalog(seed=2)
    log_names = ("assignment_changes", "content_updates")
    exports = write_tables(
        tmp_path / "exports", tables | {name: tables[name][::2] for name in log_names}
    )
    # The first three writes are the initial load of the export.
    with stop_at(
        KeyedTable, "_write", call=3 + commits_before_the_stop + 1
    ), pytest.raises(StreamingQueryException):
        LibraryFlags(open_catalog(spark, exports), str(tmp_path / "flags")).catch_up()
    for name in log_names:
        append_rows(tmp_path / "exports", name, tables[name][1::2])
    findings_df = LibraryFlags(
        open_catalog(spark, exports), str(tmp_path / "flags")
    ).catch_up()
    assert to_multiset(findings_df) == to_multiset(
        run_spec_query(exports, "audit_refresh")
    )
