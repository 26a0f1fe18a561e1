"""Tests that point-in-time catalog replay matches applying the change log entries sequentially."""

from __future__ import annotations

from datetime import datetime, timedelta
from hashlib import shake_128

import pytest

from courselens import open_catalog, queries
from courselens.cli import main
from courselens.operators import key_sets
from courselens.operators.differences import diff_rows
from courselens.plans.logs import PLACEMENT_KEY
from courselens.plans.replay import replay_changes, trail_assessment_changes
from tests.messy_catalog import generate_messy_catalog
from tests.support import (
    to_multiset,
    get_executed_plan,
    create_df,
    measure_shuffle_write,
    run_spec_query,
    write_tables,
)

MIDPOINT_TIMESTAMP = datetime(2024, 3, 2, 23, 30)


def replay_sequentially(tables, until):
    def get_ordered_entries(log_name):
        return sorted(
            {entry for entry in tables[log_name] if entry[-2] <= until},
            key=lambda entry: (entry[-2], entry[0]),
        )

    def nulls_first_key(row):
        return [(value is not None, value) for value in (row[6], *row[1:6])]

    snapshot = placements = tables["assignments"]
    for _, change_type, channel, item, name, *_ in get_ordered_entries(
        "assignment_changes"
    ):
        if None in (change_type, channel, item) or change_type.lower() not in (
            "add",
            "remove",
        ):
            continue
        placements = [row for row in placements if (row[0], row[6]) != (channel, item)]
        if change_type.lower() == "add":
            channel_rows = [row for row in snapshot if row[0] == channel]
            channel_attrs = min(channel_rows, key=nulls_first_key, default=[None] * 8)[
                1:6
            ]
            placements += [row for row in channel_rows if row[6] == item] or [
                (channel, *channel_attrs, item, name)
            ]
    items = tables["content_items"]
    for update in get_ordered_entries("content_updates"):
        if update[1] is not None:
            items = [row for row in items if row[0] != update[1]] + [update[1:7]]
    return to_multiset(placements), to_multiset(items)


@pytest.mark.parametrize(
    "until",
    [
        datetime(2024, 1, 1),
        MIDPOINT_TIMESTAMP,
        MIDPOINT_TIMESTAMP + timedelta(microseconds=1),
        None,
    ],
)
def test_replay_matches_sequential_reference(spark, messy_dir, until):
    catalog = replay_changes(open_catalog(spark, messy_dir), until)
    expected = replay_sequentially(
        generate_messy_catalog(seed=2), until or datetime.max
    )
    assert (
        to_multiset(catalog.assignments),
        to_multiset(catalog.content_items),
    ) == expected


def test_two_step_replay_matches_merge_job(spark, messy_dir):
    snapshot = open_catalog(spark, messy_dir)
    catalog = replay_changes(replay_changes(snapshot, MIDPOINT_TIMESTAMP))
    merged_df = queries.placements_merge(spark, messy_dir)
    assert to_multiset(
        catalog.assignments.select(PLACEMENT_KEY).dropna().distinct()
    ) == to_multiset(merged_df.select(PLACEMENT_KEY))
    assert to_multiset(catalog.content_items) == to_multiset(
        replay_changes(snapshot).content_items
    )
    assert catalog.assignment_changes.isEmpty() and catalog.content_updates.isEmpty()


def test_small_log_replay_avoids_shuffle_and_preserves_column_pruning(spark, messy_dir):
    placements_df = replay_changes(open_catalog(spark, messy_dir)).assignments
    plan = get_executed_plan(
        placements_df.filter("channel_id = 'c3'").select("content_id")
    )
    (scan,) = (
        line
        for line in plan.splitlines()
        if "FileScan" in line and "assignments.parquet" in line
    )
    assert (
        "EqualTo(channel_id,c3)" in scan
        and "struct<channel_id:string,content_id:string>" in scan
    )
    assert "Exchange hashpartitioning" not in plan


def test_log_too_large_to_broadcast_does_not_shuffle_unchanged_rows(
    cluster_spark, tmp_path
):
    rows = [
        (f"c{n // 100}", "e", "Curso", "course", None, "NULL", f"m{n % 100}", "Aula")
        for n in range(400_000)
    ]
    changes = [
        (
            n,
            "remove",
            row[0],
            row[6],
            None,
            None,
            MIDPOINT_TIMESTAMP,
            MIDPOINT_TIMESTAMP,
        )
        for n, row in enumerate(rows[::19])
    ]
    changes.append(
        (-1, "add", "c1", "new", "Aula", None, MIDPOINT_TIMESTAMP, MIDPOINT_TIMESTAMP)
    )
    data_dir = write_tables(
        tmp_path, {"assignments": rows, "assignment_changes": changes}
    )
    shuffle_records, _ = measure_shuffle_write(
        cluster_spark,
        lambda: queries.current_course_audit(cluster_spark, data_dir).collect(),
    )
    assert shuffle_records < len(rows) / 2


@pytest.mark.parametrize("name", ["current_course_audit", "trail_assessment_changes"])
def test_prefiltering_exports_does_not_change_results(
    spark, messy_dir, monkeypatch, name
):
    monkeypatch.setattr(key_sets, "_FEW_KEYS", 0)
    assert to_multiset(getattr(queries, name)(spark, messy_dir)) == to_multiset(
        run_spec_query(messy_dir, name)
    )


def test_trail_loses_and_gains_assessments_after_course_edits(spark, tmp_path):
    items_by_channel = {
        "TR t": ["m1", "m2"],
        "a": ["m1", "q1"],
        "b": ["q2"],
        "c": ["m2", "q3"],
    }
    days = [datetime(2024, 3, day) for day in (2, 3, 4)]
    tables = {
        "assignments": [
            (
                channel,
                channel,
                channel,
                "course",
                None,
                "NULL",
                item,
                "Avaliação" if item[0] == "q" else "Aula",
            )
            for channel, items in items_by_channel.items()
            for item in items
        ],
        "channels": [
            (channel, None, channel, None, None, "10", None, None, None, None)
            for channel in items_by_channel
        ],
        "content_items": [
            (item, "Avaliação", "ws", "true", None, None) for item in ("q1", "q2", "q3")
        ],
        "assignment_changes": [
            (1, "add", "b", "m2", "Aula", "10", days[1], days[1]),
            (2, "remove", "a", "m1", "Aula", "10", days[0], days[2]),
        ],
        "team_members": [("10",)],
        "workspaces": [("ws", "Estante", True)],
    }
    catalog = open_catalog(spark, write_tables(tmp_path, tables))
    assert to_multiset(trail_assessment_changes(catalog, days[0])) == to_multiset(
        [("TR t", "q1", "lost")]
    )
    assert to_multiset(trail_assessment_changes(catalog)) == to_multiset(
        [("TR t", "q1", "lost"), ("TR t", "q2", "gained")]
    )


def test_diff_trail_assessments_does_not_shuffle_channel_names(cluster_spark, tmp_path):
    def make_long_name(channel):
        return channel + shake_128(channel.encode()).hexdigest(10_000)

    items_by_channel = {
        f"{prefix}{n}": [f"m{n}", "q"][: 1 + (prefix == "c")]
        for prefix in ("TR ", "c")
        for n in range(100)
    }
    tables = {
        "assignments": [
            (
                channel,
                channel,
                make_long_name(channel),
                "course",
                None,
                "NULL",
                item,
                "Avaliação" if item == "q" else "Aula",
            )
            for channel, items in items_by_channel.items()
            for item in items
        ],
        "channels": [
            (channel, None, channel, None, None, "10", None, None, None, None)
            for channel in items_by_channel
        ],
        "content_items": [("q", "Avaliação", "ws", "true", None, None)],
        "assignment_changes": [
            (
                1,
                "remove",
                "c7",
                "q",
                "Avaliação",
                "10",
                MIDPOINT_TIMESTAMP,
                MIDPOINT_TIMESTAMP,
            )
        ],
        "team_members": [("10",)],
        "workspaces": [("ws", "Estante", True)],
    }
    catalog = open_catalog(cluster_spark, write_tables(tmp_path, tables))
    result_rows = []
    _, shuffle_bytes = measure_shuffle_write(
        cluster_spark,
        lambda: result_rows.extend(trail_assessment_changes(catalog).collect()),
    )
    assert to_multiset(result_rows) == to_multiset([("TR 7", "q", "lost")])
    assert (
        shuffle_bytes
        < sum(len(make_long_name(channel)) for channel in items_by_channel) / 4
    )


def test_cli_audits_catalog_as_of_timestamp(spark, messy_dir, tmp_path):
    command = [
        "curate",
        "--input",
        messy_dir,
        "--output",
        str(tmp_path),
        "--audit-date",
        "2024-03-01",
        "--as-of",
    ]
    assert main([*command, "2024-03-31T12:00"]) == 0
    published = to_multiset(spark.read.parquet(str(tmp_path / "course_audit")))
    assert published == to_multiset(queries.current_course_audit(spark, messy_dir))
    assert published != to_multiset(queries.course_audit(spark, messy_dir))
    with pytest.raises(SystemExit):
        main([*command, "2024-03-31T12:00Z"])


def test_diff_rows_counts_duplicates_and_is_null_safe(spark):
    before_df = create_df(spark, [(1,), (1,), (2,), (None,), (4,)], "id INT")
    after_df = create_df(
        spark, [(1, None), (2, None), (None, None), (4, "new")], "id INT, note STRING"
    )
    assert to_multiset(diff_rows(before_df, after_df)) == to_multiset(
        [(1, None, 2, 1), (4, None, 1, 0), (4, "new", 0, 1)]
    )
    assert diff_rows(before_df, before_df).isEmpty()
