"""Test data quality queries and cleanup jobs against hand-computed results. All test data is synthetic."""

from __future__ import annotations

from datetime import date
from itertools import pairwise
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from courselens import open_catalog, queries
from courselens.jobs.retirement import get_retirement_statuses
from courselens.operators import graphs
from tests.small_catalog import SETTINGS, TABLES
from tests.support import to_multiset, write_tables


def make_placement_row(channel, external_id, channel_name, item_id="m9", master="NULL"):
    return channel, external_id, channel_name, "course", None, master, item_id, "Aula"


def described(channel, creator="10", duration=None):
    return channel, None, None, None, duration, creator, "2023-01-01", None, None, None


def make_content_row(item_id, origin):
    return item_id, "Aula", origin, "true", None, None


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the small catalog with extra rows appended."""

    def run_query(query, **extra_rows):
        tables = {
            name: rows + extra_rows.get(name, []) for name, rows in TABLES.items()
        }
        return to_multiset(query(spark, write_tables(tmp_path, tables), SETTINGS))

    return run_query


def test_external_id_conflicts_include_null_strings_but_ignore_nulls(run):
    external_ids = {"a": "NULL", "b": "'NULL'", "c": None, "d": None, "e": "E7"}
    actual = run(
        queries.external_id_conflicts,
        assignments=[
            make_placement_row(channel, external_id, channel)
            for channel, external_id in external_ids.items()
        ],
    )
    assert actual == to_multiset([("NULL", 2, 2, 0, 0), ("E7", 2, 1, 1, 0)])


def test_same_name_courses_are_listed_once_regardless_of_external_id(run):
    extra_rows = [
        make_placement_row("c7", None, "FATURAS"),
        make_placement_row("c8", "E1", "Faturas"),
        make_placement_row("c1", "E9", "faturas", "z"),
    ]
    expected_courses = {
        "c1": ("E1", "Faturas"),
        "c2": ("E2", "faturas "),
        "c7": (None, "FATURAS"),
        "c8": ("E1", "Faturas"),
    }
    actual = run(
        queries.same_name_groups,
        assignments=extra_rows,
        channels=[described("c7"), described("c8")],
    )
    assert actual == to_multiset(
        (course, *fields, "c1", 4) for course, fields in expected_courses.items()
    )


def test_repeated_placements_include_only_library_items(run):
    extra_rows = 2 * [make_placement_row("c1", "E1", "Faturas", "m1")] + [
        make_placement_row("c3", "E3", "x", "x1"),
        make_placement_row("c4", "E4", "x", ""),
    ]
    assert run(queries.repeated_placements, assignments=extra_rows) == to_multiset(
        [("c1", "m1", 2), ("c4", "", 1)]
    )


def test_misspelt_segment_is_reported_only_for_channels_missing_correct_segment(run):
    actual = run(
        queries.misspelt_segments,
        visibility=[("c2", "OWN__SERVISE"), ("c3", " own__servise;OTHER")],
    )
    assert actual == to_multiset([("c3", "own__servise", "own__service", 1)])


def test_scope_exclusions_report_reason_for_each_channel(run):
    assignments = [
        make_placement_row("a", "A", "a"),
        make_placement_row("b", "B", "b", master=None),
        make_placement_row("c", "C", "c"),
        make_placement_row("d", "D", "d"),
    ]
    channels = [
        described("b"),
        described("c", creator="NULL"),
        described("d", creator="99"),
    ]
    expected_reasons = {
        "a": "not_exported",
        "b": "unknown_kind",
        "c": "unknown_creator",
        "c5": "audience_not_last",
    }
    assert run(
        queries.scope_exclusions, assignments=assignments, channels=channels
    ) == to_multiset(expected_reasons.items())


def test_rule_repair_impact_reports_changed_flags(run):
    changed_flags = {
        "c1": ["bad_segments"],
        "c2": ["shares_content", "bad_description", "duplicate_name"],
        "c3": ["bad_description", "bad_duration", "bad_segments"],
        "c4": ["bad_segments"],
    }
    actual = to_multiset(
        (course, rule) for course, _, rule, *_ in run(queries.rule_repair_impact)
    )
    assert actual == to_multiset(
        (course, rule) for course, rules in changed_flags.items() for rule in rules
    )


def test_trail_segment_missing_from_contained_course_is_reported_as_gap(run):
    actual = run(
        queries.trail_audience_gaps,
        visibility=[("t1", "'partner__pm; ;NULL'"), ("t1", "PARTNER__PM")],
    )
    assert actual == to_multiset(
        [("t1", "c2", "partner__pm", 2), ("t1", "c3", "partner__pm", 0)]
    )


def test_certificates_are_credited_through_classes_or_quarantined(spark, tmp_path):
    extra_rows = [
        ("c6", "20", "2024-02-20"),
        ("c2", "20", "?"),
        ("t1", "20", "2024-01-01"),
        ("c1", " ", None),
    ]
    exports_dir = write_tables(
        tmp_path / "exports",
        TABLES | {"certificates": TABLES["certificates"] + extra_rows},
    )
    assert to_multiset(
        queries.learner_transcripts(spark, exports_dir, SETTINGS, str(tmp_path / "out"))
    ) == to_multiset(
        [
            ("20", "c1", "Rui ", 2, date(2024, 1, 20), date(2024, 2, 20), 90, 90),
            ("20", "c2", "Rui ", 1, None, None, None, 90),
            ("30", "c1", "Bia Reis", 1, date(2024, 2, 2), date(2024, 2, 2), 90, 90),
        ]
    )
    uncredited = pq.read_table(tmp_path / "out" / "uncredited_certificates")
    assert to_multiset(uncredited) == to_multiset(
        [(*extra_rows[2], "no_course"), (*extra_rows[3], "no_learner")]
    )


# Certified course a is a class of b, which uses an item from c. d and e depend only on each other, and f only on itself.
# g is its own master, and its item is referenced by a row with a null channel ID.
RETIREMENT_TABLES = {
    "assignments": [
        *(
            make_placement_row(course, course.upper(), "teste", f"of {owner}")
            for course, owner in zip("abcdefg", "accedfg")
        ),
        make_placement_row("a", "A", "turma", master="B"),
        make_placement_row("f", "F", "turma", master="F"),
        make_placement_row("g", "G", "turma", master="G"),
        make_placement_row(None, None, None, "of g"),
    ],
    "channels": [described(course) for course in "abcddefg"],
    "content_items": [make_content_row(f"of {course}", course) for course in "abcdefg"],
    "visibility": [("d", "X"), ("a", "X"), (None, "X")],
    "certificates": [("a", None, None)],
}


def test_retained_test_course_blocks_retirement_of_its_dependencies(spark, tmp_path):
    exports_dir = write_tables(tmp_path / "exports", RETIREMENT_TABLES)
    output_dir = tmp_path / "out"
    blocked = {
        "a": "certified",
        "b": "has_classes",
        "c": "content_in_use",
        "g": "content_in_use",
    }
    retired = [
        ("d", "retired", 1, 2, 1, 1),
        ("e", "retired", 1, 1, 0, 1),
        ("f", "retired", 2, 1, 0, 1),
    ]
    for _ in range(2):
        result_df = queries.retire_test_courses(
            spark, exports_dir, SETTINGS, str(output_dir)
        )
        assert to_multiset(result_df) == to_multiset(
            [*retired, *((*entry, 0, 0, 0, 0) for entry in blocked.items())]
        )
    for table in ("assignments", "channels", "content_items", "visibility"):
        archived, retained = (
            to_multiset(pq.read_table(output_dir / subdir / f"{table}.parquet"))
            for subdir in ("archive", "catalog")
        )
        assert archived and archived + retained == to_multiset(RETIREMENT_TABLES[table])


def test_long_dependency_chain_converges_in_logarithmic_iterations(spark, tmp_path):
    # Each course contains its own item and the next course's item. The tenth course is certified.
    courses = [f"c{i}" for i in range(1000)]
    dependencies = [*zip(courses, courses), *pairwise(courses)]
    tables = {
        "assignments": [
            make_placement_row(course, course, "teste", f"of {owner}")
            for course, owner in dependencies
        ],
        "channels": list(map(described, courses)),
        "content_items": [
            make_content_row(f"of {course}", course) for course in courses
        ],
        "certificates": [("c9", None, None)],
    }
    with patch.object(graphs, "_halved", side_effect=graphs._halved) as halving_spy:
        statuses_df = get_retirement_statuses(
            open_catalog(spark, write_tables(tmp_path, tables), SETTINGS)
        )
    assert to_multiset(statuses_df) == to_multiset(
        zip(courses, 9 * ["retired"] + ["certified"] + 990 * ["content_in_use"])
    )
    assert halving_spy.call_count <= 13


def test_retirement_blockers_count_all_retained_dependents(spark, tmp_path):
    # "a" is certified and "real" is not a test course. "gone" is retired, so its dependencies no longer count.
    dependencies = {
        "a": ["a", "b"],
        "b": ["b", "b2"],
        "gone": ["b", "b2"],
        "real": ["a", "b", "b"],
    }
    tables = {
        "assignments": [
            make_placement_row(
                course,
                course,
                "Faturas" if course == "real" else "teste",
                f"of {owner}",
            )
            for course, owners in dependencies.items()
            for owner in owners
        ],
        "channels": list(map(described, dependencies)),
        "content_items": [
            make_content_row("of a", "a"),
            make_content_row("of b", "b"),
            make_content_row("of b2", "b"),
        ],
        "certificates": [("a", "u1", None), ("a", "u2", None), ("real", "u1", None)],
    }
    assert to_multiset(
        queries.retirement_blockers(spark, write_tables(tmp_path, tables), SETTINGS)
    ) == to_multiset(
        [
            ("a", "certified", None, 2),
            ("a", "content_in_use", "of a", 1),
            ("b", "content_in_use", "of b", 2),
        ]
    )


def test_retirement_never_overwrites_source_tables(spark, tmp_path):
    with pytest.raises(ValueError, match="would replace a source table"):
        queries.retire_test_courses(
            spark, write_tables(tmp_path / "catalog", TABLES), SETTINGS, str(tmp_path)
        )
