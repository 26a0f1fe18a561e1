"""Test the four reports against hand-computed results, using non-default settings."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from random import Random

import pytest

from courselens import queries
from tests.messy_catalog import generate_messy_catalog
from tests.small_catalog import SETTINGS, TABLES
from tests.support import to_multiset, write_tables

# Expected audit flags for courses c1 to c4.
AS_WRITTEN = {
    "has_certificate": [1, 0, 0, 0],
    "has_survey": [1, 1, 0, 0],
    "survey_not_cloned": [0, 1, 0, 0],
    "has_unpublished": [1, 1, 0, 1],
    "last_publisher": ["Bia Reis", "Bia Reis", None, None],
    "shares_content": [1, 0, 0, 0],
    "no_library_content": [0, 0, 1, 0],
    "bad_description": [0, 1, 0, 1],
    "bad_duration": [0, 1, 0, 1],
    "bad_segments": [1, 1, 0, 0],
    "no_cover": [0, 1, 1, 1],
    "duplicate_name": [1, 0, 0, 0],
    "stale_test_course": [0, 0, 1, 0],
}
REPAIRED = AS_WRITTEN | {
    "shares_content": [1, 1, 0, 0],
    "bad_description": [0, 0, 1, 1],
    "bad_duration": [0, 1, 1, 1],
    "bad_segments": [0, 1, 1, 1],
    "duplicate_name": [1, 1, 0, 0],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), TABLES)


def test_trail_catalog(spark, small_dir):
    created = date(2024, 2, 1)
    edited = date(2024, 2, 20)
    assert list(
        map(tuple, queries.trail_catalog(spark, small_dir, SETTINGS).collect())
    ) == [
        (
            "t1",
            7,
            created,
            edited,
            "A; B",
            "TR Base",
            "a > b",
            "02:00",
            10,
            "Ana Lima",
            20,
            "Rui ",
        ),
        ("t2", 8, None, None, None, "TR Livre", "<p>x", "", 0, " ", None, " "),
    ]


def test_trail_catalog_is_sorted_by_creation_date_desc_nulls_last(spark, sample_dir):
    creation_dates = [
        row.created_on for row in queries.trail_catalog(spark, sample_dir).collect()
    ]
    assert None in creation_dates
    assert creation_dates == sorted(
        creation_dates, key=lambda created_on: created_on or date.min, reverse=True
    )


def test_course_with_two_audiences_fans_out_to_four_rows_per_path(spark, small_dir):
    one_audience_row = ("E7", "TR Base", "Aula", "Aula", "Faturas", "q1", "Avaliação")
    two_audience_row = ("E7", "TR Base", "Aula", "Aula", "faturas ", "q1", "Avaliação")
    assert to_multiset(queries.trail_assessments(spark, small_dir, SETTINGS)) == {
        one_audience_row: 1,
        two_audience_row: 4,
    }
    assert to_multiset(
        queries.trail_assessments_repaired(spark, small_dir, SETTINGS)
    ) == {one_audience_row: 1, two_audience_row: 1}


def test_course_content_listing(spark, small_dir):
    assert to_multiset(
        queries.course_content_listing(spark, small_dir, SETTINGS)
    ) == to_multiset(
        [
            ("Faturas", "c1", "m1", "c1", 0),
            ("Faturas", "c1", "q1", "c1", 0),
            ("faturas ", "c2", "m1", "c2", 0),
            ("faturas ", "c2", "q1", "c2", 0),
            ("Curso Teste", "c3", None, None, 0),
            ("Outro teste", "c4", "", "c4", 1),
        ]
    )


@pytest.mark.parametrize(
    "query, flags",
    [(queries.course_audit, AS_WRITTEN), (queries.course_audit_repaired, REPAIRED)],
)
def test_course_audit(spark, small_dir, query, flags):
    audit = (
        query(spark, small_dir, SETTINGS).toArrow().sort_by("channel_id").to_pydict()
    )
    assert audit["channel_id"] == ["c1", "c2", "c3", "c4"]
    assert audit["creator_name"] == ["Ana Lima", " ", "Ana Lima", "Ana Lima"]
    assert audit["segments"][1:] == ["OWN__SERVICE", None, None]
    assert {column: audit[column] for column in list(audit)[12:]} == flags


def test_audit_date_determines_stale_test_courses(spark, small_dir):
    next_day_settings = replace(SETTINGS, audit_date=date(2024, 3, 2))
    assert to_multiset(
        queries.stale_test_check(spark, small_dir, next_day_settings)
    ) == to_multiset([("c1", 52, 0), ("c2", None, 0), ("c3", 17, 1), ("c4", 16, 1)])


def test_workspace_usage_reports_workspaces_from_settings(spark, small_dir):
    assert to_multiset(
        queries.workspace_usage(spark, small_dir, SETTINGS)
    ) == to_multiset(
        [("wsA", "Estante A", 2, 1, 7, 0), ("wsB", "Estante B", 0, 0, 0, 0)]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.trail_catalog,
        queries.trail_assessments_repaired,
        queries.course_audit_repaired,
    ],
)
def test_results_are_unaffected_by_source_row_order_and_duplicates(
    spark, messy_dir, tmp_path, query
):
    tables = generate_messy_catalog(seed=2)
    for name in (
        "assignments",
        "channels",
        "content_items",
        "visibility",
        "users",
        "certificates",
    ):
        tables[name] = Random(0).sample(2 * tables[name], 2 * len(tables[name]))
    assert to_multiset(query(spark, write_tables(tmp_path, tables))) == to_multiset(
        query(spark, messy_dir)
    )
