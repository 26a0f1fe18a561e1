"""Collation tests using synthetic course names that differ in case, Unicode normalization form or accents."""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations
from unicodedata import normalize

import pytest

from courselens import queries
from tests.small_catalog import SETTINGS
from tests.support import to_multiset, write_tables

NAMES = [
    "Ação",
    "'AÇÃO '",
    normalize("NFD", "Ação"),
    normalize("NFD", " AÇÃO"),
    "Acao",
    "Ações",
    "A ção",
]

# Maps each collation to the groups of courses whose names compare equal. Each digit is an index into NAMES.
EXPECTED_GROUPS = {
    None: ["01", "23"],
    "UNICODE_CI": ["0123"],
    "UNICODE_CI_AI": ["01234"],
}


@pytest.fixture(params=EXPECTED_GROUPS)
def collation(request):
    return request.param


@pytest.fixture
def run(hot_spark, tmp_path, collation):
    courses = dict(zip("0123456", NAMES))
    tables = {
        "assignments": [
            (key, key, name, "course", None, "NULL", "m1", "Aula")
            for key, name in courses.items()
        ],
        "channels": [(key, *[None] * 4, "10", *[None] * 4) for key in courses],
    }
    # External IDs are compared exactly, regardless of the collation.
    tables["assignments"] += [
        (key, key, name, "course", None, "NULL", "m1", "Aula")
        for key, name in zip("éÉe", "xyz")
    ]
    input_dir = write_tables(tmp_path, tables)
    return lambda query: query(
        hot_spark, input_dir, replace(SETTINGS, name_collation=collation)
    )


def test_pairs_groups_and_clusters_respect_collation(run, collation):
    groups = EXPECTED_GROUPS[collation]
    pairs = [pair for group in groups for pair in combinations(group, 2)]
    expected_pairs = [
        (*pair, *(NAMES[int(course)].strip("'") for course in pair)) for pair in pairs
    ]
    assert to_multiset(run(queries.same_name_pairs)) == to_multiset(expected_pairs)
    expected_members = to_multiset(
        (course, group[0], len(group)) for group in groups for course in group
    )
    assert (
        to_multiset(
            run(queries.same_name_groups).select("channel_id", "group_id", "group_size")
        )
        == expected_members
    )
    assert (
        to_multiset(run(queries.duplicate_course_clusters).drop("certificate_rows"))
        == expected_members
    )


def test_both_audit_rule_variants_respect_collation(run, collation):
    as_written_ids = "".join(group[:-1] for group in EXPECTED_GROUPS[collation])
    repaired_ids = "".join(EXPECTED_GROUPS[collation])
    for query, flagged_ids in (queries.course_audit, as_written_ids), (
        queries.course_audit_repaired,
        repaired_ids,
    ):
        assert to_multiset(
            run(query).filter("duplicate_name = 1").select("channel_id")
        ) == to_multiset(zip(flagged_ids))


def test_accent_variants_are_reported_unless_equal_under_collation(run, collation):
    spelling_counts = {None: 3, "UNICODE_CI": 2}
    expected = [
        (course, "0", 5, spelling_counts[collation])
        for course in "01234"
        if collation in spelling_counts
    ]
    assert to_multiset(
        run(queries.hidden_namesakes).drop("course_name")
    ) == to_multiset(expected)
