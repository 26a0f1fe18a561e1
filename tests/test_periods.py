"""Tests that finding periods match re-auditing a synthetic catalog at every change log timestamp."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

from courselens import queries
from tests.small_catalog import SETTINGS, TABLES
from tests.support import to_multiset, write_tables


def at(hour):
    return datetime(2024, 3, 2) + timedelta(hours=hour)


def make_change_row(change_id, change_type, course, item, hour):
    return change_id, change_type, course, item, "Aula", "10", at(hour), at(hour)


def update(update_id, item, origin, published, hour):
    return update_id, item, "Aula", origin, published, "10", None, at(hour), at(hour)


def reference_periods(courses, placements, item_states, changes, updates):
    placements, item_states, periods, open_findings = (
        set(placements),
        dict(item_states),
        defaultdict(list),
        set(),
    )
    for timestamp in [None, *sorted({entry[-1] for entry in changes + updates})]:
        for _, change_type, course, item, *_ in sorted(
            entry for entry in changes if entry[-1] == timestamp
        ):
            (placements.add if change_type == "add" else placements.discard)(
                (course, item)
            )
        item_states |= {
            entry[1]: entry[3:5] for entry in sorted(updates) if entry[-1] == timestamp
        }
        library_placements = [
            (course, item)
            for course, item in placements
            if course in courses and item_states[item][0] == "wsA"
        ]
        course_counts = Counter(item for _, item in library_placements)
        current_findings = {
            (course, "no_library_content")
            for course in set(courses) - {course for course, _ in library_placements}
        }
        current_findings |= {
            (course, "has_unpublished")
            for course, item in library_placements
            if item_states[item][1] == "false"
        }
        current_findings |= {
            (course, "shares_content")
            for course, item in library_placements
            if course_counts[item] > 1
        }
        for finding in current_findings - open_findings:
            periods[finding].append([timestamp, None])
        for finding in open_findings - current_findings:
            periods[finding][-1][1] = timestamp
        open_findings = current_findings
    return to_multiset(
        (*finding, number, *interval)
        for finding, intervals in periods.items()
        for number, interval in enumerate(intervals, 1)
    )


def test_finding_periods_match_hand_computed_intervals(spark, tmp_path):
    # c1 and c2 share m1 and the draft q1, c3 has no library content, and c4 has an unshared draft.
    logs = {
        "assignment_changes": [
            make_change_row(1, "remove", "c2", "m1", 1),
            make_change_row(2, "remove", "c2", "q1", 2),
            make_change_row(3, "add", "c3", "m1", 4),
            # m1 moves from c3 to c2 at a single timestamp, so c1's shares_content period stays open.
            make_change_row(4, "remove", "c3", "m1", 5),
            make_change_row(5, "add", "c2", "m1", 5),
            make_change_row(6, "add", "c4", "m1", 6),
            make_change_row(7, "remove", "c4", "m1", 6),
        ],
        "content_updates": [update(1, "q1", "wsA", "true", 3)],
    }
    assert to_multiset(
        queries.finding_periods(spark, write_tables(tmp_path, TABLES | logs), SETTINGS)
    ) == to_multiset(
        [
            ("c1", "has_unpublished", 1, None, at(3)),
            ("c1", "shares_content", 1, None, at(2)),
            ("c1", "shares_content", 2, at(4), None),
            ("c2", "has_unpublished", 1, None, at(2)),
            ("c2", "no_library_content", 1, at(2), at(5)),
            ("c2", "shares_content", 1, None, at(2)),
            ("c2", "shares_content", 2, at(5), None),
            ("c3", "no_library_content", 1, None, at(4)),
            ("c3", "no_library_content", 2, at(5), None),
            ("c3", "shares_content", 1, at(4), at(5)),
            ("c4", "has_unpublished", 1, None, None),
        ]
    )


def test_finding_periods_match_reference_on_large_skewed_logs(hot_spark, tmp_path):
    rng = Random(5)
    courses = [f"c{n}" for n in range(8)]
    content_ids = [f"m{n}" for n in range(12)]

    def sample_item_state():
        return rng.choice(["wsA", "wsA", "elsewhere"]), rng.choice(
            ["true", "true", "false"]
        )

    def sample_skewed(values):
        return rng.choice([values[0], rng.choice(values)])

    placements = [(course, sample_skewed(content_ids)) for course in courses]
    item_states = {item: sample_item_state() for item in content_ids}
    change_types = ["add", "remove", "remove", "remove"]
    channels = [*courses, "not ours"]
    changes = [
        make_change_row(
            n,
            rng.choice(change_types),
            sample_skewed(channels),
            sample_skewed(content_ids),
            rng.randrange(900),
        )
        for n in range(3000)
    ]
    updates = [
        update(n, sample_skewed(content_ids), *sample_item_state(), rng.randrange(900))
        for n in range(300)
    ]
    tables = {
        "assignments": [
            (course, "E", "Curso", "course", None, "NULL", item, "Aula")
            for course, item in placements
        ],
        "channels": [(course, *[None] * 4, "10", *[None] * 4) for course in courses],
        "content_items": [
            (item, "Aula", *state, None, None) for item, state in item_states.items()
        ],
        "assignment_changes": changes + changes[::7],
        "content_updates": updates + updates[::7],
    }
    expected = reference_periods(courses, placements, item_states, changes, updates)
    assert (
        to_multiset(
            queries.finding_periods(hot_spark, write_tables(tmp_path, tables), SETTINGS)
        )
        == expected
    )
    assert len(expected) > 200
