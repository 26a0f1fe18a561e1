"""Tests for the automatic audit fixes, using a synthetic catalog."""

from __future__ import annotations

import pytest

from courselens import open_catalog, queries
from courselens.functions.parsing import format_duration, parse_duration_minutes
from tests.small_catalog import SETTINGS, TABLES
from tests.support import append_rows, to_multiset, create_df, write_tables


def test_normalizes_only_parseable_durations(spark):
    parseable = {
        "1:30": "01:30",
        " 01:30": "01:30",
        "0:05:00 ": "00:05",
        "12H07": "12:07",
        "90 MIN": "01:30",
    }
    parseable |= {"0000 min": "00:00", "5999 min": "99:59"}
    invalid = [
        "6000 min",
        "90min",
        "90  min",
        "1:60",
        "1:5",
        "100:00",
        "1:30:01",
        "1h30:00",
        "1h",
        "+1:30",
        "1:30\n",
    ]
    expected = parseable | dict.fromkeys(
        [*invalid, "\t1:30", "１:30", "99999999999 min", "", None]
    )
    df = create_df(spark, zip(expected), "duration STRING")
    assert to_multiset(
        df.select("duration", format_duration(parse_duration_minutes("duration")))
    ) == to_multiset(expected.items())


def test_fixes_change_only_affected_values_and_are_idempotent(any_spark, tmp_path):
    def make_survey_row(course_id, content_id, name="Treinômetro"):
        return course_id, "E", "Curso", "course", None, "NULL", content_id, name

    def make_channel_row(channel_id, duration):
        return channel_id, None, None, None, duration, "99", None, None, None, None

    # Templates assigned under another name, or outside the team's courses, are left unchanged.
    unaffected_rows = [
        make_survey_row("c3", "s0", "Guia"),
        make_survey_row("c5", "s0"),
        make_survey_row(None, "s0"),
    ]
    templates = 2 * [("s0", "Modelo", "wsB", "true", "10", None)] + [
        ("s0", "Antigo", None, "false", None, None)
    ]
    tables = TABLES | {
        "assignments": TABLES["assignments"]
        + unaffected_rows
        + 2 * [make_survey_row("c1", "s0")],
        "channels": TABLES["channels"]
        + [
            make_channel_row("c5", "1h30"),
            make_channel_row("t1", "1h30"),
            *2 * [make_channel_row("c1", "45 min")],
        ],
        "content_items": TABLES["content_items"] + templates,
    }
    exports = write_tables(tmp_path / "exports", tables)
    output = tmp_path / "out"
    assert to_multiset(
        queries.apply_audit_fixes(any_spark, exports, SETTINGS, str(output))
    ) == to_multiset(
        [
            ("c1", "survey_not_cloned", "s0", "c1/s0", 2),
            ("c2", "survey_not_cloned", "s0", "c2/s0", 1),
            ("c1", "bad_duration", "45 min", "00:45", 2),
            ("c2", "bad_duration", "1:30", "01:30", 1),
        ]
    )

    corrected = open_catalog(any_spark, output / "catalog")
    for name in "assignments", "channels":
        replacements = {
            ("c1", "s0"): "c1/s0",
            ("c2", "s0"): "c2/s0",
            ("c1", "45 min"): "00:45",
            ("c2", "1:30"): "01:30",
        }
        assert to_multiset(corrected.table(name)) == to_multiset(
            [replacements.get((row[0], v), v) for v in row] for row in tables[name]
        )
    clones = [
        (f"{course_id}/s0", row[1], course_id, *row[3:])
        for course_id in ("c1", "c2")
        for row in templates
    ]
    assert to_multiset(corrected.content_items) == to_multiset(
        tables["content_items"] + clones
    )

    append_rows(output / "catalog", "visibility", TABLES["visibility"])
    assert queries.apply_audit_fixes(any_spark, output / "catalog", SETTINGS).isEmpty()
    with pytest.raises(ValueError, match="would replace a source table"):
        queries.apply_audit_fixes(any_spark, output / "catalog", SETTINGS, str(output))
