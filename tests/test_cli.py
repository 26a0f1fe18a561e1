"""End-to-end tests for the CLI commands, from arguments to output directories."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from courselens import cli, specifications
from courselens.sources.schemas import EXPORT_SCHEMAS
from tests.small_catalog import SETTINGS, TABLES
from tests.support import to_multiset, write_tables


@pytest.fixture
def run(spark, tmp_path):
    lookup_tables = {
        "workspaces": SETTINGS.workspaces,
        "survey_templates": SETTINGS.survey_templates,
    }
    input_dir = write_tables(tmp_path / "exports", TABLES | lookup_tables)
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"team_ids": ["10"], "team_audience_suffix": "OWN__SERVICE"})
    )
    options = [
        "--input",
        input_dir,
        "--output",
        str(tmp_path / "out"),
        "--settings",
        str(settings_path),
    ]
    return lambda command, *extra_args: cli.main([command, *options, *extra_args])


def test_publish_applies_settings_audit_date_and_rule_variant(run, tmp_path):
    assert run("publish", "--audit-date", "2024-02-20", "--rules", "repaired") == 0
    audit = pq.read_table(
        tmp_path / "out/course_audit",
        columns=["channel_id", "duplicate_name", "stale_test_course"],
    )
    assert to_multiset(audit) == to_multiset(
        [("c1", 1, 0), ("c2", 1, 0), ("c3", 0, 0), ("c4", 0, 0)]
    )
    assert pq.read_table(tmp_path / "out/trail_assessments").num_rows == 2


@pytest.mark.parametrize(
    "command, folders",
    [
        (["curate"], ["course_audit", "course_content_listing"]),
        (["validate"], ["quarantined_channels", "typed_channels"]),
        (["fix"], ["catalog", "changes"]),
        (["sync"], ["content_items", "library_flags", "placements"]),
        (["monitor", "daily-certificates"], ["checkpoint", "result"]),
        (["query", "cover_check"], ["cover_check"]),
    ],
    ids=lambda value: value[0],
)
def test_command_writes_expected_directories(run, tmp_path, command, folders):
    assert run(*command) == 0
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == folders


def test_stored_exports_can_be_read_back_as_a_database(spark, run, tmp_path):
    assert (
        run(
            "store",
            "--database",
            "from_the_command_line",
            "--output",
            str(tmp_path / "database"),
        )
        == 0
    )
    assert (
        run("curate", "--format", "database", "--input", "from_the_command_line") == 0
    )
    assert to_multiset(pq.read_table(tmp_path / "out/course_audit")) == to_multiset(
        spark.table("from_the_command_line.course_audit")
    )


def test_reports_can_be_published_as_views_without_storing_the_exports(spark, run):
    for audit_date, stale_count in ("2024-02-20", 0), ("2024-03-01", 1):
        assert (
            run("curate", "--database", "only_reports", "--audit-date", audit_date) == 0
        )
        assert (
            spark.table("only_reports.course_audit")
            .filter("stale_test_course = 1")
            .count()
            == stale_count
        )
    table_types = {
        table.name: table.tableType
        for table in spark.catalog.listTables("only_reports")
    }
    assert table_types == dict.fromkeys(
        ["course_audit", "course_content_listing", "current_release"], "VIEW"
    )


def test_import_applies_csv_dialect_options(run, tmp_path):
    for table in EXPORT_SCHEMAS:
        (tmp_path / "exports" / f"{table}.csv").write_bytes(
            "c1;AÇÃO\r\n".encode("latin-1")
        )
    assert (
        run(
            "import",
            "--no-header",
            "--separator",
            ";",
            "--crlf",
            "--encoding",
            "ISO-8859-1",
        )
        == 0
    )
    assert to_multiset(
        pq.read_table(tmp_path / "out/visibility.parquet")
    ) == to_multiset([("c1", "AÇÃO")])
    assert pq.read_table(tmp_path / "out/quarantine").num_rows == 5


def test_missing_table_fails_with_error_message_and_no_output(run, tmp_path, capsys):
    assert run("publish", "--input", str(tmp_path / "nowhere")) == 1
    assert "table assignments cannot be read" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(specifications.names()) < set(descriptions)
    assert all(description.endswith(".") for description in descriptions.values())
