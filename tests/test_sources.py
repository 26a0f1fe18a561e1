"""Test reading exported source tables and loading settings."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courselens import Catalog, Settings, Workspace, open_catalog
from courselens.session import apply_runtime_defaults
from courselens.sources import catalog as catalog_module
from courselens.sources.readers import DatabaseSource, FolderSource
from courselens.sources.schemas import SCHEMAS, SourceError
from tests.support import append_rows, to_multiset, create_df

AUDIENCES = [("a", None), ("b", ""), ("c", " "), ("d", "NULL")]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_columnar_formats_preserve_null_like_values(spark, tmp_path, file_format):
    create_df(spark, AUDIENCES, SCHEMAS["visibility"]).write.save(
        str(tmp_path / f"visibility.{file_format}"), file_format
    )
    assert to_multiset(
        Catalog(FolderSource(spark, str(tmp_path), file_format)).visibility
    ) == to_multiset(AUDIENCES)


def test_csv_preserves_null_like_values_and_special_characters(spark, tmp_path):
    (tmp_path / "visibility.csv").write_text(
        'channel_id,profile_ids\na,\nb,""\nc, \nd,NULL\ne,"x,""y""\n\\z"\n'
    )
    assert to_multiset(
        FolderSource(spark, str(tmp_path), "csv").read("visibility")
    ) == to_multiset([*AUDIENCES, ("e", 'x,"y"\n\\z')])


def test_batch_and_streaming_reads_of_csv_change_log_return_same_typed_rows(
    spark, tmp_path
):
    header = ",".join(SCHEMAS["assignment_changes"].names)
    csv_row = '7,add,c,"",,1,2024-03-01 08:00:00,2024-03-02T09:30:00'
    (tmp_path / "assignment_changes.csv").write_text(f"{header}\n{csv_row}\n")
    source = FolderSource(spark, str(tmp_path), "csv")
    writer = source.stream("assignment_changes").writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "streamed"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    expected = to_multiset(
        [
            (
                7,
                "add",
                "c",
                "",
                None,
                "1",
                datetime(2024, 3, 1, 8),
                datetime(2024, 3, 2, 9, 30),
            )
        ]
    )
    assert (
        to_multiset(source.read("assignment_changes"))
        == to_multiset(spark.read.parquet(str(tmp_path / "streamed")))
        == expected
    )


def test_reads_tables_from_database(spark):
    create_df(spark, AUDIENCES, SCHEMAS["visibility"]).write.saveAsTable(
        "default.visibility"
    )
    catalog = Catalog(DatabaseSource(spark, "default"))
    assert to_multiset(catalog.visibility) == to_multiset(AUDIENCES)
    with pytest.raises(SourceError, match="table users"):
        catalog.table("users")


def test_columns_are_resolved_by_name_and_cast_to_schema(spark, tmp_path):
    pq.write_table(
        pa.table({"extra": [1], "profile_ids": ["A"], "channel_id": [7]}),
        tmp_path / "visibility.parquet",
    )
    visibility_df = open_catalog(spark, tmp_path).visibility
    assert visibility_df.schema == SCHEMAS["visibility"]
    assert to_multiset(visibility_df) == to_multiset([("7", "A")])


@pytest.mark.parametrize("how", ["read", "stream"])
def test_missing_column_error_names_table_and_column(spark, tmp_path, how):
    pq.write_table(pa.table({"channel_id": ["a"]}), tmp_path / "visibility.parquet")
    with pytest.raises(SourceError, match="table visibility has no column profile_ids"):
        getattr(FolderSource(spark, str(tmp_path)), how)("visibility")


def test_catalog_ignores_files_added_after_table_is_opened(spark, tmp_path):
    append_rows(tmp_path, "visibility", AUDIENCES)
    catalog = open_catalog(spark, tmp_path)
    initial_rows = to_multiset(catalog.visibility)
    append_rows(tmp_path, "visibility", [("late", "A")])
    assert (
        to_multiset(catalog.visibility)
        == initial_rows
        != to_multiset(open_catalog(spark, tmp_path).visibility)
    )


@pytest.mark.parametrize(
    "team, complaint",
    [(["1", "2", "3"], "more than 2 entries"), (["1", None], "a null value")],
)
def test_rejects_settings_list_with_too_many_entries_or_nulls(
    spark, tmp_path, monkeypatch, team, complaint
):
    monkeypatch.setattr(catalog_module, "MAX_LIST_ENTRIES", 2)
    append_rows(tmp_path, "team_members", [(member,) for member in team])
    with pytest.raises(SourceError, match=f"team_members has {complaint}"):
        len(open_catalog(spark, tmp_path).team_ids)


def test_settings_from_json():
    settings = Settings.from_json(
        '{"team_ids": [10], "audit_date": "2024-05-06", "workspaces": [{"channel_id": "w", "workspace_name": "W"}]}'
    )
    assert settings == Settings(
        team_ids=("10",),
        audit_date=date(2024, 5, 6),
        workspaces=(Workspace("w", "W", True),),
    )
    with pytest.raises(ValueError, match="unknown settings: team"):
        Settings.from_json('{"team": []}')


def test_audit_date_is_today_by_default():
    assert (date.today() - Settings().audit_date).days in (-1, 0)


def test_runtime_defaults_do_not_override_explicit_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    assert (
        apply_runtime_defaults(session).conf.get(
            "spark.sql.adaptive.forceOptimizeSkewedJoin"
        )
        == "false"
    )
