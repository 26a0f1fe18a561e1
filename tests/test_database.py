"""Tests for the catalog database: table and view contents, storage layout and report releases."""

from __future__ import annotations

import shutil
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from courselens import cli, open_catalog, queries
from courselens.jobs.database_run import run_in_database, store_catalog
from courselens.plans.audit import course_audit
from courselens.queries import AS_EXPORTED
from courselens.sources.schemas import EXPORT_SCHEMAS, SETTINGS_SCHEMAS
from courselens.storage.database import RELEASE_VIEW, Database, ReleaseError
from courselens.storage.folders import Folder
from tests.small_catalog import SETTINGS, TABLES
from tests.support import (
    SimulatedCrash,
    to_multiset,
    run_sql,
    run_spec_query,
    stop_at,
    write_tables,
)

REPORTS = [
    "trail_catalog",
    "trail_assessments",
    "course_content_listing",
    "course_audit",
]


def create_database(spark, folder):
    return Database(
        spark, f"test_{uuid.uuid4().hex}", str(folder / "the team's database")
    )


@pytest.fixture
def database(spark, tmp_path):
    return create_database(spark, tmp_path)


def describe_table(database, table):
    return {
        row[0]: row[1]
        for row in database.spark.sql(
            f"DESCRIBE EXTENDED {database.name}.{table}"
        ).collect()
    }


def get_table_types(database):
    tables = database.spark.catalog.listTables(database.name)
    return {
        table.name: table.tableType for table in tables if table.name != RELEASE_VIEW
    }


def sizes(database):
    return {name: database.read(name).count() for name in get_table_types(database)}


def first_shuffles_of_assignments(catalog):
    """Return the partitioning of the first shuffle after each assignments scan in the audit, or "" if there is none."""

    def walk_plan(node, partitioning):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            partitioning = node.outputPartitioning().toString()
        if (
            node_type == "FileSourceScanExec"
            and "/assignments" in node.relation().location().rootPaths().toString()
        ):
            yield partitioning
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index), partitioning)

    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        dfs = [
            course_audit(catalog),
            *(call.args[0]._df for call in write_spy.call_args_list),
        ]
    return [
        partitioning
        for df in dfs
        for partitioning in walk_plan(
            df._jdf.queryExecution().executedPlan().initialPlan(), ""
        )
    ]


def test_database_exposes_unmodified_exports_and_complete_reports(
    spark, messy_dir, database
):
    run_in_database(open_catalog(spark, messy_dir, AS_EXPORTED), database)
    assert get_table_types(database) == dict.fromkeys(
        EXPORT_SCHEMAS | SETTINGS_SCHEMAS, "EXTERNAL"
    ) | dict.fromkeys(REPORTS, "VIEW")
    assert sorted(database.release().versions) == sorted(REPORTS)
    for name in get_table_types(database):
        expected = (
            run_spec_query(messy_dir, name)
            if name in REPORTS
            else run_sql(messy_dir, f"FROM {name}")
        )
        assert to_multiset(
            spark.newSession().sql(f"SELECT * FROM {database.name}.{name}")
        ) == to_multiset(expected)


def test_rerun_after_crash_leaves_no_stale_rows(spark, tmp_path, database):
    def run(tables, **overrides):
        exports = write_tables(tmp_path / uuid.uuid4().hex, tables)
        settings = replace(SETTINGS, database=database.name, **overrides)
        return to_multiset(
            queries.catalog_database_run(spark, exports, settings, database.folder.path)
        )

    first_result = run(TABLES)
    with stop_at(Database, "_point_view", call=5), pytest.raises(SimulatedCrash):
        run(TABLES | {"channels": TABLES["channels"][2:4]}, audit_date=date(2024, 4, 1))
    assert to_multiset(
        database.read("course_audit")
        .filter("stale_test_course = 1")
        .select("channel_id")
    ) == to_multiset([("c3",)])
    assert run(TABLES) == first_result

    superseded = database.superseded_folders()
    # Two table versions and the crashed run's reports. The first run's reports are retained for rollback.
    assert len(superseded) == 3
    for folder in superseded:
        shutil.rmtree(folder)
    assert {
        (name, database.read(name).count()) for name in get_table_types(database)
    } == {(row[0], row[2]) for row in first_result}
    database.roll_back()
    assert sizes(database) == {row[0]: row[2] for row in first_result}


def test_audit_does_not_shuffle_bucketed_assignments_by_channel(
    spark, sample_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    exports = open_catalog(session, sample_dir)
    database = create_database(session, tmp_path)
    file_shuffles, table_shuffles = map(
        first_shuffles_of_assignments, (exports, store_catalog(exports, database))
    )
    assert ["channel_id" in partitioning for partitioning in file_shuffles] == [
        True,
        True,
    ]
    assert ["channel_id" in partitioning for partitioning in table_shuffles] == [
        False,
        False,
    ]
    assert describe_table(database, "assignments")["Statistics"].endswith(
        f" {exports.assignments.count()} rows"
    )
    assert len(database.read("assignments").inputFiles()) == 4


def test_table_with_skewed_key_is_not_bucketed(cluster_spark, tmp_path):
    database = create_database(cluster_spark, tmp_path)
    uniform_df = cluster_spark.range(30_000)
    skewed_df = uniform_df.select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("id")
    )
    database.store({"even": uniform_df, "hot": skewed_df}, {"even": "id", "hot": "id"})
    assert [
        describe_table(database, name).get("Num Buckets") for name in ("even", "hot")
    ] == ["32", None]
    assert database.read("hot").count() == 30_000


@pytest.mark.parametrize(
    "write",
    [
        Database.publish,
        lambda database, tables: database.store(tables, {"report": "id"}),
    ],
)
def test_concurrent_reader_sees_consistent_snapshots_without_renames(
    spark, database, write
):
    def publish(*versions):
        for version in versions:
            write(
                database,
                {
                    "report": spark.range(0, 1000, 1, 4).withColumn(
                        "version", F.lit(version)
                    )
                },
            )

    reader = Database(spark.newSession(), database.name, database.folder.path)
    seen_versions = []
    with patch.object(
        Folder, "move_to", side_effect=AssertionError
    ), ThreadPoolExecutor(1) as pool:
        publish(0)
        initial_df = reader.read("report")
        writer = pool.submit(publish, *range(1, 9))
        while not seen_versions or seen_versions[-1] < 8:
            ((version, row_count),) = (
                reader.read("report").groupBy("version").count().collect()
            )
            assert row_count == 1000 and not (writer.done() and writer.exception())
            seen_versions.append(version)
    assert seen_versions == sorted(seen_versions)
    assert to_multiset(initial_df.groupBy("version").count()) == to_multiset(
        [(0, 1000)]
    )


def test_replacing_table_updates_bucketing_schema_and_statistics(spark, database):
    def store_and_describe(df, bucket_keys):
        database.store({"items": df}, bucket_keys)
        assert to_multiset(database.read("items").filter("id = 2")) == to_multiset(
            df.filter("id = 2")
        )
        metadata = describe_table(database, "items")
        return metadata.get("Num Buckets"), metadata["Statistics"].partition(", ")[2]

    assert store_and_describe(spark.range(5), {"items": "id"}) == ("4", "5 rows")
    assert store_and_describe(spark.range(7), {"items": "id"}) == ("4", "7 rows")
    assert store_and_describe(spark.range(9), {}) == (None, "9 rows")
    assert store_and_describe(spark.range(3).withColumn("name", F.lit("a")), {}) == (
        None,
        "3 rows",
    )
    assert get_table_types(database) == {"items": "EXTERNAL"}
    assert len(database.superseded_folders()) == 3


@pytest.mark.parametrize("step", [1, 2, 3])
def test_publish_is_atomic_across_reports_at_any_crash_point(spark, database, step):
    database.publish({"a": spark.range(1), "b": spark.range(1)})
    with stop_at(Database, "_point_view", call=step), pytest.raises(SimulatedCrash):
        database.publish({"a": spark.range(2), "b": spark.range(2)})
    assert sizes(database) == {"a": 1, "b": 1}
    database.publish({"b": spark.range(3)})
    assert sizes(database) == {"a": 1, "b": 3}


def test_view_scans_only_released_version_with_predicate_pushdown(spark, database):
    for row_count in 1, 2:
        database.publish({"a": spark.range(row_count)})
    plan = (
        database.read("a")
        .filter("id = 1")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("FileScan") == 1
        and "EqualTo(id,1)" in plan
        and "ubquery" not in plan
    )


def test_release_diff_and_rollback(spark, database, capsys):
    options = ["--database", database.name, "--output", database.folder.path]
    assert cli.main(["roll-back", *options]) == 1
    database.publish({"a": spark.range(3), "b": spark.range(1), "c": spark.range(7)})
    with pytest.raises(ReleaseError):
        database.changes()
    database.publish(
        {"a": spark.range(1, 5), "b": spark.range(2).withColumn("name", F.lit("x"))}
    )
    assert to_multiset(database.changes()["a"]) == to_multiset(
        [(0, 1, 0), (3, 0, 1), (4, 0, 1)]
    )
    assert cli.main(["changes", *options]) == 0
    assert sorted(capsys.readouterr().out.splitlines()) == [
        "a: 2 rows added, 1 removed",
        "b: 2 rows added, 1 removed",
    ]

    assert cli.main(["roll-back", *options]) == 0
    assert (sizes(database), database.read("b").columns) == (
        {"a": 3, "b": 1, "c": 7},
        ["id"],
    )
    assert database.roll_back().number == 4
    assert sizes(database) == {"a": 4, "b": 2, "c": 7}


def test_report_can_change_schema_and_become_empty(spark, database):
    database.publish({"report": spark.range(3)})
    database.publish({"report": spark.range(0).select(F.lit("a").alias("name"))})
    assert (database.read("report").columns, database.read("report").count()) == (
        ["name"],
        0,
    )


@pytest.mark.parametrize(
    "write", [Database.publish, lambda database, tables: database.store(tables, {})]
)
def test_failed_write_leaves_tables_and_views_unchanged(spark, database, write):
    write(database, {"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(SparkRuntimeException):
        write(
            database,
            {
                "a": spark.range(9),
                "b": spark.range(5).filter(F.assert_true(F.col("id") < 4).isNull()),
            },
        )
    assert {
        name: database.read(name).count() for name in get_table_types(database)
    } == {"a": 1, "b": 2}


def test_refuses_to_overwrite_table_not_created_by_courselens(spark, database):
    database.publish({"report": spark.range(1)})
    spark.range(2).write.saveAsTable(f"{database.name}.users")
    with pytest.raises(ValueError, match="users exists and was not made by courselens"):
        database.store({"users": spark.range(5)}, {})
    assert database.read("users").count() == 2
