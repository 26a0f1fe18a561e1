"""Test scratch storage, keyed tables and publishing, including recovery from interrupted writes."""

from __future__ import annotations

import re
import shutil
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from courselens.storage.folders import Folder
from courselens.storage.keyed_table import KeyedTable
from courselens.storage.publishing import RETIRED_FOLDER, publish
from courselens.storage.scratch import (
    materialize,
    materialize_all,
    scratch_scope,
    get_shared_folder,
)
from tests.support import (
    SimulatedCrash,
    to_multiset,
    get_executed_plan,
    create_df,
    count_scanned_rows,
    stop_at,
)


def test_scratch_results_are_stored_in_shared_folder_until_scope_exits(spark):
    shared_folder = get_shared_folder(spark)
    outer_df = materialize(spark.range(2))
    initial_names = shared_folder.names()
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(spark.range(3)),
            *materialize_all(spark.range(4), spark.range(5)),
        ]
        assert [df.count() for df in scoped_dfs] == [3, 4, 5]
        assert all(
            shared_folder.path in path for df in scoped_dfs for path in df.inputFiles()
        )
    assert shared_folder.names() == initial_names
    assert outer_df.count() == 2


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_shared_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_local_session_without_shared_folder_falls_back_to_warehouse_dir(
    spark, tmp_path
):
    spark_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    session = SimpleNamespace(
        conf=conf, sparkContext=spark_context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert get_shared_folder(session).path == str(tmp_path)


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path / "a table"),
        "key INT, value STRING",
        ["key"],
        ["key"],
        compact_after=5,
    )
    table.create(create_df(spark, [(key, "start") for key in range(6)], table.schema))
    return table


def test_keyed_table_applies_upserts_and_deletes_across_commits_and_compactions(
    spark, table
):
    rng, expected = Random(1), dict.fromkeys(range(6), "start")
    for version in range(1, 12):
        changes = {
            key: rng.choice([None, f"v{version}"]) for key in rng.sample(range(9), 3)
        }
        table.commit(
            create_df(spark, changes.items(), table.schema), deleted=F.isnull("value")
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        if version == 3:
            table.compact()
        for folder in table.superseded_folders():
            shutil.rmtree(folder.removeprefix("file:"))
        assert to_multiset(table.read()) == to_multiset(expected.items())
    lookup_keys_df = spark.range(4).select(F.col("id").cast("int").alias("key"))
    assert to_multiset(table.read(among=lookup_keys_df)) == to_multiset(
        entry for entry in expected.items() if entry[0] < 4
    )
    scanned_versions = {
        re.search(r"(snapshots|changes)/version=\d+", file)[0]
        for file in table.read().inputFiles()
    }
    assert scanned_versions == {
        "snapshots/version=8",
        "changes/version=9",
        "changes/version=10",
        "changes/version=11",
    }


@pytest.mark.parametrize("compacted", [False, True])
def test_key_lookup_prunes_snapshot_partitions(
    spark, cluster_spark, tmp_path, compacted
):
    table, reader = (
        KeyedTable(
            session,
            str(tmp_path),
            "item INT, place INT",
            ["item", "place"],
            found_by=["item"],
        )
        for session in (cluster_spark, spark)
    )
    pairs_df = cluster_spark.range(64_000).select(
        (F.col("id") % 8_000).alias("item"), F.col("id").alias("place")
    )
    table.create(pairs_df.filter("place < 63000"))
    table.commit(pairs_df.filter("place >= 63000"))
    if compacted:
        table.compact()
    # The reader's session uses a different number of shuffle partitions than the writer's.
    for keyed_table in table, reader:
        result_df = keyed_table.read(
            among=keyed_table.spark.range(7_000, 7_001).toDF("item")
        )
        assert to_multiset(result_df) == to_multiset(
            (7_000, place) for place in range(7_000, 64_000, 8_000)
        )
        assert re.search(
            r"PartitionFilters: \[[^]]*dynamicpruningexpression\(bucket#\d+L IN",
            get_executed_plan(result_df),
        )
        assert 0 < count_scanned_rows(result_df, "/snapshots/") < 64_000 / 16


def test_keyed_table_commit_and_create_are_idempotent(spark, table):
    table.commit(create_df(spark, [(0, "first")], table.schema), version=1)
    table.commit(create_df(spark, [(0, "again")], table.schema), version=1)
    table.create(create_df(spark, [(0, "anew")], table.schema))
    assert to_multiset(table.read().filter("key = 0")) == to_multiset([(0, "first")])
    assert to_multiset(table.changes(1)) == to_multiset([(0, "first", False)])


def test_keyed_table_ignores_commit_without_success_marker(spark, table, tmp_path):
    table.commit(create_df(spark, [(0, "lost")], table.schema))
    next(tmp_path.glob("*/changes/*/*/_SUCCESS")).unlink()
    table.commit(create_df(spark, [(1, "kept")], table.schema))
    assert to_multiset(table.read().filter("key < 2")) == to_multiset(
        [(0, "start"), (1, "kept")]
    )


def test_republishing_replaces_and_retires_previous_outputs(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    publish(spark, {"a": spark.range(1), "b": spark.range(2)}, str(tmp_path))
    published = publish(
        spark, {"a": spark.range(3), "b": spark.range(0)}, str(tmp_path)
    )
    assert [df.count() for df in published.values()] == [3, 0]
    assert spark.read.parquet(str(tmp_path / "b")).columns == ["id"]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        RETIRED_FOLDER,
        "a",
        "b",
        "notes.txt",
    ]
    assert sorted(path.name for path in tmp_path.glob(f"{RETIRED_FOLDER}/*/*")) == [
        "a",
        "b",
    ]


def test_failed_write_leaves_all_published_outputs_unchanged(spark, tmp_path):
    publish(spark, {"a": spark.range(1), "b": spark.range(2)}, str(tmp_path))
    failing_df = spark.range(5).filter(F.assert_true(F.col("id") < 4).isNull())
    with pytest.raises(SparkRuntimeException):
        publish(spark, {"a": spark.range(9), "b": failing_df}, str(tmp_path))
    assert [spark.read.parquet(str(tmp_path / name)).count() for name in "ab"] == [1, 2]


def test_orphaned_staging_data_is_never_published(spark, tmp_path):
    spark.range(7).write.parquet(str(tmp_path / "_staging-killed" / "a"))
    assert publish(spark, {"a": spark.range(1)}, str(tmp_path))["a"].count() == 1
    assert sorted(path.name for path in tmp_path.iterdir()) == [RETIRED_FOLDER, "a"]


def test_crash_during_swap_never_mixes_old_and_new_outputs(spark, tmp_path):
    publish(spark, {"a": spark.range(1), "b": spark.range(1)}, str(tmp_path))
    with stop_at(Folder, "move_to", call=4), pytest.raises(SimulatedCrash):
        publish(spark, {"a": spark.range(2), "b": spark.range(2)}, str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == [RETIRED_FOLDER, "a"]
    assert spark.read.parquet(str(tmp_path / "a")).count() == 2
