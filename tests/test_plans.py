"""Tests for physical plans: table scans, column pruning, predicate pushdown and disallowed operators."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from courselens import Catalog, queries
from courselens.operators import joins
from courselens.plans.kinds import get_course_ids, get_channel_items
from courselens.sources.readers import DatabaseSource


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, sample_dir):
    """Return a function that captures a query's intermediate and final plans with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def capture_plans(query):
        with patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as write_spy:
            result_df = query(session, sample_dir)
        return "\n".join(
            map(
                plan_of,
                [*(call.args[0]._df for call in write_spy.call_args_list), result_df],
            )
        )

    return capture_plans


def get_scanned_columns(plan, table):
    scans = re.findall(rf"/{table}\.parquet.*ReadSchema: struct<(.*)>", plan)
    return {field.partition(":")[0] for scan in scans for field in scan.split(",")}


@pytest.mark.parametrize(
    "query",
    [
        queries.trail_catalog,
        queries.trail_assessments,
        queries.course_content_listing,
        queries.course_audit,
        queries.same_name_pairs,
        queries.library_last_publisher,
        queries.workspace_overlap,
    ],
)
def test_no_cross_join_python_worker_or_forced_broadcast(plans, query):
    assert not re.findall("Cartesian|NestedLoop|Python|Broadcast", plans(query))


@pytest.mark.parametrize(
    "query",
    [queries.course_audit, queries.course_audit_repaired, queries.course_curation_run],
)
def test_audit_scans_assignments_twice(plans, query):
    assert len(re.findall(r"/assignments\.parquet.*ReadSchema", plans(query))) == 2


def test_trails_are_joined_to_courses_once(plans):
    assert (
        len(
            re.findall(
                r"SortMergeJoin \[content_id#\d+\], \[content_id#",
                plans(queries.trail_assessments),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.trail_assessments,
        queries.scoped_courses,
        queries.similar_content_courses,
        queries.near_duplicate_names,
    ],
)
def test_bounds_collected_on_write_avoid_key_count_jobs(spark, sample_dir, query):
    with patch.object(joins, "hot_keys", side_effect=AssertionError):
        query(spark, sample_dir)


def test_stale_test_check_prunes_unused_columns(plans):
    plan = plans(queries.stale_test_check)
    assert get_scanned_columns(plan, "channels") == {
        "channel_id",
        "creator_id",
        "created_at",
    }
    assert "content_name" not in get_scanned_columns(plan, "assignments")


def test_shared_content_check_skips_unused_publisher_lookup(plans):
    plan = plans(queries.shared_content_check)
    assert get_scanned_columns(plan, "content_items") == {
        "content_id",
        "origin_channel_id",
    }
    assert not get_scanned_columns(plan, "users")


def test_workspace_filter_is_pushed_down_to_scan(plans):
    assert "PushedFilters: [In(origin_channel_id, [" in plans(queries.workspace_usage)


def test_assignments_bucketed_by_channel_are_joined_without_shuffle(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.sql("CREATE DATABASE bucketed")
    assignments_df = session.read.parquet(f"{sample_dir}/assignments.parquet")
    assignments_df.write.bucketBy(4, "channel_id").saveAsTable("bucketed.assignments")
    catalog = Catalog(DatabaseSource(session, "bucketed"))
    # Only the course ids still need a shuffle.
    assert (
        plan_of(get_channel_items(catalog, get_course_ids(catalog))).count("Exchange")
        == 1
    )


def test_materialized_join_inputs_need_no_key_count_job(spark, sample_dir):
    with patch.object(joins, "hot_keys", side_effect=AssertionError):
        queries.segment_category_coverage(spark, sample_dir)
