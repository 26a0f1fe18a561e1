"""Tests for the correctness and skew handling of joins, rankings and running aggregates."""

from __future__ import annotations

from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from courselens.operators import joins
from courselens.operators.copies import replicate_rows
from courselens.operators.key_bounds import (
    KeyCountBound,
    materialize_with_bounds,
    sketch_bound_metric,
    column_bound_metric,
)
from courselens.operators.ranking import first_per_key, last_per_key, top_n_per_key
from courselens.operators.sequences import RangePartitionedRows
from courselens.storage.scratch import materialize
from tests.support import (
    to_multiset,
    get_executed_plan,
    create_df,
    count_spark_jobs,
    max_task_row_fraction,
)


def create_skewed_df(spark):
    """Create 30,000 rows with keys 0 to 999, where key 0 holds a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    return spark.range(30_000, numPartitions=8).select(
        key, F.md5(F.col("id").cast("string")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_with_aggregated_table_splits_hot_key(cluster_spark, how):
    skewed_df = create_skewed_df(cluster_spark)
    lookup_df = (
        cluster_spark.range(2_000).groupBy((F.col("id") % 500).alias("key")).count()
    )
    joined_df = (
        joins.lookup_join(skewed_df, lookup_df, "key", how)
        .groupBy("key")
        .agg(F.max(F.struct("*")))
    )
    assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.count() == (1000 if how == "left" else 500)


def test_left_join_splits_hot_key_on_right_side(cluster_spark):
    left_df = (
        cluster_spark.range(500, -1, -1)
        .union(cluster_spark.range(5_000, 5_003))
        .toDF("key")
    )
    joined_df = joins.multiset_join(
        left_df, create_skewed_df(cluster_spark), "key", keep_unmatched=True
    )
    assert max_task_row_fraction(joined_df) < 0.35
    assert to_multiset(joined_df) == to_multiset(
        left_df.join(create_skewed_df(cluster_spark), "key", "left")
    )


@pytest.mark.parametrize("left_values, right_values", [(1, 1), (1, 300), (300, 300)])
def test_multiset_join_distributes_single_key_regardless_of_duplicates(
    cluster_spark, left_values, right_values
):
    left_df, right_df = (
        cluster_spark.range(300).select(
            (F.col("id") % 1).alias("key"), (F.col("id") % cardinality).alias(name)
        )
        for name, cardinality in (("x", left_values), ("y", right_values))
    )
    joined_df = joins.multiset_join(left_df, right_df, "key")
    assert max_task_row_fraction(joined_df) < 0.25
    assert to_multiset(joined_df.groupBy("x").count()) == to_multiset(
        (x, 90_000 // left_values) for x in range(left_values)
    )


def test_spread_join_matches_plain_join(any_spark):
    rng = Random(1)
    keys = ["hot"] * 5 + ["warm"] * 2 + [None, "a", "b", "c"]
    left, right = (
        [(rng.choice(keys), rng.randrange(20)) for _ in range(size)]
        for size in (90, 30)
    )
    input_dfs = create_df(any_spark, left, "key STRING, x INT"), create_df(
        any_spark, right, "key STRING, y INT"
    )
    joined_df = joins.spread_join(*input_dfs, "key")
    assert to_multiset(joined_df) == to_multiset(
        (key, x, y)
        for key, x in left
        for right_key, y in right
        if key and key == right_key
    )


@pytest.mark.parametrize("left_rows, right_rows", [(100, 100), (1, 5000), (5000, 1)])
def test_spread_join_distributes_single_key_across_tasks(
    hot_spark, left_rows, right_rows
):
    left_df, right_df = (
        hot_spark.range(size).withColumn("key", F.col("id") % 1)
        for size in (left_rows, right_rows)
    )
    assert (
        max_task_row_fraction(
            joins.spread_join(left_df, right_df.withColumnRenamed("id", "other"), "key")
        )
        < 0.5
    )


def test_detects_all_hot_keys(hot_spark):
    df = create_df(
        hot_spark,
        [(size,) for size in range(8) for _ in range(size)] + [(None,)] * 9,
        "key INT",
    )
    assert to_multiset(joins.hot_keys(df, df, "key")) == to_multiset(
        (size, size, size) for size in range(3, 8)
    )
    many_keys_df = hot_spark.range(36_000).select((F.col("id") % 12_000).alias("key"))
    assert joins.hot_keys(many_keys_df, many_keys_df, "key").count() == 12_000
    assert joins.hot_keys(df.filter("key < 3"), df.filter("key < 7"), "key") is None


def test_unmatched_key_is_hot_when_row_count_exceeds_threshold(hot_spark):
    left_df = create_df(hot_spark, [(1,)], "key INT")
    right_df = create_df(hot_spark, [(2,)] * 7, "key INT")
    assert to_multiset(joins.hot_keys(left_df, right_df, "key")) == to_multiset(
        [(2, 1, 7)]
    )


def test_bounds_add_no_jobs_and_avoid_key_count_job(spark):
    df = create_skewed_df(spark).filter("key > 0")
    assert count_spark_jobs(
        materialize_with_bounds, df, sketch_bound_metric("key")
    ) == count_spark_jobs(materialize, df)
    left_df, bound = materialize_with_bounds(df, sketch_bound_metric("key"))
    right_df = left_df.withColumnRenamed("value", "other")
    assert (
        count_spark_jobs(joins.spread_join, left_df, right_df, "key", (bound, bound))
        == 0
    )
    assert count_spark_jobs(joins.spread_join, left_df, right_df, "key") > 0
    assert (
        joins.spread_join(left_df, right_df, "key", (bound, bound)).count()
        == 999 * 20 * 20
    )


def test_spread_join_splits_hot_key_when_bounds_cannot_rule_out_skew(cluster_spark):
    left_df, left_bound = materialize_with_bounds(
        create_skewed_df(cluster_spark), sketch_bound_metric("key")
    )
    uniform_df = cluster_spark.range(3000).select(
        "id", (F.col("id") % 1000).alias("key"), F.lit(3).alias("rows")
    )
    right_df, right_bound = materialize_with_bounds(
        uniform_df, column_bound_metric("rows")
    )
    assert (
        max_task_row_fraction(
            joins.spread_join(left_df, right_df, "key", (left_bound, right_bound))
        )
        < 0.15
    )


def test_bounds_never_underestimate_and_distinguish_hot_keys_per_side(spark):
    df = create_skewed_df(spark).withColumns(
        {"shifted": F.col("key") + 1, "nulled": F.nullif("key", F.lit(0))}
    )
    metrics = (
        sketch_bound_metric("key"),
        sketch_bound_metric("shifted"),
        sketch_bound_metric("nulled"),
        sketch_bound_metric("key", where=F.col("key") > 0),
    )
    _, hot_bound, shifted_bound, nulled_bound, filtered_bound = materialize_with_bounds(
        df, *metrics
    )
    assert 10_020**2 <= hot_bound.most_pairs(hot_bound) < 1.1 * 10_020**2
    assert 10_020 * 20 <= hot_bound.most_pairs(shifted_bound) < 10_020 * 100
    assert 20**2 <= nulled_bound.most_pairs(filtered_bound) <= 80**2
    assert (hot_bound + hot_bound).fanned_out(KeyCountBound(5)).most_pairs(
        KeyCountBound(0)
    ) >= 2 * 10_020 * 5


@pytest.mark.parametrize(
    "condition", ["false", "id < 0", "id IN (SELECT -1 - id FROM range(3))"]
)
def test_computes_bounds_for_empty_table(spark, condition):
    materialized_df, *bounds = materialize_with_bounds(
        spark.range(9).distinct().filter(condition),
        sketch_bound_metric("id"),
        column_bound_metric("id"),
    )
    assert materialized_df.isEmpty() and KeyCountBound.most_pairs(*bounds) == 1


def test_generates_ordered_pairs_within_each_group(any_spark):
    unpaired_rows = [("b", 9), ("a", None), (None, 1), (None, 2)]
    df = create_df(
        any_spark, [("a", n) for n in range(5)] + unpaired_rows, "key STRING, n INT"
    )
    assert to_multiset(joins.generate_ordered_pairs(df, "key", "n")) == to_multiset(
        ("a", *pair) for pair in combinations(range(5), 2)
    )


def test_replicate_rows_numbers_every_copy(any_spark):
    counts = {"a": 1, "b": 6, "c": 7, "d": 12, None: 100}
    replicated_df = replicate_rows(
        create_df(any_spark, counts.items(), "name STRING, copies BIGINT"), "copies"
    )
    assert to_multiset(replicated_df) == to_multiset(
        (name, n + 1) for name, copies in counts.items() for n in range(copies)
    )


def test_replicate_rows_distributes_large_copy_count_across_tasks(hot_spark):
    assert (
        max_task_row_fraction(
            replicate_rows(create_df(hot_spark, [(6000,)], "copies BIGINT"), "copies")
        )
        < 0.5
    )


def test_selects_first_last_and_top_n_rows_per_key(spark):
    df = create_df(
        spark,
        [("a", 2), ("a", None), ("a", 1), (None, 5), (None, 4)],
        "key STRING, n INT",
    )
    assert to_multiset(first_per_key(df, ["key"], ["n"])) == to_multiset(
        [("a", None), (None, 4)]
    )
    assert to_multiset(last_per_key(df, ["key"], ["n"])) == to_multiset(
        [("a", 2), (None, 5)]
    )
    top_df = top_n_per_key(df, ["key"], [F.desc("n")], 2, "rank")
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert to_multiset(top_df) == to_multiset(
        [("a", 2, 1), ("a", 1, 2), (None, 5, 1), (None, 4, 2)]
    )


def test_split_hot_key_is_partially_aggregated_before_shuffle(cluster_spark):
    joined_df = joins.lookup_join(
        create_skewed_df(cluster_spark),
        cluster_spark.range(1000).toDF("key").distinct(),
        "key",
    )
    plan = get_executed_plan(first_per_key(joined_df, ["key"], ["value"]))
    assert plan.index("Exchange") < plan.index("partial_min") < plan.index("skew=true")


def test_running_aggregates_span_range_partitions_of_hot_key(hot_spark):
    rng = Random(2)
    sizes = {"a": 3, "hot": 200, "z": 1}
    values_by_key = {
        key: [rng.choice([None, None, n]) for n in range(size)]
        for key, size in sizes.items()
    }
    values_by_key["sparse"] = [7] + [None] * 200
    rows = [
        (key, -index, value)
        for key, values in values_by_key.items()
        for index, value in enumerate(values)
    ]
    partitioned = RangePartitionedRows.of(
        create_df(hot_spark, rows, "key STRING, at INT, value INT"),
        "key",
        [F.desc("at")],
    )
    assert (
        partitioned.sliced.filter("key = 'hot'").select("_slice").distinct().count() > 1
    )

    expected = []
    for key, values in values_by_key.items():
        running_sums = accumulate((value or 0 for value in values), initial=0)
        forward_filled = accumulate(
            values, lambda last, value: last if value is None else value
        )
        expected += [
            (key, -index, *row)
            for index, row in enumerate(
                zip(values, running_sums, [None, *forward_filled])
            )
        ]
    result = partitioned.with_sum_before("sum", F.col("value")).with_max_before(
        "max", F.col("value")
    )
    assert to_multiset(result.rows) == to_multiset(expected)
