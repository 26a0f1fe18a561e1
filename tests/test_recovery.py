"""Tests that query results can be recomputed after executor loss."""

from __future__ import annotations

import pytest

from courselens import queries
from tests.support import to_multiset, run_spec_query


@pytest.mark.parametrize(
    "name", ["trail_assessments", "content_reuse", "content_sharing_groups"]
)
def test_result_is_unchanged_after_losing_all_shuffle_output(
    hot_spark, messy_dir, name
):
    result_df = getattr(queries, name)(hot_spark, messy_dir)
    result_df.collect()
    spark_env = hot_spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(result_df) == to_multiset(run_spec_query(messy_dir, name))
