"""Approximate metrics from mergeable sketches, accepting a bounded error to avoid a large shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.parsing import age_in_days, date_of
from courselens.functions.text import is_missing
from courselens.plans.audiences import get_channel_segments
from courselens.plans.library import library_items
from courselens.sources.catalog import Catalog

# 2**14 HyperLogLog registers have a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of each quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_PERCENTILES = (50, 90, 99)

# Sketches of the input partitions are merged in this many groups before the final merge.
_MERGE_GROUPS = 256


def estimate_segment_learners(catalog: Catalog) -> DataFrame:
    """Estimate the distinct learners certified in each segment's channels, per year and overall (null year).

    Certificates are pre-aggregated into one sketch per channel and year before the segment join, so
    even a very popular course contributes only one row per year.
    """
    learner_sketches = (
        catalog.certificates.withColumn("issued_year", F.year(date_of("issued_at")))
        .filter(F.isnotnull("issued_year") & ~is_missing("user_id"))
        .groupBy("channel_id", "issued_year")
        .agg(F.hll_sketch_agg("user_id", _HLL_BITS).alias("sketch"))
    )
    return (
        learner_sketches.join(get_channel_segments(catalog), "channel_id")
        .groupBy("segment", "issued_year")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .groupingSets(
            [["segment", "issued_year"], ["segment"]], "segment", "issued_year"
        )
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("learners"))
    )


def estimate_content_age_quantiles(catalog: Catalog) -> DataFrame:
    """Estimate percentiles of item age (days since the last version) for each workspace."""
    age = age_in_days(date_of("last_version_at"), catalog.settings.audit_date)
    quantiles = F.percentile_approx(
        "age", [percentile / 100 for percentile in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        library_items(catalog)
        .select(F.col("origin_channel_id").alias("workspace_id"), age.alias("age"))
        .dropna()
        .groupBy("workspace_id")
        .agg(
            F.count("*").alias("item_rows"),
            *(
                quantiles[index].alias(f"age_p{percentile}")
                for index, percentile in enumerate(_PERCENTILES)
            ),
        )
    )


def estimate_content_heavy_hitters(
    catalog: Catalog, min_share: float = 0.002
) -> DataFrame:
    """Return every item with at least ``min_share`` of all placements, and none with less than half that share.

    A single scan builds frequent-item sketches without shuffling input rows. They track enough items to keep
    the error below a quarter of ``min_share``, so the cutoff is three quarters of ``min_share``.
    """
    max_items_tracked = math.ceil(16 / min_share)
    k = math.ceil(2 / min_share)
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k))
    return (
        catalog.assignments.filter(F.isnotnull("content_id"))
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("content_id"), F.lit(max_items_tracked)
            ).alias("sketch"),
            F.count("*").alias("all_rows"),
        )
        # Group by a constant so that empty input produces no rows; a global aggregate would fail on it.
        .groupBy(F.lit(True))
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
            ).alias("sketch"),
            F.sum("all_rows").alias("all_rows"),
        )
        .select(F.inline(top_items), "all_rows")
        .filter(F.col("count") >= 0.75 * min_share * F.col("all_rows"))
        .select(F.col("item").alias("content_id"), F.col("count").alias("placed_rows"))
    )
