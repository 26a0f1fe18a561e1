"""Reports on teaching content shared between courses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.operators.graphs import cluster_by_shared_keys
from courselens.operators.itemsets import find_frequent_itemsets
from courselens.operators.joins import lookup_join
from courselens.plans.kinds import get_course_ids, get_teaching_items
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import materialize


def content_sharing_groups(catalog: Catalog) -> DataFrame:
    """Assign every course to its connected component, where shared teaching items link courses."""
    courses = get_course_ids(catalog)
    components = materialize(
        cluster_by_shared_keys(
            materialize(get_teaching_items(catalog, courses)),
            "channel_id",
            "content_id",
        )
    )
    component_stats = components.groupBy("component").agg(
        F.min("channel_id").alias("lowest"), F.count("*").alias("size")
    )
    return courses.join(
        lookup_join(components, component_stats, "component"), "channel_id", "left"
    ).select(
        "channel_id",
        F.coalesce("lowest", "channel_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def find_content_bundles(catalog: Catalog, min_courses: int = 5) -> DataFrame:
    """Find the pairs and triples of teaching items that co-occur in at least ``min_courses`` courses."""
    items = materialize(get_teaching_items(catalog, get_course_ids(catalog)))
    return find_frequent_itemsets(
        items, "channel_id", "content_id", min_courses
    ).select(
        *(F.get("items", index).alias(f"item_{index + 1}") for index in range(3)),
        F.col("support").alias("courses"),
    )
