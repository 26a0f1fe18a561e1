"""Lineage and content drift between classes and the master channels they were copied from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.text import is_missing, unquote
from courselens.operators.graphs import find_roots
from courselens.operators.joins import lookup_join, spread_join, materialize_and_join
from courselens.operators.sets import compute_set_fingerprints
from courselens.plans.kinds import (
    get_class_rows,
    get_external_ids,
    get_channel_items,
    is_class_row,
    get_placement_rows,
)
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import materialize

_PAIR_COLUMNS = ["class_id", "master_id"]


def compute_class_content_drift(catalog: Catalog) -> DataFrame:
    """Count the items each class kept, added and dropped relative to its direct master.

    Fingerprints identify the classes that are still exact copies. Only the rest are compared item by item.
    """
    pairs = _get_class_master_pairs(catalog)
    channel_ids = pairs.select(
        F.explode(F.array(*_PAIR_COLUMNS)).alias("channel_id")
    ).distinct()
    fingerprints = compute_set_fingerprints(
        get_channel_items(catalog, channel_ids), "channel_id", "content_id"
    )
    for side in ("class", "master"):
        pairs = lookup_join(
            pairs,
            fingerprints.toDF(f"{side}_id", f"{side}_set", f"{side}_items"),
            f"{side}_id",
            "left",
        )
    is_copy = F.col("class_set") == F.col("master_set")
    pairs = materialize(
        pairs.select(
            *_PAIR_COLUMNS, "class_items", "master_items", is_copy.alias("is_copy")
        ).fillna(0)
    )

    common_count = F.when(F.col("is_copy"), F.col("class_items")).otherwise(
        F.zeroifnull("common_items")
    )
    return pairs.join(
        _find_common_items(catalog, pairs.filter(~F.col("is_copy"))),
        _PAIR_COLUMNS,
        "left",
    ).select(
        *_PAIR_COLUMNS,
        common_count.alias("kept_items"),
        (F.col("class_items") - common_count).alias("added_items"),
        (F.col("master_items") - common_count).alias("dropped_items"),
    )


def find_class_master_roots(catalog: Catalog) -> DataFrame:
    """Resolve each class to the root external id of its copy lineage, or null if the lineage has a cycle."""
    external_id = unquote("channel_external_id")
    parent_edges = (
        catalog.assignments.filter(is_class_row() & ~is_missing(external_id))
        .select(
            external_id.alias("node"), unquote("master_external_id").alias("parent")
        )
        .distinct()
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    known_ids = catalog.assignments.select(
        external_id.alias("root"), F.lit(True).alias("is_known")
    ).distinct()
    status = (
        F.when(F.isnull("root"), "loop")
        .when(F.col("is_known"), "resolved")
        .otherwise("lost")
    )
    return lookup_join(find_roots(parent_edges), known_ids, "root", "left").select(
        F.col("node").alias("class_external_id"),
        F.col("root").alias("root_external_id"),
        "depth",
        status.alias("status"),
    )


def _get_class_master_pairs(catalog: Catalog) -> DataFrame:
    classes = get_external_ids(
        get_class_rows(catalog), "master_external_id"
    ).withColumnRenamed("channel_id", "class_id")
    masters = get_external_ids(get_placement_rows(catalog)).withColumnRenamed(
        "channel_id", "master_id"
    )
    pairs = materialize_and_join(classes, masters, "external_id").select(_PAIR_COLUMNS)
    return pairs.filter(F.col("class_id") != F.col("master_id")).distinct()


def _find_common_items(catalog: Catalog, pairs: DataFrame) -> DataFrame:
    """Count the items shared by each class and master pair.

    The smaller channel's items are looked up in the larger one, so a large master is read only once.
    """
    class_is_smaller = F.col("class_items") <= F.col("master_items")
    probes = pairs.select(
        *_PAIR_COLUMNS,
        F.when(class_is_smaller, F.col("class_id"))
        .otherwise(F.col("master_id"))
        .alias("channel_id"),
        F.when(class_is_smaller, F.col("master_id"))
        .otherwise(F.col("class_id"))
        .alias("larger"),
    )
    channel_ids = pairs.select(
        F.explode(F.array(*_PAIR_COLUMNS)).alias("channel_id")
    ).distinct()
    channel_items = materialize(get_channel_items(catalog, channel_ids))
    return (
        spread_join(probes, channel_items, "channel_id")
        .join(
            channel_items.withColumnRenamed("channel_id", "larger"),
            ["larger", "content_id"],
        )
        .groupBy(_PAIR_COLUMNS)
        .agg(F.count("*").alias("common_items"))
    )
