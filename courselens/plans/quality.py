"""Data quality checks for export defects that silently drop, duplicate or mislabel rows in the reports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.functions.text import is_blank, is_missing, is_word, name_key, unquote
from courselens.operators.joins import lookup_join
from courselens.plans.kinds import (
    classify_channels,
    get_external_ids,
    kind_count_aggregates,
)
from courselens.plans.people import with_person_name
from courselens.sources.catalog import Catalog
from courselens.sources.schemas import EXPORT_SCHEMAS

# Maps each foreign key column to the column it references.
FOREIGN_KEYS = {
    "assignments.channel_id": "channels.channel_id",
    "visibility.channel_id": "channels.channel_id",
    "certificates.channel_id": "channels.channel_id",
    "content_items.origin_channel_id": "channels.channel_id",
    "assignments.content_id": "content_items.content_id",
    "channels.creator_id": "users.external_id",
    "content_items.publisher_username": "users.username",
}

# Lookup keys that the reports assume are unique.
LOOKUP_KEYS = (
    "channels.channel_id",
    "content_items.content_id",
    "visibility.channel_id",
    "users.external_id",
    "users.username",
)


def profile_columns(catalog: Catalog) -> DataFrame:
    """Profile each export column for nulls, blanks and literal ``NULL`` strings, in one scan per table."""

    def build_column_stats(column: str) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_rows"),
            F.count_if(is_blank(column)).alias("blank_rows"),
            F.count_if(is_word(column, "NULL")).alias("null_text_rows"),
            F.max(F.length(column)).alias("max_length"),
        )

    return _union(
        catalog.table(table)
        .agg(F.array(*map(build_column_stats, schema.names)).alias("columns"))
        .select(F.lit(table).alias("table_name"), F.inline("columns"))
        for table, schema in EXPORT_SCHEMAS.items()
    )


def find_broken_references(catalog: Catalog) -> DataFrame:
    """Find orphaned :data:`FOREIGN_KEYS` values and their row counts, ignoring missing values."""

    def select_values(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        return catalog.table(table).select(F.col(column).alias("broken_value"))

    def find_orphans(source: str, target: str) -> DataFrame:
        counts = (
            select_values(source)
            .groupBy("broken_value")
            .agg(F.count("*").alias("row_count"))
        )
        unmatched = lookup_join(
            counts, select_values(target).distinct(), "broken_value", "left_anti"
        )
        return unmatched.filter(~is_missing("broken_value")).select(
            F.lit(source).alias("source_column"), "*"
        )

    return _union(
        find_orphans(source, target) for source, target in FOREIGN_KEYS.items()
    )


def find_key_conflicts(catalog: Catalog) -> DataFrame:
    """Find duplicate :data:`LOOKUP_KEYS` values: exact duplicates if ``distinct_rows`` is 1, otherwise conflicts."""

    def find_duplicates(qualified_column: str) -> DataFrame:
        table, key = qualified_column.split(".")
        df = catalog.table(table)
        # Find duplicates on the key alone first, so that only those rows are compared on all columns.
        duplicate_keys = df.groupBy(key).count().filter(F.col("count") > 1)
        row_counts = (
            lookup_join(df, duplicate_keys, key, "left_semi")
            .groupBy(df.columns)
            .count()
        )
        return row_counts.groupBy(
            F.lit(qualified_column).alias("key_column"), F.col(key).alias("key_value")
        ).agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))

    return _union(map(find_duplicates, LOOKUP_KEYS))


def find_external_id_conflicts(catalog: Catalog) -> DataFrame:
    """Find external ids shared by multiple channels. Such courses are credited with each other's assessments.

    This includes blank ids and the literal string ``NULL``. Only a true null never matches.
    """
    external_ids = get_external_ids(catalog.assignments).filter(
        F.isnotnull("external_id")
    )
    return (
        lookup_join(external_ids, classify_channels(catalog), "channel_id")
        .groupBy("external_id")
        .agg(F.count("*").alias("channel_count"), *kind_count_aggregates())
        .filter(F.col("channel_count") > 1)
    )


def find_stale_content_names(catalog: Catalog) -> DataFrame:
    """Find items placed under a name not in their ``content_items`` rows, which misleads name-based rules."""

    def normalize_name(column: str) -> Column:
        return name_key(unquote(unquote(column), '"')).alias("name_key")

    item_names = catalog.content_items.select("content_id", "name").dropna()
    current_names = item_names.select(
        "content_id", normalize_name("name"), F.lit(True).alias("is_current")
    ).distinct()
    placements = catalog.assignments.select(
        "content_id", normalize_name("content_name"), "channel_id"
    )
    is_stale = F.isnull("is_current")
    return (
        lookup_join(placements, current_names, ["content_id", "name_key"], "left")
        .groupBy("content_id")
        .agg(
            F.count_if(is_stale).alias("stale_rows"),
            F.count_distinct(F.when(is_stale, F.col("channel_id"))).alias(
                "stale_channels"
            ),
            F.count("*").alias("placed_rows"),
        )
        .filter(F.col("stale_rows") > 0)
        .join(
            item_names.groupBy("content_id").agg(F.min("name").alias("item_name")),
            "content_id",
        )
        .select(
            "content_id", "item_name", "stale_rows", "stale_channels", "placed_rows"
        )
    )


def resolve_publishers(catalog: Catalog) -> DataFrame:
    """Compare publisher names resolved by staff number (as in the trail catalog) and by username (as in the audit)."""
    join_key = "publisher_username"
    items_with_publisher = catalog.content_items.filter(~is_missing(join_key))
    publishers = items_with_publisher.groupBy(join_key).agg(
        F.count("*").alias("item_rows")
    )
    publishers = with_person_name(publishers, catalog, join_key, "name_by_id")
    publishers = with_person_name(
        publishers, catalog, join_key, "name_by_username", known_by="username"
    )
    name_by_id = F.col("name_by_id")
    name_by_username = F.col("name_by_username")
    return publishers.withColumn(
        "status",
        F.when(name_by_id.isNull() & name_by_username.isNull(), "unknown")
        .when(name_by_username.isNull(), "id_only")
        .when(name_by_id.isNull(), "username_only")
        .when(name_by_id == name_by_username, "agree")
        .otherwise("conflict"),
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
