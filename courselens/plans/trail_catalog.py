"""Catalog report of the team's learning trails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.lists import tidy_categories
from courselens.functions.markup import clean_html
from courselens.functions.parsing import date_of, id_number, date_desc_sort_key
from courselens.operators.joins import lookup_join
from courselens.operators.ranking import first_per_key
from courselens.plans.kinds import get_trail_ids, get_trail_rows
from courselens.plans.people import UNKNOWN_NAME, with_person_name
from courselens.plans.scope import get_trail_scoping_rows
from courselens.sources.catalog import Catalog

_COLUMNS = (
    "channel_id",
    "trail_number",
    "created_on",
    "last_edited_on",
    "categories",
    "trail_name",
    "description",
    "duration",
    "creator_id",
    "creator_name",
    "editor_id",
    "editor_name",
)


def trail_catalog(catalog: Catalog) -> DataFrame:
    """Return one row per scoped trail with cleaned metadata, creator and last editor, newest first.

    Each of the three sources is reduced to one row per trail first, which avoids join fan-out
    between a trail's content rows and the items created in it.
    """
    trails = get_trail_ids(catalog)
    return (
        _get_metadata(catalog, trails)
        .join(_get_categories(catalog), "channel_id")
        .join(_get_latest_edits(catalog, trails), "channel_id", "left")
        .fillna(UNKNOWN_NAME, ["editor_name"])
        .select(*_COLUMNS)
        .orderBy(F.desc_nulls_last("created_on"), "channel_id")
    )


def _get_categories(catalog: Catalog) -> DataFrame:
    categories = tidy_categories("channel_categories", catalog.settings.category_noise)
    df = get_trail_rows(catalog).select(
        "channel_id", "content_id", categories.alias("categories")
    )
    return first_per_key(df, ["channel_id"], ["content_id", "categories"])


def _get_metadata(catalog: Catalog, trails: DataFrame) -> DataFrame:
    channels = lookup_join(
        get_trail_scoping_rows(catalog), trails, "channel_id", "left_semi"
    )
    df = with_person_name(channels, catalog, "creator_id", "creator_name").select(
        "channel_id",
        id_number("channel_number").alias("trail_number"),
        date_of("created_at").alias("created_on"),
        F.col("channel_name").alias("trail_name"),
        clean_html("description").alias("description"),
        "duration",
        id_number("creator_id").alias("creator_id"),
        F.coalesce("creator_name", F.lit(UNKNOWN_NAME)).alias("creator_name"),
    )
    return first_per_key(df, ["channel_id"], df.columns[1:])


def _get_latest_edits(catalog: Catalog, trails: DataFrame) -> DataFrame:
    """Return the date and publisher of the latest version among the items created in each trail."""
    edits = catalog.content_items.groupBy(
        F.col("origin_channel_id").alias("channel_id"), "publisher_username"
    ).agg(F.max(date_of("last_version_at")).alias("last_edited_on"))
    edits = lookup_join(edits, trails, "channel_id", "left_semi")
    df = with_person_name(edits, catalog, "publisher_username", "editor_name").select(
        "channel_id",
        "last_edited_on",
        id_number("publisher_username").alias("editor_id"),
        F.coalesce("editor_name", F.lit(UNKNOWN_NAME)).alias("editor_name"),
    )
    return first_per_key(
        df,
        ["channel_id"],
        [date_desc_sort_key("last_edited_on"), "editor_id", "editor_name"],
    )
