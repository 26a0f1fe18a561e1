"""Content library items and their placements in channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.functions.parsing import date_of, date_desc_sort_key
from courselens.functions.text import is_blank, is_one_of, is_word, starts_with, unquote
from courselens.operators.joins import multiset_join, lookup_join
from courselens.plans.people import with_person_name
from courselens.sources.catalog import Catalog


def is_library_item(catalog: Catalog) -> Column:
    """Whether an item row was created in one of the library's workspaces."""
    return is_one_of(
        "origin_channel_id", (workspace.channel_id for workspace in catalog.workspaces)
    )


def is_unpublished() -> Column:
    """Whether an item row is explicitly marked as unpublished. A missing value does not count."""
    return is_word("is_published", "false")


def is_survey(catalog: Catalog) -> Column:
    """Whether the ``content_name`` of an ``assignments`` row starts with the survey marker."""
    return starts_with(unquote("content_name"), catalog.settings.survey_marker)


def is_survey_template(catalog: Catalog) -> Column:
    """Whether a row's ``content_id`` refers to a survey template, which should have been cloned."""
    return is_one_of(
        "content_id", (template.content_id for template in catalog.survey_templates)
    )


def library_items(catalog: Catalog) -> DataFrame:
    """Return the library's ``content_items`` rows, including duplicates."""
    return catalog.content_items.filter(is_library_item(catalog))


def build_library_index(catalog: Catalog, items: DataFrame | None = None) -> DataFrame:
    """Return one row per library ``content_id`` in ``items``, which defaults to the ``content_items`` export.

    ``item_rows`` counts the item's library rows, and ``is_draft`` is true if any of them is unpublished.
    """
    items = catalog.content_items if items is None else items
    return (
        items.filter(is_library_item(catalog) & F.isnotnull("content_id"))
        .groupBy("content_id")
        .agg(
            F.count("*").alias("item_rows"),
            (F.count_if(is_unpublished()) > 0).alias("is_draft"),
        )
    )


def get_publications(catalog: Catalog, items: DataFrame) -> DataFrame:
    """Return ``content_id`` and a ``publication`` struct for the ``items`` whose publisher is a known username.

    The struct sorts by version date (latest first, nulls last), then by ``publisher_name``, so its
    minimum is the latest version.
    """
    items_with_publisher = items.filter(~is_blank("publisher_username"))
    enriched = with_person_name(
        items_with_publisher,
        catalog,
        "publisher_username",
        "publisher_name",
        known_by="username",
    )
    publication = F.struct(
        date_desc_sort_key(date_of("last_version_at")).alias("recency"),
        "publisher_name",
    )
    return enriched.filter(F.isnotnull("publisher_name")).select(
        "content_id", publication.alias("publication")
    )


def count_placements(placements: DataFrame, courses: DataFrame) -> DataFrame:
    """Count placements as ``placed_rows`` per channel in ``courses`` and non-null content id."""
    valid_placements = placements.select("channel_id", "content_id").filter(
        F.isnotnull("content_id")
    )
    return (
        lookup_join(valid_placements, courses.select("channel_id"), "channel_id")
        .groupBy("channel_id", "content_id")
        .agg(F.count("*").alias("placed_rows"))
    )


def get_course_library_items(catalog: Catalog, courses: DataFrame) -> DataFrame:
    """Return one row per channel in ``courses`` and library item it contains.

    ``placements`` is the number of ``assignments`` rows times the number of item rows. When ``is_draft``
    is true, ``publication`` is the minimum :func:`get_publications` value over the item's unpublished rows.
    """
    course_items = join_library(catalog, count_placements(catalog.assignments, courses))
    return course_items.select(
        "channel_id", "content_id", "placements", "is_draft", "publication"
    )


def join_library(
    catalog: Catalog, course_items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join :func:`count_placements` output to the library. See :func:`get_course_library_items` for the columns."""
    drafts = get_publications(catalog, library_items(catalog).filter(is_unpublished()))
    latest_drafts = drafts.groupBy("content_id").agg(
        F.min("publication").alias("publication")
    )
    library = build_library_index(catalog).join(latest_drafts, "content_id", "left")
    course_items = lookup_join(course_items, library, "content_id", how)
    return course_items.withColumn(
        "placements", F.col("placed_rows") * F.col("item_rows")
    ).drop("placed_rows", "item_rows")


def get_library_placements(catalog: Catalog) -> DataFrame:
    """Left join library items to their placements. An unplaced item has a null channel."""
    items = library_items(catalog).select(
        "content_id", "is_published", "publisher_username"
    )
    placements = catalog.assignments.select("content_id", "channel_id", "channel_name")
    joined = multiset_join(items, placements, "content_id", keep_unmatched=True)
    return joined.select(*placements.columns, *items.columns[1:])


def get_survey_placements(catalog: Catalog) -> DataFrame:
    """Return the placements, across all channels, whose content name starts with the survey marker."""
    surveys = catalog.assignments.filter(is_survey(catalog))
    return surveys.select(
        "content_id", unquote("content_name").alias("content_name"), "channel_id"
    )
