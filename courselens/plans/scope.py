"""Identify the trails and courses that belong to the team, referred to as "scoped".

A trail is scoped if a team member created it or no creator was recorded. A course without a
recorded creator must also be visible to the team's audience. Neither ``channels`` nor
``visibility`` has a uniqueness constraint, so a channel can be scoped multiple times.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.functions.lists import entries_of, tidy_segments
from courselens.functions.text import (
    Text,
    ends_like,
    is_blank,
    is_one_of,
    is_word,
    unquote,
)
from courselens.operators.joins import multiset_join, lookup_join
from courselens.plans.kinds import (
    classify_channels,
    get_course_ids,
    get_course_rows,
    get_trail_ids,
    get_trail_rows,
)
from courselens.sources.catalog import Catalog


def get_trail_scoping_rows(catalog: Catalog) -> DataFrame:
    """Return the ``channels`` rows that meet the trail scope criteria."""
    return catalog.channels.filter(
        F.isnotnull("channel_id")
        & (_is_created_by_team(catalog) | is_blank("creator_id"))
    )


def get_course_scoping_rows(catalog: Catalog) -> DataFrame:
    """Return the ``channels`` rows that meet the course scope criteria.

    Adds ``audiences``, the number of qualifying ``visibility`` rows (1 for a team member's channel
    with none), and ``segments``, the minimum of their normalized segment lists, nulls first.
    ``visibility`` is pre-aggregated to avoid join fan-out from duplicate keys in both tables.
    """
    # Wrap the list in a struct so that nulls sort first instead of being skipped by `min`.
    audience = F.struct(tidy_segments("profile_ids").alias("segments"))
    is_team_visible = _is_team_audience(catalog, "profile_ids")
    visibility = catalog.visibility.groupBy("channel_id").agg(
        F.count("*").alias("all_audiences"),
        F.count_if(is_team_visible).alias("team_audiences"),
        F.min(audience).alias("lowest"),
        F.min(F.when(is_team_visible, audience)).alias("lowest_for_team"),
    )
    is_team_created = _is_created_by_team(catalog)
    audience_count = F.when(
        is_team_created, F.coalesce("all_audiences", F.lit(1))
    ).otherwise(F.col("team_audiences"))
    segments = F.when(is_team_created, F.col("lowest.segments")).otherwise(
        F.col("lowest_for_team.segments")
    )
    return (
        lookup_join(get_trail_scoping_rows(catalog), visibility, "channel_id", "left")
        .select(
            *catalog.channels.columns,
            audience_count.alias("audiences"),
            segments.alias("segments"),
        )
        .filter(F.col("audiences") > 0)
    )


def get_trail_scope(catalog: Catalog) -> DataFrame:
    """Return ``times_scoped`` for each channel, of any kind, that meets the trail scope criteria."""
    return (
        get_trail_scoping_rows(catalog)
        .groupBy("channel_id")
        .agg(F.count("*").alias("times_scoped"))
    )


def get_course_scope(catalog: Catalog) -> DataFrame:
    """Return ``times_scoped`` for each channel, of any kind, that meets the course scope criteria."""
    return (
        get_course_scoping_rows(catalog)
        .groupBy("channel_id")
        .agg(F.sum("audiences").alias("times_scoped"))
    )


def get_scoped_trail_ids(catalog: Catalog) -> DataFrame:
    """Return the ``channel_id`` of each of the team's trails."""
    return (
        get_trail_ids(catalog)
        .join(get_trail_scope(catalog), "channel_id")
        .select("channel_id")
    )


def get_scoped_course_ids(catalog: Catalog) -> DataFrame:
    """Return the ``channel_id`` of each of the team's courses."""
    return (
        get_course_ids(catalog)
        .join(get_course_scope(catalog), "channel_id")
        .select("channel_id")
    )


def get_scoped_trail_rows(catalog: Catalog) -> DataFrame:
    """Return each row of the team's trails once, with its channel's ``times_scoped``."""
    return lookup_join(get_trail_rows(catalog), get_trail_scope(catalog), "channel_id")


def get_scoped_course_rows(catalog: Catalog) -> DataFrame:
    """Return each row of the team's courses once, with its channel's ``times_scoped``."""
    return lookup_join(
        get_course_rows(catalog), get_course_scope(catalog), "channel_id"
    )


def get_scoped_trail_content(catalog: Catalog) -> DataFrame:
    """Return the content rows of the team's trails, repeated for each qualifying ``channels`` row."""
    creators = get_trail_scoping_rows(catalog).select("channel_id", "creator_id")
    return multiset_join(
        _select_content_columns(get_trail_rows(catalog), "trail"),
        creators,
        "channel_id",
    )


def get_scoped_course_content(catalog: Catalog) -> DataFrame:
    """Return the content rows of the team's courses, repeated for each qualifying creator and audience pair."""
    creators = get_trail_scoping_rows(catalog).select("channel_id", "creator_id")
    scoping_rows = multiset_join(
        creators, catalog.visibility, "channel_id", keep_unmatched=True
    )
    scoping_rows = scoping_rows.filter(
        _is_created_by_team(catalog) | _is_team_audience(catalog, "profile_ids")
    )
    return multiset_join(
        _select_content_columns(get_course_rows(catalog), "course"),
        scoping_rows,
        "channel_id",
    )


def find_scope_exclusions(catalog: Catalog) -> DataFrame:
    """Return channels that may belong to the team but are excluded from all reports, with the ``reason``.

    ``not_exported``: it has no ``channels`` row. ``unknown_kind``: its master or name is null or
    blank. ``audience_not_last``: it has no creator, and the team's audience is in its list but not
    at the very end. ``unknown_creator``: its creator is null or the string ``NULL`` instead of blank.
    """
    creators = catalog.channels.groupBy("channel_id").agg(
        F.bool_or(is_blank("creator_id")).alias("blank_creator"),
        F.bool_or(F.isnull("creator_id") | is_word("creator_id", "NULL")).alias(
            "null_creator"
        ),
    )
    has_team_audience = F.exists(
        entries_of(unquote("profile_ids")), partial(_is_team_audience, catalog)
    )
    audiences = catalog.visibility.groupBy("channel_id").agg(
        F.bool_or(has_team_audience).alias("lists_team")
    )
    channels = classify_channels(catalog).filter(~F.col("is_class"))
    for lookup_df in (creators, audiences, get_course_scope(catalog)):
        channels = channels.join(lookup_df, "channel_id", "left")

    is_course = F.col("is_course")
    is_trail = F.col("is_trail")
    is_scoped = F.isnotnull("times_scoped")
    reason = (
        F.when(
            (is_scoped & (is_course | is_trail)) | (is_trail & F.col("blank_creator")),
            None,
        )
        .when(F.isnull("null_creator"), "not_exported")
        .when(is_scoped, "unknown_kind")
        .when(F.col("blank_creator") & F.col("lists_team"), "audience_not_last")
        .when(F.col("null_creator"), "unknown_creator")
    )
    return channels.select("channel_id", reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def _select_content_columns(df: DataFrame, kind: str) -> DataFrame:
    return df.select(
        "channel_id",
        unquote("channel_external_id").alias(f"{kind}_external_id"),
        unquote("channel_name").alias(f"{kind}_name"),
        "content_id",
        unquote("content_name").alias("content_name"),
    )


def _is_created_by_team(catalog: Catalog) -> Column:
    return is_one_of("creator_id", catalog.team_ids)


def _is_team_audience(catalog: Catalog, audience: Text) -> Column:
    return ends_like(audience, catalog.settings.team_audience_suffix)
