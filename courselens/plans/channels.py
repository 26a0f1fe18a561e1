"""Parse and profile the free-text columns of the channel export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.markup import clean_html, markup_in
from courselens.functions.parsing import minutes_of
from courselens.functions.text import count_token
from courselens.sources.catalog import Catalog


def get_channel_minutes(catalog: Catalog) -> DataFrame:
    """Return each channel's longest valid duration in ``minutes``, or null if it has none."""
    return catalog.channels.groupBy("channel_id").agg(
        F.max(minutes_of("duration")).alias("minutes")
    )


def parse_description_fields(catalog: Catalog) -> DataFrame:
    """Split each description that has the expected field count into cleaned, trimmed fields."""
    expected_pipes = catalog.settings.description_pipes
    fields = [
        F.trim(F.col("fields")[index]).alias(f"field_{index + 1}")
        for index in range(expected_pipes + 1)
    ]
    return (
        catalog.channels.filter(count_token("description", "|") == expected_pipes)
        .select("channel_id", F.split(clean_html("description"), r"\|").alias("fields"))
        .select("channel_id", *fields)
    )


def find_leftover_markup(catalog: Catalog) -> DataFrame:
    """Count the HTML tags and entities left in cleaned descriptions, to show what ``clean_html`` misses."""
    return (
        catalog.channels.select(
            "channel_id", clean_html("description").alias("cleaned")
        )
        .select("channel_id", F.explode(markup_in("cleaned")).alias("match"))
        .groupBy(F.lower("match").alias("markup"))
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("channel_id").alias("channel_count"),
        )
    )
