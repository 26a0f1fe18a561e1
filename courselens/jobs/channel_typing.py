"""Validate the channel export and split it into a typed table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.parsing import boolean_of, date_of, integer_of, minutes_of
from courselens.functions.text import is_missing
from courselens.sources.catalog import Catalog
from courselens.storage.publishing import publish

# Maps each typed column to its source column and parser.
_TYPED_COLUMNS = {
    "channel_number": ("channel_number", integer_of),
    "created_on": ("created_at", date_of),
    "duration_minutes": ("duration", minutes_of),
    "notifies_instructor": ("notifies_instructor", boolean_of),
    "in_catalog": ("in_catalog", boolean_of),
}


def validate_channels(channels: DataFrame) -> DataFrame:
    """Parse each row into typed values, listing invalid columns in ``problems`` and keeping the original as ``raw``.

    Only ``channel_id`` is required. Other values are invalid if they are present but cannot be parsed.
    """
    errors = {
        source: ~is_missing(source) & parse(source).isNull()
        for source, parse in _TYPED_COLUMNS.values()
    }
    errors["channel_id"] = is_missing("channel_id")
    return channels.select(
        "channel_id",
        *(
            parse(source).alias(name)
            for name, (source, parse) in _TYPED_COLUMNS.items()
        ),
        F.concat_ws(
            ",", *(F.when(errors[source], source) for source in sorted(errors))
        ).alias("problems"),
        F.struct(*channels.columns).alias("raw"),
    )


def type_channels(catalog: Catalog, output_dir: str) -> DataFrame:
    """Publish ``typed_channels`` and ``quarantined_channels``, and return their union."""
    validated = validate_channels(catalog.channels)
    is_accepted = F.col("problems") == ""
    tables = {
        "typed_channels": validated.filter(is_accepted).drop("problems", "raw"),
        "quarantined_channels": validated.filter(~is_accepted),
    }
    typed, quarantined = publish(catalog.spark, tables, output_dir).values()
    return (
        typed.withColumn("problems", F.lit(""))
        .union(quarantined.drop("raw"))
        .withColumn("accepted", is_accepted)
    )
