"""Tokenize course text for use in the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.functions.markup import without_markup
from courselens.functions.text import Text
from courselens.operators.joins import lookup_join
from courselens.sources.catalog import Catalog


def tokenize(text: Text) -> Column:
    """Split ``text`` into lowercase words of two or more letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}[\p{L}\p{M}]+"), 0)


def extract_course_words(
    catalog: Catalog, courses_df: DataFrame, with_content: bool = False
) -> DataFrame:
    """Explode ``courses_df`` into one row per distinct ``word`` in each course's names and descriptions.

    Content names are included if ``with_content`` is set.
    """
    texts_df = (
        catalog.channels.select(
            "channel_id",
            F.concat_ws(" ", "channel_name", without_markup("description")),
        )
        .union(catalog.assignments.select("channel_id", "channel_name").distinct())
        .toDF("channel_id", "text")
    )
    if with_content:
        texts_df = texts_df.union(
            catalog.assignments.select("channel_id", "content_name")
        )
    words = F.explode(tokenize("text")).alias("word")
    return (
        lookup_join(texts_df, courses_df, "channel_id")
        .select(*courses_df.columns, words)
        .distinct()
    )


def deterministic_sum(weight: Column | str) -> Column:
    """Sum weights as decimals so the result is order-independent and tie-breaking is deterministic."""
    return F.sum(
        (F.col(weight) if isinstance(weight, str) else weight).cast("decimal(8, 6)")
    )
