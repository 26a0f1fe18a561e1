"""Parse and format the exports' ``;``-delimited lists: categories and audience segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courselens.functions.text import (
    Text,
    is_missing,
    name_key,
    replace_ignoring_case,
    unquote,
)


def tidy_categories(categories: Text, ignored_marker: str) -> Column:
    """Format categories for display: remove ``ignored_marker`` and add a space after each ``;``."""
    return F.replace(
        replace_ignoring_case(categories, ignored_marker), F.lit(";"), F.lit("; ")
    )


def tidy_segments(profile_ids: Text) -> Column:
    """Format audience segments for display: remove quotes and separate with a comma and a space."""
    return F.replace(unquote(profile_ids), F.lit(";"), F.lit(", "))


def split_and_normalize(text: Text, separator: str) -> Column:
    """Split ``text`` into trimmed, lowercase entries, keeping empty strings and duplicates."""
    return F.transform(F.split(text, separator), lambda entry: name_key(entry))


def entries_of(text: Text) -> Column:
    """Return the distinct, non-missing entries of a ``;``-delimited list, trimmed and lowercased."""
    return F.array_distinct(
        F.filter(split_and_normalize(text, ";"), lambda entry: ~is_missing(entry))
    )


def main_category(categories: Text, ignored_marker: str) -> Column:
    """Return the first category without ``ignored_marker``, trimmed and lowercased, or null if it is missing."""
    first_category = name_key(
        replace_ignoring_case(F.substring_index(categories, ";", 1), ignored_marker)
    )
    return F.when(~is_missing(first_category), first_category)
