"""Filtering and deduplication for the two change logs.

Entries can arrive late or be delivered more than once. They are ordered by event time, and on a
tie the entry with the higher log id is treated as the later one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.operators.ranking import last_per_key

PLACEMENT_KEY = ["channel_id", "content_id"]


def is_addition() -> Column:
    """Whether an ``assignment_changes`` row adds content to a channel."""
    return F.lower("change_type") == "add"


def is_removal() -> Column:
    """Whether an ``assignment_changes`` row removes content from a channel."""
    return F.lower("change_type") == "remove"


def is_usable_change() -> Column:
    """Whether a change has a known type and non-null channel and content ids. Never null."""
    has_ids = F.isnotnull("channel_id") & F.isnotnull("content_id")
    return has_ids & F.isnotnull("change_type") & (is_addition() | is_removal())


def get_latest_changes(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest usable change per placement, with ``present`` (true for additions) and ``extra_columns``."""
    usable_changes = changes.filter(is_usable_change()).select(
        *PLACEMENT_KEY,
        is_addition().alias("present"),
        "change_id",
        "changed_at",
        *extra_columns,
    )
    return last_per_key(usable_changes, PLACEMENT_KEY, ["changed_at", "change_id"])


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest ``content_updates`` row for each non-null content id."""
    valid_updates = updates.filter(F.isnotnull("content_id"))
    return last_per_key(valid_updates, ["content_id"], ["changed_at", "update_id"])
