"""Content publication history, derived from the update log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.parsing import boolean_of
from courselens.functions.text import flag
from courselens.operators.sequences import RangePartitionedRows
from courselens.plans.library import is_unpublished
from courselens.plans.logs import is_addition, is_usable_change
from courselens.sources.catalog import Catalog


def publication_history(catalog: Catalog) -> DataFrame:
    """Build contiguous, sequentially numbered published and unpublished periods for each updated item."""
    updates = (
        catalog.content_updates.select(
            "content_id",
            "changed_at",
            "update_id",
            boolean_of("is_published").alias("published"),
        )
        .dropna()
        .distinct()
    )
    order_by = ["changed_at", "update_id"]
    starts_period = flag(~F.col("published").eqNullSafe(F.col("previous.published")))
    numbered_updates = (
        RangePartitionedRows.of(updates, "content_id", order_by)
        .with_max_before("previous", F.struct(*order_by, "published"))
        .with_sum_before("opened_before", starts_period)
        .rows
    )
    # An update that starts a period is also assigned to the previous period to set its valid_to.
    period_offsets = F.sequence(
        F.lit(0), F.least(starts_period, F.col("opened_before"))
    )
    is_own_period = F.col("step_back") == 0
    period_number = F.col("opened_before") + starts_period - F.col("step_back")
    return (
        numbered_updates.withColumn("step_back", F.explode(period_offsets))
        .groupBy("content_id", period_number.cast("int").alias("period_number"))
        .agg(
            F.bool_or(is_own_period & F.col("published")).alias("published"),
            F.min("changed_at").alias("valid_from"),
            F.max(F.when(~is_own_period, F.col("changed_at"))).alias("valid_to"),
            F.count_if(is_own_period).alias("updates"),
        )
    )


def find_unpublished_additions(catalog: Catalog) -> DataFrame:
    """Find changes that added an item to a channel while the item was unpublished.

    This is an as-of join: additions and item states are unioned into one timeline per item, and each
    addition takes the latest preceding state. The export provides the initial state. This avoids
    joining each addition to every update.
    """
    initial_states = catalog.content_items.filter(is_unpublished()).select(
        "content_id", F.lit(1).alias("unpublished")
    )
    updates = catalog.content_updates.select(
        "content_id",
        "changed_at",
        "update_id",
        flag(is_unpublished()).alias("unpublished"),
    )
    additions = catalog.assignment_changes.filter(
        is_usable_change() & is_addition()
    ).select("change_id", "channel_id", "content_id", "changed_at")
    timeline = (
        additions.unionByName(updates, allowMissingColumns=True)
        .unionByName(initial_states, allowMissingColumns=True)
        .filter(F.isnotnull("content_id"))
        .distinct()
    )
    # Nulls sort first, so the export precedes all updates, and updates precede additions with the same timestamp.
    ordered = RangePartitionedRows.of(
        timeline, "content_id", ["changed_at", "change_id", "update_id"]
    )
    state = F.when(
        F.isnull("change_id"), F.struct("changed_at", "update_id", "unpublished")
    )
    return (
        ordered.with_max_before("state", state)
        .rows.filter(F.isnotnull("change_id") & (F.col("state.unpublished") == 1))
        .select(*additions.columns, "state.update_id")
    )
