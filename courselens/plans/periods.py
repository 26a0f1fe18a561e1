"""Per-course violation periods for the three library rules, computed by replaying both change logs.

No point-in-time snapshot of the catalog is rebuilt. A rule is violated while its balance is positive, and
each item in the course contributes to that balance independently, so it is enough to track changes:

1. when each item is added to or removed from a course;
2. when the item's contribution changes, based on those events and the item's updates;
3. the resulting balance deltas per course, whose running sums open and close the periods.

Adding a widely shared item to another course does not affect the others, so such an item fans out to all
its courses only when it is unpublished, published or moved. Event times are wrapped in the struct ``at``,
so the export's null timestamp sorts first and is null-safe as a join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.functions.parsing import timestamp_ntz_literal
from courselens.functions.text import flag
from courselens.operators.copies import replicate_rows
from courselens.operators.joins import lookup_join
from courselens.operators.sequences import RangePartitionedRows
from courselens.plans.library import (
    count_placements,
    is_library_item,
    is_unpublished,
    build_library_index,
)
from courselens.plans.logs import PLACEMENT_KEY, is_addition, is_usable_change
from courselens.plans.scope import get_scoped_course_ids
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import materialize, materialize_all

_RULES = ["has_unpublished", "no_library_content", "shares_content"]


def compute_finding_periods(catalog: Catalog) -> DataFrame:
    """Return one row per course, library rule and continuous violation period, for the team's courses.

    ``opened_at`` is null for a period already open in the export, and ``closed_at`` is null for one still
    open. Entries with the same timestamp are applied together, so periods are never empty or adjacent.
    """
    courses, versions = materialize_all(
        get_scoped_course_ids(catalog), _get_item_versions(catalog)
    )
    placement_events = materialize(
        _get_placement_events(
            catalog,
            courses,
            versions.filter("in_library").select("content_id").distinct(),
        )
    )
    deltas = _compute_balance_deltas(
        placement_events, _build_item_timeline(versions, placement_events)
    )
    # Each course starts with a no_library_content balance of 1, and each library item subtracts 1.
    initial_balances = courses.select(
        "channel_id",
        _export_event_time(),
        F.lit(1).cast("long").alias("no_library_content"),
    )
    return _build_violation_periods(
        deltas.unionByName(initial_balances, allowMissingColumns=True)
    )


def _get_item_versions(catalog: Catalog) -> DataFrame:
    """Return each item's ``in_library`` and ``is_draft`` state as of the export and each update timestamp."""
    initial_versions = build_library_index(catalog).select(
        "content_id", _export_event_time(), F.lit(True).alias("in_library"), "is_draft"
    )
    version = F.struct(
        is_library_item(catalog).alias("in_library"), is_unpublished().alias("is_draft")
    )
    updates = catalog.content_updates.filter(F.isnotnull("content_id"))
    updated_versions = updates.groupBy("content_id", _change_event_time()).agg(
        F.max_by(version, "update_id").alias("version")
    )
    return initial_versions.union(
        updated_versions.select("content_id", "at", "version.*")
    )


def _get_placement_events(
    catalog: Catalog, courses: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the events that add ``items`` to ``courses`` (``sign`` = 1) or remove them (``sign`` = -1).

    ``since`` is the time of the previous event for the same course and item.
    """
    initial_states = count_placements(catalog.assignments, courses).select(
        *PLACEMENT_KEY, _export_event_time(), F.lit(1).alias("held")
    )
    changes = lookup_join(
        catalog.assignment_changes.filter(is_usable_change()),
        courses,
        "channel_id",
        "left_semi",
    )
    updated_states = changes.groupBy(*PLACEMENT_KEY, _change_event_time()).agg(
        F.max_by(flag(is_addition()), "change_id")
    )
    states = lookup_join(
        initial_states.union(updated_states), items, "content_id", "left_semi"
    )
    ordered = RangePartitionedRows.of(
        states.select(F.struct(PLACEMENT_KEY).alias("pair"), "at", "held"),
        "pair",
        ["at"],
    )
    sign = F.col("held") - F.zeroifnull("previous.held")
    ordered = ordered.with_max_before("previous", F.struct("at", "held"))
    ordered = ordered.with_max_before("since", F.when(sign != 0, F.col("at")))
    return ordered.rows.filter(sign != 0).select(
        "pair.*", "at", "since", sign.alias("sign")
    )


def _build_item_timeline(versions: DataFrame, placement_events: DataFrame) -> DataFrame:
    """Return one row per item and event time, with the item's balance contribution ``before`` and ``after``.

    Events are item versions and placement events. ``turn`` is the running count of transitions (rows
    where the contribution changed), including the current row.
    """
    version = F.struct("at", "in_library", "is_draft").alias("version")
    events = versions.select("content_id", "at", version).unionByName(
        placement_events, allowMissingColumns=True
    )
    events_by_time = events.groupBy("content_id", "at").agg(
        F.max("version").alias("version"), F.sum("sign").alias("gained")
    )
    ordered = RangePartitionedRows.of(events_by_time, "content_id", ["at"])
    ordered = ordered.with_sum_before("holders", F.col("gained")).with_max_before(
        "previous", F.col("version")
    )
    before = _balance_contribution(F.col("previous"), F.col("holders"))
    after = _balance_contribution(
        F.coalesce("version", "previous"), F.col("holders") + F.zeroifnull("gained")
    )
    ordered = ordered.written(before=before, after=after)
    is_transition = flag(F.col("before") != F.col("after"))
    return materialize(
        ordered.with_sum_before("turn", is_transition).rows.withColumn(
            "turn", F.col("turn") + is_transition
        )
    )


def _balance_contribution(version: Column, course_count: Column) -> Column:
    """Return an item's contribution to each rule's balance in every course that contains it."""
    in_library = version["in_library"]
    amounts = (
        flag(in_library & version["is_draft"]),
        -flag(in_library),
        flag(in_library & (course_count > 1)),
    )
    return F.struct(*(amount.alias(rule) for rule, amount in zip(_RULES, amounts)))


def _compute_balance_deltas(
    placement_events: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Compute each course's rule balance deltas from item additions, removals and transitions while placed.

    Each placement interval covers a contiguous range of the item's transitions. An equi-join on the
    transition number (``turn``) fetches only that range, so transitions outside it are never joined.
    """
    placement_events = materialize(
        lookup_join(
            placement_events,
            timeline.select("content_id", "at", "after", "turn"),
            ["content_id", "at"],
        )
    )
    placement_deltas = placement_events.select(
        "channel_id",
        "at",
        *((F.col("sign") * F.col("after")[rule]).alias(rule) for rule in _RULES),
    )

    transitions = timeline.filter(F.col("before") != F.col("after"))
    last_transitions = transitions.groupBy("content_id").agg(
        F.max("turn").alias("last_turn")
    )
    is_added = F.col("sign") > 0
    intervals = materialize(
        lookup_join(placement_events, last_transitions, "content_id")
        .groupBy(
            *PLACEMENT_KEY,
            "last_turn",
            F.when(is_added, F.col("at")).otherwise(F.col("since")).alias("entered"),
        )
        .agg(
            F.min("turn").alias("turn"),
            F.max(F.when(~is_added, F.col("turn"))).alias("left_in"),
        )
        .select(
            *PLACEMENT_KEY,
            "turn",
            (F.coalesce("left_in", "last_turn") - F.col("turn")).alias("turns_seen"),
        )
        .filter(F.col("turns_seen") > 0)
    )
    exploded = replicate_rows(intervals, "turns_seen").withColumn(
        "turn", F.col("turn") + F.col("copy_number")
    )
    delta_columns = (
        (F.col("after")[rule] - F.col("before")[rule]).alias(rule) for rule in _RULES
    )
    return placement_deltas.union(
        lookup_join(exploded, transitions, ["content_id", "turn"]).select(
            "channel_id", "at", *delta_columns
        )
    )


def _build_violation_periods(deltas: DataFrame) -> DataFrame:
    net_deltas = (
        deltas.groupBy("channel_id", "at")
        .agg(*(F.sum(rule).alias(rule) for rule in _RULES))
        .unpivot(["channel_id", "at"], _RULES, "rule_name", "step")
        .filter(F.col("step") != 0)
        .select(F.struct("channel_id", "rule_name").alias("finding"), "at", "step")
    )
    was_violated = F.col("balance") > 0
    is_violated = F.col("balance") + F.col("step") > 0
    starts_period = flag(is_violated & ~was_violated)
    ordered = RangePartitionedRows.of(net_deltas, "finding", ["at"]).with_sum_before(
        "balance", F.col("step")
    )
    return (
        ordered.with_sum_before("earlier_periods", starts_period)
        .rows.filter(was_violated != is_violated)
        .withColumn(
            "period_number", (F.col("earlier_periods") + starts_period).cast("int")
        )
        .groupBy("finding.channel_id", "finding.rule_name", "period_number")
        .agg(
            F.max(F.when(is_violated, F.col("at.changed_at"))).alias("opened_at"),
            F.max(F.when(was_violated, F.col("at.changed_at"))).alias("closed_at"),
        )
    )


def _export_event_time() -> Column:
    return F.struct(timestamp_ntz_literal(None).alias("changed_at")).alias("at")


def _change_event_time() -> Column:
    return F.struct("changed_at").alias("at")
