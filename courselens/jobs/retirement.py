"""Archive stale test courses that nothing depends on.

A course's dependents are the classes that reference it as their master and the channels that use content
created in it. Both dependencies are modelled as a ``link``: an external id or content id that one side
requires and the other provides. Channels are joined to links rather than to each other, so a widely
shared link does not cause a many-to-many join explosion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.functions.text import unquote
from courselens.operators.graphs import find_reachable_nodes
from courselens.operators.joins import lookup_join
from courselens.plans.checks import check_stale_tests
from courselens.plans.evidence import summarize_certificates, with_evidence
from courselens.plans.kinds import get_class_rows
from courselens.sources.catalog import Catalog
from courselens.storage.publishing import publish
from courselens.storage.scratch import materialize, scratch_scope

# Tables to split, mapped to (course id column, output column for the archived row count).
_TABLES = {
    "assignments": ("channel_id", "assignment_rows"),
    "channels": ("channel_id", "channel_rows"),
    "visibility": ("channel_id", "visibility_rows"),
    "content_items": ("origin_channel_id", "item_rows"),
}


def retire_test_courses(catalog: Catalog, output_dir: str) -> DataFrame:
    """Split four tables into ``archive/`` and the remaining ``catalog/``, and return the ``retirements`` report.

    The report is the result of :func:`get_retirement_statuses` plus the archived row count for each table.
    """
    with scratch_scope(catalog.spark):
        statuses_df = materialize(get_retirement_statuses(catalog))
        retired_df = statuses_df.filter(F.col("status") == "retired").select(
            "channel_id"
        )
        results, archive_counts = {}, []
        for table, (join_key, count_col) in _TABLES.items():
            df = catalog.table(table)
            for subdir, how in ("archive", "left_semi"), ("catalog", "left_anti"):
                results[f"{subdir}/{table}.parquet"] = lookup_join(
                    df, retired_df.toDF(join_key), join_key, how
                ).select(df.columns)
            archive_counts.append(
                results[f"archive/{table}.parquet"]
                .groupBy(join_key)
                .count()
                .toDF("channel_id", count_col)
            )
        results["retirements"] = with_evidence(statuses_df, *archive_counts)
        return publish(
            catalog.spark, results, output_dir, sparing=map(catalog.table, _TABLES)
        )["retirements"]


def get_retirement_statuses(catalog: Catalog) -> DataFrame:
    """Return each stale test course with its ``status``: ``retired``, or the reason it is retained.

    Reasons in order of precedence are ``certified``, ``has_classes`` and ``content_in_use``. As many
    courses as possible are retired, including those that are only required by one another.
    """
    stale_df = (
        check_stale_tests(catalog)
        .filter(F.col("stale_test_course") == 1)
        .select("channel_id")
    )
    stale_df = materialize(with_evidence(stale_df, summarize_certificates(catalog)))
    provided_df = materialize(_get_provided_links(catalog, stale_df))
    required_df = materialize(
        _get_required_links(catalog, stale_df, provided_df.select("link").distinct())
    )
    retained_df = _find_retained_courses(stale_df, required_df, provided_df)

    # The min and max dependent per link are enough to detect a dependent other than the course itself.
    dependent = F.struct("channel_id")
    active_links_df = required_df.filter(F.isnull("channel_id")).unionByName(
        lookup_join(required_df, retained_df, "channel_id", "left_semi")
    )
    master_links_df = (
        active_links_df.filter("link.is_master")
        .groupBy("link")
        .agg(F.min(dependent), F.max(dependent))
    )
    master_link_counts_df = (
        lookup_join(
            provided_df, master_links_df.toDF("link", "least", "greatest"), "link"
        )
        .filter((F.col("least") != dependent) | (F.col("greatest") != dependent))
        .groupBy("channel_id")
        .agg(F.count("*").alias("master_links"))
    )
    status = (
        F.when(F.col("kept") == 0, "retired")
        .when(F.col("certificate_rows") > 0, "certified")
        .when(F.col("master_links") > 0, "has_classes")
        .otherwise("content_in_use")
    )
    evidence_df = with_evidence(
        stale_df, retained_df.withColumn("kept", F.lit(1)), master_link_counts_df
    )
    return evidence_df.select("channel_id", status.alias("status"))


def find_retirement_blockers(catalog: Catalog) -> DataFrame:
    """Return all retirement blockers for each stale test course, whose status reports only the first reason.

    Each row has a ``needed_id`` (an external id of the course or the id of an item created in it) and
    ``dependents``, the number of other retained channels that require it. Rows with a null channel id count
    as one dependent. For the ``certified`` reason, the id is null and ``dependents`` counts certificates.
    """
    statuses_df = materialize(get_retirement_statuses(catalog))
    is_retired = F.col("status") == "retired"
    retired_df, blocked_df = (
        statuses_df.filter(condition).select("channel_id")
        for condition in (is_retired, ~is_retired)
    )
    provided_df = materialize(_get_provided_links(catalog, blocked_df))
    required_df = lookup_join(
        _get_all_required_links(catalog),
        provided_df.select("link").distinct(),
        "link",
        "left_semi",
    )
    required_df = materialize(
        lookup_join(required_df, retired_df, "channel_id", "left_anti").distinct()
    )

    flagged_links_df = lookup_join(
        provided_df,
        required_df.withColumn("itself", F.lit(1)),
        ["channel_id", "link"],
        "left",
    )
    dependent_counts_df = lookup_join(
        flagged_links_df, required_df.groupBy("link").count(), "link"
    ).select(
        "channel_id",
        F.when(F.col("link.is_master"), "has_classes")
        .otherwise("content_in_use")
        .alias("reason"),
        F.col("link.key").alias("needed_id"),
        (F.col("count") - F.zeroifnull("itself")).alias("dependents"),
    )
    certified_df = blocked_df.join(summarize_certificates(catalog), "channel_id")
    return dependent_counts_df.filter(F.col("dependents") > 0).union(
        certified_df.select(
            "channel_id", F.lit("certified"), F.lit(None), "certificate_rows"
        )
    )


def _find_retained_courses(
    stale_df: DataFrame, required_df: DataFrame, provided_df: DataFrame
) -> DataFrame:
    """Return the certified stale courses and those transitively required by them or by the rest of the catalog."""
    null_link = F.lit(None).cast(required_df.schema["link"].dataType)
    course_node = F.struct("channel_id", null_link.alias("link"))
    link_node = F.struct(F.lit(None).cast("string").alias("channel_id"), "link")
    edges_df = (
        required_df.dropna(subset="channel_id")
        .select(course_node, link_node)
        .union(provided_df.select(link_node, course_node))
    )
    certified_df = stale_df.filter(F.col("certificate_rows") > 0).select(
        course_node.alias("node")
    )
    start_nodes_df = certified_df.union(
        required_df.filter(F.isnull("channel_id")).select(link_node)
    )
    return materialize(
        find_reachable_nodes(edges_df.toDF("source", "target"), start_nodes_df)
        .select("node.channel_id")
        .dropna()
    )


def _get_required_links(
    catalog: Catalog, stale_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Return the links in ``links_df`` that each stale course requires. All other dependents get a null id."""
    dependent = F.when(F.isnotnull("certificate_rows"), F.col("channel_id")).alias(
        "channel_id"
    )
    required_df = lookup_join(
        _get_all_required_links(catalog), links_df, "link", "left_semi"
    )
    return (
        lookup_join(required_df, stale_df, "channel_id", "left")
        .select(dependent, "link")
        .distinct()
    )


def _get_all_required_links(catalog: Catalog) -> DataFrame:
    master_links_df = get_class_rows(catalog).select(
        "channel_id", _link(True, unquote("master_external_id"))
    )
    return master_links_df.union(
        catalog.assignments.select("channel_id", _link(False, F.col("content_id")))
    )


def _get_provided_links(catalog: Catalog, courses_df: DataFrame) -> DataFrame:
    master_links_df = catalog.assignments.select(
        "channel_id", _link(True, unquote("channel_external_id"))
    )
    content_links_df = catalog.content_items.select(
        "origin_channel_id", _link(False, F.col("content_id"))
    )
    return lookup_join(
        master_links_df.union(content_links_df).dropna(subset="link"),
        courses_df,
        "channel_id",
        "left_semi",
    ).distinct()


def _link(is_master: bool, key: Column) -> Column:
    return F.when(
        key.isNotNull(), F.struct(F.lit(is_master).alias("is_master"), key.alias("key"))
    ).alias("link")
