"""Findings from the repaired audit, reported per course, per creator and per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselens.plans.audit import Curation, course_audit
from courselens.plans.rules import AUDIT_RULES, REQUIREMENTS, Mode, build_rule_flag
from courselens.sources.catalog import Catalog

_RULE_NAMES = [rule.__name__ for rule in AUDIT_RULES]


def flag_rule_violations(catalog: Catalog) -> DataFrame:
    """Return the repaired audit with each violated rule flagged as 1 and the total in ``course_findings``."""
    inverted_flags = {rule.__name__: 1 - F.col(rule.__name__) for rule in REQUIREMENTS}
    violations = course_audit(catalog, Mode.REPAIRED).withColumns(inverted_flags)
    return violations.withColumn("course_findings", sum(map(F.col, _RULE_NAMES)))


def list_audit_findings(catalog: Catalog) -> DataFrame:
    """Return one row per course and violated rule."""
    detail_columns = ["course_name", "creator_id", "course_findings"]
    return (
        flag_rule_violations(catalog)
        .unpivot(["channel_id", *detail_columns], _RULE_NAMES, "rule_name", "broken")
        .filter(F.col("broken") == 1)
        .select("channel_id", "rule_name", *detail_columns)
    )


def build_creator_scorecard(catalog: Catalog) -> DataFrame:
    """Aggregate findings per course creator, including each creator's most frequently violated rule."""
    total_findings = F.sum("course_findings")
    rule_sort_keys = [
        F.struct((-F.sum(name)).alias("rarity"), F.lit(name).alias("rule"))
        for name in _RULE_NAMES
    ]
    return (
        flag_rule_violations(catalog)
        .groupBy("creator_id")
        .agg(
            F.min("creator_name").alias("creator_name"),
            F.count("*").alias("courses"),
            F.count_if(F.col("course_findings") == 0).alias("clean_courses"),
            total_findings.alias("findings"),
            (total_findings / F.count("*")).alias("findings_per_course"),
            F.when(total_findings > 0, F.least(*rule_sort_keys)["rule"]).alias(
                "top_rule"
            ),
        )
    )


def compute_audit_monthly_trend(catalog: Catalog) -> DataFrame:
    """Compute each rule's monthly and cumulative violation rate by course creation month."""
    monthly_counts = (
        flag_rule_violations(catalog)
        .filter(F.isnotnull("created_on"))
        .groupBy(F.trunc("created_on", "month").alias("created_month"))
        .agg(
            F.count("*").alias("courses"),
            *(F.sum(name).alias(name) for name in _RULE_NAMES),
        )
        .unpivot(["created_month", "courses"], _RULE_NAMES, "rule_name", "failing")
    )
    # Each window partition has one row per calendar month, regardless of the number of courses.
    cumulative_window = Window.partitionBy("rule_name").orderBy("created_month")
    return monthly_counts.select(
        "created_month",
        "rule_name",
        "courses",
        "failing",
        (F.col("failing") / F.col("courses")).alias("failing_share"),
        (
            F.sum("failing").over(cumulative_window)
            / F.sum("courses").over(cumulative_window)
        ).alias("cumulative_share"),
    )


def compute_rule_repair_impact(catalog: Catalog) -> DataFrame:
    """Return one row per course and rule whose flag would change under the repaired rules."""
    rule_results: list[Column] = [
        F.struct(
            F.lit(rule.__name__).alias("rule_name"),
            *(
                build_rule_flag(rule, catalog.settings, mode).alias(mode.value)
                for mode in Mode
            ),
        )
        for rule in AUDIT_RULES
    ]
    return (
        Curation.of(catalog)
        .evidence(list(Mode))
        .select("channel_id", "course_name", F.inline(F.array(*rule_results)))
        .filter(F.col("as_written") != F.col("repaired"))
    )
