"""Audit document filter interactions: removals under each ordering, unique failures and good documents lost.

Texts are scanned once to find the set of filters each one fails. Documents with the same failure set behave
identically under any ordering, so all orderings are computed from at most 32 counts per corpus group.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.llm.runtime import unused_name
from courselens.llm.text_counts import ByteTransducer
from courselens.operators.joins import lookup_join
from courselens.storage.scratch import materialize

FILTERS = "ABCDE"


@dataclass(frozen=True)
class FilterAudit:
    """Audit five filters, each identified by a letter. A document fails

    - A if it has fewer than ``min_words`` words,
    - B if under ``min_distinct_percent`` of its words are distinct,
    - C if over ``max_capital_percent`` of its code points are uppercase,
    - D if it contains any of ``symbols``,
    - E if a document with a smaller id has the same text, even if that document is also filtered out.
    """

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 3
    symbols: str = "#$%&*|"

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` with ``text`` replaced by text statistics and the failed filter letters in ``fails``.

        Null text is treated as empty. Rows with the same id are not duplicates of each other, and rows with
        a null id are excluded from duplicate detection. Texts are compared by SHA-256. Other columns
        are preserved unless an output column has the same name.
        """
        digest_col = unused_name("digest")
        is_first_col = unused_name("is_first")
        hashed_docs = docs.withColumn(
            digest_col, F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
        )
        doc_stats = materialize(
            ByteTransducer(self.symbols).measure(hashed_docs).drop("text")
        )
        # The join key includes the id, so heavily duplicated texts do not cause skew.
        first_occurrences = doc_stats.groupBy(digest_col).agg(
            F.min("doc_id").alias("doc_id"), F.lit(True).alias(is_first_col)
        )
        conditions = (
            F.col("n_words") < self.min_words,
            100 * F.col("n_distinct_words")
            < self.min_distinct_percent * F.col("n_words"),
            100 * F.col("n_capitals")
            > self.max_capital_percent * F.col("n_code_points"),
            F.col("n_symbols") > 0,
            F.isnotnull("doc_id") & F.isnull(is_first_col),
        )
        failed_filters = F.concat_ws(
            "",
            *(
                F.when(condition, filter_id)
                for filter_id, condition in zip(FILTERS, conditions)
            ),
        )
        return (
            lookup_join(doc_stats, first_occurrences, ["doc_id", digest_col], "left")
            .withColumn("fails", failed_filters)
            .drop(digest_col, is_first_col)
        )

    def report(
        self, docs: DataFrame, labels: DataFrame, group_col: str = "lang"
    ) -> DataFrame:
        """Run :func:`compute_filter_interactions` per value of ``group_col``, treating null as an empty string.

        A document is good if any of its rows in ``labels`` has ``quality`` 1, and toxic if any has ``toxic`` 1.
        Duplicate rows in ``docs`` are counted separately. Empty input produces no rows.
        """
        keyed_docs = docs.select(
            "doc_id",
            "text",
            F.coalesce(F.col(group_col).cast("string"), F.lit("")).alias("part"),
        )
        doc_labels = labels.groupBy("doc_id").agg(
            F.bool_or(F.col("quality") == 1).alias("is_good"),
            F.bool_or(F.col("toxic") == 1).alias("is_toxic"),
        )
        return compute_filter_interactions(
            lookup_join(self.verdicts(keyed_docs), doc_labels, "doc_id", "left"),
            FILTERS,
        )


def compute_filter_interactions(filter_results: DataFrame, filters: str) -> DataFrame:
    """Return one row per ``part``, permutation of ``filters`` (``filter_order``) and 1-based ``step``.

    ``filter_results`` has one row per document with ``part``, ``fails`` (failed filter letters), ``is_good``
    and ``is_toxic``. The output counts documents ``kept`` after the step and ``removed`` by it, those that
    fail its filter but were removed earlier (``redundant``) or fail only that filter (``unique_fails``), and
    the good and toxic documents removed. ``shapley`` is the filter's removal count summed over all orderings.
    """
    orderings = ["".join(ordering) for ordering in permutations(filters)]
    failed_filters = F.regexp_extract_all("fails", F.lit("."), 0)
    step_counts = (
        filter_results.groupBy("part", "fails")
        .agg(
            F.count("*").alias("docs"),
            F.count_if("is_good").alias("good"),
            F.count_if("is_toxic").alias("toxic"),
        )
        .withColumn("filter_order", F.explode(F.split(F.lit(" ".join(orderings)), " ")))
        .withColumn(
            "goes_at",
            F.array_min(
                F.transform(
                    failed_filters,
                    lambda filter_id: F.position(filter_id, "filter_order"),
                )
            ),
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    )
    step = F.col("step")
    removal_step = F.col("goes_at")
    doc_count = F.col("docs")
    filter_id = F.substring("filter_order", step, 1)
    fails_filter = F.contains("fails", filter_id)

    def sum_if(condition: Column, weight: Column | str = "docs") -> Column:
        return F.sum(F.when(condition, F.zeroifnull(weight)).otherwise(0))

    return step_counts.groupBy("part", "filter_order", "step").agg(
        sum_if(removal_step.isNull() | (removal_step > step)).alias("kept"),
        sum_if(removal_step == step).alias("removed"),
        sum_if(fails_filter & (removal_step < step)).alias("redundant"),
        sum_if(F.col("fails") == filter_id).alias("unique_fails"),
        sum_if(removal_step == step, "good").alias("good_lost"),
        sum_if(removal_step == step, "toxic").alias("toxic_lost"),
        # Each of a document's failed filters is the first to reject it in an equal number of orderings.
        sum_if(
            fails_filter, doc_count * (len(orderings) / F.length("fails")).cast("long")
        ).alias("shapley"),
    )
