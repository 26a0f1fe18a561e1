"""Exact similarity self-join for texts within an edit distance of two.

Split the shorter text of a pair into segments. Two edits affect at most two segments, so the others
appear unchanged in the longer text at known offsets. Texts are therefore bucketed by what remains
after removing any two segments, and only texts in the same bucket are compared.

Texts generated from the same template produce oversized buckets. They can only differ in the removed
segments, so these buckets are split again on that substring until the bucket or the substring is small.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.operators.joins import lookup_join, spread_join
from courselens.operators.key_bounds import (
    KeyCountBound,
    materialize_with_bounds,
    sketch_bound_metric,
    column_bound_metric,
)
from courselens.session import get_shuffle_partitions

MAX_DISTANCE = 2

_NUM_SEGMENTS = 4


def find_similar_text_pairs(
    texts_df: DataFrame, text_col: str, split_threshold: int = 256
) -> DataFrame:
    """Return all pairs of the distinct texts in ``texts_df`` at edit ``distance`` 1 or 2, with ``text_1 < text_2``.

    ``split_threshold`` only controls when a bucket is split again; it does not affect the result.
    """
    # Treat each text as the longer side of a pair for every length difference (`surplus`). Rows with no
    # length difference and no shift are flagged as `anchor` and also serve as the shorter side.
    pending_df = (
        texts_df.select(
            F.col(text_col).alias("text"), _parity_signature(text_col).alias("parities")
        )
        .withColumn("surplus", F.explode(F.sequence(F.lit(0), F.lit(MAX_DISTANCE))))
        .withColumns(
            {"bucket": F.length("text") - F.col("surplus"), "rest": F.col("text")}
        )
        .withColumn("anchor", F.col("surplus") == 0)
    )
    needs_split = (F.col("anchors") > split_threshold) & (
        F.length("rest") - F.col("surplus") > MAX_DISTANCE
    )
    completed_dfs = []
    total_row_bound = KeyCountBound(0)
    total_anchor_bound = KeyCountBound(0)
    metrics = sketch_bound_metric("bucket", where=~needs_split), column_bound_metric(
        F.when(~needs_split, F.col("anchors"))
    )
    while not completed_dfs or not pending_df.isEmpty():
        # Repartition explicitly, since Spark would size partitions by the input before the explode.
        partitioned_df = pending_df.repartition(
            get_shuffle_partitions(texts_df.sparkSession), "text"
        )
        bucketed_df, row_bound, anchor_bound = materialize_with_bounds(
            _filter_candidate_buckets(_split_buckets(partitioned_df)), *metrics
        )
        total_row_bound = total_row_bound + row_bound
        total_anchor_bound = total_anchor_bound + anchor_bound
        completed_dfs.append(bucketed_df.filter(~needs_split))
        pending_df = bucketed_df.filter(needs_split)

    candidates_df = reduce(DataFrame.union, completed_dfs)
    anchors_df = (
        candidates_df.filter("anchor")
        .select("bucket", "text", "parities")
        .toDF("bucket", "other", "other_parities")
    )
    passes_parity_filter = (
        F.bit_count(F.col("parities").bitwiseXOR(F.col("other_parities")))
        <= 2 * MAX_DISTANCE
    )
    return (
        spread_join(
            candidates_df.select("bucket", "text", "parities"),
            anchors_df,
            "bucket",
            (total_row_bound, total_anchor_bound),
        )
        .filter(passes_parity_filter & (F.col("text") != F.col("other")))
        .select(
            F.least("text", "other").alias("text_1"),
            F.greatest("text", "other").alias("text_2"),
            F.levenshtein("text", "other", MAX_DISTANCE).alias("distance"),
        )
        .filter(F.col("distance") > 0)
        .distinct()
    )


def _parity_signature(text_col: str) -> Column:
    """Return a bitmask with one bit per character class, set if its count is odd. An edit flips at most two bits."""

    def toggle_bit(acc: Column, character: Column) -> Column:
        return acc.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(character) % 64)
        )

    return F.aggregate(F.split(text_col, ""), F.lit(0).cast("long"), toggle_bit)


def _enumerate_edit_segments(length_diff: int) -> list[tuple[int, int, int]]:
    """List the segment pairs that may contain the edits, with the offset shift caused by edits in the first."""
    shifts = [shift for shift in (-1, 0, 1) if abs(length_diff - shift) <= 1]
    return [
        (first, second, shift)
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        # Adjacent segments have no text between them to shift. They also cover two edits in one segment.
        for shift in (shifts if second > first + 1 else [0])
    ]


def _split_buckets(df: DataFrame) -> DataFrame:
    """Emit one row per way to remove two segments from ``rest``. The removed segments become the new ``rest``."""
    edit_segments = F.lit(
        [
            [list(edit) for edit in _enumerate_edit_segments(length_diff)]
            for length_diff in range(MAX_DISTANCE + 1)
        ]
    )
    length_diff = F.col("surplus")
    first, second, shift = (F.get("cut", index) for index in range(3))

    def get_offset(segment: Column) -> Column:
        return (segment * (F.col("length") - length_diff) / _NUM_SEGMENTS).cast("int")

    def get_slice(index: int) -> Column:
        start = F.get("bounds", index)
        end = F.get("bounds", index + 1)
        return F.substring("rest", start + 1, end - start)

    # The bounds define five slices: 0, 2 and 4 go into the bucket key, while 1 and 3 are the removed segments.
    inner_bounds = [
        get_offset(first),
        get_offset(first + 1) + shift,
        get_offset(second) + shift,
        get_offset(second + 1) + length_diff,
    ]
    return (
        df.withColumn("length", F.length("rest"))
        .filter(F.col("length") >= length_diff)
        .withColumn("cut", F.explode(edit_segments[length_diff]))
        .withColumn("bounds", F.array(F.lit(0), *inner_bounds, "length"))
        .select(
            "text",
            "parities",
            "surplus",
            F.xxhash64(
                "bucket", first, second, get_slice(0), get_slice(2), get_slice(4)
            ).alias("bucket"),
            F.concat(get_slice(1), get_slice(3)).alias("rest"),
            (F.col("anchor") & (shift == 0)).alias("anchor"),
        )
    )


def _filter_candidate_buckets(df: DataFrame) -> DataFrame:
    """Keep rows whose bucket can produce a pair, and add the bucket's anchor count as ``anchors``."""
    buckets_df = (
        df.groupBy("bucket")
        .agg(F.count_if("anchor").alias("anchors"), F.count("*").alias("members"))
        .filter((F.col("anchors") > 0) & (F.col("members") > 1))
    )
    # Force a sort-merge join: Spark estimates both sides at the size of the input texts and might broadcast either.
    return lookup_join(df, buckets_df.drop("members").hint("merge"), "bucket")
