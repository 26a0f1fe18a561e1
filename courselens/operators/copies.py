"""Expand duplicates that are represented as a single row and a count until final output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.session import pairs_per_task, get_shuffle_partitions

_MAX_BLOCK_SIZE = 100_000
_MAX_LOCAL_COPIES = 16


def replicate_rows(
    df: DataFrame, count_col: str, index_col: str = "copy_number"
) -> DataFrame:
    """Replicate each row by its positive ``count_col`` value, numbering the copies from 1 in ``index_col``.

    Rows with a low count are exploded within their partition, without a shuffle. Rows with a high
    count, which should be distinct, are first split into blocks and repartitioned across the cluster.
    """
    spark = df.sparkSession
    block_size = min(pairs_per_task(spark), _MAX_BLOCK_SIZE)
    is_low_count = F.col(count_col) <= min(_MAX_LOCAL_COPIES, block_size)
    low_count_df = df.filter(is_low_count).withColumn("_first", F.lit(1).cast("long"))
    high_count_df = (
        df.filter(~is_low_count)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1).cast("long"), count_col, F.lit(block_size))),
        )
        .repartition(get_shuffle_partitions(spark), *df.columns, "_first")
    )
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + (block_size - 1), count_col)
    )
    return (
        low_count_df.union(high_count_df)
        .withColumn(index_col, F.explode(copy_indices))
        .drop("_first", count_col)
    )
