"""Compare two snapshots of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between the tables, with ``rows_before`` and ``rows_after``.

    The comparison is null-safe and needs no key. Columns missing from one table are treated as null. Each table
    is scanned once and partially aggregated before a single shuffle; ``exceptAll`` in both directions would need two.
    """
    tagged_dfs = (
        df.withColumn("_is_after", F.lit(is_after))
        for df, is_after in ((before_df, False), (after_df, True))
    )
    combined_df = DataFrame.unionByName(*tagged_dfs, allowMissingColumns=True)
    return (
        combined_df.groupBy(combined_df.drop("_is_after").columns)
        .agg(
            F.count_if(~F.col("_is_after")).alias("rows_before"),
            F.count_if("_is_after").alias("rows_after"),
        )
        .filter(F.col("rows_before") != F.col("rows_after"))
    )
