"""Select the first, last or top N rows per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the row with the lowest ``order_by`` values per key, compared lexicographically with nulls first.

    Uses an aggregate rather than a ``row_number`` window, because partial aggregation always runs
    before the shuffle. Spark omits the equivalent step for a window that follows a join on the same
    key, so a hot key that the join had split would end up in a single task again.
    """
    return _select_row_per_key(df, keys, order_by, F.min, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Like :func:`first_per_key`, but return the row with the greatest ``order_by`` values."""
    return _select_row_per_key(df, keys, order_by, F.max, F.max_by)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Unless ``df`` is already partitioned by the key, Spark also applies a limit of up to 1,000 before
    the shuffle, so a hot key sends at most ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    agg_fn: Callable[..., Column],
    agg_by_fn: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    sort_key = F.struct(*order_by)
    # If the sort key covers every non-key column, aggregating the row alongside it would shuffle the data twice.
    covers_row = set(value_cols) <= {
        column for column in order_by if isinstance(column, str)
    }
    selected = df.groupBy(*keys).agg(
        (
            agg_fn(sort_key)
            if covers_row
            else agg_by_fn(F.struct(*value_cols), sort_key)
        ).alias("_picked")
    )
    return selected.select(
        *keys, *(F.col("_picked")[name].alias(name) for name in value_cols)
    )
