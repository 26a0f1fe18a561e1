"""Equi-joins for skewed keys.

A join key can overload a task in two ways. With input skew it has too many rows, which adaptive
query execution (AQE) detects and splits as long as the plan has the shape that :func:`lookup_join`
produces. With output skew a few input rows fan out, which Spark cannot detect; :func:`spread_join`
measures the fan-out and salts the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.operators.copies import replicate_rows
from courselens.operators.key_bounds import (
    KeyCountBound,
    materialize_with_bounds,
    sketch_bound_metric,
)
from courselens.session import run_concurrently, pairs_per_task, get_shuffle_partitions
from courselens.storage.scratch import materialize

_ANY_NUMBER = 2**31 - 1
_BROADCAST_KEYS = 10_000

Keys = str | Sequence[str]


def lookup_join(
    df: DataFrame, table: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` that has one or a few rows per key.

    AQE broadcasts ``table`` if it is small at runtime and otherwise splits the skewed partitions
    of ``df``. It only splits a join whose sides both come straight from a shuffle, which is not
    the case for a table aggregated by the join key. A no-op coalesce makes Spark discard that
    partitioning and reshuffle this side, the smaller one.
    """
    return df.join(table.coalesce(_ANY_NUMBER), _as_list(on), how)


def hot_keys(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame | None:
    """Find the join keys whose input or output row count exceeds the per-task limit.

    Runs a counting job. Returns the keys with ``left_rows`` and ``right_rows``, both at least 1, or
    ``None`` if no key is hot. A small result gets a broadcast hint, and a large one is materialized.
    """
    keys = _as_list(on)
    sides = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    counts = {
        "left_rows": F.count_if("_left"),
        "right_rows": F.count_if(~F.col("_left")),
    }
    hot = (
        sides.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            *(F.greatest(count, F.lit(1)).alias(name) for name, count in counts.items())
        )
        .filter(_pair_count() > pairs_per_task(left.sparkSession))
    )
    collected = hot.limit(_BROADCAST_KEYS + 1).toArrow()
    if collected.num_rows > _BROADCAST_KEYS:
        return materialize(hot)
    # Arrow does not preserve collations, so cast the keys back to their original types.
    cast_cols = (F.col(field.name).cast(field.dataType) for field in hot.schema)
    return (
        F.broadcast(left.sparkSession.createDataFrame(collected).select(*cast_cols))
        if collected.num_rows
        else None
    )


def even_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Many-to-many inner join for inputs without hot keys.

    Uses a fixed partition count, since Spark would size partitions by the input rows and ignore fan-out.
    """
    keys = _as_list(on)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (
        side.dropna(subset=keys).repartition(num_partitions, *keys)
        for side in (left, right)
    )
    return left.join(right, keys)


def spread_join(
    left: DataFrame, right: DataFrame, on: Keys, bounds: Sequence[KeyCountBound] = ()
) -> DataFrame:
    """Many-to-many inner join that salts hot keys to spread their output over many tasks.

    Each hot key gets a two-dimensional salt grid of bands and stripes. Left rows are hashed to one
    band and replicated across the stripes, and right rows vice versa, so every pair matches in
    exactly one cell. Other keys are joined as they are. Both sides are read repeatedly, so pass
    tables or materialized results. Duplicate rows get the same salt; use :func:`multiset_join`
    for inputs that may have many duplicates.

    Finding the hot keys triggers a job, unless the ``bounds`` of the two sides show that there are none.
    """
    keys = _as_list(on)
    within_task_limit = bool(bounds) and KeyCountBound.most_pairs(
        *bounds
    ) <= pairs_per_task(left.sparkSession)
    hot = None if within_task_limit else hot_keys(left, right, keys)
    if hot is None:
        return even_join(left, right, keys)
    salt_grids = _compute_salt_grids(hot, keys)
    left = _add_salt_columns(left, salt_grids, keys, hashed="_bands", copied="_stripes")
    right = _add_salt_columns(
        right, salt_grids, keys, hashed="_stripes", copied="_bands"
    )
    return even_join(left, right, [*keys, "_bands", "_stripes"]).drop(
        "_bands", "_stripes"
    )


def materialize_and_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Materialize both sides, collecting key count bounds during the write, then apply :func:`spread_join`."""
    sides, bounds = _materialize_with_bounds([left, right], _as_list(on))
    return spread_join(*sides, on, bounds)


def multiset_join(
    left: DataFrame, right: DataFrame, on: Keys, keep_unmatched: bool = False
) -> DataFrame:
    """:func:`spread_join` for inputs with any number of duplicate rows; a left join with ``keep_unmatched``.

    Duplicates are collapsed into counts before the join and expanded after it. Each side is read once.
    """
    keys = _as_list(on)
    sides = _count_duplicates(left, "_left_copies"), _count_duplicates(
        right.dropna(subset=keys), "_right_copies"
    )
    (left, right), bounds = _materialize_with_bounds(sides, keys)
    joined = spread_join(left, right, keys, bounds)
    if keep_unmatched:
        unmatched = lookup_join(left, right.select(keys).distinct(), keys, "left_anti")
        joined = joined.unionByName(
            unmatched.withColumn("_right_copies", F.lit(1)), allowMissingColumns=True
        )
    joined = joined.withColumn(
        "_copies", F.col("_left_copies") * F.col("_right_copies")
    )
    return replicate_rows(
        joined.drop("_left_copies", "_right_copies"), "_copies", "_number"
    ).drop("_number")


def generate_ordered_pairs(
    df: DataFrame, group_keys: Keys, order_col: str, or_equal: bool = False
) -> DataFrame:
    """Self-join on ``group_keys`` to generate row pairs, with the lower ``order_col`` value first.

    With ``or_equal`` a row is also paired with itself. Non-key columns get the suffixes ``_1``
    and ``_2``. The result is quadratic in the group size, so use this only when the pairs
    themselves are needed; use an aggregation for group-level results.
    """
    keys = _as_list(group_keys)
    left, right = (
        df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in df.columns if name not in keys}
        )
        for suffix in (1, 2)
    )
    lower = F.col(f"{order_col}_1")
    higher = F.col(f"{order_col}_2")
    return spread_join(left, right, keys).filter(
        lower <= higher if or_equal else lower < higher
    )


def _materialize_with_bounds(
    sides: Sequence[DataFrame], keys: list[str]
) -> tuple[Sequence[DataFrame], Sequence[KeyCountBound]]:
    writes = (
        partial(materialize_with_bounds, side, sketch_bound_metric(*keys))
        for side in sides
    )
    return tuple(zip(*run_concurrently(sides[0].sparkSession, *writes)))


def _count_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(df.columns).agg(F.count("*").alias(count_col))


def _pair_count() -> Column:
    return F.col("left_rows").cast("double") * F.col("right_rows")


def _compute_salt_grids(hot: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each hot key's salt grid dimensions, ``_bands`` and ``_stripes``. Square cells minimize replication."""
    spark = hot.sparkSession
    # More than a few cells per task would add replication without improving balance.
    num_cells = F.least(
        F.ceil(_pair_count() / pairs_per_task(spark)),
        F.lit(8 * get_shuffle_partitions(spark)),
    )
    num_bands = F.least(
        F.ceil(F.sqrt(num_cells * F.col("left_rows") / F.col("right_rows"))), num_cells
    )
    return hot.select(
        *keys,
        num_bands.alias("_bands"),
        F.ceil(num_cells / num_bands).alias("_stripes"),
    )


def _add_salt_columns(
    side: DataFrame, salt_grids: DataFrame, keys: list[str], hashed: str, copied: str
) -> DataFrame:
    """Assign each row one ``hashed`` salt and replicate it for every ``copied`` salt.

    Salts are deterministic, so task retries are safe.
    """
    return (
        lookup_join(side, salt_grids, keys, "left")
        .fillna(1, [hashed, copied])
        .withColumn(hashed, F.pmod(F.xxhash64(*side.columns), hashed))
        .withColumn(copied, F.explode(F.sequence(F.lit(0), F.col(copied) - 1)))
    )


def _as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
