"""Upper bounds on the row count per join key, collected during a write to avoid a separate job."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from courselens.storage.scratch import materialize

# Each task sends one counter per bucket, 64 KB in total.
_NUM_HASH_BUCKETS = 8192


@dataclass(frozen=True, eq=False)
class KeyCountBound:
    """Upper bound on the row count per key: either one global value or one value per hash bucket.

    The bound also holds for any subset of the rows it was observed on.
    """

    rows: np.ndarray | float

    def __add__(self, other: KeyCountBound) -> KeyCountBound:
        """Return the bound for the union of the two tables."""
        return KeyCountBound(self.rows + other.rows)

    def fanned_out(self, other: KeyCountBound) -> KeyCountBound:
        """Return the bound after joining, on a different key, to a table bounded by ``other``."""
        return KeyCountBound(self.rows * float(np.max(other.rows)))

    def most_pairs(self, other: KeyCountBound) -> float:
        """Return an upper bound on the input or output rows of any key in a join of the two tables."""
        return float(np.max(np.maximum(self.rows, 1.0) * np.maximum(other.rows, 1.0)))


def sketch_bound_metric(*keys: str, where: Column | None = None) -> Column:
    """Build a count-min sketch metric over the non-null ``keys``, optionally filtered by ``where``.

    Keys share counters, so beyond several million rows this bound is too loose to be useful. Both
    sides of a join must have keys of the same types, without a collation.
    """
    is_counted = reduce(
        Column.__and__, map(F.isnotnull, keys), F.lit(True) if where is None else where
    )
    # These parameters give the sketch a single row of counters.
    return F.count_min_sketch(
        F.when(is_counted, F.xxhash64(*keys)),
        eps=2 / _NUM_HASH_BUCKETS,
        confidence=0.4,
        seed=0,
    )


def column_bound_metric(count_col: Column | str) -> Column:
    """Build a metric from a column that already bounds the row count per key. The bound is tight at any scale."""
    return F.zeroifnull(F.max(count_col))


def materialize_with_bounds(
    rows: DataFrame, *measures: Column
) -> tuple[DataFrame, *tuple[KeyCountBound, ...]]:
    """:func:`materialize` the rows, and return them followed by a bound for each of ``measures``."""
    observation = Observation()
    metrics = {f"bound_{index}": metric for index, metric in enumerate(measures)}
    materialized = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    metric_values = observation.get
    return materialized, *(_parse_bound(metric_values[name]) for name in metrics)


def _parse_bound(metric_value: int | bytes) -> KeyCountBound:
    if isinstance(metric_value, int):
        return KeyCountBound(metric_value)
    # A serialised sketch ends with its counters.
    return KeyCountBound(np.frombuffer(metric_value[-8 * _NUM_HASH_BUCKETS :], ">i8"))
