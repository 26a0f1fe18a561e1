"""Running aggregates over the ordered rows of a key, without putting a whole key in one task."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselens.operators.ranking import Order
from courselens.storage.scratch import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows split into similarly sized range partitions by key and sort order.

    A hot key spans many partitions. Windows run within a partition, and the aggregate of the key's
    preceding partitions is carried over. Only one key can cross each boundary, so the carry-over
    table has fewer rows than there are partitions, which makes it safe to broadcast.
    """

    sliced: DataFrame
    key: str
    order: Order

    @classmethod
    def of(cls, df: DataFrame, key: str, order_by: Order) -> RangePartitionedRows:
        """Range-partition ``df``. Keys must not be null, and ``order_by`` must leave no ties within a key."""
        partitioned = df.repartitionByRange(key, *order_by)
        # Range bounds come from a sample, so materialize to keep partition ids stable across reads.
        return cls(
            materialize(partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())),
            key,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with every column added so far, without the partition id."""
        return self.sliced.drop(_SLICE_COLUMN)

    def with_sum_before(self, output_col: str, value: Column) -> RangePartitionedRows:
        """Add the running sum of ``value`` over the key's preceding rows; 0 for its first row."""
        return self._with_before(
            output_col, value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
        )

    def with_max_before(self, output_col: str, value: Column) -> RangePartitionedRows:
        """Add the running maximum of ``value`` over the key's preceding rows, ignoring nulls.

        For a struct that starts with the sort columns, this is the most recent non-null value.
        """
        return self._with_before(output_col, value, F.max, F.greatest)

    def written(self, **columns: Column) -> RangePartitionedRows:
        """Add ``columns`` and materialize to a scratch table, keeping the partition ids.

        Avoids recomputation, since each running aggregate reads its input three times.
        """
        return replace(self, sliced=materialize(self.sliced.withColumns(columns)))

    def _with_before(
        self,
        output_col: str,
        value: Column,
        agg_fn: Callable[[Column], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> RangePartitionedRows:
        preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
        boundary_keys = (
            self.sliced.groupBy(_SLICE_COLUMN)
            .agg(F.max(self.key).alias(self.key))
            .drop(_SLICE_COLUMN)
        )
        prior_partitions_agg = agg_fn(F.col("_total")).over(
            preceding.partitionBy(self.key).orderBy(_SLICE_COLUMN)
        )
        carry_over = (
            self.sliced.join(F.broadcast(boundary_keys), self.key, "left_semi")
            .groupBy(self.key, _SLICE_COLUMN)
            .agg(agg_fn(value).alias("_total"))
            .select(self.key, _SLICE_COLUMN, prior_partitions_agg.alias("_handed_on"))
            .filter(F.isnotnull("_handed_on"))
        )
        local_agg = agg_fn(value).over(
            preceding.partitionBy(self.key, _SLICE_COLUMN).orderBy(*self.order)
        )
        result = (
            self.sliced.withColumn(output_col, local_agg)
            .join(F.broadcast(carry_over), [self.key, _SLICE_COLUMN], "left")
            .withColumn(output_col, combine_fn(F.col("_handed_on"), F.col(output_col)))
            .drop("_handed_on")
        )
        return replace(self, sliced=result)
