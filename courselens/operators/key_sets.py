"""Filter a large table by a set of keys while avoiding a shuffle of non-matching rows.

If the key set is too large to broadcast, a small Bloom filter is broadcast instead, and only the
rows that pass it go on to the exact join. The filter affects performance, but never the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from courselens.operators.joins import lookup_join

# Key sets up to this size are broadcast directly.
_FEW_KEYS = 20_000
# Gives a false positive rate of about 1%, which rises once the filter reaches its maximum size.
_KEYS_PER_WORD = 5
_MAX_WORDS = 1 << 20


@dataclass(frozen=True)
class KeySet:
    """Distinct ``keys`` and their approximate ``size``. They are read repeatedly, so they should be materialized.

    DataFrames to filter must have key columns of the same names and types. A key with a null matches nothing.
    """

    keys: DataFrame
    size: int

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, possibly with false positives, without shuffling ``df``."""
        if self.size <= _FEW_KEYS:
            return df.join(F.broadcast(self.keys), self.keys.columns, "left_semi")
        return self._screened(df, passing=True)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key (semi join)."""
        df = df if self.size <= _FEW_KEYS else self._screened(df, passing=True)
        return lookup_join(df, self.keys, self.keys.columns, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no key (anti join). For a large key set, ``df`` is read twice."""
        if self.size <= _FEW_KEYS:
            return lookup_join(df, self.keys, self.keys.columns, "left_anti")
        false_positives = lookup_join(
            self._screened(df, passing=True), self.keys, self.keys.columns, "left_anti"
        )
        return false_positives.unionByName(self._screened(df, passing=False))

    def _screened(self, df: DataFrame, passing: bool) -> DataFrame:
        """Return the rows that pass the Bloom filter, or those that fail it if ``passing`` is false.

        The filter is a table of 64-bit words. A key's hash selects one word and four bits within it.
        """
        key_hash = F.xxhash64(*self.keys.columns)
        num_words = min(self.size // _KEYS_PER_WORD + 1, _MAX_WORDS)
        word_index = F.shiftrightunsigned(key_hash, 24) % num_words
        shifts = (
            F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
            for offset in range(0, 24, 6)
        )
        mask = reduce(
            Column.bitwiseOR,
            (
                F.call_function("shiftleft", F.lit(1).cast("long"), shift)
                for shift in shifts
            ),
        )
        bloom_filter = self.keys.groupBy(word_index.alias("_place")).agg(
            F.bit_or(mask).alias("_word")
        )
        joined = df.withColumn("_place", word_index).join(
            F.broadcast(bloom_filter), "_place", "left"
        )
        might_contain = F.zeroifnull("_word").bitwiseAND(mask) == mask
        return joined.filter(might_contain if passing else ~might_contain).drop(
            "_place", "_word"
        )


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an observation that holds its row count as ``size`` once written. Needs no extra job."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("size")), observation
