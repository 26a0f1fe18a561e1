"""Test data and helpers for the corpus tests. All text is synthetic."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from itertools import accumulate, product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra si".split()
WORDS = ["the", "of", "and", "to", *map("".join, product(_SYLLABLES, repeat=4))]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(WORDS) + 1)))


def words(seed: Hashable, count: int) -> list[str]:
    return Random(seed).choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=count)


def generate_text(seed: Hashable, word_count: int) -> str:
    return " ".join(words(seed, word_count))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's own column names, plus one that requires quoting."""
    return df.withColumns(dict.fromkeys([*names, "odd.name"], F.lit("mine")))


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, by brute force."""
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(map(labels.get, edge))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
