"""Tests that KeySet filters match plain semi and anti joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courselens.operators import key_sets
from courselens.operators.key_sets import KeySet
from tests.support import to_multiset, create_df


@pytest.mark.parametrize(
    "size, max_words",
    [(60, 1), (10**5, 1), (10**5, 10**5)],
    ids=["few", "full filter", "many"],
)
def test_key_set_filters_match_semi_and_anti_joins(spark, monkeypatch, size, max_words):
    monkeypatch.setattr(key_sets, "_MAX_WORDS", max_words)
    pairs = [
        (name, number) for name in (None, "", "a", "b") for number in (None, *range(50))
    ]
    df = create_df(spark, 2 * pairs, "name STRING, number INT").withColumn(
        "other", F.lit("mine")
    )
    key_set = KeySet(create_df(spark, pairs[::3], "name STRING, number INT"), size)
    matched, unmatched = (
        to_multiset(df.join(key_set.keys, ["name", "number"], how))
        for how in ("left_semi", "left_anti")
    )
    assert (to_multiset(key_set.matching(df)), to_multiset(key_set.others(df))) == (
        matched,
        unmatched,
    )
    assert matched <= to_multiset(key_set.candidates(df)) <= to_multiset(df)
