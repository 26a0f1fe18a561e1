"""Tests for the edit distance join against a brute-force pairwise comparison. All misspellings are synthetic."""

from __future__ import annotations

from itertools import combinations, product
from random import Random

import pytest

from courselens.operators.edit_distance import find_similar_text_pairs
from tests.support import to_multiset, create_df


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for index, a in enumerate(left, 1):
        prev_row, row = row, [index]
        for column, b in enumerate(right):
            row.append(
                min(prev_row[column] + (a != b), prev_row[column + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def add_typos(rng, text):
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "ç", "🎧", " "])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_counts_edits_at_both_ends_of_long_text(spark):
    middle = "introdução à rotina " * 50
    texts = [f"a{middle}a", f"b{middle}b", f"b{middle}bcd"]
    matches_df = find_similar_text_pairs(
        create_df(spark, [(text,) for text in texts], "name STRING"), "name"
    )
    assert to_multiset(matches_df) == to_multiset(
        [(texts[0], texts[1], 2), (texts[1], texts[2], 2)]
    )


@pytest.mark.parametrize("crowd", [1, 256])
def test_finds_each_similar_pair_exactly_once(any_spark, crowd):
    rng = Random(crowd)
    texts = {
        "".join(letters)
        for length in range(5)
        for letters in product("ab", repeat=length)
    }
    texts |= {f"novo curso sem título {rng.randrange(5000)}" for _ in range(40)}
    texts |= {
        add_typos(rng, text)
        for text in ["noções de frete", "aaaaaaaaaa", "🎧 áudio", "abc"]
        for _ in range(40)
    }
    matches_df = find_similar_text_pairs(
        create_df(any_spark, [(text,) for text in texts], "name STRING"), "name", crowd
    )
    candidate_pairs = [
        (a, b) for a, b in combinations(sorted(texts), 2) if abs(len(a) - len(b)) <= 2
    ]
    assert to_multiset(matches_df) == to_multiset(
        (a, b, distance)
        for a, b in candidate_pairs
        if (distance := reference_edit_distance(a, b)) <= 2
    )
