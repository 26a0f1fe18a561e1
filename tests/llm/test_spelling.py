"""Tests for spelling variants, checked against brute-force pairwise comparison. All words are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, permutations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courselens.llm import frequency_trie
from courselens.llm.frequency_trie import GROUPS, FrequencyTrie, WordBatch
from courselens.llm.spelling import SpellingVariants, extract_word_occurrences
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import to_multiset, create_df

SHORT_AND_LONG_WORDS = st.text("abcpqé🎧", max_size=6) | st.text(
    "ab", min_size=28, max_size=33
)


def is_spelling_variant(word, other):
    shorter, longer = sorted([word, other], key=len)
    if len(shorter) == len(longer):
        return sum(map(str.__ne__, word, other)) == 1
    return len(longer) - len(shorter) == 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def brute_force_variant_groups(occurrences):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if word and len(word) >= 5 and n >= 3
    }
    neighbors = {
        word: [other for other in counts if is_spelling_variant(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return to_multiset(
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def group_spelling_variants(spark, occurrences, **options):
    return SpellingVariants(**options).group(
        with_conflicting_columns(
            create_df(spark, zip(occurrences), "word STRING"), "n", "form"
        )
    )


def candidates(words):
    trie = FrequencyTrie(
        np.zeros(len(words)),
        WordBatch(words).frequency_vectors(np.arange(256) % GROUPS),
    )
    return trie.candidates(WordBatch(words), 0, np.ones(len(words), bool))


@settings(max_examples=200)
@given(st.lists(SHORT_AND_LONG_WORDS, min_size=1, unique=True))
def test_search_returns_exactly_the_pairs_within_budget_without_duplicates(words):
    vectors = WordBatch(words).frequency_vectors(np.arange(256) % GROUPS)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frequency_trie, "_BATCH", 5)
        batches = list(candidates(words))
    pairs = list(combinations(range(len(words)), 2))
    pairs_within_budget = [
        (a, b)
        for a, b in pairs
        if all((s * (vectors[a] - vectors[b])).clip(0).sum() <= 1 for s in (1, -1))
    ]
    assert to_multiset(
        sorted(pair) for batch in batches for pair in zip(*batch)
    ) == to_multiset(pairs_within_budget)
    assert {(a, b) for a, b in pairs if is_spelling_variant(words[a], words[b])} <= set(
        pairs_within_budget
    )


@settings(max_examples=200)
@given(st.lists(st.text("ab🎧", max_size=5), min_size=2, unique=True))
def test_one_edit_apart_matches_reference(words):
    first, second = np.array(list(permutations(range(len(words)), 2))).T
    expected = [is_spelling_variant(words[a], words[b]) for a, b in zip(first, second)]
    assert WordBatch(words).one_edit_apart(first, second).tolist() == expected


@pytest.mark.parametrize("hashes_collide", [False, True])
@settings(max_examples=100)
@given(
    st.lists(st.text("ab\0🎧", max_size=5), min_size=1, unique=True), st.integers(0, 2)
)
def test_oversized_leaves_emit_each_variant_pair_once(
    hashes_collide, words, leaf_threshold
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frequency_trie, "_CROWD", leaf_threshold)
        if hashes_collide:
            patch.setattr(frequency_trie.arrays, "mixed", lambda values: values & 1)
        candidate_pairs = [
            sorted([words[a], words[b]])
            for batch in candidates(words)
            for a, b in zip(*batch)
        ]
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_spelling_variant(*pair)
    ]
    assert to_multiset(
        pair for pair in candidate_pairs if is_spelling_variant(*pair)
    ) == to_multiset(expected)


def test_candidate_count_scales_with_variant_pairs_on_small_alphabet():
    words = list(map("".join, product("acgt", repeat=8)))
    pairs = np.hstack([np.stack(batch) for batch in candidates(words)])
    variant_pair_count = len(words) * 8 * 3 // 2
    assert WordBatch(words).one_edit_apart(*pairs).sum() == variant_pair_count
    assert pairs.shape[1] < 2 * variant_pair_count


def test_oversized_leaves_across_branches_and_tiles(spark):
    words = [
        "".join(letters)
        for length in (6, 7)
        for letters in product("acgt", repeat=length)
    ]

    def count_neighbors(word):
        runs = 1 + sum(map(str.__ne__, word, word[1:]))
        return 3 * len(word) + (runs if len(word) == 7 else 4 * 7 - 6)

    result_df = group_spelling_variants(spark, words * 3, tile_letters=4000)
    assert to_multiset(result_df.select("word", "n_near")) == to_multiset(
        (word, count_neighbors(word)) for word in words
    )


@pytest.mark.parametrize("tile_letters", [1 << 19, 60])
def test_dense_vocabulary_with_many_anagrams_matches_brute_force(spark, tile_letters):
    rng = Random(1)
    words = {"".join(rng.choices("abcé", k=rng.randint(4, 7))) for _ in range(500)}
    words |= {
        "".join(rng.choices("defghijklmnopqrstuvwxyzÀ", k=2)) + "word"
        for _ in range(300)
    }
    words |= set(map("".join, permutations("aabcéd")))
    occurrences = [
        word
        for word in sorted(words)
        for _ in range(rng.choice([2, 3, 3, 4, 6, 13, 30]))
    ]
    assert to_multiset(
        group_spelling_variants(spark, occurrences, tile_letters=tile_letters)
    ) == brute_force_variant_groups(occurrences)


def test_forms_tie_breaking_and_roots_match_known_values(spark):
    counts = {
        "colour": 24,
        "color": 12,
        "colar": 6,
        "solar": 3,
        "molar": 6,
        "lonely": 3,
        "colo": 99,
        "colors": 2,
    }
    assert to_multiset(
        group_spelling_variants(spark, [None, "", *Counter(counts).elements()])
    ) == to_multiset(
        [
            ("colour", None, "colour", 24, 1, None),
            ("color", "colour", "colour", 12, 2, 24),
            ("colar", "color", "colour", 6, 3, 12),
            ("solar", "colar", "colour", 3, 2, 6),
            ("molar", None, "molar", 6, 2, None),
            ("lonely", None, "lonely", 3, 0, None),
        ]
    )


def test_very_long_words_are_compared_without_truncation(spark):
    word, variant, other = (
        "ab" * 5_000 + middle + "ab" * 5_000 for middle in ("x", "", "yy")
    )
    assert to_multiset(
        group_spelling_variants(spark, [word] * 6 + [variant, other] * 3)
    ) == to_multiset(
        [
            (word, None, word, 6, 1, None),
            (variant, word, word, 3, 1, 6),
            (other, None, other, 3, 0, None),
        ]
    )


def test_tokenizer_extracts_latin_words_and_lowercases_only_ascii(spark):
    rows = [(1, "ÀB-Cé×d 12ĀZ"), (2, None), (3, ""), (None, "x"), (None, "x")]
    result_df = extract_word_occurrences(
        with_conflicting_columns(documents(spark, rows), "word")
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, "Àb"), (1, "cé×d"), (1, "z"), (None, "x"), (None, "x")]
    )


def test_empty_input_returns_empty_result(spark):
    result_df = group_spelling_variants(spark, [])
    assert result_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert result_df.isEmpty()


def test_rejects_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="ratio"):
        SpellingVariants(ratio=1)
