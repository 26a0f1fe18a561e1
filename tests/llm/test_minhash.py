"""Tests for MinHash near-duplicate detection against brute-force pairwise Jaccard similarity of shingle sets."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from courselens.llm.minhash import MinHashDedup
from tests.llm.corpus import (
    documents,
    brute_force_components,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset


def brute_force_clusters(texts, threshold_percent):
    tokens_by_id = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
        for doc_id, tokens in tokens_by_id.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return to_multiset(
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in brute_force_components(texts, edges).items()
    )


def make_near_duplicate_texts():
    """Return lightly edited copies with similarities above and below the threshold, plus a chain of overlapping texts."""
    rng, texts = Random(1), []
    for seed, (length, n_copies) in enumerate(
        [(150, 120), (40, 20), (3_000, 6), (400, 2)]
    ):
        for _ in range(n_copies):
            tokens = words(seed, length)
            for _ in range(rng.randrange(5)):
                tokens[rng.randrange(length)] = f"x{rng.randrange(50)}"
            texts.append(" ".join(tokens))
    texts += [
        " ".join(f"w{n}" for n in range(start, start + 104))
        for start in range(0, 120, 6)
    ]
    texts += [
        f"{generate_text('shared', 60)} {generate_text(100 + n, 10 + n)}"
        for n in range(30)
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


@pytest.mark.parametrize("percent, block_size", [(85, 1024), (85, 4), (80, 16)])
def test_components_match_brute_force(spark, percent, block_size):
    texts = make_near_duplicate_texts()
    actual = MinHashDedup(percent, block_size=block_size).components(
        documents(spark, texts.items())
    )
    assert to_multiset(actual) == brute_force_clusters(texts, percent)


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    edge_cases = [
        None,
        None,
        "",
        " \t\n\x0b",
        "One",
        "ONE\r",
        "É",
        "é",
        "a b",
        "b a",
        "a\xa0b",
        "a a a a a a",
        "a " * 9,
        "\0",
    ]
    long_text = generate_text(5, 200_000)
    texts = dict(
        enumerate(
            [
                *edge_cases,
                make_text("p", 100),
                make_text("p", 85),
                make_text("q", 100),
                make_text("q", 84),
                long_text,
                f"{long_text} end",
            ]
        )
    )
    assert to_multiset(
        MinHashDedup(85).components(documents(spark, texts.items()))
    ) == brute_force_clusters(texts, 85)


def test_drop_copies_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_text(1, 30)
    docs = documents(
        spark, [(1, text), (1, text), (2, text), (2, text), (None, text), (3, None)]
    )
    docs = with_conflicting_columns(
        docs, "id", "copy", "kept", "signature", "n_shingles"
    )
    deduplicated = MinHashDedup().drop_copies(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated) == to_multiset(
        row for row in docs.collect() if row.doc_id != 2
    )


def test_empty_input_returns_no_rows(spark):
    assert MinHashDedup().components(documents(spark, [])).isEmpty()


def test_rejects_threshold_too_low_for_signature():
    with pytest.raises(ValueError, match="coordinates"):
        MinHashDedup(percent=10)


def test_adversarial_hash_collisions_are_not_clustered(spark):
    # The Thue-Morse word and its complement collide under every polynomial hash modulo 2^64.
    texts = {
        n: "".join(letters[i.bit_count() % 2] for i in range(2048))
        for n, letters in enumerate(["ab", "ba"])
    }
    texts |= {2: f"{texts[0].upper()} \n", 3: "word" + " " * 99, 4: "word"}
    assert to_multiset(
        MinHashDedup().components(documents(spark, texts.items()))
    ) == brute_force_clusters(texts, 80)
