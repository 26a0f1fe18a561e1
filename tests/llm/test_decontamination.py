"""Test detection of copied and paraphrased synthetic benchmark items, and check components against reference implementations."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courselens.llm.decontamination import Decontaminator, lcs_length
from courselens.llm.latent_space import (
    NUM_TERMS,
    LatentSpace,
    inverse_document_frequencies,
    tokenize_and_hash,
)
from courselens.llm.runtime import prepare_session
from tests.llm.corpus import (
    WORDS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, create_df

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def perturb_words(rng, item, fraction):
    """Return the item with ``fraction`` of its words replaced and a few random words inserted."""
    replaced_indices = set(rng.sample(range(len(item)), int(fraction * len(item))))
    perturbed = [
        rng.choice(WORDS) if i in replaced_indices else word
        for i, word in enumerate(item)
    ]
    for _ in range(len(item) // 12):
        perturbed.insert(rng.randrange(len(perturbed)), rng.choice(WORDS))
    return perturbed


@settings(max_examples=300)
@given(*2 * [st.lists(st.integers(0, 4), max_size=80)])
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row = row[:]
        for j, right_word in enumerate(right, 1):
            row[j] = (
                prev_row[j - 1] + 1
                if left_word == right_word
                else max(prev_row[j], row[j - 1])
            )
    assert lcs_length(left, right) == row[-1]


def test_latent_space_matches_exact_svd(spark):
    rng = Random(1)
    passages = [rng.sample(range(n % 4 * 10, n % 4 * 10 + 10), 8) for n in range(60)]
    rows = [
        (" ".join(WORDS[word_id] for word_id in passage), 1.0) for passage in passages
    ]
    df = create_df(prepare_session(spark), rows, "text STRING, mass DOUBLE")
    terms = (tokenize_and_hash(WORDS[:40])[0] % NUM_TERMS).astype(int)
    weights = inverse_document_frequencies(df)
    term_presence = np.array([np.isin(range(40), passage) for passage in passages])
    assert weights[terms] == pytest.approx(
        1 + np.log(61 / (1 + term_presence.sum(axis=0)))
    )

    tfidf = term_presence * weights[terms]
    exact_basis = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    ).Vh[:4]
    space = LatentSpace.fit(df, weights, terms, width=8, rank=4, passes=3, seed=0)
    fitted_basis = space.loadings[:-1] / weights[terms, None]
    assert fitted_basis @ fitted_basis.T == pytest.approx(
        exact_basis.T @ exact_basis, abs=0.01
    )


def test_latent_space_is_fitted_on_all_documents(spark, monkeypatch):
    rng = Random(4)
    original_fit = LatentSpace.fit
    spaces = []
    items = [rng.sample(range(12), 8) for _ in range(6)]
    texts = [rng.sample(range(4 + n % 14), 4) for n in range(5000)]
    rows = [
        [" ".join(WORDS[word_id] for word_id in text) for text in table]
        for table in (texts, items)
    ]
    monkeypatch.setattr(
        LatentSpace,
        "fit",
        lambda *args: spaces.append(original_fit(*args)) or spaces[-1],
    )
    searcher = Decontaminator(rank=3, corpus_mass=4)
    searcher.matches(
        documents(spark, enumerate(rows[0])),
        create_df(spark, enumerate(rows[1]), ITEM_SCHEMA),
    )

    (space,), terms, item_vocab = (
        spaces,
        (tokenize_and_hash(WORDS[:17])[0] % NUM_TERMS).astype(int),
        sorted(set().union(*items)),
    )
    tfidf = np.array(
        [np.isin(range(17), text) for text in texts + items]
    ) * space.weights[terms].astype(float)
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    tfidf[: len(texts)] *= math.sqrt(
        searcher.corpus_mass * len("".join(rows[1])) / len("".join(rows[0]))
    )
    exact_basis = np.linalg.svd(tfidf[:, item_vocab], full_matrices=False).Vh[:3]
    fitted_basis = (
        space.loadings[space.rows[terms[item_vocab]]]
        / space.weights[terms[item_vocab], None]
    )
    assert fitted_basis @ fitted_basis.T == pytest.approx(
        exact_basis.T @ exact_basis, abs=1e-4
    )


@pytest.mark.parametrize(
    "searcher, least_recall",
    [(Decontaminator(), 0.98), (Decontaminator(rank=96, block_bytes=50_000), 0.9)],
    ids=["default", "low rank in blocks"],
)
def test_recall_against_brute_force(spark, searcher, least_recall):
    rng = Random(2)
    items = [words(f"item {n}", rng.randint(12, 60)) for n in range(300)]
    insertions = [
        perturb_words(rng, item, rng.choice([0, 0.1, 0.25])) for item in items[:150]
    ] + 100 * [[]]
    texts = [
        words(f"a{n}", rng.randrange(50)) + insertion + words(f"b{n}", 20)
        for n, insertion in enumerate(insertions)
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if lcs_length(item, text) >= searcher.min_lcs * len(item)
    }
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = create_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    actual = set(
        to_multiset(searcher.matches(docs, benchmark).select("doc_id", "item_id"))
    )
    assert len(expected) == 150
    assert actual <= expected and len(actual) >= least_recall * len(expected)


def test_short_items_require_full_match(spark):
    cjk_text = "".join(chr(0x4E00 + 7 * n) for n in range(62))
    items = [
        "Who painted Guernica? Picasso",
        f"{cjk_text[:30]}，{cjk_text[30:]}",
        "What is the capital of France?",
        "Oh, yes",
    ]
    texts = [
        f"{generate_text(1, 40)} who painted GUERNICA: Picasso {generate_text(2, 40)}",
        f"前言{cjk_text}后记",
        "So, what is the capital of France",
        "oh yes!",
        "Nobody knows what the plan is, but the working capital of the firm is low. Oh yes. Who painted Guernica?",
    ]
    matches = Decontaminator().matches(
        documents(spark, enumerate(texts)),
        create_df(spark, enumerate(items), ITEM_SCHEMA),
    )
    assert to_multiset(matches.select("doc_id", "item_id")) == to_multiset(
        (n, n) for n in range(4)
    )


def test_common_word_overlap_is_not_a_paraphrase(spark):
    prefix = "what is the name of the one that was"
    texts = [f"{prefix} {generate_text(n, 30)}" for n in range(60)] + [
        "what is a name of the one which was Zorro Quux Blip"
    ]
    benchmark = create_df(spark, [(1, f"{prefix} Zorro Quux Blip")], ITEM_SCHEMA)
    assert to_multiset(
        Decontaminator()
        .matches(documents(spark, enumerate(texts)), benchmark)
        .select("doc_id")
    ) == to_multiset([(60,)])


def test_short_item_recall_against_exhaustive_window_search(spark):
    rng = Random(3)
    items = [words(f"short {n}", rng.randint(5, 12)) for n in range(2000)]
    insertions = [
        perturb_words(rng, item, rng.choice([0, 0.1, 0.25])) for item in items[:300]
    ]
    texts = [
        words(f"a{n}", rng.randrange(60)) + insertion + words(f"b{n}", 30)
        for n, insertion in enumerate(insertions)
    ]
    doc_frequencies = Counter(word for text in texts for word in set(text))

    def weighted_lcs_ratio(item, window, weight_fn):
        row = [0] * (len(window) + 1)
        for word in item:
            prev_row = row[:]
            for j, window_word in enumerate(window, 1):
                row[j] = max(
                    prev_row[j],
                    row[j - 1],
                    prev_row[j - 1] + weight_fn(word) * (word == window_word),
                )
        return row[-1] / sum(map(weight_fn, item))

    def contains_ngram(text, ngram):
        return f" {' '.join(ngram)} " in f" {' '.join(text)} "

    def is_match(item, window):
        threshold = 0.5 if contains_ngram(window, item[-3:]) else 0.7
        weighted_ratio = weighted_lcs_ratio(
            item,
            window,
            lambda word: 1 + math.log((1 + len(texts)) / (1 + doc_frequencies[word])),
        )
        return (
            lcs_length(item, window) >= max(7, threshold * len(item))
            and weighted_ratio >= threshold - 0.2
        )

    def is_contaminated(item, text):
        padding = math.ceil(0.75 * len(item))
        windows = (
            text[max(start - padding, 0) : start + 35 + padding]
            for start in range(0, len(text), 16)
        )
        ngrams = (item[start : start + 10] for start in range(max(len(item) - 9, 1)))
        return any(contains_ngram(text, ngram) for ngram in ngrams) or any(
            is_match(item, window) for window in windows
        )

    candidate_pairs = (
        (d, n)
        for d, text in enumerate(texts)
        for n, item in enumerate(items)
        if lcs_length(item, text) >= 5
    )
    expected = {
        (d, n) for d, n in candidate_pairs if is_contaminated(items[n], texts[d])
    }
    docs, benchmark = (
        create_df(spark, enumerate(map(" ".join, rows)), ITEM_SCHEMA)
        for rows in (texts, items)
    )
    actual = set(
        to_multiset(
            Decontaminator()
            .matches(docs.toDF("doc_id", "text"), benchmark)
            .select("doc_id", "item_id")
        )
    )
    assert len(expected) > 200
    assert actual <= expected and len(actual) >= 0.95 * len(expected)


def test_loose_paraphrase_matches_only_with_answer(spark):
    question = WORDS[500:520]
    paraphrase = " ".join(
        word if i % 5 < 3 else "so" for i, word in enumerate(question)
    )
    benchmark = create_df(
        spark, [(7, " ".join(question), "Forty-two")], f"{ITEM_SCHEMA}, answer STRING"
    )
    docs = documents(
        spark,
        enumerate(
            [
                f"{paraphrase}? It is forty two.",
                f"{paraphrase}? It is two.",
                "Forty-two",
            ]
        ),
    )
    assert to_multiset(
        Decontaminator().matches(docs, benchmark).drop("cosine")
    ) == to_multiset([(0, 7, 0.6, True)])


def test_any_shared_10_gram_is_a_match(spark):
    short_item = WORDS[500:559]
    long_item = WORDS[1000:1150]
    items = [short_item, long_item, WORDS[2000:2040] + short_item[:10]]
    texts = [short_item[:35], short_item[:9], short_item[20:25], short_item[25:30]]
    texts += [
        WORDS[3000 : 3000 + n] + long_item[n : n + 10] + WORDS[4000 : 4000 + n % 7]
        for n in range(141)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts))).coalesce(1)
    matches = Decontaminator().matches(
        docs, create_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    )
    assert to_multiset(matches.select("doc_id", "item_id")) == to_multiset(
        [(0, 0), (0, 2), *((n, 1) for n in range(4, len(texts)))]
    )
    assert matches.filter("item_id = 0").first().lcs_share == pytest.approx(35 / 59)


def test_corpus_scan_count_is_independent_of_block_count(spark):
    items = [generate_text(f"item {n}", 30) for n in range(100)]
    rows_read = spark.sparkContext.accumulator(0)
    total_bytes = sum(map(len, items))

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = (
        documents(spark, enumerate(items))
        .coalesce(1)
        .mapInArrow(count_rows_read, "doc_id BIGINT, text STRING")
    )
    for block_bytes in total_bytes, total_bytes // 10 + 1:
        rows_read.value = 0
        matches = Decontaminator(block_bytes=block_bytes, passes=1).matches(
            docs, create_df(spark, enumerate(items), ITEM_SCHEMA)
        )
        assert to_multiset(matches.select("doc_id", "item_id")) == to_multiset(
            (n, n) for n in range(100)
        )
        assert rows_read.value == 4 * len(items)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    item = generate_text("item", 20)
    long_item = generate_text("long item", 500)
    benchmark = create_df(
        spark,
        [
            (1, item),
            (1, item),
            (None, long_item),
            (2, None),
            (3, ""),
            (4, "the of and"),
        ],
        ITEM_SCHEMA,
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "so the of and"),
        (3, "so the of and"),
        (None, item),
    ]
    contaminated_rows = [
        (4, item.upper().replace(" ", ",\n")),
        (5, f"{generate_text(5, 300_000)} {item}"),
        (6, long_item),
        (6, long_item),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows), "leak", "item_id", "mass"
    )
    clean_docs = Decontaminator().drop_contaminated(
        docs, with_conflicting_columns(benchmark, "doc_id", "mass")
    )
    assert clean_docs.columns == docs.columns
    assert to_multiset(clean_docs.select("doc_id", "text")) == to_multiset(clean_rows)


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert to_multiset(
        Decontaminator().report(
            documents(spark, rows), create_df(spark, [], ITEM_SCHEMA)
        )
    ) == to_multiset([(1, False, 0, 0.0)])
    assert (
        Decontaminator()
        .report(documents(spark, []), create_df(spark, rows, ITEM_SCHEMA))
        .isEmpty()
    )
