"""Tests for language identification: cross-parsing against naive substring search, and edge-case predictions."""

from __future__ import annotations

import math
from collections import Counter
from random import Random
from string import ascii_lowercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courselens.llm.language import (
    SEGMENT,
    LanguageModel,
    SuffixAutomaton,
    normalise_texts,
    count_phrases,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset, create_df

# Synthetic training data.
LABELLED_TEXTS = [
    (
        "en",
        "The quick brown fox jumps over the lazy dog, and then it sleeps through the night.",
    ),
    (
        "de",
        "Der schnelle braune Fuchs springt über den faulen Hund und schläft dann die ganze Nacht.",
    ),
    ("ru", "Быстрая лиса прыгает через ленивую собаку и потом спит всю ночь."),
    (None, "Unlabelled"),
    ("xx", "123"),
    ("yy", None),
]


def create_labelled_df(spark, rows):
    return create_df(spark, rows, "lang STRING, text STRING")


def count_greedy_phrases(reference, text):
    count = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in reference:
            length += 1
        text, count = text[length:], count + 1
    return count


@settings(max_examples=200)
@given(
    st.text("ab é", min_size=1, max_size=80),
    st.lists(st.text("abc é", max_size=90), max_size=4),
    st.integers(1, 9),
)
def test_suffix_automaton_finds_longest_matches(reference, texts, repeats):
    reference, texts = reference.encode(), [text.encode() * repeats for text in texts]
    (counts,) = count_phrases([SuffixAutomaton(reference)], texts)
    assert counts.tolist() == [count_greedy_phrases(reference, text) for text in texts]


def test_phrase_can_span_multiple_segments():
    for reference in (
        generate_text(1, 400).encode(),
        b"a" * (3 * SEGMENT + 1),
        b"a" * 100,
    ):
        texts = [reference, reference * 30]
        assert count_phrases([SuffixAutomaton(reference)], texts).tolist() == [[1, 30]]


def test_predictions_match_naive_cross_parsing(spark):
    model = LanguageModel.fit(create_labelled_df(spark, LABELLED_TEXTS))
    rng = Random(1)
    word_pool = " ".join(text for _, text in LABELLED_TEXTS[:3]).split()
    texts = [
        " ".join(rng.choices(rng.sample(word_pool, 4), k=rng.randrange(1, 200)))
        for _ in range(100)
    ]
    for row in model.identify(documents(spark, enumerate(texts))).collect():
        (text,) = normalise_texts([row.text])
        costs = [
            count_greedy_phrases(reference, text) * math.log2(len(reference))
            for reference in model.references
        ]
        (best_cost, language), (second_cost, _), _ = sorted(zip(costs, model.languages))
        assert (row.lang_pred, row.score) == (
            language,
            pytest.approx(1 - best_cost / second_cost),
        )


def test_keeps_valid_text_and_drops_noise_when_one_language_has_two_labels(spark):
    texts = [generate_text(n, 5 + n % 200) for n in range(1000)]
    rng = Random(1)
    model = LanguageModel.fit(
        create_labelled_df(
            spark, [("en" if n % 50 else "en-GB", text) for n, text in enumerate(texts)]
        )
    )
    noise_texts = [
        "".join(rng.choices(letters, k=400))
        for letters in (f"{ascii_lowercase} ", texts[199], "ξένη ")
    ]
    identified_docs = model.keep_identified(
        documents(spark, enumerate(texts + noise_texts))
    )
    assert to_multiset(identified_docs.select("doc_id")) == to_multiset(
        zip(range(1000))
    )


def test_keeps_language_with_large_character_set_and_short_matches(spark):
    rng = Random(1)
    characters = [chr(0x4E00 + offset) for offset in range(3000)]
    weights = [1 / rank for rank in range(10, 3010)]
    texts = ["".join(rng.choices(characters, weights, k=250)) for _ in range(500)]
    model = LanguageModel.fit(
        create_labelled_df(
            spark, [("zh", text) for text in texts[100:]] + LABELLED_TEXTS
        )
    )
    assert to_multiset(
        model.keep_identified(documents(spark, enumerate(texts[:100]))).select(
            "lang_pred"
        )
    ) == {("zh",): 100}


def test_normalise_texts_lowercases_and_strips_non_letters():
    assert normalise_texts(["  Über-all,\n12 X", "", "42 _", "東"]) == [
        "über all x ".encode(),
        b"",
        b"",
        "東 ".encode(),
    ]


def test_identify_handles_edge_case_rows_and_conflicting_columns(spark):
    model = LanguageModel.fit(create_labelled_df(spark, LABELLED_TEXTS))
    mostly_german = "the lazy dog " * 500 + "der faule Hund schläft " * 50_000
    cases = {
        "THE LAZY FOX": "en",
        "лиса спит": "ru",
        mostly_german: "de",
        None: "und",
        "": "und",
        "12 ?!": "und",
    }
    rows = [*enumerate(cases), (0, "THE LAZY FOX"), (None, "THE LAZY FOX")]
    predictions = model.identify(
        with_conflicting_columns(documents(spark, rows), "score", "lang")
    ).collect()
    assert to_multiset(
        (row.doc_id, row.lang_pred) for row in predictions
    ) == to_multiset((n, cases[text]) for n, text in rows)
    assert {row.lang for row in predictions} == {"mine"}
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.3 < row.score <= 1
        for row in predictions
    )


def test_ties_resolve_to_first_language_and_unknown_script_is_rejected(spark):
    model = LanguageModel(("a", "b"), (b"one ", b"two "))
    docs = documents(spark, enumerate(["ξζ", "two", None]))
    assert model.identify(docs).first()[2:4] == ("a", 0.0)
    assert to_multiset(
        model.keep_identified(docs).select("doc_id", "lang_pred")
    ) == to_multiset([(1, "b")])


def test_fit_bounds_model_size_and_ignores_row_order_and_repetition(spark):
    model = LanguageModel.fit(
        create_labelled_df(spark, LABELLED_TEXTS), passages=3, passage_chars=10
    )
    assert model.languages == ("de", "en", "ru")
    assert all(len(reference.decode()) <= 33 for reference in model.references)
    assert model == LanguageModel.fit(
        create_labelled_df(spark, 9 * LABELLED_TEXTS[::-1]).repartition(3),
        passages=3,
        passage_chars=10,
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageModel.fit(create_labelled_df(spark, LABELLED_TEXTS), max_languages=2)


def test_fit_uses_exact_counts_over_all_labelled_text(spark):
    texts = [generate_text(n, 40) for n in range(2000)] + ["zulu " * 3000]
    model = LanguageModel.fit(
        create_labelled_df(spark, [("xx", text) for text in texts]).repartition(5),
        passages=4,
    )
    corpus = b"".join(normalise_texts(texts))
    counts = Counter(corpus.split())
    reference_words = model.references[0].split()
    assert (
        b"zulu" in reference_words
        and 990 < len(model.references[0]) <= 1001
        and len(set(reference_words)) == len(reference_words)
    )
    assert [counts[word] for word in reference_words] == [
        count for _, count in counts.most_common(len(reference_words))
    ]
    assert model.byte_shares[0] == pytest.approx(
        [corpus.count(value) / len(corpus) for value in range(256)]
    )


def test_handles_empty_training_data_and_empty_input(spark):
    model = LanguageModel.fit(create_labelled_df(spark, []))
    assert model.identify(documents(spark, [(1, "words")])).first()[2:4] == ("und", 0.0)
    assert model.keep_identified(documents(spark, [(1, "words")])).count() == 1
    assert model.identify(documents(spark, [])).isEmpty()
