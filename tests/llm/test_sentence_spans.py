"""Tests for sentence span deduplication, checked against a sequential reference implementation."""

from __future__ import annotations

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from courselens.llm.arrays import hash_words, lower_case_table
from courselens.llm.sentence_spans import (
    SentenceSpanDedup,
    select_anchors,
    split_sentences,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns, words
from tests.support import to_multiset


def sentences(seed, count, words_per_sentence=6):
    return " ".join(
        f"{generate_text(f'{seed}/{n}', words_per_sentence)}." for n in range(count)
    )


def deduplicate_spans(spark, rows):
    return to_multiset(
        SentenceSpanDedup()
        .remove_repeats(documents(spark, rows))
        .select("doc_id", "text")
    )


def select_window_minimizers(tokens, width):
    windows = (
        [range(start, start + width) for start in range(len(tokens) - width + 1)]
        if len(tokens) > width
        else []
    )
    hashes = hash_words(tokens, lower_case_table(r"\S"))[0].tolist()
    return sorted({min(window, key=hashes.__getitem__) for window in windows})


@settings(max_examples=300)
@given(st.lists(st.sampled_from("abcde")), st.integers(1, 5))
def test_anchors_match_window_minimizers(tokens, width):
    assert select_anchors(tokens, width) == select_window_minimizers(tokens, width)


@settings(max_examples=300)
@given(st.text("abİ  \t\x1c\xa0.", max_size=80))
def test_splitting_run_on_sentences_is_lossless(text):
    segments = SentenceSpanDedup(long_words=2, run_on_words=3).sentences_of(text)
    assert "".join(segments) == text and all(
        segment and len(segment.split()) <= 3 for segment in segments
    )


@settings(max_examples=300)
@given(st.text('a .!?"\n。'))
def test_split_sentences_is_lossless(text):
    segments = split_sentences(text)
    assert "".join(segments) == text and all(segments)


def test_detects_sentence_boundaries():
    segments = [
        "It costs 3.5 at a.example.org. ",
        'He said "no!" ',
        "Why?\n\n",
        "A line\n",
        "你好。",
        "End",
    ]
    assert split_sentences("".join(segments)) == segments


def test_matches_sequential_reference(cluster_spark):
    rng = Random(1)
    pool = [f"{generate_text(n, rng.choice([1, 2, 5, 14, 30]))}." for n in range(9)]
    corpus = [rng.choices(pool, k=rng.randrange(12)) for _ in range(150)]
    seen, expected = set(), []
    for doc_id, doc_sentences in enumerate(corpus):
        removed = set()
        for end in range(1, len(doc_sentences) + 1):
            indexed_words = [
                (index, word)
                for index in range(end)
                for word in doc_sentences[index].split()
            ]
            spans = {tuple(indexed_words[-25:])} if len(indexed_words) >= 25 else set()
            last_words = doc_sentences[end - 1].split()
            anchor_offsets = [
                len(indexed_words) - len(last_words) + anchor
                for anchor in select_window_minimizers(last_words, 25)
            ]
            spans |= {
                tuple(indexed_words[stop - 25 : stop])
                for stop in anchor_offsets
                if stop >= 25
            }
            for size in range(1, min(end, 3) + 1):
                window = tuple(
                    entry for entry in indexed_words if entry[0] >= end - size
                )
                spans |= {window} if len(window) >= (8 if size == 3 else 25) else set()
            for indices, span in (zip(*window) for window in spans):
                if span in seen:
                    removed |= {
                        index
                        for index in indices
                        if indices.count(index)
                        >= min(8, len(doc_sentences[index].split()))
                    }
                seen.add(span)
        deduplicated_text = " ".join(
            sentence
            for index, sentence in enumerate(doc_sentences)
            if index not in removed
        )
        expected.append((doc_id, deduplicated_text, len(doc_sentences), len(removed)))
    docs_df = documents(cluster_spark, reversed(list(enumerate(map(" ".join, corpus)))))
    assert to_multiset(SentenceSpanDedup().remove_repeats(docs_df)) == to_multiset(
        expected
    )


def test_removes_duplicate_passages_and_preserves_surrounding_lines(spark):
    passage = sentences("p", 9)
    unpunctuated = generate_text("long", 55)
    short = "Yes. No. Maybe."
    rows = [
        (1, f"{passage}\n{unpunctuated}\n{short}"),
        (2, f"Before. {passage.upper().replace(' ', '  ')}\nAfter."),
        (3, f"Top\n\n{unpunctuated}\nBottom. {short}"),
    ]
    assert deduplicate_spans(spark, rows) == to_multiset(
        [rows[0], (2, "Before.\nAfter."), (3, f"Top\n\nBottom. {short}")]
    )


def test_detects_duplicate_passage_embedded_in_sentence(spark):
    rows = [
        (n, f"Opening {n}. Lead {n} {generate_text('pasted', 55)}. Closing {n}.")
        for n in (1, 2)
    ]
    assert deduplicate_spans(spark, rows) == to_multiset(
        [rows[0], (2, "Opening 2. Closing 2.")]
    )


def test_detects_fifty_word_duplicates_regardless_of_sentence_boundaries(spark):
    rng, rows, passages = Random(3), [], []

    def generate_punctuated_text(seed, count, rate):
        return " ".join(
            word + "." * (rng.random() < rate) for word in words(seed, count)
        )

    for case in range(300):
        passages.append(
            generate_punctuated_text(f"passage {case}", 50, rng.choice([0, 0.02, 0.1]))
        )
        for doc_id in (2 * case, 2 * case + 1):
            contexts = [
                generate_punctuated_text(
                    f"{side} {doc_id}", rng.randrange(90), rng.choice([0, 0.1])
                )
                for side in "ab"
            ]
            rows.append((doc_id, f" {passages[-1]} ".join(contexts)))
    texts = dict(
        SentenceSpanDedup()
        .remove_repeats(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert all(texts[doc_id] == text for doc_id, text in rows[::2])
    assert not [
        case for case, passage in enumerate(passages) if passage in texts[2 * case + 1]
    ]


def test_removes_only_duplicate_passage_from_unpunctuated_text(spark):
    passage = generate_text("pasted", 80)
    opening = generate_text("opening", 500)
    closing = generate_text("closing", 500)
    rows = [
        (1, passage),
        (
            2,
            f"{opening} {generate_text(1, 25)} {passage} {generate_text(2, 25)} {closing}",
        ),
        (3, "again " * 40),
    ]
    texts = dict(
        SentenceSpanDedup()
        .remove_repeats(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert (
        passage not in texts[2]
        and texts[2].startswith(opening)
        and texts[2].endswith(closing)
    )
    assert (texts[1], texts[3]) == (passage, "again " * 40)


def test_removes_duplicates_from_cjk_text(spark):
    def generate_han(seed, count):
        return "".join(
            chr(0x4E00 + offset)
            for offset in Random(seed).choices(range(3000), k=count)
        )

    passage = "".join(f"{generate_han(n, 9)}。" for n in range(20))
    unpunctuated = generate_han("unbroken", 80)
    rows = [
        (1, passage + unpunctuated),
        (2, f"{generate_han(21, 9)}。{passage}"),
        (3, generate_han(22, 300) + unpunctuated + generate_han(23, 300)),
    ]
    texts = dict(
        SentenceSpanDedup()
        .remove_repeats(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert (texts[1], texts[2]) == (rows[0][1], f"{generate_han(21, 9)}。")
    assert (
        unpunctuated not in texts[3]
        and texts[3].startswith(generate_han(22, 250))
        and texts[3].endswith(generate_han(23, 300)[50:])
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    passage = sentences("p", 3)
    long_text = " ".join(f"Sentence number {n} here." for n in range(60_000))
    unchanged_rows = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, None),
        (3, ""),
        (4, " \n "),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*unchanged_rows, (5, passage), (6, f"{long_text} {passage}")]
        ),
        "span",
        "n_removed",
    )
    result_df = (
        SentenceSpanDedup()
        .remove_repeats(docs_df)
        .select("doc_id", "text", "n_removed", "span")
    )
    assert to_multiset(result_df) == to_multiset(
        [
            *((*row, 0, "mine") for row in unchanged_rows),
            (5, "", 3, "mine"),
            (6, long_text, 3, "mine"),
        ]
    )
    assert deduplicate_spans(spark, []) == to_multiset([])
