"""Test the byte transducer against regular expressions, and the audit against sequential filtering."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courselens.llm.filter_audit import FilterAudit
from courselens.llm.text_counts import COUNT_COLUMNS, ByteTransducer, SpanHashTable
from tests.llm.corpus import WORDS, documents, generate_text, with_conflicting_columns
from tests.support import to_multiset, create_df

TEXTS = st.lists(
    st.none()
    | st.text("abAZ#| \t\r\x0b\x1c\0é\xa0東🎧", max_size=60)
    | st.text("a\0 ", max_size=90)
)


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (
        len(words),
        len(set(words)),
        len(re.findall("[A-Z]", text)),
        len(text),
        len(re.findall("[#$%&*|]", text)),
    )


def counts(texts):
    return [tuple(row.values()) for row in ByteTransducer().counts(texts).to_pylist()]


def reference_audit_report(docs, labels):
    doc_failures = []
    for doc_id, text, lang in docs:
        n_words, n_distinct, n_uppercase, n_chars, n_symbols = plain_counts(text)
        is_duplicate = any(
            None not in (other_id, doc_id)
            and other_id < doc_id
            and (other_text or "") == (text or "")
            for other_id, other_text, _ in docs
        )
        failure_flags = (
            n_words < 200,
            100 * n_distinct < 50 * n_words,
            100 * n_uppercase > 3 * n_chars,
            n_symbols > 0,
            is_duplicate,
        )
        doc_failures.append(
            (
                lang or "",
                doc_id,
                {
                    filter_id
                    for filter_id, failed in zip("ABCDE", failure_flags)
                    if failed
                },
            )
        )
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )

    rows, shapley = [], Counter()
    for language in {language for language, _, _ in doc_failures}:
        language_docs = [
            (doc_id, failures)
            for doc_lang, doc_id, failures in doc_failures
            if doc_lang == language
        ]
        for order in permutations("ABCDE"):
            remaining = language_docs
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failures in remaining if filter_id in failures
                ]
                remaining = [
                    (doc_id, failures)
                    for doc_id, failures in remaining
                    if filter_id not in failures
                ]
                n_redundant = sum(
                    filter_id in failures for _, failures in language_docs
                ) - len(removed)
                n_unique = sum(failures == {filter_id} for _, failures in language_docs)
                removed_per_label = (
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in (quality_ids, toxic_ids)
                )
                rows.append(
                    (
                        language,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        *removed_per_label,
                    )
                )
                shapley[language, filter_id] += len(removed)
    return to_multiset((*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows)


@settings(max_examples=300)
@given(TEXTS)
def test_transducer_counts_match_regex_reference(texts):
    assert counts(pa.array(["not this one", *texts], pa.string())[1:]) == list(
        map(plain_counts, texts)
    )


def test_hash_collisions_are_resolved_by_byte_comparison(monkeypatch):
    monkeypatch.setattr(
        SpanHashTable,
        "_hashed",
        lambda self, positions: np.zeros((positions == 0).sum(), np.int64),
    )
    texts = [
        generate_text(1, 150),
        generate_text(1, 150),
        "a \0a a\0 a",
        f"{'x' * 20}1{'x' * 20} {'x' * 20}2{'x' * 20}",
    ]
    assert counts(pa.array(texts)) == list(map(plain_counts, texts))


def test_invalid_utf8_does_not_affect_next_text():
    # Intentionally malformed UTF-8: a truncated sequence, then unexpected continuation bytes.
    texts = [b"a \xf0\x9f", b"\x8e\xa7 A", b"\xc3\xa9\xa9\xa9\xa9\xa9"]
    assert [row[3] for row in counts(pa.array(texts))] == [
        len(text.decode(errors="replace")) for text in texts
    ]


def test_long_texts_and_words_are_not_truncated(spark):
    texts = [
        f"{generate_text(1, 400_000)} Last|",
        "x" * 1_000_000 + " " + "x" * 999_999 + "y",
        "",
        None,
    ]
    metrics = ByteTransducer().measure(
        with_conflicting_columns(documents(spark, enumerate(texts)), "n_words")
    )
    assert to_multiset(metrics.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (n, *plain_counts(text)) for n, text in enumerate(texts)
    )


def test_filter_threshold_boundaries(spark):
    cases = {
        " ".join(WORDS[:200]): "",
        " ".join(WORDS[:199]): "A",
        " ".join(WORDS[:100] * 2): "",
        " ".join(WORDS[:100] * 2 + WORDS[:1]): "B",
        "XYZ" + "é" * 97: "A",
        "XYZ" + "é" * 96: "AC",
        " ".join([*WORDS[:200], "50%"]): "D",
    }
    rows = [*enumerate(cases), (9, next(iter(cases)))]
    actual = FilterAudit().verdicts(
        with_conflicting_columns(documents(spark, rows), "fails", "digest")
    )
    expected = [
        (n, failures, "mine") for n, failures in [*enumerate(cases.values()), (9, "E")]
    ]
    assert to_multiset(actual.select("doc_id", "fails", "digest")) == to_multiset(
        expected
    )


def test_report_matches_reference_for_all_filter_orders(spark):
    suffixes = ["", "", " | menu", " SHOUTING" * 30, " the" * 300]
    docs = [
        (
            n,
            generate_text(n % 70, 150 + n % 7 * 30) + suffixes[n % 5],
            ["en", "de", None][n % 3],
        )
        for n in range(100)
    ]
    docs += [
        (100, None, ""),
        (101, "", "fr"),
        (102, None, "fr"),
        docs[5],
        docs[99],
        (None, docs[0][1], "en"),
    ]
    labels = [(n, n % 2, int(n % 7 == 0)) for n in range(0, 120, 3)] + [
        (3, 1, 0),
        (4, None, None),
        (None, 1, 1),
    ]
    report = FilterAudit().report(
        with_conflicting_columns(
            create_df(spark, docs, "doc_id BIGINT, text STRING, lang STRING"),
            "part",
            "step",
            "is_good",
        ),
        with_conflicting_columns(
            create_df(spark, labels, "doc_id BIGINT, quality INT, toxic INT"),
            "part",
            "fails",
        ),
    )
    assert to_multiset(report) == reference_audit_report(docs, labels)


@pytest.mark.parametrize("docs", [[], [(1, "one", "en")]])
def test_empty_tables(spark, docs):
    labels = create_df(spark, [], "doc_id BIGINT, quality INT, toxic INT")
    report = FilterAudit().report(
        create_df(spark, docs, "doc_id BIGINT, text STRING, lang STRING"), labels
    )
    assert to_multiset(report) == reference_audit_report(docs, [])
