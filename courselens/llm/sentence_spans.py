"""Deduplicate passages using sliding windows of sentences."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.llm import arrays
from courselens.llm.runtime import prepare_session, unused_name, with_arrow_columns
from courselens.operators.joins import lookup_join
from courselens.storage.scratch import materialize

# A sentence ends at a newline, a full-width terminator, or terminators and closing punctuation before whitespace.
_SENTENCE = re.compile(
    r"""(?=.) (?: [^.!?。！？\n]++ | [.!?]++ (?! ["'”’»)\]]*+ (?:\s|\Z) ) )*+ [.!?。！？]*+ ["'”’»)\]]*+ \s*+""",
    re.DOTALL | re.VERBOSE,
)
# In scripts written without spaces, each character counts as a word.
_WORD_PART = regex.compile(f"{arrays.UNSPACED}|(?:(?!{arrays.UNSPACED}).)+")
_MAY_BE_UNSPACED = re.compile(r"[\u0e00-\u19ff\u2e80-\U0003ffff]")
_CLEANED_SCHEMA = "text string, n_sentences long, n_removed long"


class _Spans(NamedTuple):
    """The spans in a batch of texts: each span's hash, text index and range of batch-wide sentence indices."""

    hashes: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


@dataclass(frozen=True)
class SentenceSpanDedup:
    """Removes every sentence covered by a duplicate of an earlier span.

    A span is any window of ``sentences`` consecutive sentences with at least ``min_words`` words, since
    shorter ones repeat by chance. Two more span types catch passages made of a few long sentences:
    windows of fewer sentences with at least ``long_words`` words, and the ``long_words`` words before
    each sentence end and each anchor inside a longer sentence. The latter cover a sentence if they include
    all of it or at least ``min_words`` of its words. Every repeated passage of twice ``long_words`` therefore
    contains a span, regardless of its position. Sentences longer than ``run_on_words`` are split at their
    anchors, so that unpunctuated text loses only the duplicate passage.

    In scripts without spaces, each character is a word. Spans are compared by a 64-bit hash that ignores
    case and the type and amount of whitespace. The first occurrence is the one with the lowest ``doc_id``,
    then the earliest position within that document.

    Null texts stay null, and texts without duplicates are returned unchanged. A document keeps its row even
    if all its sentences are removed. Rows with the same ``doc_id`` are not deduplicated against each other.
    A row with a null id is only compared with itself. Empty input produces empty output.
    """

    sentences: int = 3
    min_words: int = 8
    long_words: int = 25
    run_on_words: int = 100

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return every row of ``docs`` with deduplicated ``text``, the original ``n_sentences`` and ``n_removed``.

        Existing columns with those names are replaced, and all others are preserved.
        """
        prepare_session(docs.sparkSession)
        texts = docs.select("doc_id", "text").dropna()
        spans = with_arrow_columns(
            texts, self._distinct_spans, "spans array<long>", "text"
        ).drop("text")
        spans = materialize(spans.select("doc_id", F.explode("spans").alias("span")))
        shared_spans = (
            spans.groupBy("span")
            .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            .filter(F.col("first") < F.col("last"))
        )
        doc_id_col = unused_name("owner")
        seen_col = unused_name("seen")
        seen_spans = (
            lookup_join(spans, shared_spans, "span")
            .filter(F.col("doc_id") > F.col("first"))
            .groupBy(F.col("doc_id").alias(doc_id_col))
            .agg(F.collect_set("span").alias(seen_col))
        )
        joined = docs.join(seen_spans, F.col("doc_id") == F.col(doc_id_col), "left")
        return with_arrow_columns(
            joined, self._cleaned, _CLEANED_SCHEMA, "text", seen_col
        ).drop(doc_id_col, seen_col)

    def sentences_of(self, text: str) -> list[str]:
        """Split ``text`` with :func:`split_sentences`, then split run-on sentences at their anchors."""
        sentences = []
        split_words = _get_word_splitter(text)
        max_safe_chars = self.run_on_words * (2 if split_words is str.split else 1)
        for sentence in split_sentences(text):
            if (
                len(sentence) > max_safe_chars
                and len(words := split_words(sentence)) > self.run_on_words
            ):
                starts = _find_word_starts(sentence, words)
                split_offsets = [
                    starts[anchor]
                    for anchor in select_anchors(words, self.long_words)
                    if anchor
                ]
                sentences += [
                    sentence[start:end]
                    for start, end in pairwise([0, *split_offsets, len(sentence)])
                ]
            else:
                sentences.append(sentence)
        return sentences

    def _spans(self, texts: list[list[str]]) -> _Spans:
        word_hashes, offsets = _hash_sentence_words(list(chain.from_iterable(texts)))
        word_counts = np.diff(offsets)
        sentence_counts = list(map(len, texts))
        sentence_ids = np.arange(len(word_counts))
        text_ids = np.repeat(np.arange(len(texts)), sentence_counts)
        text_starts = arrays.lengths_to_offsets(sentence_counts)[text_ids]

        # Build the word windows preceding each sentence end and each anchor.
        anchors = _find_anchor_positions(word_hashes, offsets, self.long_words)
        end_sentences = np.append(
            sentence_ids, np.searchsorted(offsets, anchors, "right") - 1
        )
        ends = np.append(offsets[1:], anchors)
        in_bounds = ends - self.long_words >= offsets[text_starts[end_sentences]]
        end_sentences = end_sentences[in_bounds]
        starts = ends[in_bounds] - self.long_words
        ends = ends[in_bounds]
        first_full_sentences = np.maximum(
            np.searchsorted(offsets, starts), text_starts[end_sentences]
        )
        covers_first = offsets[first_full_sentences] - starts >= self.min_words
        covers_last = ends - offsets[end_sentences] >= np.minimum(
            self.min_words, word_counts[end_sentences]
        )
        span_groups = [
            (
                starts,
                ends,
                text_ids[end_sentences],
                first_full_sentences - covers_first,
                end_sentences + covers_last,
            )
        ]

        for length in range(1, self.sentences + 1):
            stops = sentence_ids[sentence_ids + 1 - length >= text_starts] + 1
            required_words = (
                self.min_words if length == self.sentences else self.long_words
            )
            stops = stops[offsets[stops] - offsets[stops - length] >= required_words]
            span_groups.append(
                (
                    offsets[stops - length],
                    offsets[stops],
                    text_ids[stops - 1],
                    stops - length,
                    stops,
                )
            )
        starts, ends, *coverage = map(np.concatenate, zip(*span_groups))
        return _Spans(
            arrays.hash_word_spans(word_hashes, starts, ends).view(np.int64), *coverage
        )

    def _distinct_spans(self, texts: pa.Array) -> pa.StructArray:
        span_lists = []
        for chunk in arrays.iter_text_chunks(texts):
            spans = self._spans(list(map(self.sentences_of, chunk)))
            unique_indices = np.unique(
                _per_text_span_keys(spans.hashes, spans.texts), return_index=True
            )[1]
            unique_indices = unique_indices[
                spans.texts[unique_indices].argsort(kind="stable")
            ]
            counts = np.bincount(spans.texts[unique_indices], minlength=len(chunk))
            span_lists.append(
                arrays.to_list_array(spans.hashes[unique_indices], counts)
            )
        return pa.StructArray.from_arrays([pa.concat_arrays(span_lists)], ["spans"])

    def _repeated(
        self, texts: list[list[str]], seen_spans: pa.Array
    ) -> list[np.ndarray]:
        """Return a mask per text of sentences covered by a span found earlier in that text or in its ``seen_spans``."""
        spans = self._spans(texts)
        text_offsets = arrays.lengths_to_offsets(list(map(len, texts)))
        keys, key_indices = np.unique(
            _per_text_span_keys(spans.hashes, spans.texts), return_inverse=True
        )
        seen_text_ids = np.repeat(
            np.arange(len(texts)), seen_spans.value_lengths().fill_null(0)
        )
        is_seen = np.isin(
            keys,
            _per_text_span_keys(seen_spans.flatten().to_numpy(), seen_text_ids),
            assume_unique=True,
        )
        first_stops = np.where(is_seen, 0, text_offsets[-1])
        np.minimum.at(first_stops, key_indices, spans.stops)
        # A span repeated within a single sentence still counts as the first occurrence.
        is_duplicate = first_stops[key_indices] < spans.stops
        covered = np.zeros(text_offsets[-1], bool)
        covered[
            arrays.concat_ranges(
                spans.starts[is_duplicate],
                (spans.stops - spans.starts)[is_duplicate].clip(0),
            )
        ] = True
        return np.split(covered, text_offsets[1:-1])

    def _cleaned(self, texts: pa.Array, seen_spans: pa.Array) -> pa.StructArray:
        results = []
        is_valid = texts.is_valid().to_pylist()
        for chunk in arrays.iter_text_chunks(texts):
            split_texts = list(map(self.sentences_of, chunk))
            for sentences, covered in zip(
                split_texts,
                self._repeated(split_texts, seen_spans.slice(len(results), len(chunk))),
            ):
                removed_indices = set(np.flatnonzero(covered).tolist())
                text = (
                    _remove_sentences(sentences, removed_indices)
                    if is_valid[len(results)]
                    else None
                )
                results.append((text, len(sentences), len(removed_indices)))
        return pa.array(
            results,
            pa.struct(
                {
                    "text": pa.string(),
                    "n_sentences": pa.int64(),
                    "n_removed": pa.int64(),
                }
            ),
        )


def split_sentences(text: str) -> list[str]:
    """Split ``text`` into sentences, keeping trailing whitespace so that they concatenate back to the original."""
    return _SENTENCE.findall(text)


def select_anchors(words: list[str], window_size: int) -> list[int]:
    """Return the index of the minimum-hash word in each sliding window; empty for ``window_size`` words or fewer.

    Identical windows select the same word regardless of context (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
    """
    return _find_anchor_positions(
        *_hash_sentence_words([" ".join(words)]), window_size
    ).tolist()


def _find_anchor_positions(
    word_hashes: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the anchors of every sentence (see :func:`select_anchors`) as indices into ``word_hashes``."""
    word_counts = np.diff(offsets)
    starts = arrays.concat_ranges(
        offsets[:-1],
        np.where(word_counts > window_size, word_counts - window_size + 1, 0),
    )
    min_hashes, anchors = word_hashes[starts], starts
    for step in range(1, window_size):
        next_hashes = word_hashes[starts + step]
        anchors = np.where(next_hashes < min_hashes, starts + step, anchors)
        min_hashes = np.minimum(next_hashes, min_hashes)
    return arrays.sorted_distinct(anchors)


def _hash_sentence_words(sentences: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return arrays.hash_words(sentences, _case_folding_table(), split_unspaced=True)


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lowercase lookup table for all characters except those ``str.split`` treats as whitespace."""
    table = arrays.lower_case_table(r"[^\s\x1c-\x1f]").copy()
    table[0] = arrays.CODE_POINTS
    return table


def _per_text_span_keys(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return keys that match for identical spans within the same text."""
    return hashes + text_ids


def _get_word_splitter(text: str) -> Callable[[str], list[str]]:
    """Return a function that splits substrings of ``text`` into words."""
    if text.isascii() or not _MAY_BE_UNSPACED.search(text):
        return str.split
    return lambda substring: [
        word for token in substring.split() for word in _WORD_PART.findall(token)
    ]


def _find_word_starts(text: str, words: list[str]) -> list[int]:
    starts, end = [], 0
    for word in words:
        starts.append(text.index(word, end))
        end = starts[-1] + len(word)
    return starts


def _remove_sentences(sentences: list[str], removed_indices: set[int]) -> str:
    retained: list[str] = []
    for index, sentence in enumerate(sentences):
        if index not in removed_indices:
            retained.append(sentence)
        elif retained and (
            index == len(sentences) - 1
            or sentence.count("\n") > retained[-1].count("\n")
        ):
            # Move whitespace that ends a line, a paragraph or the text to the last retained sentence.
            retained[-1] = retained[-1].rstrip() + sentence[len(sentence.rstrip()) :]
    return "".join(retained)
