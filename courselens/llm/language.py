"""Language identification by cross-parsing (Ziv and Merhav, "A measure of relative entropy", 1993).

A text is greedily split into the longest phrases that occur in a language's reference text, which a
suffix automaton finds in one transition per byte. The lower the phrase count, weighted by the size of the
reference, the lower the cross entropy. Each reference is built from exact counts over all labelled text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselens.llm import arrays
from courselens.llm.runtime import prepare_session, with_arrow_columns
from courselens.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Segment size in bytes. Parsing is vectorised over thousands of segments, and phrases can span segments.
SEGMENT = 256

_WARMUP_LENGTH = 48
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mean_match double, familiarity double"
)
_PADDING = b"\0"
_RANDOM_BASELINE_BYTES = 256 * SEGMENT
_BATCHES_PER_COUNT = 4
# In scripts without spaces, this many characters count as a word.
_UNSPACED_WORD = 3


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one reference text per language, sorted by language name.

    ``byte_shares`` holds each language's relative byte frequencies. If empty, they come from the references.
    """

    languages: tuple[str, ...]
    references: tuple[bytes, ...]
    byte_shares: tuple[tuple[float, ...], ...] = ()

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        passages: int = 400,
        passage_chars: int = 250,
        max_languages: int = 64,
    ) -> LanguageModel:
        """Fit a model on the ``text`` and ``lang`` columns of ``labelled_df``.

        Every word and byte of every row is counted. A language's reference lists its distinct words by
        descending frequency, up to ``passages`` times ``passage_chars`` characters; a word longer than a
        passage is split into parts. Words that do not fit are parsed as several phrases. Reordering the rows
        or duplicating the whole table does not change the model. Rows with a null ``lang`` or without
        any letters are ignored. With the defaults each language uses about 20 MB per task,
        so more than ``max_languages`` languages raise ``ValueError``.
        """
        training_df = labelled_df.select(F.col("lang").cast("string"), "text").dropna()
        with scratch_scope(prepare_session(labelled_df.sparkSession)):
            counts_df = materialize(_counts(training_df, passage_chars))
            byte_counts = (
                counts_df.filter(F.isnotnull("byte"))
                .groupBy("lang")
                .agg(F.collect_list(F.struct("byte", "n")))
            )
            byte_counts = dict(byte_counts.orderBy("lang").take(max_languages + 1))
            if len(byte_counts) > max_languages:
                raise ValueError(f"the labels name more than {max_languages} languages")
            references = dict(
                _build_reference_texts(
                    counts_df.filter(F.isnotnull("word")), passages * passage_chars
                ).collect()
            )
        byte_shares = (
            _byte_shares(*zip(*histogram)) for histogram in byte_counts.values()
        )
        return cls(
            tuple(byte_counts),
            tuple(references[lang].encode() for lang in byte_counts),
            tuple(byte_shares),
        )

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Add four prediction columns based on each row's full ``text``, replacing columns of the same name.

        ``lang_pred`` is the language with the lowest cross entropy, with ties broken by name. ``score``, from
        0 to 1, is its relative entropy reduction over the runner-up, and ``mean_match`` is its mean
        phrase length in bytes. ``familiarity``, from 0 to 1, is the relative reduction in phrase count
        against a baseline of that language's shuffled bytes, independent of the other languages' scores.
        A text that is null or has no letters gets ``und`` and zeros, as does every text if the model
        has no languages. Duplicate rows are preserved, and empty input gives empty output.
        """
        prepare_session(docs_df.sparkSession)
        return with_arrow_columns(
            docs_df, self._predictions, _PREDICTION_SCHEMA, "text"
        )

    def keep_identified(
        self, docs_df: DataFrame, min_familiarity: float = 0.15
    ) -> DataFrame:
        """Run :meth:`identify` and filter out texts that are undetermined or below ``min_familiarity``.

        The margin over the runner-up is ignored. A model with no languages cannot score texts, so it keeps all rows.
        """
        is_identified = (F.col("lang_pred") != UNDETERMINED) & (
            F.col("familiarity") >= min_familiarity
        )
        return (
            self.identify(docs_df).filter(is_identified)
            if self.languages
            else self.identify(docs_df)
        )

    @cached_property
    def _chance_rates(self) -> list[float]:
        """The baseline phrases per byte for each language, measured on its own bytes in random order."""
        rates = []
        byte_shares = self.byte_shares or [
            _byte_shares(list(reference)) for reference in self.references
        ]
        for automaton, shares in zip(self._automata, byte_shares):
            sorted_bytes = np.arange(256, dtype=np.uint8).repeat(
                np.rint(np.multiply(shares, _RANDOM_BASELINE_BYTES)).astype(int)
            )
            shuffled_bytes = (
                np.random.default_rng(0).permutation(sorted_bytes).tobytes()
            )
            rates.append(
                count_phrases([automaton], [shuffled_bytes]).item()
                / len(shuffled_bytes)
            )
        return rates

    @cached_property
    def _automata(self) -> list[SuffixAutomaton]:
        """One automaton per language, built on each task's model copy so idle Python workers do not retain them."""
        return [SuffixAutomaton(reference) for reference in self.references]

    def _predictions(self, texts: pa.Array) -> pa.StructArray:
        normalised = [
            text
            for chunk in arrays.iter_text_chunks(texts)
            for text in normalise_texts(chunk)
        ]
        lengths = np.array([len(text) for text in normalised])
        phrase_counts = count_phrases(self._automata, normalised)
        bits_per_phrase = np.array(
            [math.log2(len(reference)) for reference in self.references]
        )

        # Add a fallback row for the undetermined label, with one phrase per byte. It never outranks a language.
        phrase_counts = np.vstack([phrase_counts, lengths])
        bits_per_phrase = np.append(bits_per_phrase, bits_per_phrase.max(initial=1))
        entropy = phrase_counts * bits_per_phrase[:, None]
        best_index = np.where(lengths > 0, entropy.argmin(axis=0), len(self.languages))
        best_entropy, runner_up_entropy = np.sort(entropy, axis=0)[:2][[0, -1]]
        best_phrase_counts = phrase_counts[best_index, np.arange(len(normalised))]
        # Exclude the last phrase, because it is truncated by the end of the text.
        baseline_ratio = (best_phrase_counts - 1) / (
            np.append(self._chance_rates, 1)[best_index] * np.maximum(lengths, 1)
        )
        return pa.StructArray.from_arrays(
            [
                pa.array([*self.languages, UNDETERMINED]).take(best_index),
                (runner_up_entropy - best_entropy) / np.maximum(runner_up_entropy, 1),
                lengths / np.maximum(best_phrase_counts, 1),
                np.where(best_index < len(self.languages), 1 - baseline_ratio, 0).clip(
                    0, 1
                ),
            ],
            ["lang_pred", "score", "mean_match", "familiarity"],
        )


class SuffixAutomaton:
    """Recognises the substrings of a reference, and starts a new phrase when a match cannot be extended."""

    def __init__(self, reference: bytes):
        alphabet = sorted(set(reference))
        unseen_column = len(alphabet)
        padding_column = len(alphabet) + 1
        width = len(alphabet) + 2
        self._columns = np.full(256, unseen_column, np.int32)
        self._columns[[*alphabet, *_PADDING]] = [*range(len(alphabet)), padding_column]
        transitions = _build_transition_table(
            self._columns[list(reference)].tolist(), width
        )

        # Each entry is twice the offset of the next state's row, plus 1 if the transition starts a phrase.
        transitions *= 2 * width
        transitions[0] += 1
        np.copyto(transitions, transitions[0].copy(), where=transitions == 0)
        transitions[:, padding_column] = 0
        self._steps = transitions.ravel()

    def phrases(self, segments: np.ndarray, is_continuation: np.ndarray) -> np.ndarray:
        """Count the phrases that start in each column of a byte matrix.

        ``is_continuation`` flags columns that continue the previous one. Two parses of a text converge quickly,
        so each column's start state is estimated from the last bytes of the previous column. The few columns
        with a wrong estimate are then reparsed sequentially.
        """
        estimated_states, _ = self._run(
            segments[-_WARMUP_LENGTH:], np.zeros(len(is_continuation), np.int32)
        )
        start_states = np.roll(estimated_states, 1) * is_continuation
        end_states, counts = self._run(segments, start_states)
        for column in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ):
            while (
                column < len(start_states)
                and is_continuation[column]
                and start_states[column] != end_states[column - 1]
            ):
                start_states[column] = end_states[column - 1]
                end_states[column], counts[column] = self._run_one(
                    segments[:, column], int(start_states[column])
                )
                column += 1
        return counts

    def _run(
        self, segments: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros_like(states)
        for symbols in segments:
            entries = self._steps.take(states + self._columns.take(symbols))
            counts += entries & 1
            states = entries >> 1
        return states, counts

    def _run_one(self, segment: np.ndarray, state: int) -> tuple[int, int]:
        transitions, count = memoryview(self._steps), 0
        for column in self._columns.take(segment).tolist():
            state, starts_phrase = divmod(transitions[state + column], 2)
            count += starts_phrase
        return state, count


def normalise_texts(texts: Sequence[str]) -> list[bytes]:
    """Normalise each text to lowercase runs of letters, each followed by one space, encoded as UTF-8."""
    code_points, offsets = arrays.to_code_points(texts, terminator="  ")
    lowercased = arrays.lower_case_table(r"\p{L}").take(code_points)
    keep_mask = lowercased != 0
    keep_mask[1:] |= keep_mask[:-1].copy()
    lowercased = np.maximum(lowercased, ord(" "))
    lowercased[offsets[1:] - 1], keep_mask[offsets[1:] - 1] = ord("\n"), True
    return (
        lowercased[keep_mask].tobytes().decode("utf-32-le").encode().split(b"\n")[:-1]
    )


def count_phrases(
    automata: Sequence[SuffixAutomaton], texts: Sequence[bytes]
) -> np.ndarray:
    """Return a matrix of phrase counts, with one row per automaton and one column per normalised text."""
    segment_counts = [-(-len(text) // SEGMENT) for text in texts]
    padded = b"".join(
        text.ljust(count * SEGMENT, _PADDING)
        for text, count in zip(texts, segment_counts)
    )
    segments = np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT).T.copy()
    offsets = arrays.lengths_to_offsets(segment_counts)
    is_continuation = np.isin(np.arange(offsets[-1]), offsets, invert=True)
    cumulative_counts = [
        arrays.lengths_to_offsets(automaton.phrases(segments, is_continuation))[offsets]
        for automaton in automata
    ]
    return np.diff(np.reshape(cumulative_counts, (len(automata), len(texts) + 1)))


def _build_transition_table(symbols: list[int], width: int) -> np.ndarray:
    """Build the suffix automaton's transition table, with 0 for missing transitions (Blumer et al., 1985)."""
    table = np.zeros((2 * len(symbols) + 1, width), np.int32)
    lengths, suffix_links, last = [0], [-1], 0
    for symbol in symbols:
        state, last = last, len(lengths)
        lengths.append(lengths[state] + 1)
        suffix_links.append(0)
        while state >= 0 and not table[state, symbol]:
            table[state, symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = next_state = int(table[state, symbol])
        if lengths[next_state] > lengths[state] + 1:
            clone = len(lengths)
            table[clone] = table[next_state]
            lengths.append(lengths[state] + 1)
            suffix_links.append(suffix_links[next_state])
            suffix_links[next_state] = suffix_links[last] = clone
            while state >= 0 and table[state, symbol] == next_state:
                table[state, symbol] = clone
                state = suffix_links[state]
    return table[: len(lengths)]


def _counts(df: DataFrame, max_word_chars: int) -> DataFrame:
    """Return the exact count ``n`` per ``lang`` and either ``word`` (including its trailing space) or ``byte``."""
    unspaced_chars = arrays.UNSPACED.strip("[]").replace("{", "{Is")
    word_pattern = f"(?:[{unspaced_chars}]{{1,{min(_UNSPACED_WORD, max_word_chars)}}}|[^ {unspaced_chars}]{{1,{max_word_chars}}}) ?"
    counts_df = df.mapInArrow(
        _partial_counts, "lang string, word string, byte long, n long"
    )
    counts_df = counts_df.withColumn(
        "word", F.explode_outer(F.regexp_extract_all("word", F.lit(word_pattern), 0))
    )
    return counts_df.groupBy("lang", "word", "byte").agg(F.sum("n").alias("n"))


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word and byte counts per language, aggregating a few batches at a time."""

    def build_count_batch(
        lang: pa.Scalar, words: pa.Array, byte_values: pa.Array, counts: pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(counts)),
                "word": words,
                "byte": byte_values,
                "n": counts,
            }
        )

    for table in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_COUNT)):
        for lang in table["lang"].unique():
            word_chunks = []
            byte_counts = np.zeros(256, np.int64)
            for texts in arrays.iter_text_chunks(
                table["text"].filter(pc.equal(table["lang"], lang))
            ):
                text_bytes = np.frombuffer(b"".join(normalise_texts(texts)), np.uint8)
                word_chunks.append(
                    arrays.to_binary_array(
                        text_bytes,
                        np.append(0, np.flatnonzero(text_bytes == ord(" ")) + 1),
                    )
                )
                byte_counts += np.bincount(text_bytes, minlength=256)
            if len(byte_values := np.flatnonzero(byte_counts)):
                words, word_counts = (
                    pa.chunked_array(word_chunks).value_counts().flatten()
                )
                yield build_count_batch(
                    lang,
                    words.cast(pa.string()),
                    pa.nulls(len(words), pa.int64()),
                    word_counts,
                )
                yield build_count_batch(
                    lang,
                    pa.nulls(len(byte_values), pa.string()),
                    pa.array(byte_values),
                    pa.array(byte_counts[byte_values]),
                )


def _build_reference_texts(words_df: DataFrame, max_chars: int) -> DataFrame:
    """Concatenate the most frequent words per ``lang``, up to ``max_chars`` characters plus a trailing space.

    Words are grouped by count and a tie-breaking hash bucket. Only groups that start within the limit are ranked.
    """
    words_df = words_df.withColumns(
        {"rarity": -F.col("n"), "lot": F.pmod(F.xxhash64("word"), F.lit(64))}
    )
    group_keys = ["lang", "rarity", "lot"]
    window = Window.partitionBy("lang").orderBy("rarity", "lot")
    group_sizes_df = words_df.groupBy(group_keys).agg(
        F.sum(F.length("word")).alias("chars")
    )
    group_offsets_df = group_sizes_df.withColumn(
        "start", F.sum("chars").over(window) - F.col("chars")
    )
    candidates_df = words_df.join(
        F.broadcast(group_offsets_df.filter(F.col("start") < max_chars)),
        group_keys,
        "left_semi",
    )
    word_offsets_df = candidates_df.withColumn(
        "end", F.sum(F.length("word")).over(window.orderBy("rarity", "lot", "word"))
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("end", "word")))["word"]
    return (
        word_offsets_df.filter(F.col("end") <= max_chars + 1)
        .groupBy("lang")
        .agg(F.array_join(sorted_words, ""))
    )


def _byte_shares(
    byte_values: Sequence[int], counts: Sequence[int] | None = None
) -> tuple[float, ...]:
    totals = np.bincount(byte_values, counts, 256)
    return tuple((totals / totals.sum()).tolist())
