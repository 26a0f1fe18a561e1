"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Each document window is projected into a latent space and compared with the benchmark passages by cosine
similarity. Candidates are then verified by their word-level longest common subsequence (LCS) with the
passage and by whether the item's answer appears nearby. Exact n-grams are also looked up by hash, so
partial copies are detected regardless of similarity. Documents are never shuffled, and the number of
scans does not depend on the benchmark size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.llm import arrays
from courselens.llm.latent_space import (
    NUM_TERMS,
    LatentSpace,
    split_into_passages,
    document_frequencies,
    inverse_document_frequencies,
    build_passage_matrix,
    passage_terms,
    tokenize_and_hash,
)
from courselens.llm.runtime import MemoryMappedValue, prepare_session
from courselens.storage.scratch import materialize

_MATCH_SCHEMA = (
    "doc_id long, item_id long, cosine double, lcs_share double, answer_found boolean"
)
_MATCH_TYPES = pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_()
_WINDOW_BATCH_SIZE = 1024
_NGRAM_SLOTS = 1 << 20
_WORD_SLOTS = 1 << 11
# Context margin as a fraction of passage length. A candidate window overlaps enough for this to cover the rest.
_REACH = 0.75
_FIT_CHARS_PER_TASK = 1 << 27
# Number of trailing words used as the answer when an item has none.
_CLOSING_WORDS = 3


class _Passage(NamedTuple):
    item_id: int | None
    words: list[int]
    answer: list[int]


class _PassageBatch(NamedTuple):
    """Passages packed into flat arrays. ``words`` stores each passage followed by its answer."""

    item_ids: np.ndarray
    has_id: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, passages: list[_Passage]) -> _PassageBatch:
        ids = [passage.item_id for passage in passages]
        parts = [
            part for passage in passages for part in (passage.words, passage.answer)
        ]
        words = np.fromiter(chain(*parts), np.uint64)
        offsets = arrays.lengths_to_offsets(list(map(len, parts)))
        return cls(
            np.array([item_id or 0 for item_id in ids]),
            np.not_equal(ids, None),
            words,
            offsets,
        )

    def at(self, index: int) -> _Passage:
        words, answer = (
            self.words[start:end].tolist()
            for start, end in pairwise(self.offsets[2 * index :][:3])
        )
        return _Passage(
            int(self.item_ids[index]) if self.has_id[index] else None, words, answer
        )


class _NgramIndex(NamedTuple):
    """Sorted benchmark n-gram hashes, each with the index of the passage that contains its midpoint."""

    hashes: np.ndarray
    passages: np.ndarray
    lengths: list[int]
    # Prefilter on the low hash bits, which rejects most positions faster than a binary search.
    slots: np.ndarray


class _Corpus(NamedTuple):
    matrix: DataFrame
    chars: int


class _Index(NamedTuple):
    space: LatentSpace
    passages: _PassageBatch
    # None if the space's loadings have already been multiplied by the probes.
    probes: np.ndarray | None
    min_cosines: np.ndarray
    runs: _NgramIndex


@dataclass(frozen=True)
class Decontaminator:
    """Find documents that contain a benchmark item (``item_id``, ``text`` and optionally ``answer``).

    Windows span ``2 * stride`` words, and long items are split into passages of up to ``4 * stride``. A
    window is a candidate if its cosine similarity reaches ``candidate_share`` of a verbatim copy's.
    It matches if the LCS with its context covers ``min_lcs`` of the passage, or ``min_lcs_with_answer``
    when the answer is also present. To avoid false positives from frequent words, the LCS needs at least
    ``min_common`` words, and the TF-IDF-weighted share may be at most ``weight_slack`` below the threshold.
    Any exact n-gram of ``min_run`` words also matches, as does a full copy of a shorter item. Items with
    fewer than ``min_words`` words must equal the whole document. Case and punctuation are ignored.

    Term weights are computed from all documents. A latent space of ``rank`` dimensions is fitted in
    ``passes`` iterations on the benchmark and all document passages, with the corpus weighted at
    ``corpus_mass`` relative to the benchmark. A benchmark larger than ``block_bytes`` is split into blocks
    of about that size, each with its own space in a memory-mapped file. This bounds memory use, but the
    compute cost of fitting and searching still grows with the number of blocks.

    Null and empty texts never match, and an empty table yields no matches. Rows with the same id are
    treated as one document or item. Documents with a null id are skipped. Other columns are not read.
    """

    stride: int = 16
    candidate_share: float = 0.35
    min_lcs: float = 0.7
    min_lcs_with_answer: float = 0.5
    min_common: int = 7
    weight_slack: float = 0.2
    min_words: int = 4
    rank: int = 256
    passes: int = 3
    corpus_mass: float = 0.25
    block_bytes: int = 1 << 19
    seed: int = 0
    min_run: int = 10

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return matching (``doc_id``, ``item_id``) pairs with ``cosine``, ``lcs_share`` and ``answer_found``."""
        spark = prepare_session(docs.sparkSession)
        texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
            F.isnotnull("doc_id")
        )
        answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
        items = benchmark.select(
            F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
        )
        items = items.filter(F.isnotnull("text"))
        num_blocks = math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            / self.block_bytes
        )

        weights = inverse_document_frequencies(texts)
        corpus = self._corpus(texts, items, weights)
        indexes = [
            MemoryMappedValue.of(spark, index)
            for block in range(num_blocks)
            if (
                index := self._index(
                    items.filter(
                        F.pmod(F.xxhash64("text"), F.lit(num_blocks)) == block
                    ),
                    corpus,
                    weights,
                )
            )
        ]
        matches = texts.mapInArrow(partial(self._search, indexes), _MATCH_SCHEMA)
        max_scores = [
            F.max(name).alias(name) for name in ("cosine", "lcs_share", "answer_found")
        ]
        return materialize(matches.groupBy("doc_id", "item_id").agg(*max_scores))

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, ``n_items`` and the maximum ``lcs_share`` for each row of ``docs``."""
        matches_by_doc = self.matches(docs, benchmark).groupBy("doc_id")
        match_stats = matches_by_doc.agg(
            F.count("*").alias("n_items"), F.max("lcs_share").alias("lcs_share")
        )
        report = (
            docs.select("doc_id")
            .join(match_stats, "doc_id", "left")
            .fillna(0, ["n_items", "lcs_share"])
        )
        return report.select(
            "doc_id",
            (F.col("n_items") > 0).alias("contaminated"),
            "n_items",
            "lcs_share",
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents that match a benchmark item, preserving all columns of ``docs``."""
        contaminated_ids = self.matches(docs, benchmark).select(
            F.col("doc_id").alias("leak")
        )
        return docs.join(
            contaminated_ids, docs["doc_id"] == contaminated_ids["leak"], "left_anti"
        )

    def _corpus(
        self, texts: DataFrame, items: DataFrame, weights: np.ndarray
    ) -> _Corpus:
        """Materialize the corpus passage matrix over the benchmark's terms, for reuse across blocks and passes."""
        num_chars = texts.agg(F.sum(F.length("text"))).first()[0] or 1
        terms = np.flatnonzero(document_frequencies(items)[:NUM_TERMS])
        matrix = materialize(
            build_passage_matrix(
                texts.withColumn("mass", F.lit(1.0)), weights, terms, 4 * self.stride
            )
        )
        # Limit partitions: each fitting task sends a full tall-skinny matrix, however few passages it has.
        num_partitions = max(
            texts.sparkSession.sparkContext.defaultParallelism,
            math.ceil(num_chars / _FIT_CHARS_PER_TASK),
        )
        return _Corpus(matrix.coalesce(num_partitions), num_chars)

    def _index(
        self, items: DataFrame, corpus: _Corpus, weights: np.ndarray
    ) -> _Index | None:
        width = 4 * self.stride
        entries = list(self._passages(items.toArrow(), width))
        if not entries:
            return None
        passages, passage_ngrams = map(list, zip(*entries))
        hashes = np.concatenate(passage_ngrams)
        passage_ids = np.repeat(np.arange(len(entries)), list(map(len, passage_ngrams)))
        order = np.argsort(hashes)
        lengths = np.array([len(passage.words) for passage in passages])
        slots = np.zeros(_NGRAM_SLOTS, bool)
        slots[hashes & (_NGRAM_SLOTS - 1)] = True
        ngram_index = _NgramIndex(
            hashes[order],
            passage_ids[order],
            sorted({self.min_run, *lengths.clip(max=self.min_run)}),
            slots,
        )

        words = np.array(
            [word for passage in passages for word in passage.words], np.uint64
        )
        terms = passage_terms(
            words, arrays.lengths_to_offsets(lengths)[:-1], lengths, width
        )

        num_chars = items.agg(F.sum(F.length("text"))).first()[0]
        corpus_weight = self.corpus_mass * min(num_chars / corpus.chars, 1.0)
        weighted_items = items.withColumn("mass", F.lit(1.0))
        weighted_corpus = corpus.matrix.withColumn(
            "scale", F.col("scale") * corpus_weight
        )
        vocabulary = np.unique(terms[weights[terms] > 0])
        space = LatentSpace.fit(
            weighted_items,
            weights,
            vocabulary,
            width,
            self.rank,
            self.passes,
            self.seed,
            weighted_corpus,
        )

        # Projection shrinks a passage's norm. Rescale its probe so that an exact copy gets the full score.
        latent = space.project(terms)
        probes = (
            latent.T
            * np.sqrt(space.energy(terms))
            / np.square(latent).sum(axis=1).clip(1e-12)
        )
        # With fewer passages than dimensions, applying the probes per term is faster than per window.
        if len(passages) <= self.rank:
            space = replace(space, loadings=space.loadings @ probes)
            probes = None
        exact_copy_cosines = np.sqrt(
            np.minimum(lengths, 2 * self.stride) / np.maximum(lengths, 2 * self.stride)
        )
        min_cosines = np.where(
            lengths >= self.min_common,
            self.candidate_share * exact_copy_cosines,
            np.inf,
        )
        return _Index(
            space,
            _PassageBatch.of(passages),
            probes,
            min_cosines.astype(np.float32),
            ngram_index,
        )

    def _passages(
        self, items: pa.Table, width: int
    ) -> Iterator[tuple[_Passage, np.ndarray]]:
        """Yield each passage with the hashes of the n-grams centred in it, which may overlap adjacent passages."""
        texts, answers = (_tokenize_texts(items[name]) for name in ("text", "answer"))
        for item_id, words, answer in zip(items["item_id"].to_pylist(), texts, answers):
            if len(words):
                expected_answer = (
                    answer if len(answer) else words[-_CLOSING_WORDS:]
                ).tolist()
                chunks = np.array_split(words, math.ceil(len(words) / width))
                split_points = (
                    arrays.lengths_to_offsets(list(map(len, chunks)))[1:-1]
                    - self.min_run // 2
                ).clip(0)
                for chunk, ngrams in zip(
                    chunks,
                    np.split(
                        _hash_ngrams(words, min(len(words), self.min_run)), split_points
                    ),
                ):
                    yield _Passage(
                        item_id, chunk.tolist(), expected_answer
                    ), arrays.sorted_distinct(ngrams)

    def _search(
        self,
        mapped_indexes: list[MemoryMappedValue[_Index]],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indexes = [index.open() for index in mapped_indexes]
        for batch in batches:
            matches, doc_ids = [], batch["doc_id"].to_pylist()
            for chunk in arrays.iter_text_chunks(batch["text"]):
                tokenized = tokenize_and_hash(chunk)
                for index in indexes:
                    matches += [
                        (doc_ids[text_id], *match)
                        for text_id, *match in self._matches_in(index, *tokenized)
                    ]
                del doc_ids[: len(chunk)]
            if matches:
                names = [field.split()[0] for field in _MATCH_SCHEMA.split(", ")]
                yield pa.record_batch(
                    list(map(pa.array, zip(*matches), _MATCH_TYPES)), names
                )

    def _matches_in(
        self, index: _Index, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        min_share = min(self.min_lcs, self.min_lcs_with_answer)
        candidates = sorted(self._candidates(index, words, offsets), reverse=True)
        for (text_id, passage_id), windows in groupby(
            candidates, lambda candidate: candidate[:2]
        ):
            passage = index.passages.at(passage_id)
            doc_words = words[offsets[text_id] : offsets[text_id + 1]]
            margin = math.ceil(len(passage.words) * _REACH)
            for *_, cosine, start, has_ngram_match in windows:
                context = doc_words[
                    max(start - margin, 0) : start
                    + 2 * self.stride
                    + margin
                    + len(passage.answer)
                ].tolist()
                # Unordered word overlap is an upper bound on the LCS length and is cheaper to compute.
                if (
                    not has_ngram_match
                    and sum(map(set(context).__contains__, passage.words))
                    / len(passage.words)
                    < min_share
                ):
                    continue
                lcs_len = lcs_length(passage.words, context)
                answer_found = _contains_ngram(context, passage.answer)
                lcs_share = lcs_len / len(passage.words)
                threshold = min_share if answer_found else self.min_lcs
                has_lcs_match = lcs_len >= self.min_common and lcs_share >= threshold
                has_lcs_match = (
                    has_lcs_match
                    and _weighted_lcs_share(index.space, passage.words, context)
                    >= threshold - self.weight_slack
                )
                if has_lcs_match or has_ngram_match:
                    yield text_id, passage.item_id, cosine, lcs_share, answer_found
                if has_lcs_match:
                    break

    def _candidates(
        self, index: _Index, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield windows that meet a passage's cosine threshold or have an n-gram match starting in their first half.

        Each tuple holds the text index, passage index, cosine similarity, start offset and n-gram match flag.
        """
        text_ids, starts, lengths = split_into_passages(offsets, self.stride)
        hit_positions, entry_starts, entry_counts = self._copied_runs(
            index.runs, words, offsets
        )
        hit_windows = np.searchsorted(starts, hit_positions, "right") - 1
        for batch_start in range(0, len(text_ids), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE + 1)
            half_window_terms = passage_terms(
                words, starts[batch], lengths[batch], self.stride
            )
            latent = index.space.project(half_window_terms)
            energy = index.space.energy(half_window_terms)
            has_next_half = np.diff(text_ids[batch]) == 0
            latent[:-1] += latent[1:] * has_next_half.astype(np.float32)[:, None]
            energy[:-1] += energy[1:] * has_next_half
            latent /= np.sqrt(energy)[:, None]
            cosines = (latent if index.probes is None else latent @ index.probes)[
                :_WINDOW_BATCH_SIZE
            ]
            has_ngram_match = np.zeros(cosines.shape, bool)
            batch_hits = slice(
                *np.searchsorted(
                    hit_windows, [batch_start, batch_start + _WINDOW_BATCH_SIZE]
                )
            )
            hit_passages = index.runs.passages[
                arrays.concat_ranges(entry_starts[batch_hits], entry_counts[batch_hits])
            ]
            has_ngram_match[
                np.repeat(
                    hit_windows[batch_hits] - batch_start, entry_counts[batch_hits]
                ),
                hit_passages,
            ] = True
            windows, passages = np.divmod(
                np.flatnonzero(has_ngram_match | (cosines >= index.min_cosines)),
                cosines.shape[1],
            )
            max_shares = self._shares_at_most(
                index.passages, passages, words, starts[batch][windows]
            )
            is_candidate = has_ngram_match[windows, passages] | (
                max_shares >= min(self.min_lcs, self.min_lcs_with_answer)
            )
            windows, passages = windows[is_candidate], passages[is_candidate]
            candidate_text_ids = text_ids[batch][windows]
            columns = (
                candidate_text_ids,
                passages,
                cosines[windows, passages].clip(max=1),
                starts[batch][windows] - offsets[candidate_text_ids],
            )
            yield from zip(
                *(
                    column.tolist()
                    for column in (*columns, has_ngram_match[windows, passages])
                )
            )

    def _shares_at_most(
        self,
        passages: _PassageBatch,
        passage_ids: np.ndarray,
        words: np.ndarray,
        window_starts: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the share of each passage's words that occur in its window's context."""
        max_shares = np.zeros(len(passage_ids))
        for batch_start in range(0, len(passage_ids), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            starts, answer_starts, answer_ends = (
                passages.offsets[2 * passage_ids[batch] + step] for step in range(3)
            )
            lengths = answer_starts - starts
            table_offsets = np.arange(len(starts), dtype=np.uint64) * _WORD_SLOTS
            margins = np.ceil(lengths * _REACH).astype(int)
            context_starts = (window_starts[batch] - margins).clip(0)
            context_lengths = (
                window_starts[batch]
                + 2 * self.stride
                + margins
                + answer_ends
                - answer_starts
            ).clip(max=len(words)) - context_starts
            seen = np.zeros(len(starts) * _WORD_SLOTS, bool)
            seen[
                table_offsets.repeat(context_lengths)
                + (
                    words.take(arrays.concat_ranges(context_starts, context_lengths))
                    & (_WORD_SLOTS - 1)
                )
            ] = True
            in_context = seen[
                table_offsets.repeat(lengths)
                + (
                    passages.words.take(arrays.concat_ranges(starts, lengths))
                    & (_WORD_SLOTS - 1)
                )
            ]
            max_shares[batch] = (
                np.add.reduceat(
                    in_context, arrays.lengths_to_offsets(lengths)[:-1], dtype=int
                )
                / lengths
            )
        return max_shares

    def _copied_runs(
        self, ngram_index: _NgramIndex, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the position, first index entry and entry count of each n-gram match that lies within one text."""
        hits = []
        for length in ngram_index.lengths:
            hashes = _hash_ngrams(words, length)
            positions = np.flatnonzero(ngram_index.slots[hashes & (_NGRAM_SLOTS - 1)])
            next_text_ids = np.searchsorted(offsets, positions, "right")
            may_match = (length >= self.min_words) | (
                offsets[next_text_ids] - offsets[next_text_ids - 1] == length
            )
            positions = positions[
                may_match & (positions + length <= offsets[next_text_ids])
            ]
            entry_starts, entry_ends = (
                np.searchsorted(ngram_index.hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            hits.append(
                np.stack([positions, entry_starts, entry_ends - entry_starts])[
                    :, entry_starts < entry_ends
                ]
            )
        hits = np.hstack(hits)
        return tuple(hits[:, hits[0].argsort()])


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length using a bit-parallel algorithm (Hyyrö, 2004)."""
    position_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(left):
        position_masks[word] |= 1 << position
    row = full_mask = (1 << len(left)) - 1
    for mask in filter(None, map(position_masks.get, right)):
        matched = row & mask
        row = ((row + matched) | (row - matched)) & full_mask
    return len(left) - row.bit_count()


def _weighted_lcs_share(
    space: LatentSpace, passage: list[int], context: list[int]
) -> float:
    """Return the maximum weight of a common subsequence as a share of the passage's total weight."""
    passage_words = np.array(passage, np.uint64)
    context_words = np.array(context, np.uint64)
    weights = space.weights[passage_words & (NUM_TERMS - 1)]
    row = np.zeros(len(context_words) + 1)
    for match_weights in (passage_words[:, None] == context_words) * weights[:, None]:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + match_weights))
    return row[-1] / weights.sum()


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash for each n-gram of ``length`` words."""
    hashes = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for offset, multiplier in enumerate(arrays.odd_multipliers(length, seed=1)):
        hashes += words[offset : offset + len(hashes)] * multiplier
    return hashes


def _contains_ngram(words: list[int], ngram: list[int]) -> bool:
    return any(
        words[start : start + len(ngram)] == ngram
        for start, word in enumerate(words)
        if word == ngram[0]
    )


def _tokenize_texts(texts: pa.ChunkedArray) -> list[np.ndarray]:
    words, offsets = tokenize_and_hash(arrays.to_strings(texts))
    return [words[start:end] for start, end in pairwise(offsets)]
