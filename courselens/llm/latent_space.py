"""A latent semantic space for passages: TF-IDF vectors, reduced by a distributed randomised SVD.

Based on Halko, Martinsson and Tropp, "Finding structure with randomness", 2011. The matrix is stored as a
sparse table with one row per passage. In each pass, tasks multiply a thin matrix by it and by its
transpose, and Spark sums the partial results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from courselens.llm import arrays
from courselens.llm.runtime import MemoryMappedValue

# Words are hashed into this many terms, which bounds every table here regardless of corpus size.
NUM_TERMS = 1 << 20

_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_ROW_BATCH_SIZE = 256
_PASSAGE_BATCH_SIZE = 4096
# Above this many occurrences per passage, a term is faster to multiply as a dense column.
_DENSE_RATE = 1 / 20
_VALUES_PER_BLOCK = 1 << 16
_OVERSAMPLING = 16


def tokenize_and_hash(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive hashes of all words (runs of letters and digits) and each text's offset into them.

    In scripts without spaces each character is a word.
    """
    return arrays.hash_words(
        texts, arrays.lower_case_table(_WORD_CHARACTER), split_unspaced=True
    )


def passage_terms(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return one row of term ids per passage, padded to ``width`` with the zero-weight term ``NUM_TERMS``."""
    terms = np.full((len(starts), width), NUM_TERMS, np.int32)
    terms[np.arange(width) < lengths[:, None]] = word_hashes[
        arrays.concat_ranges(starts, lengths)
    ] & (NUM_TERMS - 1)
    return terms


def split_into_passages(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text into ``width``-word passages plus a remainder. Return their text indices, starts and lengths."""
    passage_counts = -(-np.diff(offsets) // width)
    text_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
    starts = (
        offsets[text_indices]
        + arrays.concat_ranges(np.zeros_like(passage_counts), passage_counts) * width
    )
    return text_indices, starts, np.minimum(offsets[text_indices + 1] - starts, width)


def document_frequencies(texts_df: DataFrame) -> np.ndarray:
    """Count the rows whose ``text`` contains each term. The padding term counts as present in every row."""
    return _sum_task_arrays(
        texts_df.select("text"), _document_counts, NUM_TERMS + 1, np.uint32
    )


def inverse_document_frequencies(texts_df: DataFrame) -> np.ndarray:
    """Return the smoothed IDF of every term over the ``text`` column, with 0 for the padding term."""
    doc_counts = document_frequencies(texts_df)
    return np.append(
        1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1])), 0
    ).astype(np.float32)


def build_passage_matrix(
    texts_df: DataFrame, weights: np.ndarray, terms: np.ndarray, width: int
) -> DataFrame:
    """Build a sparse matrix with one row per passage of ``width`` words that contains any of ``terms``.

    Each input row has a ``text`` and its sample weight, ``mass``. Each output row has the matching ``terms``
    as 32-bit integers, and a ``scale``: the mass divided by the squared norm of the full passage.
    """
    is_selected = np.zeros(NUM_TERMS + 1, bool)
    is_selected[terms] = True
    shared = MemoryMappedValue.of(texts_df.sparkSession, (weights, is_selected))
    return texts_df.select("text", "mass").mapInArrow(
        partial(_iter_sparse_rows, shared, width), "terms binary, scale double"
    )


@dataclass(frozen=True, eq=False)
class LatentSpace:
    """Term weights and loadings, where a loading is one occurrence's contribution to a passage's latent vector.

    ``loadings`` has one row per term in the space, plus a final row of zeros for out-of-vocabulary terms.
    """

    weights: np.ndarray
    rows: np.ndarray
    loadings: np.ndarray

    @classmethod
    def fit(
        cls,
        texts_df: DataFrame,
        weights: np.ndarray,
        terms: np.ndarray,
        width: int,
        rank: int,
        passes: int,
        seed: int,
        corpus_df: DataFrame | None = None,
    ) -> LatentSpace:
        """Fit the top ``rank`` right singular vectors, over ``terms``, of passages of ``width`` words.

        Each row of ``texts_df`` has a ``text`` and a ``mass``, the sample weight of each of its passages. Every
        pass also includes ``corpus_df``, a :func:`build_passage_matrix` result over these terms or a superset.
        """
        matrix_df = build_passage_matrix(texts_df, weights, terms, width)
        if corpus_df is not None:
            matrix_df = corpus_df.union(matrix_df)
        term_to_row = np.full(NUM_TERMS + 1, len(terms), np.int32)
        term_to_row[terms] = np.arange(len(terms))

        def build_space(basis: np.ndarray) -> LatentSpace:
            return cls(
                weights,
                term_to_row,
                np.pad(basis * weights[terms, None], ((0, 1), (0, 0))).astype(
                    np.float32
                ),
            )

        sketch = np.random.default_rng(seed).standard_normal(
            (len(terms), rank + _OVERSAMPLING)
        )
        for _ in range(passes):
            basis = np.linalg.qr(sketch).Q
            broadcast_space = texts_df.sparkSession.sparkContext.broadcast(
                build_space(basis)
            )
            sketch = _sum_task_arrays(
                matrix_df, partial(_gram_product, broadcast_space), basis.size
            ).reshape(basis.shape)
            sketch *= weights[terms, None]
            broadcast_space.destroy()
        rotation = np.linalg.eigh(basis.T @ sketch).eigenvectors
        return build_space(basis @ rotation[:, ::-1][:, :rank])

    def project(self, passages: np.ndarray) -> np.ndarray:
        """Return the latent vector for each row of term ids."""
        latent = np.zeros((len(passages), self.loadings.shape[1]), np.float32)
        term_rows = self.rows.take(passages)
        in_vocabulary = term_rows < len(self.loadings) - 1
        _add_segment_sums(
            latent, self.loadings, term_rows[in_vocabulary], in_vocabulary.sum(axis=1)
        )
        return latent

    def energy(self, passages: np.ndarray) -> np.ndarray:
        """Return the squared norm of each row's full TF-IDF vector, treating repeated terms as separate entries."""
        return np.square(self.weights.take(passages)).sum(axis=1)


class _TermCountMatrix:
    """Counts of a space's terms in ``size`` passages, built from ``terms`` and their sorted ``passage_indices``.

    Frequent terms are stored as columns of a dense matrix, and the rest as a sparse list of occurrences.
    """

    def __init__(
        self,
        space: LatentSpace,
        terms: np.ndarray,
        passage_indices: np.ndarray,
        size: int,
    ):
        term_rows = space.rows.take(terms)
        is_frequent = (
            np.bincount(term_rows, minlength=len(space.loadings))[:-1]
            > _DENSE_RATE * size
        )
        dense_indices, sparse_indices = (
            np.flatnonzero(np.append(mask, False).take(term_rows))
            for mask in (is_frequent, ~is_frequent)
        )
        self._frequent = np.flatnonzero(is_frequent)
        self._rows = term_rows.take(sparse_indices)
        self._holders = passage_indices.take(sparse_indices)
        n_frequent = len(self._frequent)
        flat_indices = passage_indices.take(dense_indices) * n_frequent + (
            np.cumsum(is_frequent) - 1
        ).take(term_rows.take(dense_indices))
        self._dense = (
            np.bincount(flat_indices, minlength=size * n_frequent)
            .astype(np.float32)
            .reshape(size, n_frequent)
        )

    def times(self, term_vectors: np.ndarray) -> np.ndarray:
        """Multiply this matrix by ``term_vectors``, which has one row per term."""
        product = self._dense @ term_vectors[self._frequent]
        _add_segment_sums(product, term_vectors, self._rows, np.bincount(self._holders))
        return product

    def add_transposed(self, passage_vectors: np.ndarray, totals: np.ndarray) -> None:
        """Multiply the transpose by ``passage_vectors`` (one row per passage) and add the result to ``totals``."""
        totals[self._frequent] += self._dense.T @ passage_vectors
        passages_by_term = (
            np.sort(self._rows.astype(np.int64) << 32 | self._holders) & 0xFFFFFFFF
        )
        _add_segment_sums(
            totals, passage_vectors, passages_by_term, np.bincount(self._rows)
        )


def _document_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Return each term's document frequency within a partition. The padding term counts as present in every text."""
    counts = np.zeros(NUM_TERMS + 1, np.int64)
    for chunk in (
        chunk for batch in batches for chunk in arrays.iter_text_chunks(batch["text"])
    ):
        word_hashes, offsets = tokenize_and_hash(chunk)
        text_indices = np.repeat(np.arange(len(chunk)), np.diff(offsets))
        np.add.at(
            counts,
            arrays.sorted_distinct(
                text_indices * NUM_TERMS
                + (word_hashes.view(np.int64) & (NUM_TERMS - 1))
            )
            % NUM_TERMS,
            1,
        )
        counts[-1] += len(chunk)
    return counts


def _iter_sparse_rows(
    shared: MemoryMappedValue[tuple[np.ndarray, np.ndarray]],
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    weights, is_selected = shared.open()
    for batch in batches:
        sample_weights = batch["mass"].to_numpy()
        for chunk in arrays.iter_text_chunks(batch["text"]):
            word_hashes, offsets = tokenize_and_hash(chunk)
            text_indices, starts, lengths = split_into_passages(offsets, width)
            passages = passage_terms(word_hashes, starts, lengths, width)
            scales = sample_weights[text_indices] / np.square(
                weights.take(passages)
            ).sum(axis=1)
            term_mask = is_selected.take(passages)
            byte_lengths = term_mask.sum(axis=1) * passages.itemsize
            terms = arrays.to_binary_array(
                passages[term_mask].view(np.uint8),
                arrays.lengths_to_offsets(byte_lengths),
            )
            yield pa.record_batch(
                {"terms": terms.cast(pa.binary()), "scale": scales}
            ).filter(byte_lengths > 0)
            sample_weights = sample_weights[len(chunk) :]


def _gram_product(
    shared: Broadcast[LatentSpace], batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """For each term, sum the scaled latent vectors of the partition's passages, once per occurrence of the term."""
    space = shared.value
    total = np.zeros(space.loadings[:-1].shape)
    for batch in batches:
        product = np.zeros(total.shape, np.float32)
        for start in range(0, len(batch), _PASSAGE_BATCH_SIZE):
            passages = batch.slice(start, _PASSAGE_BATCH_SIZE)
            buffer, offsets = arrays.unpack_binary_array(
                passages["terms"].cast(pa.large_binary())
            )
            terms = buffer[offsets[0] : offsets[-1]].view(np.int32)
            passage_indices = np.repeat(
                np.arange(len(passages)), np.diff(offsets) // terms.itemsize
            )
            term_counts = _TermCountMatrix(space, terms, passage_indices, len(passages))
            latent = term_counts.times(space.loadings)
            latent *= passages["scale"].to_numpy().astype(np.float32)[:, None]
            term_counts.add_transposed(latent, product)
        total += product
    return total.ravel()


def _add_segment_sums(
    totals: np.ndarray, matrix: np.ndarray, row_indices: np.ndarray, lengths: np.ndarray
) -> None:
    """Split ``row_indices`` into segments of ``lengths``, and add segment i's ``matrix`` rows to ``totals[i]``."""
    offsets = arrays.lengths_to_offsets(lengths)
    longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
    # Vectorise across segments, in batches small enough for their sums to stay in the CPU cache.
    for batch_start in range(0, len(longest_first), _ROW_BATCH_SIZE):
        segment_ids = longest_first[batch_start : batch_start + _ROW_BATCH_SIZE]
        segment_starts = offsets[segment_ids]
        segment_lengths = lengths[segment_ids]
        sums = matrix.take(row_indices.take(segment_starts), axis=0)
        for step in range(1, segment_lengths[0]):
            n_active = np.count_nonzero(segment_lengths > step)
            sums[:n_active] += matrix.take(
                row_indices.take(segment_starts[:n_active] + step), axis=0
            )
        totals[segment_ids] += sums


def _sum_task_arrays(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    shuffle_dtype: type = np.float32,
) -> np.ndarray:
    """Compute an array of length ``size`` per partition and sum the arrays block by block on the executors."""

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_fn(batches)
        for start in range(0, size, _VALUES_PER_BLOCK):
            if (block := values[start : start + _VALUES_PER_BLOCK]).any():
                yield pa.record_batch(
                    {"start": [start], "block": [block.astype(shuffle_dtype).tobytes()]}
                )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, block in zip(*batch.to_pydict().values()):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    block, shuffle_dtype
                ).astype(np.float64)
        for start, block in sums.items():
            yield pa.record_batch({"start": [start], "block": [block.tobytes()]})

    schema = "start long, block binary"
    total = np.zeros(size)
    for start, block in (
        df.mapInArrow(compute_blocks, schema)
        .repartition("start")
        .mapInArrow(sum_blocks, schema)
        .collect()
    ):
        total[start : start + _VALUES_PER_BLOCK] = np.frombuffer(block)
    return total
