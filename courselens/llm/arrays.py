"""Vectorised helpers that represent batches of texts and lists as flat NumPy arrays to avoid per-character loops."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from xxhash import xxh3_64_intdigest

CODE_POINTS = sys.maxunicode + 1

# Scripts written without spaces between words.
UNSPACED = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

_BASE = 0x9E3779B97F4A7C15
# A polynomial hash modulo 2^64 has systematic collisions on long inputs, so longer words use XXH3.
_LONG_WORD = 64


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(
    values: np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def unpack_binary_array(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array."""
    _, offsets, content = values.buffers()
    return (
        np.frombuffer(content, np.uint8),
        np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1],
    )


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from a data buffer and offsets. Inverse of :func:`unpack_binary_array`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets, content))],
    )


def to_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Convert ``texts`` to Python strings, treating nulls as empty and replacing invalid UTF-8."""
    return [
        text.decode(errors="replace") if text else ""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, size: int = 1 << 19
) -> Iterator[list[str]]:
    """Yield the output of :func:`to_strings` in chunks of about ``size`` bytes, without splitting any text."""
    chunk_ids = lengths_to_offsets(pc.binary_length(texts).fill_null(0))[:-1] // size
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    ):
        yield to_strings(texts[start:end])


def to_code_points(
    texts: Sequence[str], terminator: str = "\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each followed by ``terminator``, and return the code points and text offsets."""
    code_points = np.frombuffer(
        terminator.join([*texts, ""]).encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(
        [len(text) + len(terminator) for text in texts]
    )


@cache
def lower_case_table(character_class: str) -> np.ndarray:
    """Build a lookup table that maps code points in ``character_class`` to lower case and all others to 0."""
    all_characters = (
        np.arange(CODE_POINTS, dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", errors="surrogatepass")
    )
    table = np.zeros(CODE_POINTS, np.uint32)
    for match in regex.finditer(f"{character_class}+", all_characters):
        table[match.start() : match.end()] = [
            ord(character.lower()[0]) for character in match[0]
        ]
    return table


def hash_words(
    texts: Sequence[str], folding_table: np.ndarray, split_unspaced: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash for each word, and the offsets of the texts into those hashes.

    ``folding_table`` maps each code point to its normalised form, or to 0 for a word separator.
    With ``split_unspaced``, each character of an :data:`UNSPACED` script is treated as a word.
    """
    code_points, offsets = to_code_points(texts)
    folded = folding_table.take(code_points)
    in_word = folded != 0
    joins_next = in_word[:-1] & in_word[1:]
    if split_unspaced and code_points.max(initial=0) >= ord(
        "\N{THAI CHARACTER KO KAI}"
    ):
        is_spaced = lower_case_table(UNSPACED).take(code_points) == 0
        joins_next &= is_spaced[:-1] & is_spaced[1:]
    starts = np.flatnonzero(in_word & ~np.append(False, joins_next))
    powers, inverses = _hash_power_tables(max(len(code_points).bit_length(), 20))
    hashes = mixed(
        np.add.reduceat(folded * powers[: len(folded)], starts) * inverses[starts]
    )
    span_lengths = np.diff(starts, append=len(code_points))
    for word_index in np.flatnonzero(span_lengths > _LONG_WORD):
        word_chars = folded[starts[word_index] :][: span_lengths[word_index]]
        if len(word_chars := word_chars[word_chars != 0]) > _LONG_WORD:
            hashes[word_index] = xxh3_64_intdigest(word_chars)
    return hashes, np.searchsorted(starts, offsets)


def hash_word_spans(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a position-independent 64-bit hash for each span of words. Spans should be under 1,000 words."""
    powers, inverses = _hash_power_tables(max(len(word_hashes).bit_length(), 20))
    prefix_sums = np.cumulative_sum(
        word_hashes * powers[: len(word_hashes)], include_initial=True
    )
    return mixed((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate deterministic pseudo-random odd multipliers, each of which permutes the 64-bit integers."""
    return mixed(np.arange(count, dtype=np.uint64) + (seed << 32)) | 1


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on integers."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@lru_cache(maxsize=1)
def _hash_power_tables(bits: int) -> list[np.ndarray]:
    return [
        np.full(1 << bits, base, np.uint64).cumprod()
        for base in (_BASE, pow(_BASE, -1, 1 << 64))
    ]
