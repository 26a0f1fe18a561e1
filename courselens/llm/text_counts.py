"""Count words, capitals, code points and symbols in a single pass over each text's UTF-8 bytes.

A finite-state transducer is defined by two lookup tables that map each state and byte to the next state
and the output flags. Words are inserted into a hash table as spans of the input buffer, so no strings
are allocated.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courselens.llm import arrays
from courselens.llm.runtime import prepare_session, with_arrow_columns

COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_capitals",
    "n_code_points",
    "n_symbols",
)

# States: between words, inside a word, and inside a multi-byte character with one to three bytes remaining.
_GAP, _WORD, _LACKS_1, _LACKS_2, _LACKS_3 = _STATES = range(5)
# Output bit flags.
_OPENS, _CLOSES, _CAPITAL, _CONTINUES, _SYMBOL = (1 << bit for bit in range(5))

_WHITESPACE = list(b" \t\n\v\f\r")
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class ByteTransducer:
    """Counts words, delimited by ASCII whitespace, and occurrences of the ASCII characters in ``symbols``."""

    symbols: str = "#$%&*|"

    def __post_init__(self) -> None:
        if not self.symbols.isascii():
            raise ValueError("symbols must be ASCII characters")

    def measure(self, docs: DataFrame) -> DataFrame:
        """Add the :data:`COUNT_COLUMNS` for the full ``text`` to ``docs``, replacing columns with the same names.

        Words are compared byte for byte, and capitals are A-Z. Null or empty texts get zero counts.
        In invalid UTF-8, an unexpected byte or a truncated sequence counts as one code point. Duplicate
        rows are preserved, and empty input produces empty output.
        """
        prepare_session(docs.sparkSession)
        return with_arrow_columns(
            docs,
            self.counts,
            ", ".join(f"{name} long" for name in COUNT_COLUMNS),
            "text",
        )

    def counts(self, texts: pa.Array) -> pa.StructArray:
        """Compute the :data:`COUNT_COLUMNS` for a batch, in chunks of whole texts sized to fit the CPU cache."""
        content, offsets = arrays.unpack_binary_array(
            texts.cast(pa.large_binary()).fill_null(b"")
        )
        chunk_bounds = [
            0,
            *np.flatnonzero(np.diff(offsets[:-1] // _CHUNK_BYTES)) + 1,
            len(texts),
        ]
        chunk_offsets = (
            offsets[start : end + 1] for start, end in pairwise(chunk_bounds)
        )
        count_matrix = np.hstack(
            [
                self._count(content[chunk[0] : chunk[-1]], chunk - chunk[0])
                for chunk in chunk_offsets
            ]
        )
        return pa.StructArray.from_arrays(list(count_matrix), COUNT_COLUMNS)

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        transitions = np.full((len(_STATES), 256), _WORD, np.uint8)
        transitions[:, _WHITESPACE] = _GAP
        (
            transitions[:, 0xC0:0xE0],
            transitions[:, 0xE0:0xF0],
            transitions[:, 0xF0:0xF8],
        ) = (_LACKS_1, _LACKS_2, _LACKS_3)
        (
            transitions[_LACKS_2, _CONTINUATION_BYTES],
            transitions[_LACKS_3, _CONTINUATION_BYTES],
        ) = (_LACKS_1, _LACKS_2)

        outputs = np.zeros_like(transitions)
        outputs[_GAP, transitions[_GAP] != _GAP] = _OPENS
        outputs[_WORD:, _WHITESPACE] = _CLOSES
        outputs[_LACKS_1:, _CONTINUATION_BYTES] = _CONTINUES
        outputs[:, ord("A") : ord("Z") + 1] |= _CAPITAL
        outputs[:, list(self.symbols.encode())] |= _SYMBOL
        return transitions, outputs

    def _transduce(self, content: np.ndarray) -> np.ndarray:
        """Compute the output flags for every byte using vectorised lookups.

        The next state depends on the previous one only for continuation bytes, and a character has at most
        three of those. Three passes over just these bytes therefore resolve every state.
        """
        transitions, outputs = self._tables
        prev_states = np.insert(transitions[_WORD].take(content), 0, _GAP)
        continuation_idx = np.flatnonzero(content >> 6 == 0b10)
        for _ in range(3):
            prev_states[continuation_idx + 1] = transitions[
                prev_states[continuation_idx], content[continuation_idx]
            ]
        return outputs.take((prev_states[:-1].astype(np.uint16) << 8) | content)

    def _count(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        # Append a newline to each text to terminate its last word and reset the transducer.
        content = np.insert(content, offsets[1:], ord("\n"))
        bounds = offsets + np.arange(len(offsets))
        flags = self._transduce(content)
        flags[bounds[1:] - 1] &= _CLOSES
        starts, ends, *flag_positions = (
            np.flatnonzero(flags & bit != 0)
            for bit in (_OPENS, _CLOSES, _CAPITAL, _CONTINUES, _SYMBOL)
        )
        words, capitals, continuations, symbols = (
            np.diff(np.searchsorted(pos, bounds)) for pos in (starts, *flag_positions)
        )
        owners = np.repeat(np.arange(len(words)), words)
        unique_spans = SpanHashTable(
            content, starts, ends - starts, owners
        ).insert_all()
        distinct_words = np.bincount(owners[unique_spans], minlength=len(words))
        return np.stack(
            [words, distinct_words, capitals, np.diff(offsets) - continuations, symbols]
        )


class SpanHashTable:
    """An open-addressing hash table that deduplicates non-empty spans of ``content`` per owner.

    A span is a duplicate only if a stored span has the same owner and the same bytes, so a hash
    collision costs an extra probe but never causes an incorrect count.
    """

    def __init__(
        self,
        content: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        owners: np.ndarray,
    ):
        self._lengths, self._owners = lengths, owners
        # Read spans as 8-byte limbs, shifting the last limb to discard bytes past the end of the span.
        self._sizes = (lengths + 7) >> 3
        offsets = arrays.lengths_to_offsets(self._sizes)
        self._firsts, limb_indices = offsets[:-1], arrays.concat_ranges(
            np.zeros_like(starts), self._sizes
        )
        windows = np.ndarray(
            len(content), "<u8", np.append(content, np.zeros(8, np.uint8)), strides=(1,)
        )
        self._limbs = windows[np.repeat(starts, self._sizes) + 8 * limb_indices]
        self._limbs[offsets[1:] - 1] <<= (-lengths % 8 * 8).astype(np.uint64)
        self._hashes = self._hashed(limb_indices)

    def insert_all(self) -> np.ndarray:
        """Insert all spans, one vectorised probe per iteration, and return the indices of the stored spans."""
        mask = (2 << len(self._hashes).bit_length()) - 1
        table = np.full(mask + 1, -1)
        pending = np.arange(len(self._hashes))
        slots = self._hashes & mask
        while len(pending):
            is_free = table[slots] < 0
            table[slots[is_free]] = pending[is_free]
            collided = ~self._are_equal(pending, table[slots])
            pending = pending[collided]
            slots = (slots[collided] + (self._hashes[pending] >> 32 | 1)) & mask
        return table[table >= 0]

    def _hashed(self, limb_indices: np.ndarray) -> np.ndarray:
        salted = arrays.mixed(
            self._limbs
            ^ arrays.odd_multipliers(self._sizes.max(initial=0), seed=1)[limb_indices]
        )
        return arrays.mixed(
            np.add.reduceat(salted, self._firsts) + self._owners.astype(np.uint64)
        ).view(np.int64)

    def _are_equal(self, spans: np.ndarray, others: np.ndarray) -> np.ndarray:
        equal = spans == others
        candidates = np.flatnonzero(
            ~equal & (self._hashes[spans] == self._hashes[others])
        )
        for values in self._lengths, self._owners:
            candidates = candidates[
                values[spans[candidates]] == values[others[candidates]]
            ]
        sizes = self._sizes[spans[candidates]]
        left, right = (
            self._limbs[arrays.concat_ranges(self._firsts[side[candidates]], sizes)]
            for side in (spans, others)
        )
        equal[candidates] = np.logical_and.reduceat(
            left == right, arrays.lengths_to_offsets(sizes)[:-1]
        )
        return equal
