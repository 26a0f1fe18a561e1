"""A minimal acyclic transducer that maps words to their token ids (Mihov and Maurel, 2001).

Token ids are emitted on the earliest arc that determines them. As a result, words with a common
suffix usually share states, which are stored only once. The transducer consists of five flat
arrays, so it can be used directly from a memory-mapped file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from courselens.llm import arrays

# An arc label is a byte or the end-of-word marker. Each state stores its labels in a 5 x 64-bit bitset.
_END_LABEL = 256
_MASKS_PER_STATE = 5

_Arc = tuple[int, tuple[int, ...], int]


class Transducer(NamedTuple):
    """An array-backed transducer. The start state is stored last, and arcs are sorted by state and label."""

    label_masks: np.ndarray
    first_arcs: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> Transducer:
        """Build the transducer bottom-up, deduplicating states that have identical arcs."""
        state_ids: dict[tuple[_Arc, ...], int] = {(): 0}

        def build_state(
            entries: list[tuple[bytes, tuple[int, ...]]], depth: int, n_emitted: int
        ) -> int:
            arcs = []
            for label, group in groupby(
                entries,
                lambda entry: entry[0][depth] if depth < len(entry[0]) else _END_LABEL,
            ):
                child_entries = list(group)
                output_prefix = commonprefix([ids for _, ids in child_entries])
                target = (
                    0
                    if label == _END_LABEL
                    else build_state(child_entries, depth + 1, len(output_prefix))
                )
                arcs.append((label, output_prefix[n_emitted:], target))
            return state_ids.setdefault(tuple(sorted(arcs)), len(state_ids))

        build_state(sorted((word, tuple(ids)) for word, ids in lexicon.items()), 0, 0)
        arcs = list(chain.from_iterable(state_ids))
        source_states = np.repeat(
            np.arange(len(state_ids)), [len(state) for state in state_ids]
        )
        labels = np.array([label for label, _, _ in arcs], np.int64)
        masks = np.zeros(len(state_ids) * _MASKS_PER_STATE, np.uint64)
        np.bitwise_or.at(masks, *_locate_mask_bits(source_states, labels))
        return cls(
            masks,
            arrays.lengths_to_offsets(np.bitwise_count(masks)).astype(np.int32),
            np.array([target for _, _, target in arcs], np.int32),
            arrays.lengths_to_offsets([len(output) for _, output, _ in arcs]).astype(
                np.int32
            ),
            np.array([token for _, output, _ in arcs for token in output], np.int32),
        )

    @property
    def states(self) -> int:
        return len(self.label_masks) // _MASKS_PER_STATE

    def translate(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up all words in a buffer with a vectorised traversal.

        Returns a mask of the words found in the lexicon, and parallel arrays of word indices and token ids
        for those words. Ids from different words are interleaved, but each word's ids stay in order.
        """
        is_known = np.zeros(len(offsets) - 1, bool)
        word_idx = np.arange(len(is_known))
        positions = offsets[:-1]
        states = np.full(len(is_known), self.states - 1)
        traversed = [np.empty((2, 0), np.int64)]
        while len(word_idx):
            at_end = positions == offsets[word_idx + 1]
            slots, bits = _locate_mask_bits(
                states,
                np.where(
                    at_end, np.int64(_END_LABEL), content.take(positions, mode="clip")
                ),
            )
            masks = self.label_masks[slots]
            arcs = self.first_arcs[slots] + np.bitwise_count(masks & (bits - 1))
            has_arc = masks & bits != 0
            traversed.append(np.array([word_idx[has_arc], arcs[has_arc]]))
            is_known[word_idx[has_arc & at_end]] = True
            active = np.flatnonzero(has_arc & ~at_end)
            word_idx = word_idx[active]
            positions = positions[active] + 1
            states = self.targets[arcs[active]]

        word_idx, arcs = np.hstack(traversed)
        starts = self.output_offsets[arcs]
        lengths = (self.output_offsets[arcs + 1] - starts) * is_known[word_idx]
        return (
            is_known,
            np.repeat(word_idx, lengths),
            self.outputs[arrays.concat_ranges(starts, lengths)],
        )


def _locate_mask_bits(
    states: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return states * _MASKS_PER_STATE + (labels >> 6), np.uint64(1) << (
        labels & 63
    ).astype(np.uint64)
