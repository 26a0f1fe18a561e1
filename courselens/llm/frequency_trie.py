"""Find word pairs at edit distance 1 using a trie of frequency vectors.

A word's frequency vector holds its character counts for a small number of character groups (Kahveci and
Singh, "An Efficient Index Structure for String Databases", 2001). A single edit increments at most one
count and decrements at most one, so a root-to-leaf search allows at most one surplus and one deficit.

Anagrams share a leaf, as do most words over a small alphabet, such as gene sequences. To avoid comparing
all pairs in large leaves, their words are matched on the prefix and suffix around each edit position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from courselens.llm import arrays

GROUPS = 16
# Cap counts so that a vector fits in 64 bits. Capping never increases the distance between two vectors.
MAX_COUNT = 15

Pairs = tuple[np.ndarray, np.ndarray]

# Number of node pairs or word pairs processed per batch.
_BATCH = 1 << 16
# Use hash-based matching when both leaves of a pair have more than this many words.
_CROWD = 32
# Search states: the edit budget a pair has used. The first word is the one with the earlier surplus,
# so each pair is visited once.
_NOTHING, _SURPLUS, _BOTH = range(3)
# State transitions, as (allowed delta in the second word's next count, next state).
_MOVES = {
    _NOTHING: ((0, _NOTHING), (-1, _SURPLUS)),
    _SURPLUS: ((0, _SURPLUS), (1, _BOTH)),
    _BOTH: ((0, _BOTH),),
}


class WordBatch:
    """A batch of words stored as a flat array of code points."""

    def __init__(self, words: Sequence[str]):
        self._points, offsets = arrays.to_code_points(words, terminator="")
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)

    def frequency_vectors(self, letter_groups: np.ndarray) -> np.ndarray:
        """Return one row of counts per word. ``letter_groups`` is indexed by code point, modulo its length."""
        word_ids = np.repeat(np.arange(len(self._lengths)), self._lengths)
        flat_indices = (
            word_ids * GROUPS + letter_groups[self._points % len(letter_groups)]
        )
        counts = np.bincount(flat_indices, minlength=len(self._lengths) * GROUPS)
        return np.minimum(counts, MAX_COUNT).astype(np.int8).reshape(-1, GROUPS)

    def one_edit_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Check pairs of distinct words for edit distance 1, using their common prefix and suffix lengths."""
        starts, lengths = (
            np.stack([values[first], values[second]])
            for values in (self._starts, self._lengths)
        )
        min_lens = lengths.min(axis=0)
        max_lens = lengths.max(axis=0)
        prefix_lens = self._agreement(
            starts, 1, np.where(max_lens - min_lens <= 1, min_lens, 0)
        )
        return (
            prefix_lens
            + self._agreement(starts + lengths - 1, -1, min_lens - prefix_lens)
            == max_lens - 1
        )

    def alike_around_a_place(self, word_ids: np.ndarray) -> Iterator[Pairs]:
        """Yield batches of candidate pairs from ``word_ids`` that share a key at some edit position.

        An edit position is a character or an insertion point, keyed by the hash of its prefix and suffix.
        Each pair at edit distance 1 is yielded once. False positives occur only on hash collisions.
        """
        position_counts = 2 * self._lengths[word_ids] + 1
        position_words = np.repeat(word_ids, position_counts)
        prefix_lens, is_char = np.divmod(
            arrays.concat_ranges(np.zeros_like(position_counts), position_counts), 2
        )
        suffix_lens = self._lengths[position_words] - prefix_lens - is_char
        char_hashes = arrays.mixed(
            self._points[
                arrays.concat_ranges(self._starts[word_ids], self._lengths[word_ids])
            ]
            + np.uint64(1)
        )
        ends = np.repeat(self._lengths[word_ids].cumsum(), position_counts)
        starts = ends - self._lengths[position_words]
        prefix_hashes = arrays.mixed(
            arrays.hash_word_spans(char_hashes, starts, starts + prefix_lens)
        )
        for i, j in _iter_equal_key_pairs(
            prefix_hashes
            + arrays.hash_word_spans(char_hashes, ends - suffix_lens, ends)
        ):
            is_match = (
                (prefix_lens[i] == prefix_lens[j])
                & (suffix_lens[i] == suffix_lens[j])
                & (is_char[i] + is_char[j] > 0)
            )
            pairs = np.stack([position_words[i[is_match]], position_words[j[is_match]]])
            edit_pos = prefix_lens[i[is_match]]
            # An insertion that extends a run of repeated characters matches anywhere in the run.
            # Deduplicate by keeping only the match at the first differing position.
            is_first_diff = (
                self._agreement(
                    self._starts[pairs], 1, self._lengths[pairs].min(axis=0)
                )
                == edit_pos
            )
            yield pairs[0, is_first_diff], pairs[1, is_first_diff]

    def _agreement(
        self, positions: np.ndarray, direction: int, limits: np.ndarray
    ) -> np.ndarray:
        """Count consecutive matching characters in ``direction`` from each pair of positions, up to ``limits``."""
        match_lens, active, offset = np.zeros_like(limits), np.flatnonzero(limits), 0
        while len(active):
            left_chars, right_chars = (
                self._points[starts[active] + direction * offset]
                for starts in positions
            )
            active, offset = active[left_chars == right_chars], offset + 1
            match_lens[active] = offset
            active = active[limits[active] > offset]
        return match_lens


class FrequencyTrie:
    """An index of frequency vectors with one trie per value of ``roots``. Level n branches on the n-th count."""

    def __init__(self, roots: np.ndarray, vectors: np.ndarray):
        self._order = np.lexsort((*vectors.T[::-1], roots))
        is_node_start = _run_start_mask(roots[self._order])
        # Per level: each node's start offset in the sorted vectors, and the count on its incoming edge.
        self._starts = [np.flatnonzero(is_node_start)]
        self._counts = []
        # Per node: the index of its first child, and a bitmap of the counts on its outgoing edges.
        self._first_children, self._branches = [], []
        for counts in vectors[self._order].T:
            is_node_start = is_node_start | _run_start_mask(counts)
            starts = np.flatnonzero(is_node_start)
            self._counts.append(counts[starts].astype(np.int32) + 1)
            self._first_children.append(np.searchsorted(starts, self._starts[-1]))
            self._branches.append(
                np.bitwise_or.reduceat(1 << self._counts[-1], self._first_children[-1])
            )
            self._starts.append(starts)
        self._leaf_sizes = np.diff(self._starts[-1], append=len(self._order))

    def candidates(
        self, words: WordBatch, depth: int, is_resident: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield batches of pairs under the same root whose vectors differ by at most one +1 and one -1.

        Vectors that share their first ``depth`` counts are paired only if ``is_resident`` is set for them.
        When both leaves are large, pairs of ``words`` that cannot be at edit distance 1 are pruned.
        """
        roots = np.arange(len(self._starts[0]))
        stack = [(0, _NOTHING, roots, roots)]
        large_leaf_pairs = [np.zeros((2, 0), np.int64)]
        while stack:
            level, state, left_nodes, right_nodes = stack.pop()
            if len(left_nodes) > _BATCH:
                stack.append((level, state, left_nodes[_BATCH:], right_nodes[_BATCH:]))
                left_nodes = left_nodes[:_BATCH]
                right_nodes = right_nodes[:_BATCH]
            if level == depth and state == _NOTHING:
                left_nodes = right_nodes = left_nodes[
                    is_resident[self._order[self._starts[level][left_nodes]]]
                ]
            if level == GROUPS:
                is_small = (
                    np.minimum(
                        self._leaf_sizes[left_nodes], self._leaf_sizes[right_nodes]
                    )
                    <= _CROWD
                )
                yield from self._members(
                    left_nodes[is_small],
                    right_nodes[is_small],
                    same_leaf=state == _NOTHING,
                )
                large_leaf_pairs.append(
                    np.stack([left_nodes[~is_small], right_nodes[~is_small]])
                )
            elif len(left_nodes):
                stack += self._descend(level, state, left_nodes, right_nodes)
        yield from self._crowd_members(np.hstack(large_leaf_pairs), words)

    def _descend(
        self, level: int, state: int, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> Iterator[tuple]:
        first_children = self._first_children[level]
        branches = self._branches[level]
        fanouts = np.bitwise_count(branches[left_nodes])
        children = arrays.concat_ranges(first_children[left_nodes], fanouts)
        right_nodes = np.repeat(right_nodes, fanouts)
        counts = self._counts[level][children]
        bitmaps = branches[right_nodes]
        for delta, next_state in _MOVES[state]:
            target_bits = 1 << (counts + delta)
            hits = np.flatnonzero(bitmaps & target_bits)
            matches = first_children[right_nodes[hits]] + np.bitwise_count(
                bitmaps[hits] & (target_bits[hits] - 1)
            )
            yield level + 1, next_state, children[hits], matches

    def _members(
        self, left_leaves: np.ndarray, right_leaves: np.ndarray, same_leaf: bool
    ) -> Iterator[Pairs]:
        starts, sizes = self._starts[-1], self._leaf_sizes
        offsets = arrays.lengths_to_offsets(sizes[left_leaves] * sizes[right_leaves])
        for start in range(0, offsets[-1], _BATCH):
            flat_indices = np.arange(start, min(start + _BATCH, offsets[-1]))
            pair_ids = np.searchsorted(offsets, flat_indices, side="right") - 1
            rows, columns = np.divmod(
                flat_indices - offsets[pair_ids], sizes[right_leaves[pair_ids]]
            )
            selection = rows < columns if same_leaf else slice(None)
            first = starts[left_leaves[pair_ids]] + rows
            second = starts[right_leaves[pair_ids]] + columns
            yield self._order[first[selection]], self._order[second[selection]]

    def _crowd_members(
        self, leaf_pairs: np.ndarray, words: WordBatch
    ) -> Iterator[Pairs]:
        """Yield candidate word pairs for ``leaf_pairs``, hashing each leaf's words only once."""
        starts = self._starts[-1]
        sizes = self._leaf_sizes
        leaves = np.unique(leaf_pairs)
        word_to_leaf = np.empty_like(self._order)
        word_to_leaf[self._order] = np.repeat(np.arange(len(sizes)), sizes)

        def encode_pairs(pairs: np.ndarray) -> np.ndarray:
            return pairs.min(axis=0) * len(sizes) + pairs.max(axis=0)

        roots = np.searchsorted(self._starts[0], starts[leaves], side="right")
        candidate_keys = encode_pairs(leaf_pairs)
        for group in np.split(leaves, np.flatnonzero(np.diff(roots)) + 1):
            for first, second in words.alike_around_a_place(
                self._order[arrays.concat_ranges(starts[group], sizes[group])]
            ):
                is_candidate = np.isin(
                    encode_pairs(word_to_leaf[np.stack([first, second])]),
                    candidate_keys,
                )
                yield first[is_candidate], second[is_candidate]


def _iter_equal_key_pairs(keys: np.ndarray) -> Iterator[Pairs]:
    """Yield all index pairs with equal keys, in batches of at most ``len(keys)``."""
    order = np.argsort(keys)
    has_next = np.append(~_run_start_mask(keys[order])[1:], False)
    left_indices = np.flatnonzero(has_next)
    distance = 1
    while len(left_indices):
        yield order[left_indices], order[left_indices + distance]
        left_indices = left_indices[has_next[left_indices + distance]]
        distance = distance + 1


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])
