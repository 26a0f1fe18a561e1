"""The vocabulary and merge rules of a byte-level BPE tokenizer, with an exact merge implementation."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from courselens.llm import arrays

# Words up to this many bytes use vectorised merging, one merge per word per step. Longer ones use a heap.
SHORT_WORD = 48

# Vocabulary files map these bytes to their own code points. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """BPE lookup tables: token id to bytes, byte to token id, and id pairs with their merged ids in rank order."""

    token_bytes: np.ndarray
    token_offsets: np.ndarray
    special_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def read(cls, tokenizer_file: str | Path) -> Vocabulary:
        """Read a ``tokenizer.json``. Raise ``ValueError`` for unsupported settings that would change the token ids."""
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _check_supported(config)
        token_to_id = config["model"]["vocab"]
        special_tokens = config["added_tokens"]
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        remapped_bytes = enumerate(
            sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100
        )
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(code_point): byte for code_point, byte in remapped_bytes
        }
        id_to_bytes = {
            token_to_id[token]: bytes(map(char_to_byte.get, token))
            for token in token_to_id
            if set(token) <= char_to_byte.keys()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in special_tokens
        }
        token_array = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )
        return cls(
            *arrays.unpack_binary_array(token_array),
            special_ids=np.array([token["id"] for token in special_tokens], np.int32),
            byte_ids=np.array(
                [
                    token_to_id[symbol]
                    for symbol in sorted(char_to_byte, key=char_to_byte.get)
                ],
                np.int64,
            ),
            pairs=np.array(
                [
                    token_to_id[left] << 32 | token_to_id[right]
                    for left, right in merges
                ],
                np.int64,
            ),
            merged=np.array(
                [token_to_id[left + right] for left, right in merges], np.int64
            ),
        )

    @cached_property
    def tokens(self) -> pa.LargeBinaryArray:
        return arrays.to_binary_array(self.token_bytes, self.token_offsets)

    @cached_property
    def special(self) -> dict[str, int]:
        """The id of each special token. These tokens are matched whole, before pre-tokenization."""
        return {
            self.tokens[token_id].as_py().decode(): token_id
            for token_id in self.special_ids.tolist()
        }

    def merge(
        self, buffer: np.ndarray, offsets: np.ndarray, word_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode the non-empty words at ``word_indices``. Yield parallel arrays of word indices and token ids."""
        lengths = offsets[word_indices + 1] - offsets[word_indices]
        for word_index in word_indices[lengths > SHORT_WORD]:
            token_ids = self._merge_long(
                self.byte_ids[
                    buffer[offsets[word_index] : offsets[word_index + 1]]
                ].tolist()
            )
            yield np.full(len(token_ids), word_index), np.array(token_ids)

        word_indices = word_indices[lengths <= SHORT_WORD]
        lengths = lengths[lengths <= SHORT_WORD]
        symbols = self.byte_ids[
            buffer[arrays.concat_ranges(offsets[word_indices], lengths)]
        ]
        no_merge_rank = len(self.pairs)
        while len(word_indices):
            word_offsets = arrays.lengths_to_offsets(lengths)
            ranks = self._ranks.get_indexer(symbols << 32 | np.roll(symbols, -1))
            ranks[ranks < 0] = ranks[word_offsets[1:] - 1] = no_merge_rank
            # Find the leftmost pair with the lowest rank in each word.
            positions = (
                np.minimum.reduceat(
                    ranks << 32 | np.arange(len(ranks)), word_offsets[:-1]
                )
                & 0xFFFFFFFF
            )
            can_merge = ranks[positions] != no_merge_rank
            keep_mask = np.repeat(can_merge, lengths)
            yield np.repeat(word_indices[~can_merge], lengths[~can_merge]), symbols[
                ~keep_mask
            ]
            positions = positions[can_merge]
            symbols[positions], keep_mask[positions + 1] = (
                self.merged[ranks[positions]],
                False,
            )
            symbols = symbols[keep_mask]
            word_indices = word_indices[can_merge]
            lengths = lengths[can_merge] - 1

    def _merge_long(self, symbols: list[int]) -> list[int]:
        n_symbols, rules = len(symbols), self._rules
        prev_pos = list(range(-1, n_symbols))
        next_pos = list(range(1, n_symbols + 1))

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and next_pos[pos] < n_symbols
                and (pair := symbols[pos] << 32 | symbols[next_pos[pos]]) in rules
            ):
                heapq.heappush(heap, (rules[pair][0], pos, pair))

        heap: list[tuple[int, int, int]] = []
        for pos in range(n_symbols):
            push_candidate(pos)
        while heap:
            _, pos, pair = heapq.heappop(heap)
            if (right := next_pos[pos]) < n_symbols and symbols[pos] << 32 | symbols[
                right
            ] == pair:
                symbols[pos], symbols[right] = rules[pair][1], -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol >= 0]

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _rules(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.pairs.tolist(), enumerate(self.merged.tolist())))


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if not is_byte_level or any(unsupported_options):
        raise ValueError(
            "only plain byte-level BPE, without normaliser, prefix space or word markers, is supported"
        )
