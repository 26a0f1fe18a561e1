r"""Vectorized pre-tokenization of text batches for byte-level BPE.

The output is equivalent to the matches of this pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from courselens.llm import arrays

# English contraction suffixes, which form a separate word after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)


def split_words(
    texts: Sequence[str], special_tokens: Sequence[str]
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return the UTF-8 words of all texts and each text's offset into them. Each special token is one word."""
    code_points, offsets = arrays.to_code_points(texts, terminator="")
    special_spans = _find_special_token_spans(texts, offsets, special_tokens)
    boundaries = np.zeros(len(code_points) + 1, bool)
    boundaries[offsets] = boundaries[special_spans] = True
    starts = _find_word_starts(code_points, boundaries)
    starts[
        arrays.concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False
    starts = np.flatnonzero(starts)

    utf8_bytes = np.frombuffer("".join([*texts, " "]).encode(), np.uint8)
    byte_offsets = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)[starts]
    return arrays.to_binary_array(utf8_bytes, byte_offsets), np.searchsorted(
        starts, offsets
    )


def _find_special_token_spans(
    texts: Sequence[str], offsets: np.ndarray, special_tokens: Sequence[str]
) -> np.ndarray:
    pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    spans = [
        np.add(match.span(), offset)
        for text, offset in zip(texts, offsets)
        for match in pattern.finditer(text)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_word_starts(code_points: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of word starts. Words never cross ``boundaries``, the last of which marks the end of input."""
    char_classes = _classify_code_points(code_points)
    starts = boundaries.copy()
    starts[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run. If it is a plain space, attach it to the next word.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE) & starts[1:-1] & ~boundaries[1:-1]
    )
    starts[last_spaces] = True
    starts[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
    return starts


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    table = _char_class_table()
    char_classes = table.take(code_points)
    if not char_classes.all():
        for code_point in np.unique(code_points[char_classes == _UNKNOWN]):
            table[code_point] = _classify_char(chr(code_point))
        char_classes = table.take(code_points)
    return char_classes


@cache
def _char_class_table() -> np.ndarray:
    return np.full(arrays.CODE_POINTS, _UNKNOWN, np.uint8)


def _classify_char(character: str) -> int:
    """Classify with the tokenizers library, once per character, since its Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in (_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!"):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE
