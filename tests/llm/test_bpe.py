"""Test BPE encoding and decoding against the tokenizers library."""

from __future__ import annotations

import sys
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courselens.llm import arrays
from courselens.llm.bpe import BpeCodec, count_words
from courselens.llm.merges import Vocabulary
from courselens.llm.pretokenizer import split_words
from courselens.llm.queries import default_tokenizer
from courselens.llm.transducer import Transducer
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset, create_df

EDGE_CASE_FRAGMENTS = [
    *"'stdmx1!  \n\t\xa0\x85\x1c\0é東🎧²",
    "'ll",
    "'re",
    "'ve",
    "'S",
    "　",
    "́",
]


def encode_with_transducer(transducer, words):
    in_lexicon, word_indices, token_ids = transducer.translate(
        *arrays.unpack_binary_array(pa.array(words, pa.large_binary()))
    )
    return {
        word: token_ids[word_indices == i].tolist()
        for i, word in enumerate(words)
        if in_lexicon[i]
    }


WORD_STRATEGY = st.text("ab\0é", min_size=1, max_size=6).map(str.encode)


@settings(max_examples=200)
@given(
    st.dictionaries(WORD_STRATEGY, st.lists(st.integers(0, 3), max_size=4)),
    st.lists(WORD_STRATEGY),
)
def test_transducer_accepts_exactly_its_lexicon(lexicon, extra_words):
    assert (
        encode_with_transducer(
            Transducer.compile(lexicon), [*lexicon, *extra_words, b"other"]
        )
        == lexicon
    )


def test_common_suffixes_share_states():
    stems = [b"walk", b"jump", b"read"]
    suffixes = [b"ing", b"ers"]
    lexicon = {
        stem + suffix: [n, 10 + m]
        for n, stem in enumerate(stems)
        for m, suffix in enumerate(suffixes)
    }
    # Initial state, three inner states per stem, one after any stem, two per suffix, one after any suffix, final state.
    assert Transducer.compile(lexicon).states == 1 + 3 * 3 + 1 + 2 * 2 + 1 + 1


@settings(max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), max_size=4)
)
def test_split_words_matches_reference_tokenizer(tokenizer, texts):
    words, offsets = split_words(texts, [])
    for text, start, end in zip(texts, offsets, offsets[1:]):
        expected = [
            text[word_start:word_end]
            for _, (word_start, word_end) in tokenizer.pre_tokenizer.pre_tokenize_str(
                text
            )
        ]
        assert arrays.to_strings(words[start:end]) == expected


def test_encode_matches_reference_tokenizer_and_round_trips(spark, codec, tokenizer):
    rng = Random(1)
    characters = [
        chr(code_point)
        for code_point in range(0, sys.maxunicode, 97)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        None,
        "",
        "a" * 100_001,
        " " * 999,
        "".join(rng.choices("abcdeht", k=20_000)),
        generate_text(2, 300_000),
    ]
    texts += [
        "".join(
            rng.choices([*EDGE_CASE_FRAGMENTS, " the", "<|endoftext|>", "<|end"], k=25)
        )
        for _ in range(400)
    ]
    texts += ["a".join(characters), "".join(characters)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    result = (
        codec.decode(
            codec.encode(
                with_conflicting_columns(documents(spark, rows), "ids", "decoded")
            )
        )
        .toArrow()
        .to_pylist()
    )
    assert to_multiset((row["doc_id"], row["text"]) for row in result) == to_multiset(
        rows
    )
    for row in result:
        assert (
            row["ids"]
            == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "")


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, codec, tokenizer):
    rng = Random(2)
    id_sequences = [
        None,
        [],
        [None, 64, 99_999, -1],
        *(rng.choices([*range(300), 50_256], k=9) for _ in range(300)),
    ]
    for ids, decoded in codec.decode(
        create_df(spark, zip(id_sequences), "ids ARRAY<INT>")
    ).collect():
        valid_ids = [
            token_id for token_id in ids or [] if token_id is not None and token_id >= 0
        ]
        assert decoded == tokenizer.decode(valid_ids, skip_special_tokens=False)


def test_codec_compiled_from_empty_corpus_still_encodes(spark, tokenizer):
    codec = BpeCodec.compile(documents(spark, []), default_tokenizer())
    text = "Hello there<|endoftext|>"
    assert (
        codec.encode(documents(spark, [(1, text)])).first().ids
        == tokenizer.encode(text).ids
    )
    assert to_multiset(
        codec.decode(codec.encode(documents(spark, [(1, None)]))).select("decoded")
    ) == to_multiset([("",)])
    assert codec.decode(codec.encode(documents(spark, []))).isEmpty()


def test_word_counts_are_independent_of_partitioning(spark):
    docs = documents(
        spark, [*((n, f"thinly spread {n}") for n in range(6)), (6, None), (7, "")]
    )
    expected = {b"thinly": 6, b" spread": 6} | {f" {n}".encode(): 1 for n in range(6)}
    for partitioned_docs in docs.coalesce(1), docs.repartitionByRange(8, "doc_id"):
        assert {
            bytes(word): n for word, n in count_words(partitioned_docs, []).collect()
        } == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(default_tokenizer().with_name("word_bpe_49k.json"))
