"""Tests for sequence packing: best-fit bin selection against a linear scan, and shard write/read round trips."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courselens.llm.packing import best_fit_decreasing, pack_documents
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset

EOS_TOKEN_ID = 50_256


@settings(max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(sum(bins, [])) == list(range(len(sizes)))
    assert sorted(
        sum(sizes[index] for index in item_indices) for item_indices in bins
    ) == sorted(loads)


def read_verified_segments(folder, manifest):
    """Yield each segment's document ID, offset and token IDs, validating the shards against the manifest."""
    shards = {path.name: dict(np.load(path)) for path in folder.iterdir()}
    row_counts = defaultdict(int)
    for entry in manifest.collect():
        shard, row_counts[entry.shard] = (
            shards[entry.shard],
            row_counts[entry.shard] + 1,
        )
        token_ids = shard["input_ids"][entry.row]
        positions = shard["position_ids"][entry.row]
        assert (
            shard["cu_seqlens"][
                slice(*shard["cu_offsets"][entry.row : entry.row + 2])
            ].tolist()
            == entry.cu_seqlens
        )
        assert hashlib.sha256(token_ids).hexdigest() == entry.ids_sha256
        assert (token_ids[entry.n_tokens :] == EOS_TOKEN_ID).all() and not positions[
            entry.n_tokens :
        ].any()
        spans = pairwise(entry.cu_seqlens)
        for doc_id, offset, (start, end) in zip(
            entry.doc_ids, entry.doc_offsets, spans, strict=True
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            yield doc_id, offset, tuple(token_ids[start:end])
    assert row_counts == {
        name: len(shard["input_ids"]) for name, shard in shards.items()
    }


def expected_segments(tokenizer, rows, sequence_length):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text).ids, EOS_TOKEN_ID] if text else []
        yield from (
            (doc_id, start, tuple(token_ids[start : start + sequence_length]))
            for start in range(0, len(token_ids), sequence_length)
        )


def test_packs_each_token_once_regardless_of_partitioning(
    spark, codec, tokenizer, tmp_path
):
    rows = [(n, generate_text(n, Random(n).randint(1, 60))) for n in range(300)]
    rows += [
        *enumerate([generate_text(0, 20_000), None, "", " the" * 63, " the" * 64], 300),
        (None, "x"),
        rows[0],
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "shard", "start")
    manifest = pack_documents(
        docs, codec, str(tmp_path / "one"), sequence_length=64, shard_bytes=80_000
    )
    assert to_multiset(
        read_verified_segments(tmp_path / "one", manifest)
    ) == to_multiset(expected_segments(tokenizer, rows, 64))
    assert manifest.agg({"n_tokens": "avg"}).first()[0] > 0.98 * 64

    pack_documents(
        docs.repartition(3),
        codec,
        str(tmp_path / "two"),
        sequence_length=64,
        shard_bytes=80_000,
    )
    original_shards, repartitioned_shards = (
        {path.name: path.read_bytes() for path in (tmp_path / name).iterdir()}
        for name in ("one", "two")
    )
    assert len(original_shards) > 1 and original_shards == repartitioned_shards


def test_heavily_duplicated_rows_are_split_across_shards(
    spark, codec, tokenizer, tmp_path
):
    rows = 400 * [(1, "a b c d e f g h")]
    manifest = pack_documents(
        documents(spark, rows),
        codec,
        str(tmp_path),
        sequence_length=32,
        shard_bytes=800,
    )
    assert to_multiset(read_verified_segments(tmp_path, manifest)) == to_multiset(
        expected_segments(tokenizer, rows, 32)
    )
    assert len(list(tmp_path.iterdir())) == 3


def test_empty_input_writes_nothing_and_non_empty_output_dir_is_rejected(
    spark, codec, tmp_path
):
    assert pack_documents(documents(spark, []), codec, str(tmp_path)).isEmpty()
    assert not list(tmp_path.iterdir())
    (tmp_path / "other").touch()
    with pytest.raises(FileExistsError):
        pack_documents(documents(spark, []), codec, str(tmp_path))
