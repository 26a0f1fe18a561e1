"""Pack tokenized documents into fixed-length training sequences using best-fit decreasing.

Based on Ding et al., "Fewer truncations improve language modeling", 2024. Only documents longer than
a sequence are split, and no tokens are dropped. Segments are hash-partitioned into shards, which also
mixes the sources, and each shard is packed and written by one task.

A shard is an ``.npz`` file with these arrays:

``input_ids``, ``position_ids``
    One row per sequence. Positions restart at 0 with every segment, and are 0 in the padding.
``cu_seqlens``
    For each sequence in turn, 0 followed by the cumulative lengths of its segments.
``cu_offsets``
    The start offset of each sequence in ``cu_seqlens``, followed by the final end offset.
"""

from __future__ import annotations

import hashlib
import math
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.llm import arrays
from courselens.llm.bpe import BpeCodec
from courselens.llm.runtime import (
    create_output_dir,
    map_partitions,
    prepare_session,
    task_output,
)
from courselens.session import get_shuffle_partitions
from courselens.storage.scratch import materialize

_SEGMENT_SCHEMA = "doc_id long, start long, ids binary"
_MANIFEST_SCHEMA = (
    "shard string, row int, doc_ids array<long>, doc_offsets array<long>, "
    "cu_seqlens array<int>, n_tokens int, ids_sha256 string"
)


class _Segment(NamedTuple):
    shard: int
    doc_id: int | None
    start: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    codec: BpeCodec,
    output_dir: str,
    sequence_length: int = 2048,
    end_token: str = "<|endoftext|>",
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize the ``text`` of ``docs``, write packed sequences to the empty ``output_dir``, and return the manifest.

    ``end_token`` is appended to every document and used for padding. A shard holds about ``shard_bytes``
    of text. The manifest has one row per sequence: its ``shard`` file and ``row``, the ``doc_ids`` of
    its segments and their starting token offsets in those documents (``doc_offsets``), ``cu_seqlens``,
    ``n_tokens`` excluding padding, and the ``ids_sha256`` of the stored row. The files and manifest are
    independent of row order and partitioning.

    Null and empty texts produce no segments, and empty input produces no files. All other rows are packed,
    including duplicates and rows with a null ``doc_id``. Other columns are not read.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    spark = prepare_session(docs.sparkSession)
    id_type = np.dtype("<u2" if codec.vocabulary_size <= 1 << 16 else "<u4")
    write_shards = partial(
        _write_shards,
        create_output_dir(spark, output_dir),
        sequence_length,
        codec.special[end_token],
        id_type,
    )
    n_shards = math.ceil(
        (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / shard_bytes
    )

    tokenize_and_split = partial(
        _pieces, codec, sequence_length, codec.special[end_token], id_type
    )
    segments = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_split, _SEGMENT_SCHEMA
    )
    sharded = segments.select(
        F.pmod(F.xxhash64(*segments.columns), F.lit(n_shards))
        .cast("int")
        .alias("shard"),
        "*",
    )
    sharded = sharded.repartitionById(
        min(n_shards, get_shuffle_partitions(spark)), "shard"
    ).sortWithinPartitions(*_Segment._fields)
    return materialize(
        map_partitions(
            sharded,
            lambda rows: write_shards(_iter_shard_files(rows, 4 * shard_bytes)),
            _MANIFEST_SCHEMA,
        )
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins of indices into ``sizes``, placing each item, largest first, in the fullest bin it fits."""
    bins: list[list[int]] = []
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    capacity_tree = _CapacityTree(capacity)
    for index in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        if free_space := capacity_tree.smallest_from(sizes[index]):
            best_bin = bins_by_free_space[free_space].pop()
            capacity_tree.set(free_space, bool(bins_by_free_space[free_space]))
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(index)
        if remaining := free_space - sizes[index]:
            bins_by_free_space[remaining].append(best_bin)
            capacity_tree.set(remaining, True)
    return bins


class _CapacityTree:
    """A segment tree over the bins' remaining capacities. Each node stores the maximum of its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)

    def set(self, free_space: int, available: bool) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if available else 0
        while node := node // 2:
            self._largest[node] = self._largest[2 * node + 1] or self._largest[2 * node]

    def smallest_from(self, size: int) -> int:
        """Return the smallest available capacity of at least ``size``, or 0 if there is none."""
        if self._largest[1] < size:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        return node - self._leaves


def _pieces(
    codec: BpeCodec,
    length: int,
    end_id: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = codec.encode_batch(batch["text"])
        rows = np.flatnonzero(encoded.value_lengths())
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[rows + 1], end_id
        ).astype(id_type)
        token_counts = encoded.value_lengths().to_numpy()[rows] + 1
        segment_counts = -(-token_counts // length)
        starts = (
            arrays.concat_ranges(np.zeros_like(segment_counts), segment_counts) * length
        )
        offsets = np.append(
            np.repeat(arrays.lengths_to_offsets(token_counts)[:-1], segment_counts)
            + starts,
            len(ids),
        )
        segments = arrays.to_binary_array(ids, offsets * id_type.itemsize).cast(
            pa.binary()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(np.repeat(rows, segment_counts)),
                "start": starts,
                "ids": segments,
            }
        )


def _iter_shard_files(
    rows: Iterable[tuple], max_bytes: int
) -> Iterator[tuple[str, list[_Segment]]]:
    """Yield each shard file's name and segments. Duplicate rows hash to one shard, which may then span several files."""
    buffer: list[_Segment] = []
    buffered_bytes = part = 0
    for segment in map(_Segment._make, rows):
        if buffer and (segment.shard != buffer[0].shard or buffered_bytes >= max_bytes):
            yield f"shard-{buffer[0].shard:06d}-{part:03d}.npz", buffer
            buffer, buffered_bytes, part = (
                [],
                0,
                part + 1 if segment.shard == buffer[0].shard else 0,
            )
        buffer.append(segment)
        buffered_bytes += len(segment.ids)
    if buffer:
        yield f"shard-{buffer[0].shard:06d}-{part:03d}.npz", buffer


def _write_shards(
    folder_uri: str,
    length: int,
    pad_id: int,
    id_type: np.dtype,
    shards: Iterable[tuple[str, list[_Segment]]],
) -> Iterator[tuple]:
    for file_name, segments in shards:
        segment_tokens = [np.frombuffer(segment.ids, id_type) for segment in segments]
        bins = best_fit_decreasing([len(tokens) for tokens in segment_tokens], length)
        cu_seqlens = [
            list(
                accumulate((len(segment_tokens[index]) for index in indices), initial=0)
            )
            for indices in bins
        ]
        input_ids = np.full((len(bins), length), pad_id, id_type)
        position_ids = np.zeros_like(input_ids, np.min_scalar_type(length))
        for row, indices in enumerate(bins):
            for index, start, end in zip(indices, cu_seqlens[row], cu_seqlens[row][1:]):
                input_ids[row, start:end], position_ids[row, start:end] = (
                    segment_tokens[index],
                    np.arange(end - start),
                )

        shard_arrays = {
            "input_ids": input_ids,
            "position_ids": position_ids,
            "cu_seqlens": np.concatenate(cu_seqlens, dtype=np.int32),
            "cu_offsets": arrays.lengths_to_offsets(
                [len(bounds) for bounds in cu_seqlens]
            ),
        }
        _write_arrays(folder_uri, file_name, shard_arrays)
        for row, indices in enumerate(bins):
            provenance = [segments[index].doc_id for index in indices], [
                segments[index].start for index in indices
            ]
            yield file_name, row, *provenance, cu_seqlens[row], cu_seqlens[row][
                -1
            ], hashlib.sha256(input_ids[row]).hexdigest()


def _write_arrays(
    folder_uri: str, file_name: str, shard_arrays: dict[str, np.ndarray]
) -> None:
    """Write an ``.npz`` file, leaving only the token ids uncompressed. Positions are as large but compress very well."""
    with task_output(folder_uri, file_name) as stream, zipfile.ZipFile(
        stream, "w"
    ) as archive:
        for array_name, values in shard_arrays.items():
            entry = zipfile.ZipInfo(f"{array_name}.npy")
            entry.compress_type = (
                zipfile.ZIP_STORED
                if array_name == "input_ids"
                else zipfile.ZIP_DEFLATED
            )
            with archive.open(entry, "w", force_zip64=True) as sink:
                np.lib.format.write_array(sink, values)
