"""Byte-level BPE encoding and decoding with a compiled lexicon of the corpus's frequent words.

Spark counts the words in the corpus. The most frequent are encoded once and compiled, with their token ids,
into a minimal transducer. Each executor fetches that file and its Python workers memory-map it.
Words missing from the lexicon fall back to exact BPE merging, so the lexicon affects speed but never the ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, fields
from functools import lru_cache, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselens.llm import arrays
from courselens.llm.merges import SHORT_WORD, Vocabulary
from courselens.llm.pretokenizer import split_words
from courselens.llm.runtime import (
    prepare_session,
    write_shared_file,
    with_arrow_columns,
)
from courselens.llm.transducer import Transducer
from courselens.storage.scratch import materialize

_CHUNKS_PER_COUNT = 12


@dataclass(frozen=True)
class BpeCodec:
    """A BPE codec that matches the tokenizers library for the same tokenizer file, without adding any tokens.

    The text of a special token encodes as that token and decodes to itself. Duplicate rows are preserved,
    and empty input produces an empty DataFrame.
    """

    file_name: str
    vocabulary_size: int
    special: dict[str, int]

    @classmethod
    def compile(
        cls,
        docs_df: DataFrame,
        tokenizer_file: str | Path,
        lexicon_words: int = 100_000,
    ) -> BpeCodec:
        """Compile up to ``lexicon_words`` of the most frequent words in ``text``. ``docs_df`` may be empty."""
        spark = prepare_session(docs_df.sparkSession)
        vocabulary = Vocabulary.read(tokenizer_file)
        repeated_df = count_words(docs_df, [*vocabulary.special]).filter(F.col("n") > 1)
        frequent_df = _filter_most_frequent(materialize(repeated_df), lexicon_words)
        words = pa.array(frequent_df.toArrow()["word"].to_pylist(), pa.large_binary())
        entries = dict(
            zip(
                words.to_pylist(),
                _encode_words(vocabulary, Transducer.compile({}), words).to_pylist(),
            )
        )
        lexicon = Transducer.compile(
            entries
            | {
                text.encode(): [token_id]
                for text, token_id in vocabulary.special.items()
            }
        )

        file_name = f"lexicon-{uuid.uuid4().hex}.arrow"
        spark.sparkContext.addFile(
            write_shared_file(
                spark,
                file_name,
                _serialize_arrays(asdict(vocabulary) | lexicon._asdict()),
            )
        )
        return cls(file_name, len(vocabulary.tokens), vocabulary.special)

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace the ``ids`` column with the token ids of the full ``text``. Null text is treated as empty."""
        return with_arrow_columns(
            docs_df,
            lambda texts: _wrap_in_struct("ids", self.encode_batch(texts)),
            "ids array<int>",
            "text",
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add or replace the ``decoded`` column with the text decoded from ``ids``.

        Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
        """
        return with_arrow_columns(
            df,
            lambda ids: _wrap_in_struct("decoded", self.decode_batch(ids)),
            "decoded string",
            "ids",
        )

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Apply :meth:`encode` and then :meth:`decode`, using one Python worker per task instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_batch(ids)], ["ids", "decoded"]
            )

        return with_arrow_columns(
            docs_df, encode_and_decode, "ids array<int>, decoded string", "text"
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of texts inside a task. See :meth:`encode`."""
        vocabulary, lexicon = _load_mapped_codec(self.file_name)
        encoded = []
        for chunk in arrays.iter_text_chunks(texts):
            words, offsets = split_words(chunk, [*self.special])
            dict_encoded = words.dictionary_encode()
            ids = _encode_words(vocabulary, lexicon, dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            encoded.append(
                pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
            )
        return pa.concat_arrays(encoded)

    def decode_batch(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode an Arrow array of token id lists inside a task. See :meth:`decode`."""
        vocabulary, _ = _load_mapped_codec(self.file_name)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = vocabulary.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= self.vocabulary_size))
        )
        content, offsets = arrays.unpack_binary_array(tokens)
        texts = arrays.to_binary_array(
            content,
            offsets[arrays.lengths_to_offsets(id_lists.value_lengths().fill_null(0))],
        )
        return pa.array(arrays.to_strings(texts), pa.string())


def count_words(docs_df: DataFrame, special: list[str]) -> DataFrame:
    """Return the exact count ``n`` of each ``word`` in the ``text`` column that is short enough for a lexicon."""
    prepare_session(docs_df.sparkSession)
    counts_df = docs_df.select("text").mapInArrow(
        partial(_partial_counts, special), "word binary, n long"
    )
    return counts_df.groupBy("word").agg(F.sum("n").alias("n"))


def _encode_words(
    vocabulary: Vocabulary, lexicon: Transducer, words: pa.LargeBinaryArray
) -> pa.ListArray:
    content, offsets = arrays.unpack_binary_array(words)
    in_lexicon, *lexicon_hits = lexicon.translate(content, offsets)
    word_indices, ids = map(
        np.concatenate,
        zip(
            lexicon_hits,
            *vocabulary.merge(content, offsets, np.flatnonzero(~in_lexicon)),
        ),
    )
    ordered_ids = ids[np.argsort(word_indices, kind="stable")].astype(np.int32)
    return arrays.to_list_array(
        ordered_ids, np.bincount(word_indices, minlength=len(words))
    )


def _filter_most_frequent(counts_df: DataFrame, max_words: int) -> DataFrame:
    """Keep up to ``max_words`` of the most frequent words using a frequency cutoff.

    Sorting with a limit would send that many words from every partition to a single task.
    """
    histogram_df = counts_df.groupBy("n").count()
    cumulative_df = histogram_df.withColumn(
        "so_far", F.sum("count").over(Window.orderBy(F.desc("n")))
    )
    (cutoff,) = (
        cumulative_df.filter(F.col("so_far") > max_words)
        .agg(F.zeroifnull(F.max("n")))
        .first()
    )
    return counts_df.filter(F.col("n") > cutoff)


def _partial_counts(
    special: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for a few megabytes of text at a time to bound task memory."""
    chunks = (
        chunk for batch in batches for chunk in arrays.iter_text_chunks(batch["text"])
    )
    for counts in batched(
        (split_words(chunk, special)[0].value_counts() for chunk in chunks),
        _CHUNKS_PER_COUNT,
    ):
        table = pa.Table.from_struct_array(pa.chunked_array(counts))
        totals = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        totals = totals.filter(pc.binary_length(pc.field("values")) <= SHORT_WORD)
        yield from pa.table(
            {"word": totals["values"].cast(pa.binary()), "n": totals["counts_sum"]}
        ).to_batches()


def _wrap_in_struct(name: str, values: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays([values], [name])


def _serialize_arrays(named_arrays: dict[str, np.ndarray]) -> bytes:
    """Serialise the arrays as a single-row Arrow IPC file with one list column per array."""
    batch = pa.record_batch(
        {
            name: arrays.to_list_array(values, [len(values)])
            for name, values in named_arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


@lru_cache(maxsize=2)
def _load_mapped_codec(file_name: str) -> tuple[Vocabulary, Transducer]:
    batch = pa.ipc.open_file(pa.memory_map(SparkFiles.get(file_name))).get_batch(0)
    named_arrays = {name: batch[name].values.to_numpy() for name in batch.schema.names}
    vocabulary = Vocabulary(
        **{field.name: named_arrays.pop(field.name) for field in fields(Vocabulary)}
    )
    return vocabulary, Transducer(**named_arrays)
