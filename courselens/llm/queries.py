"""Queries that apply the corpus operators, with production settings, to entire tables in a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.llm.bpe import BpeCodec
from courselens.llm.decontamination import Decontaminator
from courselens.llm.embedding_dedup import EmbeddingDedup
from courselens.llm.filter_audit import FilterAudit
from courselens.llm.html_text import BlockRules
from courselens.llm.language import LanguageModel
from courselens.llm.line_templates import LineTemplateDedup
from courselens.llm.minhash import MinHashDedup
from courselens.llm.packing import pack_documents
from courselens.llm.sentence_spans import SentenceSpanDedup
from courselens.llm.spelling import SpellingVariants, extract_word_occurrences
from courselens.llm.voronoi_join import VoronoiJoin
from courselens.storage.scratch import new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> Path:
    """Return the path to the 50,257-token byte-level vocabulary in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's match count and connected component at a cosine similarity of at least 0.95."""
    return EmbeddingDedup(min_cosine=0.95).components(
        read_table(spark, folder, "embeddings")
    )


def packed_sequences(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, in a scratch folder by default, and return the manifest."""
    docs = read_table(spark, folder, "documents")
    return pack_documents(
        docs,
        BpeCodec.compile(docs, default_tokenizer()),
        output_dir or new_scratch_path(spark),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "mean_match"
    )


def without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate sentence spans from the documents, keeping the first occurrence."""
    cleaned = SentenceSpanDedup().remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_sentences", "n_removed")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 85% Jaccard similarity on five-word shingles."""
    return MinHashDedup(percent=85).components(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return (
        BlockRules()
        .extract(read_table(spark, folder, "pages"))
        .select("page_id", "url", "text", "n_chars")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    return Decontaminator().report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    codec = BpeCodec.compile(docs, default_tokenizer())
    return codec.round_trip(docs).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def without_template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    cleaned = LineTemplateDedup().drop_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbors by inner product for each vector whose id is divisible by 50, excluding itself."""
    vectors = read_table(spark, folder, "embeddings")
    return VoronoiJoin(k=5, scale=256).top_k(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each of five document filters removes per language, for every ordering of the filters."""
    return FilterAudit().report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each word in the documents to the more frequent spelling it is a variant of."""
    return SpellingVariants().group(
        extract_word_occurrences(read_table(spark, folder, "documents"))
    )
