"""Corpus preprocessing pipeline: language filtering, line and document dedup, decontamination, tokenization.

Every stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return ``DOCUMENT_COLUMNS``. Extra columns are dropped.

Empty input produces empty output, and texts are never truncated. Null and empty texts are dropped by
the first stage and pass through the others. Rows with a null id are never compared with other rows or
with the benchmark, and nulls in the remaining columns are preserved. Deduplication keeps the document
with the lowest id. Exact duplicate rows are processed identically until the near-duplicate stage
collapses them into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.llm.bpe import BpeCodec
from courselens.llm.decontamination import Decontaminator
from courselens.llm.language import UNDETERMINED, LanguageModel
from courselens.llm.line_templates import LineTemplateDedup
from courselens.llm.minhash import MinHashDedup
from courselens.llm.queries import default_tokenizer, read_table
from courselens.storage.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter to the languages found in the labelled documents, and fill null ``lang`` values with the prediction.

    Drops null and empty texts, texts with no letters, and texts for which no language scores much better than
    a random-letter baseline. Texts that score about equally in two languages are kept. If no document is
    labelled, there is no training data and all documents are kept.
    """
    identified = LanguageModel.fit(docs).keep_identified(docs.select(DOCUMENT_COLUMNS))
    predicted = F.nullif("lang_pred", F.lit(UNDETERMINED))
    return identified.withColumn("lang", F.coalesce("lang", predicted)).select(
        DOCUMENT_COLUMNS
    )


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but their first document, and drop documents that become blank."""
    cleaned = LineTemplateDedup().drop_lines(
        docs.select(DOCUMENT_COLUMNS), keep_first=True
    )
    is_changed = F.col("n_removed") > 0
    return (
        cleaned.filter(~is_changed | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id in each group."""
    return (
        MinHashDedup(percent=80).drop_copies(docs.select(DOCUMENT_COLUMNS)).distinct()
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return Decontaminator().drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids``, with a ``round_trip`` flag for whether they decode to the original text."""
    codec = BpeCodec.compile(docs, default_tokenizer())
    return codec.round_trip(docs).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_template_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
