"""Tests for the named queries on the sample tables, checked against independently computed results."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from hashlib import sha256
from statistics import mean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courselens.llm import html_text, queries, specifications
from tests.llm.test_minhash import brute_force_clusters
from tests.llm.test_spelling import is_spelling_variant
from tests.support import to_multiset


def read_column_by_id(folder, table_name, column):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "documents", "lang")
    rows = queries.document_languages(spark, sample_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in labels
    )
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        >= 0.98
    )


def test_near_duplicates_match_brute_force_after_shuffle_output_loss(
    spark, sample_dir, texts
):
    result = queries.near_duplicate_documents(spark, sample_dir)
    result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(result) == brute_force_clusters(texts, 85)


def extract_article_text(page):
    blocks = re.split("</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1])
    return "\n\n".join(
        filter(
            None,
            (" ".join(html.unescape(re.sub("<.*?>", "", b)).split()) for b in blocks),
        )
    )


def without_markup(page):
    return re.sub(r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", page)


@pytest.mark.parametrize("change", [str, without_markup])
def test_page_texts_extracts_article_with_or_without_semantic_markup(
    spark, sample_dir, tmp_path, change
):
    pages = read_column_by_id(sample_dir, "pages", "html")
    transformed_pages = {
        "page_id": list(pages),
        "url": [""] * len(pages),
        "html": list(map(change, pages.values())),
    }
    pq.write_table(pa.table(transformed_pages), tmp_path / "pages.parquet")
    actual = queries.page_texts(spark, str(tmp_path)).select("page_id", "text")
    assert to_multiset(actual) == to_multiset(
        (page_id, extract_article_text(page)) for page_id, page in pages.items()
    )


@pytest.mark.parametrize(
    "owner, name, stand_in",
    [
        (html_text.BlockRules, "classify", lambda *_, **__: html_text.Label.GOOD),
        (html_text, "inherit_labels", lambda _, labels: labels),
    ],
    ids=["first", "second"],
)
def test_pages_without_article_container_require_both_passes(
    sample_dir, monkeypatch, owner, name, stand_in
):
    def compute_accuracy():
        texts = (
            html_text.BlockRules().main_text(
                without_markup(re.sub("</?article>", "", page))
            )
            for page in pages
        )
        return mean(
            text == extract_article_text(page) for text, page in zip(texts, pages)
        )

    pages = read_column_by_id(sample_dir, "pages", "html").values()
    assert compute_accuracy() >= 0.9
    monkeypatch.setattr(owner, name, stand_in)
    assert compute_accuracy() <= 0.1


def test_contamination_flags_documents_with_benchmark_ngram_overlap(
    spark, sample_dir, texts
):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(10))))

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams, read_column_by_id(sample_dir, "benchmark", "text").values()
        )
    )
    actual = queries.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in texts.items()
    )


def test_token_digests_match_reference_tokenizer(spark, sample_dir, texts, tokenizer):
    expected = []
    for doc_id, encoding in zip(
        texts, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ):
        digest_inputs = ",".join(map(str, encoding.ids)), tokenizer.decode(
            encoding.ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(encoding),
                *(sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    assert to_multiset(queries.token_digests(spark, sample_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("name", ["nearest_vectors", "filter_interactions"])
def test_query_matches_sql_specification(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in "documents", "embeddings", "labels":
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(getattr(specifications, name.upper())))
    actual = getattr(queries, name)(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected) != to_multiset([])


def test_spelling_variants_reports_word_frequencies_and_variant_counts(
    spark, sample_dir, texts
):
    word_counts = Counter(
        re.findall("[a-zÀ-ÿ]{5,}", " ".join(texts.values()).encode().lower().decode())
    )
    expected_counts = {word: n for word, n in word_counts.items() if n >= 3}
    rows = queries.spelling_variants(spark, sample_dir).collect()
    assert {row.word: row.n for row in rows} == expected_counts
    for row in sorted(rows)[::100]:
        assert row.n_near == sum(
            is_spelling_variant(row.word, other) for other in expected_counts
        )
