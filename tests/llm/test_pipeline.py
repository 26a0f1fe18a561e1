"""End-to-end pipeline tests on a synthetic corpus that exercises every filtering stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import to_multiset, create_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def write_input_tables(spark, folder, docs, benchmark_items):
    with_conflicting_columns(
        create_df(spark, docs, DOCUMENTS_SCHEMA), "score", "ids"
    ).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, benchmark_items, "item_id BIGINT, text STRING").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path, tokenizer):
    clean_texts = {n: generate_text(n, 200) for n in range(8)}
    benchmark_item = generate_text("item", 30)
    texts = {n: f"{text}\nSeen {n} times today" for n, text in clean_texts.items()}
    texts |= {
        10: None,
        11: "",
        12: "404 !!!",
        13: f"{clean_texts[3]} the end",
        14: clean_texts[3],
        15: f"{generate_text(15, 90)} {benchmark_item}",
    }
    docs = [
        (n, text, None if n == 5 else "xx", None, None) for n, text in texts.items()
    ]
    docs.append((16, "ξένη γλώσσα", None, "a", 11))
    result = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, docs, [(1, benchmark_item)])
    )
    assert to_multiset(
        (row.doc_id, tokenizer.decode(row.ids), row.lang, row.round_trip)
        for row in result.collect()
    ) == to_multiset(
        (n, text, "xx", True) for n, text in (clean_texts | {0: texts[0]}).items()
    )


def test_detects_contamination_left_after_line_dedup(spark, tmp_path):
    benchmark_item = "\n".join(
        [
            generate_text("first line", 12),
            generate_text("inner line", 40),
            generate_text("last line", 6),
        ]
    )
    texts = {n: generate_text(n, 200) for n in range(4)}
    texts |= {
        n: f"{generate_text(n, 90)} {benchmark_item} {generate_text(f'after {n}', 90)}"
        for n in range(4, 10)
    }
    folder = write_input_tables(
        spark,
        tmp_path,
        [(n, text, "xx", None, None) for n, text in texts.items()],
        [(1, benchmark_item)],
    )
    assert to_multiset(
        corpus_pipeline.run(spark, folder).select("doc_id")
    ) == to_multiset(zip(range(4)))


@pytest.mark.parametrize(
    "labels", [[None], ["en-GB", *["en"] * 49]], ids=["unlabelled", "near-tied labels"]
)
def test_language_stage_keeps_clean_documents_regardless_of_labels(spark, labels):
    docs = [
        (n, generate_text(n, 80), labels[n % len(labels)], None, None)
        for n in range(500)
    ]
    assert to_multiset(
        corpus_pipeline.identify_language(
            spark, create_df(spark, docs, DOCUMENTS_SCHEMA), ""
        )
    ) == to_multiset(docs)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [])
    ).isEmpty()


@pytest.mark.parametrize(
    "name, surviving",
    [
        ("language_id", [3, 3, 4, None]),
        ("line_dedup", [1, 2, 3, 3, 4, None]),
        ("near_dedup", [1, 2, 3, 4, None]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("bpe_encoding", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, surviving
):
    duplicate_row = (3, generate_text(3, 50), "xx", "a", 1)
    long_row = (4, generate_text(4, 150_000), "xx", None, None)
    rows = [
        (1, None, None, None, None),
        (2, "", "xx", "a", 0),
        duplicate_row,
        duplicate_row,
        long_row,
        (None, *duplicate_row[1:]),
    ]
    folder = write_input_tables(
        spark, tmp_path, rows, [(None, None), (1, generate_text("item", 30))]
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert (
        name == "bpe_encoding"
        or result.dtypes == create_df(spark, [], DOCUMENTS_SCHEMA).dtypes
    )
    assert to_multiset(result.toArrow().select(["doc_id"])) == to_multiset(
        zip(surviving)
    )
