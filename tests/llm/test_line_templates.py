"""Tests for line template deduplication, using synthetic boilerplate and an in-memory reference implementation."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from random import Random
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from courselens.llm.line_templates import LineTemplateDedup
from tests.llm.corpus import WORDS, documents, generate_text, with_conflicting_columns
from tests.support import to_multiset


def make_page(page_number):
    return "\n".join(
        [
            f"Posted by {WORDS[100 + page_number]} on 2024-01-{page_number:02d} in  the {WORDS[200 + page_number]} section",
            f"It was {generate_text(page_number, 7)}",
            "",
            f"Page {page_number} of 12\r",
            f"{page_number} {page_number * 7}",
            "Rare footer" if page_number < 4 else "Common footer",
        ]
    )


def test_masks_variable_fields_and_drops_recurring_templates(spark):
    docs = documents(spark, ((n, make_page(n)) for n in range(12)))
    dedup = LineTemplateDedup()
    assert to_multiset(dedup.templates(docs)) == to_multiset(
        [
            ("Posted by <*> on <*> in the <*> section", 12, 0),
            ("Page <*> of <*>", 12, 0),
            ("Common footer", 8, 4),
        ]
    )
    assert to_multiset(dedup.drop_lines(docs)) == to_multiset(
        (
            n,
            f"It was {generate_text(n, 7)}\n\n{n} {n * 7}" + "\nRare footer" * (n < 4),
            6,
            2 + (n >= 4),
        )
        for n in range(12)
    )


def test_constant_token_ratio_limits_wildcard_count(spark):
    byline = "Posted by <*> <*> in <*> <*> on the website of the daily paper"
    at_threshold = " ".join(8 * ["seen at <*> with <*>"])
    too_variable = "Sent from <*> <*> to <*> <*> by <*> today"
    field_values = iter(WORDS[100:])
    text = "\n".join([byline, at_threshold, too_variable])
    texts = [re.sub(r"<\*>", lambda _: next(field_values), text) for _ in range(5)]
    docs = documents(spark, enumerate(texts))
    assert to_multiset(LineTemplateDedup().templates(docs)) == to_multiset(
        [(byline, 5, 0), (at_threshold, 5, 0)]
    )


def test_keeps_one_copy_of_duplicated_article_and_drops_all_boilerplate(spark):
    article = f"{generate_text(1, 10)}\n{generate_text(2, 60)}"
    docs = documents(
        spark,
        (
            (doc_id, f"Main menu\n{article}\n{generate_text(3, 9)}")
            for doc_id in range(3, 9)
        ),
    )
    cleaned = LineTemplateDedup().drop_lines(docs).select("doc_id", "text")
    assert to_multiset(cleaned) == to_multiset(
        [(3, article), *((doc_id, "") for doc_id in range(4, 9))]
    )


def test_drop_lines_matches_in_memory_reference(cluster_spark):
    rng = Random(1)

    def generate_line():
        suffix = (
            rng.choice(["x", "x", "x", "y", *rng.sample(WORDS, 2)])
            for _ in range(rng.randrange(4))
        )
        return (rng.choice("ab"), rng.choice("cd"), *suffix)

    corpus = [[generate_line() for _ in range(rng.randint(1, 4))] for _ in range(120)]
    support_counts = Counter(
        (len(line), line[:2], *indexed_token)
        for lines in corpus
        for line in set(lines)
        for indexed_token in enumerate(line)
    )

    def to_template(line):
        counts = [
            support_counts[len(line), line[:2], *indexed_token]
            for indexed_token in enumerate(line)
        ]
        constant_support = sorted(counts)[len(line) - math.ceil(0.6 * len(line))]
        return tuple(
            token if 2 * count > constant_support else "<*>"
            for token, count in zip(line, counts)
        )

    doc_ids_by_template = defaultdict(set)
    for doc_id, lines in enumerate(corpus):
        for line in lines:
            doc_ids_by_template[to_template(line)].add(doc_id)
    expected = [
        "\n".join(
            " ".join(line)
            for line in lines
            if len(doc_ids_by_template[to_template(line)]) < 5
        )
        for lines in corpus
    ]
    docs = documents(
        cluster_spark, enumerate("\n".join(map(" ".join, lines)) for lines in corpus)
    )
    assert any(expected)
    assert to_multiset(
        LineTemplateDedup().drop_lines(docs).select("doc_id", "text")
    ) == to_multiset(enumerate(expected))


def test_keep_first_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "\n".join(f"{word} stands alone" for word in WORDS)
    unchanged_rows = [
        (1, "Menu"),
        (None, "Menu"),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, " \n"),
        *3 * [(6, "Own\nOwn\nOwn")],
    ]
    docs = documents(
        spark,
        [*unchanged_rows, (7, "Menu"), (7, "Other\nMenu"), (8, f"{long_text}\nMenu")],
    )
    docs = with_conflicting_columns(docs, "lines", "text_key", "n_removed")
    result = LineTemplateDedup(min_documents=2).drop_lines(docs, keep_first=True)
    changed_rows = [
        (7, "", 1, "mine"),
        (7, "Other", 1, "mine"),
        (8, long_text, 1, "mine"),
    ]
    assert to_multiset(
        result.select("doc_id", "text", "n_removed", "lines")
    ) == to_multiset([*((*row, 0, "mine") for row in unchanged_rows), *changed_rows])


def test_empty_input_returns_no_rows(spark):
    assert LineTemplateDedup().drop_lines(documents(spark, [])).isEmpty()


def test_query_plans_contain_no_python_udfs(spark):
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as parquet_spy:
        result = LineTemplateDedup().drop_lines(documents(spark, [(1, make_page(1))]))
    dfs = [*(call.args[0]._df for call in parquet_spy.call_args_list), result]
    assert not re.search(
        "Python|Arrow|Pandas",
        " ".join(df._jdf.queryExecution().toString() for df in dfs),
    )
