"""Tests for column functions on common text-handling edge cases. All values are synthetic."""

from __future__ import annotations

import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courselens.functions import lists, markup, parsing, text
from tests.support import create_df

CASES = {
    "is_missing": (
        text.is_missing,
        {
            None: True,
            "": True,
            "  ": True,
            "null ": True,
            " NULL": False,
            "\xa0": False,
        },
    ),
    "is_blank": (text.is_blank, {"": True, "  ": True, "\t": False, None: None}),
    "flag": (lambda value: text.flag(F.col(value) == "a"), {"a": 1, "b": 0, None: 0}),
    "unquote": (text.unquote, {"'d'água'": "dágua", '"a"': '"a"', None: None}),
    "name_key": (text.name_key, {" AÇÃO ": "ação", "\ta": "\ta"}),
    "is_one_of": (
        lambda value: text.is_one_of(value, ["a'b", "c\\", "${x}", "🎧", ""]),
        {
            "a'b": True,
            "c\\": True,
            "${x}": True,
            "🎧": True,
            "": True,
            "A'B": False,
            None: None,
        },
    ),
    "is_one_of nothing": (lambda value: text.is_one_of(value, []), {"a": False}),
    "starts_with": (
        lambda value: text.starts_with(value, "TR "),
        {"tr x": True, "TRato": False, " TR ": False, None: None},
    ),
    "ends_like": (
        lambda value: text.ends_like(value, "A__B%"),
        {
            "xa12b%": True,
            "A🎧\nB%": True,
            "A1B%": False,
            "A12Bx": False,
            "A12B% ": False,
        },
    ),
    "contains": (
        lambda value: text.contains(value, "Treinômetro", "a.c"),
        {
            "o TREINÔMETRO!": True,
            "Treinometro": False,
            "Treinômetro": False,
            "abc": False,
            "A.C": True,
        },
    ),
    "replace_ignoring_case": (
        lambda value: text.replace_ignoring_case(value, "ab", "$1\\"),
        {"aABb": "a$1\\b"},
    ),
    "text_length": (text.text_length, {" 🎧  ": 2, "": 0, None: None}),
    "count_token": (
        lambda value: text.count_token(value, "|"),
        {"a|b|c |": 3, "": 0, None: None},
    ),
    "length_lost_without": (
        lambda value: text.length_lost_without(value, "|"),
        {"a|b|c |": 4, "a|b |": 3},
    ),
    "full_name": (
        lambda value: text.full_name(value, F.lit(None)),
        {"Ana": "Ana ", None: " "},
    ),
    "date_of": (
        parsing.date_of,
        {"2024-02-29T08:00": date(2024, 2, 29), "1753-01-01": date(1753, 1, 1)}
        | dict.fromkeys(
            [
                "2023-02-29",
                "1752-12-31",
                "2024-1-5 08:00",
                " 2024-01-05",
                "2024",
                "NULL",
                None,
            ]
        ),
    ),
    "age_in_days": (
        lambda value: parsing.age_in_days(parsing.date_of(value), date(2024, 3, 1)),
        {"2024-02-14": 16, "2024-03-02": -1, "": None},
    ),
    "integer_of": (
        parsing.integer_of,
        {" +007 ": 7, "-2147483648": -(2**31)}
        | dict.fromkeys(["2147483648", "1.0", "7\n", "\t7", "٣", ""]),
    ),
    "id_number": (
        parsing.id_number,
        {"": 0, " ": 0, "12": 12, "bia": None, None: None},
    ),
    "boolean_of": (
        parsing.boolean_of,
        {"TRUE ": True, "false": False, " true": None, "1": None},
    ),
    "minutes_of": (
        parsing.minutes_of,
        {"01:30 ": 90, "99:59": 5999} | dict.fromkeys(["00:60", "1:30", "01:30\n"]),
    ),
    "looks_numeric": (
        parsing.looks_numeric,
        {"+1": True, "$.": True, " 1": True, "  ": False, "1-": False},
    ),
    "looks_like_duration": (
        parsing.looks_like_duration,
        {"+1:99": True, " 1:30": True, "1:30": False, "  :30": False},
    ),
    "clean_html": (
        markup.clean_html,
        {"<P>a&NBSP;&gt; b</p><bR>": "a > b", "<p&gt;x<div&gt;": "<p>x", "<b>": "<b>"},
    ),
    "markup_in": (
        markup.markup_in,
        {"<h1 x>a</H1>&#39;& <3": ["<h1", "</H1", "&#39;"]},
    ),
    "without_markup": (
        markup.without_markup,
        {'a<img src="data:b">c&amp;d < e<br>f<p&gt;g': "a c d < e f g"},
    ),
    "tidy_categories": (
        lambda value: lists.tidy_categories(value, "CRIAR: "),
        {"CRIAR: A;criar: B": "A; B"},
    ),
    "tidy_segments": (lists.tidy_segments, {"'A;B'": "A, B", None: None}),
    "entries_of": (lists.entries_of, {"A; b;;NULL;a": ["a", "b"], "": []}),
    "main_category": (
        lambda value: lists.main_category(value, "CRIAR: "),
        {"Criar: A ;B": "a", ";B": None},
    ),
}


def apply_to_values(spark, column_fn, values):
    df = create_df(spark, [(value,) for value in values], "value STRING")
    return dict(df.select("value", column_fn("value")).collect())


@pytest.mark.parametrize("name", CASES)
def test_column_function_handles_edge_cases(spark, name):
    column_fn, expected = CASES[name]
    assert apply_to_values(spark, column_fn, expected) == expected


def test_processes_long_strings_without_truncation(spark):
    filler = "ação" * 250_000
    html = f'<p>{filler}<img src="{filler}"></P>|teste'
    assert apply_to_values(spark, markup.clean_html, [html]) == {
        html: f'{filler}<img src="{filler}">|teste'
    }
    assert apply_to_values(spark, markup.without_markup, [html]) == {
        html: f" {filler}  |teste"
    }
    padded = "NULL" + " " * 1_000_000
    assert apply_to_values(spark, text.is_missing, [padded, padded + "x"]) == {
        padded: True,
        padded + "x": False,
    }


FRAGMENTS = [
    "<",
    "</",
    ">",
    "&",
    ";",
    "p",
    "P",
    "div",
    "diV",
    "br",
    "Br",
    "&gt;",
    "&gT;",
    "nbsp",
    "nbsP",
    "<p>",
    "x",
]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join),
        min_size=150,
        max_size=200,
    )
)
def test_clean_html_matches_sequential_case_insensitive_replacement(spark, texts):
    def reference_clean_html(value):
        for pattern, replacement in markup.REPLACEMENTS:
            value = re.sub(pattern, replacement, value, flags=re.IGNORECASE)
        return value

    assert apply_to_values(spark, markup.clean_html, texts) == {
        value: reference_clean_html(value) for value in texts
    }
