"""Tests for main text extraction from synthetic HTML pages in various markup styles."""

from __future__ import annotations

from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courselens.llm.html_blocks import Block
from courselens.llm.html_text import BlockRules, Label, inherit_labels
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, create_df

main_text = BlockRules().main_text

LONG_PARAGRAPH = (
    "The river was high in the spring, and the people of the town had to move to the hills. "
    * 3
    + "So it went."
)
MEDIUM_PARAGRAPH = "It is not the first time that this has happened to the town, and it will not be the last."
KEYWORDS = "cheap flights hotels insurance loans casino bonus watches phones laptops shoes deals"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
BODY = f"<h1>Flood</h1><p>{LONG_PARAGRAPH}<p>Short.<h2>Later</h2><p>{LONG_PARAGRAPH} <a href='/more'>Source</a></p><p>End.</p>"
ARTICLE = "\n\n".join(
    ["Flood", LONG_PARAGRAPH, "Short.", "Later", f"{LONG_PARAGRAPH} Source", "End."]
)

PAGES = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}<aside>{LONG_PARAGRAPH}</aside>
        <h3>Related</h3><ul>{LINKS}</ul><footer>Tags</footer></article>
        <section id="comments"><article>{LONG_PARAGRAPH}</article></section></main><div>{MEDIUM_PARAGRAPH}</div><footer>{LONG_PARAGRAPH}</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="cookieNotice">{LONG_PARAGRAPH}</div><div class="page with-sidebar">
        <div class="post-body">{BODY}<div class="ad_slot">{MEDIUM_PARAGRAPH}</div></div><div id=sidebar><p>{LONG_PARAGRAPH}</div>
        <div class="comment-list"><p>{LONG_PARAGRAPH}</div></div>""",
    "unnamed": f"""<div><ul>{LINKS}</ul></div><div>Welcome</div><div>{BODY}</div><div><h3>Readers say</h3>
        <p>{MEDIUM_PARAGRAPH}</div><div>{KEYWORDS}</div><div>&copy; Someone</div>""",
    "flat": f"<ul>{LINKS}</ul>{BODY}<ul>{LINKS}</ul><p>{KEYWORDS}<p>&copy; Someone",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{KEYWORDS}<tr><td>All rights reserved</table>",
    "in a form": f"<form><label>Search</label><article>{BODY}<form><p>{MEDIUM_PARAGRAPH}</form></article></form>",
    "in sections": f"""<ul>{LINKS}</ul><h1>Flood</h1><div class="story-part"><p>{LONG_PARAGRAPH}</div><p>Short.<h2>Later</h2>
        <div class="story-part"><p>{LONG_PARAGRAPH} Source</div><div class="story-part">End.</div><p>{MEDIUM_PARAGRAPH}""",
    "in a wrapper": f'<div class="sidebar-right"><main>{BODY}</main><div class="sidebar">{LONG_PARAGRAPH}</div></div>',
    "misnamed wrapper": f'<div class="content-sidebar-wrap"><article>{BODY}</article><div class=sidebar>{LONG_PARAGRAPH}</div>',
    "misnamed article": f'<article class="post comments-open">{BODY}</article><div class="comments">{LONG_PARAGRAPH * 20}</div>',
    "misnamed page": f'<div class="page nav-open"><ul>{LINKS}</ul><div>{BODY}</div></div>',
    "unnamed in a form": f"<form><ul>{LINKS}</ul><div>{BODY}</div></form>",
    "titled furniture": f'<div class="banner"><h1>Site</h1>Daily</div><div hidden>{BODY}</div><div>{BODY}</div>',
    "headed comments": f"<div>{BODY}</div><div><h3>4 Comments</h3>{f'<div><h4>Ana</h4><p>{LONG_PARAGRAPH}</div>' * 4}</div>",
    "comments inside": f"<article>{BODY}<h2>Kommentare (2)</h2><p>{LONG_PARAGRAPH}<p>{MEDIUM_PARAGRAPH}</article>",
    "comments between": f"<article>{BODY.replace('<h2>', f'<h2>Comments</h2><p>{LONG_PARAGRAPH}<h2>')}</article>",
    "comments in a box": f"<article>{BODY.replace('<p>Short', f'<div><h3>1 reply</h3>{LONG_PARAGRAPH}</div><p>Short')}</article>",
    "nested articles": f"<article>{BODY}<section><article>{LONG_PARAGRAPH}</article><article>{MEDIUM_PARAGRAPH}</article></section>",
    "teasers": f"<article>{BODY}</article><div><article><h3>Other news</h3><p>{LONG_PARAGRAPH}</article></div>",
    "own header": BODY.replace(
        "<h1>Flood</h1>",
        '<div class="post-header"><h1>Flood</h1></div><div class="post">',
    ),
    "dialog": f'<div role="dialog"><p>{LONG_PARAGRAPH}</div><ul>{LINKS}</ul>{BODY}',
    "bare header": f"<ul>{LINKS}</ul>{BODY.replace('<h1>Flood</h1>', '<header><h1>Flood</h1></header><div>')}</div>",
    "masthead": f"<header><h1>Site</h1></header><div>Welcome</div><div>{BODY}</div>",
    "long unnamed sidebar": f"<div>{BODY}</div><div>{f'<p>{LONG_PARAGRAPH}' * 9}</div>",
    "oddly headed comments": f"<div>{BODY}</div><div><h3>What our readers say</h3>{f'<div>{LONG_PARAGRAPH}</div>' * 5}</div>",
    "deep comment": f"<article>{BODY}{'<div>' * 40}<article>{LONG_PARAGRAPH}</article></article>",
    "deep header": f"<main>{'<div>' * 40}{BODY.replace('<h1>Flood</h1>', '<header><h1>Flood</h1></header>')}</main>",
    "between adverts": BODY.replace(
        "<p>Short.", "<div class=ad>Buy</div><p>Short.<div class=ad>Now</div>"
    ),
    "boxes": f"""<article>{BODY}<div class="share-box">Share this</div><h3>More</h3><div class="related-posts">
        <p>{MEDIUM_PARAGRAPH}<ul>{LINKS}</ul></div><div id="comment-list"><p>{LONG_PARAGRAPH}</div></article>""",
    "coloured code": BODY.replace(
        "Short.", '<code><span class="token comment">Short.</span></code>'
    ),
}


@pytest.mark.parametrize("style", PAGES)
def test_extracts_only_article_text(style):
    assert main_text(PAGES[style]) == ARTICLE


@pytest.mark.parametrize(
    "inside, text",
    [
        (
            "a&amp;b &lt;p&gt; &#233;&#x20AC; &amp;amp; &nosuch;",
            "a&b <p> é€ &amp; &nosuch;",
        ),
        ("  one\n\t<b>t</b>wo&nbsp;<br>three <br> <br>four", "one two three\n\nfour"),
        ('x<script>var p = "</p>";</script><!-- <p>no --><STYLE>p{}</style>y', "xy"),
        (
            '<p title="a > b">1 < 2<p hidden>no<p style="display: none">no<p>yes',
            "1 < 2\n\nyes",
        ),
        (
            f"<header><h1><a href=/>Title</a></h1>By someone</header><p>{KEYWORDS}",
            f"Title\n\n{KEYWORDS}",
        ),
        ("<p>cut off<script>var x", "cut off"),
        (f"&#{'9' * 5000};", "�"),
    ],
    ids=[
        "references",
        "space",
        "unrendered",
        "attributes",
        "title",
        "truncated",
        "overlong",
    ],
)
def test_converts_article_markup_to_text(inside, text):
    assert main_text(f"<title>No</title><article>{inside}") == text


@pytest.mark.parametrize(
    "name",
    [
        "related-work",
        "side-effects",
        "social-impact",
        "binary-search",
        "cookie-recipes",
    ],
)
def test_keeps_section_whose_id_matches_its_heading(name):
    heading = name.replace("-", " ").title()
    page = f'<article>{BODY}<section id="{name}"><h2>{heading}</h2><p>{MEDIUM_PARAGRAPH}<pre>x = 1</pre></section></article>'
    assert main_text(page) == "\n\n".join([ARTICLE, heading, MEDIUM_PARAGRAPH, "x = 1"])


@pytest.mark.parametrize(
    "inside, blocks",
    [
        (
            '<p>It rose to <span class="share-price">12 euros</span> today.',
            ["It rose to 12 euros today."],
        ),
        (
            f'<p>See <a href="/report">{MEDIUM_PARAGRAPH}</a>',
            [f"See {MEDIUM_PARAGRAPH}"],
        ),
        (
            f"<section><header><h2>Part two</h2><p>{MEDIUM_PARAGRAPH}</p></header></section>",
            ["Part two", MEDIUM_PARAGRAPH],
        ),
        (f'<div id="social-impact"><p>{MEDIUM_PARAGRAPH}</div>', [MEDIUM_PARAGRAPH]),
    ],
    ids=["inline name", "mostly a link", "lead", "no heading"],
)
def test_keeps_article_content_that_resembles_boilerplate(inside, blocks):
    assert main_text(
        f"<nav>{LINKS}</nav><article>{BODY}{inside}</article>"
    ) == "\n\n".join([ARTICLE, *blocks])


def test_includes_title_far_above_article():
    page = f"<h1>Flood</h1>{'<p>Lead.' * 9}<article><p>{LONG_PARAGRAPH}</article>"
    assert main_text(page) == "\n\n".join(["Flood", *["Lead."] * 9, LONG_PARAGRAPH])


@pytest.mark.parametrize("repeats", [1, 4])
def test_falls_back_to_length_and_link_density_without_known_stop_words(repeats):
    text = " ".join(
        [
            "Весной река поднялась, и жителям города пришлось перебраться на соседние холмы."
        ]
        * repeats
    )
    page = f"<ul>{LINKS}</ul><div><h2>Паводок</h2><p>{text}<p>{text}<p>Конец.</div><div>&copy; Someone</div>"
    assert main_text(page) == "\n\n".join(["Паводок", text, text, "Конец."])


@settings(max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(
                [
                    "Short.",
                    MEDIUM_PARAGRAPH,
                    LONG_PARAGRAPH,
                    LONG_PARAGRAPH,
                    KEYWORDS,
                    "link",
                ]
            ),
            st.booleans(),
        )
    )
)
def test_both_passes_match_naive_implementation_without_semantic_markup(blocks):
    blocks = [(LONG_PARAGRAPH * 99, True), *blocks]
    texts = [text for text, _ in blocks]
    parent_ids = list(accumulate(opens_div for _, opens_div in blocks))
    page = "".join(
        f"{'</div><div>' * opens_div}<p>{text.replace('link', '<a href=/>link</a>')}"
        for text, opens_div in blocks
    )
    is_good_by_index = {
        index: text.startswith(LONG_PARAGRAPH)
        for index, text in enumerate(texts)
        if text not in ("Short.", MEDIUM_PARAGRAPH)
    }

    def is_kept(index):
        neighbours = max(other for other in is_good_by_index if other <= index), min(
            (n for n in is_good_by_index if n >= index), default=None
        )
        good_neighbours = [other for other in neighbours if is_good_by_index.get(other)]
        return len(good_neighbours) == 2 or any(
            parent_ids[other] == parent_ids[index] for other in good_neighbours
        )

    assert main_text(page) == "\n\n".join(
        text for index, text in enumerate(texts) if is_kept(index)
    )


def test_classify_assigns_initial_labels():
    expected_labels = {
        LONG_PARAGRAPH: Label.GOOD,
        MEDIUM_PARAGRAPH: Label.NEAR_GOOD,
        KEYWORDS: Label.BAD,
        "Short.": Label.SHORT,
    }
    assert {
        text: BlockRules().classify(Block(text, 0.0, "p", 0))
        for text in expected_labels
    } == expected_labels
    assert BlockRules().classify(Block(LONG_PARAGRAPH, 0.9, "p", 0)) is Label.BAD


@pytest.mark.parametrize(
    "first, final", [("GSNG", "GGGG"), ("BSNB", "BBBB"), ("SGSBS", "BGBBB"), ("S", "B")]
)
def test_inherit_labels_across_blocks_with_different_parents(first, final):
    label_by_initial = {label.name[0]: label for label in Label}
    blocks = [Block("", 0.0, "div", parent) for parent in range(len(first))]
    assert inherit_labels(blocks, list(map(label_by_initial.get, first))) == list(
        map(label_by_initial.get, final)
    )


FRAGMENTS = '<p> </p> <article> </article> <main> <nav> </nav> <h1> <li> <br> <a href=x> </a> <!-- <![x[ </ < & " text'


@settings(max_examples=500)
@given(st.lists(st.sampled_from([*FRAGMENTS.split(), " ", LONG_PARAGRAPH])))
def test_arbitrary_markup_yields_whitespace_normalised_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_extract_handles_edge_case_rows_and_conflicting_columns(spark):
    large_page = "<div>" * 5_000 + "<article>" + "<p>🎧 word" * 50_000
    schema = "page_id BIGINT, html STRING"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}"),
        (None, PAGES["flat"]),
        (None, PAGES["flat"]),
        (4, large_page),
    ]
    expected_texts = ["", "", "", ARTICLE, ARTICLE, "\n\n".join(["🎧 word"] * 50_000)]
    result = BlockRules().extract(
        with_conflicting_columns(create_df(spark, rows, schema), "text", "n_chars")
    )
    assert to_multiset(result.select("page_id", "text", "n_chars")) == to_multiset(
        (row[0], t, len(t)) for row, t in zip(rows, expected_texts)
    )
    assert BlockRules().extract(create_df(spark, [], schema)).isEmpty()
