"""Extract and strip the HTML that the platform's editor leaves in descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courselens.functions.text import Text, replace_ignoring_case

# (markup, replacement) pairs. Order matters: `<div&gt;` is removed, but `<p&gt;` becomes `<p>`.
REPLACEMENTS = (
    ("<p>", ""),
    ("</p>", ""),
    ("&gt;", ">"),
    ("&nbsp;", " "),
    ("<div>", ""),
    ("</div>", ""),
    ("<br>", ""),
)

_TAG_START = "</?[A-Za-z][A-Za-z0-9]*"
_ENTITY = "&#?[A-Za-z0-9]+;"
_CAPITALISED_MARKUP = "[<&]/?[a-z]{0,3}[A-Z]"


def clean_html(text: Text) -> Column:
    """Apply :data:`REPLACEMENTS` to ``text`` case-insensitively, leaving other markup unchanged."""
    case_sensitive = case_insensitive = text
    for markup, replacement in REPLACEMENTS:
        case_sensitive = F.replace(case_sensitive, F.lit(markup), F.lit(replacement))
        case_insensitive = replace_ignoring_case(case_insensitive, markup, replacement)
    # Case-sensitive replacement is four times as fast. Any markup it misses still contains an uppercase
    # letter, which triggers the case-insensitive fallback.
    return F.when(
        case_sensitive.rlike(_CAPITALISED_MARKUP), case_insensitive
    ).otherwise(case_sensitive)


def markup_in(text: Text) -> Column:
    """Extract HTML tag prefixes (such as ``<div``) and entities from ``text``, in order of appearance."""
    return F.regexp_extract_all(text, F.lit(f"{_TAG_START}|{_ENTITY}"), 0)


def without_markup(text: Text) -> Column:
    """Replace every HTML tag and entity in ``text`` with a space."""
    return F.regexp_replace(text, f"</?[A-Za-z][^<>]*?(?:>|&gt;)|{_ENTITY}", " ")
