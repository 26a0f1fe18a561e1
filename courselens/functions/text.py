"""String matching and normalization that follow the platform's comparison semantics.

Comparisons are case-insensitive and accent-sensitive, and "space" always means U+0020. Unless noted
otherwise, predicates return null for null input, so a null passes neither a filter nor its negation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Text = Column | str


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def unquote(text: Text, quote: str = "'") -> Column:
    """Remove every ``quote`` character from ``text``, including embedded ones."""
    return F.replace(text, F.lit(quote), F.lit(""))


def name_key(text: Text, collation: str | None = None) -> Column:
    """Normalize a name for comparison: trim it, then apply the Spark ``collation`` if given, or else lowercase it."""
    return F.collate(F.trim(text), collation) if collation else F.lower(F.trim(text))


def is_one_of(column: str, ids: Iterable[str]) -> Column:
    """Check whether the named column exactly matches one of ``ids``.

    Equivalent to ``Column.isin``, but avoids one JVM call per value.
    Ids are encoded as hexadecimal literals, so they never need escaping.
    """
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in ids)
    return F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)


def is_word(text: Text, word: str) -> Column:
    """Check whether ``text`` equals ``word``, such as ``NULL`` or ``false``, ignoring trailing spaces."""
    return _lowercase_prefix(F.rtrim(text), len(word) + 1) == word.lower()


def is_blank(text: Text) -> Column:
    """Check whether ``text`` is empty or contains only spaces."""
    return F.rtrim(text) == ""


def is_missing(text: Text) -> Column:
    """Check whether ``text`` is null, blank or the string ``NULL``. Never returns null."""
    return F.isnull(text) | _lowercase_prefix(F.rtrim(text), len("null") + 1).isin(
        "", "null"
    )


def starts_with(text: Text, prefix: str) -> Column:
    """Check whether ``text`` starts with ``prefix``."""
    return _lowercase_prefix(text, len(prefix)) == prefix.lower()


def ends_like(text: Text, suffix: str) -> Column:
    """Check whether ``text`` ends with ``suffix``, treating ``_`` as a single-character wildcard."""
    return F.right(text, F.lit(len(suffix))).ilike(re.sub(r"[\\%]", r"\\\g<0>", suffix))


def contains(text: Text, *substrings: str) -> Column:
    """Check whether ``text`` contains any of ``substrings``, regardless of word boundaries."""
    return F.rlike(text, F.lit(_build_alternation_regex(*substrings)))


def replace_ignoring_case(text: Text, old: str, new: str = "") -> Column:
    """Replace every occurrence of ``old`` with ``new`` in a single left-to-right pass."""
    if old.lower() == old.upper():
        return F.replace(text, F.lit(old), F.lit(new))
    return F.regexp_replace(
        text, _build_alternation_regex(old), re.sub(r"[\\$]", r"\\\g<0>", new)
    )


def text_length(text: Text) -> Column:
    """Return the length of ``text`` in code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def count_token(text: Text, token: str) -> Column:
    """Count the non-overlapping occurrences of ``token`` in ``text``."""
    removed_chars = F.length(text) - F.length(replace_ignoring_case(text, token))
    return (removed_chars / len(token)).cast("int")


def length_lost_without(text: Text, token: str) -> Column:
    """Return the decrease in :func:`text_length` after removing every occurrence of ``token``.

    This exceeds the combined token length if removing the last occurrence leaves trailing spaces.
    """
    return text_length(text) - text_length(replace_ignoring_case(text, token))


def full_name(first_name: Text = "first_name", last_name: Text = "last_name") -> Column:
    """Concatenate the first and last name with a space, treating nulls as empty strings."""
    return F.concat(
        F.coalesce(first_name, F.lit("")), F.lit(" "), F.coalesce(last_name, F.lit(""))
    )


def _lowercase_prefix(text: Text, length: int) -> Column:
    """Return the first ``length`` characters in lowercase, so comparisons avoid lowercasing the whole string."""
    return F.lower(F.substring(text, 1, length))


def _build_alternation_regex(*literals: str) -> str:
    return "(?iu)" + "|".join(map(re.escape, literals))
