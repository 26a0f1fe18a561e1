"""Parse export strings into typed values. Malformed input returns null instead of failing the job."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from courselens.functions.text import Text, is_blank, is_word, text_length

# Earlier years are placeholders such as 0001-01-01, which the platform does not treat as dates.
FIRST_VALID_YEAR = "1753"

_ISO_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER = "[+-]?[0-9]+"
_DURATION = "[0-9]{2}:[0-5][0-9]"
_CLOCK_TIME = "[0-9]{1,2}(?:h[0-5][0-9]|:[0-5][0-9](?::00)?)"
_MINUTE_COUNT = "[0-9]{1,4} min"
_LOOSE_NUMBER = "[+-]?[$]?[0-9,]*[.]?[0-9]*"


def date_of(text: Text) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date in ``text``."""
    date_str = F.substring(text, 1, 10)
    return F.when(
        _is_full_match(date_str, _ISO_DAY) & (date_str >= FIRST_VALID_YEAR),
        date_str.try_cast("date"),
    )


def date_desc_sort_key(date_col: Text) -> Column:
    """Return an integer sort key that orders ``date_col`` descending, with nulls last."""
    return F.coalesce(-F.unix_date(date_col), F.lit(2**31 - 1))


def age_in_days(date_col: Text, as_of: date) -> Column:
    """Return the number of calendar days from ``date_col`` to ``as_of``; negative for dates after ``as_of``."""
    return F.datediff(F.lit(as_of), date_col)


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Return ``value`` as a ``TIMESTAMP_NTZ`` literal, the type of the change log timestamps."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def integer_of(text: Text) -> Column:
    """Parse trimmed ``text`` as a 32-bit integer, accepting only an optional sign and ASCII digits."""
    trimmed = F.trim(text)
    return F.when(_is_full_match(trimmed, _INTEGER), trimmed.try_cast("int"))


def id_number(text: Text) -> Column:
    """Parse a numeric id for the reports: like :func:`integer_of`, but blank input returns 0."""
    return F.when(is_blank(text), 0).otherwise(integer_of(text))


def boolean_of(text: Text) -> Column:
    """Parse the strings ``true`` and ``false`` as booleans."""
    return F.when(is_word(text, "true"), True).when(is_word(text, "false"), False)


def minutes_of(duration: Text) -> Column:
    """Convert a valid ``HH:MM`` duration to total minutes, ignoring trailing spaces."""
    hours, minutes = (
        F.substring(duration, start, 2).try_cast("int") for start in (1, 4)
    )
    return F.when(_is_full_match(F.rtrim(duration), _DURATION), hours * 60 + minutes)


def parse_duration_minutes(duration: Text) -> Column:
    """Parse a duration like ``1:30``, ``1:30:00``, ``1h30`` or ``90 min`` into total minutes, ignoring case."""
    text = F.lower(F.trim(duration))
    first, second = (
        F.regexp_extract(text, "([0-9]+).([0-9]*)", group).try_cast("int")
        for group in (1, 2)
    )
    return F.when(_is_full_match(text, _CLOCK_TIME), first * 60 + second).when(
        _is_full_match(text, _MINUTE_COUNT), first
    )


def format_duration(minutes: Column) -> Column:
    """Format ``minutes`` as ``HH:MM``, or return null for 100 hours or more."""
    return F.when(
        minutes < 100 * 60,
        F.format_string("%02d:%02d", F.floor(minutes / 60), minutes % 60),
    )


def looks_numeric(text: Text) -> Column:
    """Leniently check whether ``text`` is numeric, allowing a sign, separators and a currency symbol."""
    trimmed = F.trim(text)
    return (trimmed != "") & _is_full_match(trimmed, _LOOSE_NUMBER)


def looks_like_duration(duration: Text) -> Column:
    """Leniently check for ``HH:MM`` format. Ranges are not validated, so ``+1:99`` passes."""
    return (
        (text_length(duration) == 5)
        & (F.substring(duration, 3, 1) == ":")
        & looks_numeric(F.substring(duration, 1, 2))
        & looks_numeric(F.substring(duration, 4, 2))
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    # Unlike `$`, `\z` does not match before a trailing newline.
    return text.rlike(rf"\A(?:{pattern})\z")
