"""Text cleaning and strict type conversions that return null for malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    translate,
)

from reeltally.functions.measures import MONEY

# Code points with the Unicode White_Space property. Spark's trim only strips U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value placeholder used by deliveries and the metadata service.
NOT_AVAILABLE = "N/A"

_DATE = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"
_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_ZERO_OR_UNDERFLOW_DECIMAL = r"\A[+-]?(?:[0.]++[eE].*|[\d.]++[eE]-0*+\d{6,})"
_TIMESTAMP = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ]\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_TIME_WITHOUT_SECONDS = r"([T ]\d\d:\d\d)(?!:)"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is null, empty or only whitespace. Never returns null."""
    return coalesce(trim_whitespace(text), lit("")) == ""


def unless_missing(text: Column | str) -> Column:
    """Trim ``text``, returning null if the result is empty or exactly ``N/A``."""
    return nullif(nullif(trim_whitespace(text), lit("")), lit(NOT_AVAILABLE))


def normalized_title(title: Column | str) -> Column:
    """Trim and lowercase ``title``, collapsing consecutive whitespace into a single space."""
    return lower(regexp_replace(trim_whitespace(title), f"[{WHITE_SPACE}]+", " "))


def date_from_text(text: Column | str) -> Column:
    """Parse a ``YYYY-M-D`` date. A plain cast would also accept ``2020`` or a timestamp."""
    return _extract_match(text, _DATE).try_cast("date")


def integer_from_text(text: Column | str) -> Column:
    """Parse a 64-bit integer from an optional sign and ASCII digits, ignoring padding."""
    return _extract_match(trim_whitespace(text), _INTEGER).try_cast("bigint")


def decimal_from_text(text: Column | str) -> Column:
    """Parse a number with an optional sign, decimal point and exponent to nine decimal places.

    Values like ``0e99`` and ``1e-9999999`` are replaced with ``0`` first, because the cast
    rejects the former and would compute millions of digits for the latter.
    """
    number = _extract_match(trim_whitespace(text), _DECIMAL)
    return regexp_replace(number, _ZERO_OR_UNDERFLOW_DECIMAL, "0").try_cast(MONEY)


def timestamp_from_text(text: Column | str) -> Column:
    """Parse an extended ISO 8601 timestamp, assuming UTC if it has no offset."""
    iso = translate(_extract_match(text, _TIMESTAMP), ",", ".")
    return regexp_replace(iso, _TIME_WITHOUT_SECONDS, "$1:00").try_cast("timestamp")


def _extract_match(text: Column | str, pattern: str) -> Column:
    return regexp_substr(text, lit(pattern))
