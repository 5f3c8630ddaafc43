"""String expressions for labels, codes, phone numbers and URLs."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 10

_SCHEME_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*+://"


def map_codes(code: Column, labels: Mapping[object, object]) -> Column:
    """Look up a code's label in a small static mapping; null for unmapped codes."""
    keys_and_values = chain.from_iterable(labels.items())
    return F.try_element_at(
        F.create_map(*(F.lit(item) for item in keys_and_values)), code
    )


def make_label(separator: str, first: Column, *others: Column) -> Column:
    """Concatenate the columns with the separator; null if any column is null."""
    return F.concat(
        first, *chain.from_iterable((F.lit(separator), part) for part in others)
    )


def last_token(text: Column, separator: str = ",") -> Column:
    """Return the text after the last separator, or the whole string if there is none, trimmed."""
    return F.trim(F.substring_index(text, separator, -1))


def digit_count(text: Column) -> Column:
    """Count the Unicode decimal digits in the string; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\p{Nd}")), F.lit(0)).cast("bigint")


def is_valid_phone(text: Column) -> Column:
    """Return whether the string has enough digits to be a phone number."""
    return digit_count(text) >= MIN_PHONE_DIGITS


def base_code(base: Column) -> Column:
    """Convert a dispatching base number to its short code, e.g. ``B02884`` to ``s/b44``.

    The number after the first character is formatted as hexadecimal and prefixed with ``s/`` for
    multiples of 7, ``a/`` for other multiples of 3 and ``e/`` otherwise. Returns null if the base
    has no number.
    """
    digits = F.regexp_extract(base, r"(?s)\A. *([0-9]{1,18}) *\z", 1)
    number = F.nullif(digits, F.lit("")).cast("bigint")
    prefix = F.when(number % 7 == 0, "s").when(number % 3 == 0, "a").otherwise("e")
    return F.when(number.isNotNull(), F.format_string("%s/%03x", prefix, number))


def _when_valid_url(url: Column, component: Column) -> Column:
    return F.when(url.rlike(rf"(?U){_SCHEME_PATTERN}\S*+\z"), component)


def url_host(url: Column) -> Column:
    """Extract the URL host without user info or port; null if there is no host.

    The URL functions accept any string that starts with a scheme and has no whitespace. Spark's
    ``parse_url`` fails on hosts with underscores or accents and on unescaped query strings.
    """
    host = F.regexp_extract(
        url, _SCHEME_PATTERN + r"(?:[^/?#]*@)?(\[[^/?#\]]*\]|[^/?#:]*)", 1
    )
    return _when_valid_url(url, F.nullif(host, F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the raw URL path, which may be empty."""
    return _when_valid_url(
        url, F.regexp_extract(url, _SCHEME_PATTERN + r"[^/?#]*+([^?#]*)", 1)
    )


def url_parameter(url: Column, name: str) -> Column:
    """Extract the first value of a query parameter without URL-decoding it; null if missing."""
    query = F.regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)
    values = F.regexp_extract_all(query, F.lit(rf"(?:\A|&)\Q{name}\E=([^&]*)"), 1)
    return _when_valid_url(url, F.get(values, 0))
