"""Column expressions for the catalogue's text fields.

The dumps store lists as comma-separated text (genres, professions,
known-for titles), character lists as JSON-like text, and unknown values as
the marker ``\\N``.  Everything here is a built-in Spark expression except
``nfkc_lower``, a small vectorised helper: Spark has no Unicode
compatibility normalisation of its own.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.schemas import NULL_MARKER

# Text that the dumps use for "unknown" in list columns.
UNKNOWN_LIST_TEXT = (NULL_MARKER, "null")

# White space for name normalisation: space, tab and line breaks.
WHITESPACE_CLASS = "[ \\t\\n\\r\\x0B\\x0C]"

# A run of Unicode letters and digits (Java regular expression).
WORD_CHARS = "\\p{L}\\p{N}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_unknown(c: Column | str, markers: tuple[str, ...] = (NULL_MARKER,)) -> Column:
    """True when the value is null or one of the marker texts."""
    c = _col(c)
    return c.isNull() | c.isin(*markers)


def null_if_marker(c: Column | str, markers: tuple[str, ...] = (NULL_MARKER,)) -> Column:
    """The value, or null when it is one of the marker texts."""
    c = _col(c)
    return F.when(~c.isin(*markers) | c.isNull(), c)


def list_items(c: Column | str, markers: tuple[str, ...] = UNKNOWN_LIST_TEXT) -> Column:
    """Split comma-separated list text into an array, in stored order.

    Null and the unknown markers give an empty array; items keep their
    spelling, case and padding.
    """
    c = _col(c)
    return F.when(is_unknown(c, markers), F.array().cast("array<string>")).otherwise(F.split(c, ","))


def distinct_list_items(c: Column | str, markers: tuple[str, ...] = UNKNOWN_LIST_TEXT) -> Column:
    """As ``list_items`` with repeated items kept once."""
    return F.array_distinct(list_items(c, markers))


# A JSON list of strings, as a whole text (Java regular expression).
_STRING = r'\s*+"[^"\\]*+(?:\\.[^"\\]*+)*+"\s*+'
STRING_LIST = rf"\s*+\[(?:{_STRING}(?:,{_STRING})*+|\s*+)\]\s*+"


def character_list(c: Column | str) -> Column:
    """Parse character list text such as ``["A","B"]`` into an array.

    Null, the unknown marker and text that is not a JSON list of strings
    give null.
    """
    c = _col(c)
    parsed = F.from_json(c, T.ArrayType(T.StringType()))
    is_list = F.regexp_like(c, F.lit(f"^(?:{STRING_LIST})\\z"))
    return F.when(c.isNotNull() & (c != NULL_MARKER) & is_list, parsed)


@F.pandas_udf(T.StringType())
def nfkc_lower(s: pd.Series) -> pd.Series:
    """Unicode NFKC normalisation followed by the default lower-case mapping."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v).lower() if isinstance(v, str) else None)


def is_ascii(c: Column | str) -> Column:
    """True when the text holds only ASCII characters."""
    return F.regexp_like(_col(c), F.lit("^[\\x00-\\x7F]*$"))


def folded(c: Column | str) -> Column:
    """NFKC followed by lower case, computed in the JVM wherever it can be.

    ASCII text is unchanged by NFKC and lower-cases the same everywhere, so
    only non-ASCII values are handed to the Python helper; the others reach
    it as nulls, which cost nothing to transfer.
    """
    c = _col(c)
    ascii_text = is_ascii(c)
    return F.when(ascii_text, F.lower(c)).otherwise(nfkc_lower(F.when(~ascii_text, c)))


def normalized_name(c: Column | str) -> Column:
    """Name key for look-ups: NFKC, lower case, white space trimmed and collapsed.

    Case, padding and runs of white space then no longer matter.
    """
    folded_text = folded(c)
    trimmed = F.regexp_replace(folded_text, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    return F.regexp_replace(trimmed, f"{WHITESPACE_CLASS}+", " ")


def contains_word(normalized: Column, word: str) -> Column:
    """True when ``word`` (already normalised) is a whole word of ``normalized``.

    Words are maximal runs of letters and digits.
    """
    import re

    pattern = f"(^|[^{WORD_CHARS}]){re.escape(word)}($|[^{WORD_CHARS}])"
    return F.regexp_like(normalized, F.lit(pattern))
