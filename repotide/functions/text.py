"""Decoding, rewriting and display formatting of text. Lengths are in code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    format_number,
    length,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    rint,
    substring,
    transform,
    unbase64,
    when,
)


def remove_whitespace(text: Column) -> Column:
    """Remove all spaces, tabs and line breaks."""
    for char in "\n\r\t ":
        text = replace(text, lit(char))
    return text


def is_base64(text: Column) -> Column:
    """Check that the text is standard, fully padded base64. Spark's decoder also accepts truncated input."""
    return (
        text.isNotNull()
        & (octet_length(text) % 4 == 0)
        & text.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z")
    )


def decode_base64(text: Column) -> Column:
    """Decode base64 as UTF-8, with one replacement character for each invalid byte sequence."""
    return make_valid_utf8(unbase64(text).cast("string"))


def insert_into_matches(text: Column, pattern: str, insertion: Column) -> Column:
    """Insert literal text between the named groups ``head`` and ``tail`` in every match of the pattern."""
    escaped = regexp_replace(insertion, r"[\\$]", r"\\$0")
    return regexp_replace(
        text, pattern, concat(lit("${head}"), escaped, lit("${tail}"))
    )


def or_not_available(text: Column) -> Column:
    """Return the text, or ``N/A`` if it is null or empty."""
    return when(text != "", text).otherwise("N/A")


def truncate_for_display(text: Column, max_length: int) -> Column:
    """Truncate text longer than ``max_length`` and append an ellipsis. Return ``N/A`` if it is null or empty."""
    truncated = concat(substring(text, 1, max_length), lit("…"))
    return when(length(text) > max_length, truncated).otherwise(or_not_available(text))


def badges(words: Column) -> Column:
    """Wrap the non-null words in backticks and join them with spaces. Return null if there are none."""
    backtick = lit("`")
    return nullif(
        array_join(
            transform(words, lambda word: concat(backtick, word, backtick)), " "
        ),
        lit(""),
    )


def with_thousands(number: Column) -> Column:
    """Format an integer with commas as thousands separators."""
    return format_number(number, 0)


def with_decimals(number: Column, places: int) -> Column:
    """Format a 32-bit float to a fixed number of decimal places, rounding its exact value half to even."""
    scale = 10**places
    return (
        (rint(number.cast("double") * scale) / scale)
        .cast(f"decimal(30, {places})")
        .cast("string")
    )
