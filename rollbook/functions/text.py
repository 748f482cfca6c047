"""Text normalization and comparison. "Space" means U+0020; tabs and no-break spaces are kept."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    expr,
    length,
    lit,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    transform,
    trim,
    upper,
    when,
)

from rollbook.layouts import WITHHELD


def as_column(value: Column | str) -> Column:
    """Coerce a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def squeeze_spaces(text: Column | str) -> Column:
    """Trim leading and trailing spaces and collapse consecutive spaces into one."""
    trimmed = trim(text)
    return when(trimmed.contains("  "), regexp_replace(trimmed, " +", " ")).otherwise(
        trimmed
    )


def tidy(text: Column | str) -> Column:
    """Normalize a name or street for matching: trim, collapse spaces and convert to uppercase."""
    return upper(squeeze_spaces(text))


def is_stated(text: Column | str) -> Column:
    """Return true unless the value is null, blank or withheld."""
    return coalesce(~trim(text).isin("", WITHHELD), lit(False))


def normalize_or_null(text: Column | str) -> Column:
    """Normalize text, mapping blank or withheld values to null so that they never match."""
    return when(is_stated(text), tidy(text))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Test for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~as_column(left).eqNullSafe(as_column(right))


def fingerprint(*names: str) -> Column:
    """Compute a 64-bit hash of the named columns that is sensitive to which ones are null."""
    return expr(
        f"xxhash64({', '.join(f'`{name}`, isnull(`{name}`)' for name in names)})"
    )


def trigrams(text: Column | str) -> Column:
    """Return the distinct three-character substrings, without padding."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def single_deletions(text: Column | str) -> Column:
    """Return the original string and all of its single-character deletion variants.

    Two strings within edit distance 1 always share at least one of these values.
    """
    text = as_column(text)
    positions = sequence(lit(1), length(text) + 1)
    return array_distinct(
        transform(positions, lambda pos: overlay(text, lit(""), pos, 1))
    )
