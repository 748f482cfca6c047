"""Column expressions for formatting postal addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, when

from rollbook.functions.text import as_column
from rollbook.layouts import HOME_COUNTRY_NAMES, HOME_STATE

# Counties use house number 0 for unnumbered lots. Address lists allow 80 characters for the street.
PLACEHOLDER_NUMBER = "0 "
STREET_WIDTH = 80


def strip_zero_number(street: Column | str) -> Column:
    """Strip one leading placeholder house number."""
    street = as_column(street)
    stripped = street.substr(len(PLACEHOLDER_NUMBER) + 1, STREET_WIDTH)
    return when(street.startswith(PLACEHOLDER_NUMBER), stripped).otherwise(street)


def join_address_lines(first: Column | str, second: Column | str) -> Column:
    """Join two lines with a comma, omitting the second if it is null, empty or a single space."""
    first = as_column(first)
    second = as_column(second)
    return when(second > " ", concat(first, lit(", "), second)).otherwise(first)


def default_state(state: Column | str, default: str = HOME_STATE) -> Column:
    """Fill a missing state with ``default``; counties often omit it from residential addresses."""
    state = as_column(state)
    return when(state > " ", state).otherwise(default)


def zip5(zipcode: Column | str) -> Column:
    """Return the ZIP code without its four-digit extension."""
    return substring(zipcode, 1, 5)


def domestic_zip5(zipcode: Column | str, country: Column | str) -> Column:
    """Truncate domestic ZIP codes to five characters and leave foreign postal codes unchanged."""
    is_domestic = as_column(country).isin(HOME_COUNTRY_NAMES)
    return when(is_domestic, zip5(zipcode)).otherwise(as_column(zipcode))
