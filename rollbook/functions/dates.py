"""Parse and format the dates in records, delivery labels and snapshot file names.

All parsers are strict: they return null unless the input is a valid date in the exact format.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    dayofmonth,
    greatest,
    least,
    lit,
    month,
    regexp_replace,
    struct,
    try_to_date,
    unix_micros,
    when,
    year,
)

from rollbook.functions.text import as_column

SNAPSHOT_PREFIX = "import_"
SNAPSHOT_SUFFIX = ".db"

_YEAR = "(?!0000)[0-9]{4}"


class SnapshotNaming(NamedTuple):
    """The prefix and suffix around the date in snapshot file names."""

    prefix: str = SNAPSHOT_PREFIX
    suffix: str = SNAPSHOT_SUFFIX


DEFAULT_NAMING = SnapshotNaming()


def record_date(text: Column | str) -> Column:
    """Parse a birth, registration or election date in MM/DD/YYYY format."""
    text = as_column(text)
    iso = concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return when(text.rlike(rf"\A[0-9]{{2}}/[0-9]{{2}}/{_YEAR}\z"), iso.try_cast("date"))


def label_to_date(label: Column | str) -> Column:
    """Parse a delivery label such as ``Oct_14_2020`` or ``Aug_4_2020``."""
    label = as_column(label)
    well_formed = label.rlike(rf"\A[A-Z][a-z]{{2}}_[0-9]{{1,2}}_{_YEAR}\z")
    return when(well_formed, try_to_date(label, "MMM_d_yyyy"))


def date_to_label(day: Column | str) -> Column:
    """Format a date as a delivery label."""
    return date_format(day, "MMM_dd_yyyy")


def filename_to_date(
    name: Column | str, prefix: str = SNAPSHOT_PREFIX, suffix: str = SNAPSHOT_SUFFIX
) -> Column:
    """Parse the date from a snapshot file name (``import_YYYYMMDD.db`` by default)."""
    pattern = (
        rf"\A{re.escape(prefix)}({_YEAR})([0-9]{{2}})([0-9]{{2}}){re.escape(suffix)}\z"
    )
    name = as_column(name)
    return when(
        name.rlike(pattern), regexp_replace(name, pattern, "$1-$2-$3").try_cast("date")
    )


def date_to_filename(
    day: Column | str, prefix: str = SNAPSHOT_PREFIX, suffix: str = SNAPSHOT_SUFFIX
) -> Column:
    """Format a date as the file name that identifies its snapshot in ledger tables."""
    return concat(lit(prefix), date_format(day, "yyyyMMdd"), lit(suffix))


def completed_years(born: Column | str, on: Column | str) -> Column:
    """Compute age in whole years. A 29 February birthday falls on 1 March in non-leap years."""

    def to_month_day(day: Column | str) -> Column:
        return month(day) * 100 + dayofmonth(day)

    return year(on) - year(born) - (to_month_day(on) < to_month_day(born)).cast("int")


def widen_interval(
    first: Column | str, last: Column | str, seen: Column | str
) -> Column:
    """Return the interval struct (first_instance, last_instance), extended to include ``seen``."""
    return struct(
        least(first, seen).alias("first_instance"),
        greatest(last, seen).alias("last_instance"),
    )


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of minutes between two timestamps."""
    return (unix_micros(end) - unix_micros(start)) / 60_000_000
