"""Build address directories, ZIP code totals and address lists from a snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from rollbook.functions.addresses import (
    default_state,
    domestic_zip5,
    join_address_lines,
    strip_zero_number,
)
from rollbook.functions.text import squeeze_spaces
from rollbook.layouts import HOME_COUNTRY, HOME_STATE
from rollbook.operators.numbering import paginate
from rollbook.operators.snapshots import date_array, snapshot_no

LINES = ["address1", "address2", "address3"]
ADDRESS = [*LINES, "city", "state", "zipcode", "country"]
ID_RANGE_COLUMNS = ["minvoterid", "maxvoterid"]

LIST_ORDER = ["res_zipcode", "res_city", "res_address", "res_address1", "res_state"]
PAGE_SIZE = 50


def residence() -> Column:
    """Return the residential address as a struct with the same seven fields as a mailing address."""
    defaults = {"address3": lit(""), "country": lit(HOME_COUNTRY)}
    return struct(
        *[defaults.get(field, col(f"res_{field}")).alias(field) for field in ADDRESS]
    )


def mailing_address() -> Column:
    """Return the mailing address as a seven-field struct."""
    return struct(*[col(f"mail_{field}").alias(field) for field in ADDRESS])


def address_uses(voters: DataFrame) -> DataFrame:
    """Return one row per residential or mailing address whose lines are non-null and not all empty."""
    exploded = posexplode(array(residence(), mailing_address())).alias(
        "place", "address"
    )
    addresses = voters.select("voter_id", exploded).select(
        "voter_id", (col("place") == 1).alias("is_mail"), "address.*"
    )
    return addresses.filter(concat(*LINES) != "")


def _usage_aggregates(voter_id: Column) -> list[Column]:
    return [
        count(voter_id).alias("instances"),
        F.min(voter_id).alias("minvoterid"),
        F.max(voter_id).alias("maxvoterid"),
    ]


def address_counts(voters: DataFrame, mail: bool) -> DataFrame:
    """Return the row count and min/max voter ID for each raw residential or mailing address."""
    addresses = address_uses(voters).filter(col("is_mail") == mail)
    counts = addresses.groupBy(ADDRESS).agg(*_usage_aggregates(col("voter_id")))
    return counts.select("instances", *ADDRESS, *ID_RANGE_COLUMNS)


def address_directory(voters: DataFrame) -> DataFrame:
    """Count residential and mailing addresses together in a single scan and shuffle.

    An address with the same count and ID range for both types is listed once. Spaces are collapsed
    after aggregation, for display only, so addresses that differ only in spacing remain separate.
    """
    stats_by_type = [
        struct(*_usage_aggregates(when(col("is_mail") == mail, col("voter_id"))))
        for mail in (False, True)
    ]
    counts = (
        address_uses(voters).groupBy(ADDRESS).agg(array(*stats_by_type).alias("roles"))
    )
    return (
        counts.select(*ADDRESS, inline(array_distinct("roles")))
        .filter(col("instances") > 0)
        .withColumns({field: squeeze_spaces(field) for field in (*LINES, "city")})
        .select("instances", *ADDRESS, *ID_RANGE_COLUMNS)
    )


def zipcode_totals(directory: DataFrame) -> DataFrame:
    """Sum address counts by city and ZIP code. A voter with a mailing address counts twice."""
    group_cols = ["city", "state", "zipcode", "country"]
    totals = (
        directory.withColumn("zipcode", domestic_zip5("zipcode", "country"))
        .groupBy(group_cols)
        .agg(
            F.sum("instances").alias("instances"),
            F.min("minvoterid").alias("minvoterid"),
            F.max("maxvoterid").alias("maxvoterid"),
        )
    )
    return totals.select("instances", *group_cols, *ID_RANGE_COLUMNS)


def zipcode_pages(
    totals: DataFrame,
    offsets: Sequence[int],
    threshold: int = 4,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Paginate ZIP codes with more than ``threshold`` instances, sorted by ZIP code."""
    frequent_zipcodes = totals.filter(
        (col("instances") > threshold) & (col("zipcode") != "")
    )
    return paginate(
        frequent_zipcodes,
        ["zipcode", "instances", "city", "state", "country"],
        offsets,
        page_size,
    )


def shared_address_pages(
    directory: DataFrame,
    offsets: Sequence[int],
    threshold: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Paginate addresses with more than ``threshold`` instances, sorted by city, ZIP code and street."""
    shared = directory.filter(col("instances") > threshold).drop(*ID_RANGE_COLUMNS)
    leading_cols = ["city", "zipcode", "address1"]
    order = [
        *leading_cols,
        *[name for name in shared.columns if name not in leading_cols],
    ]
    return paginate(shared, order, offsets, page_size)


def address_list(
    voters: DataFrame,
    strip_zero: bool,
    state: str = HOME_STATE,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return distinct residential addresses ``per`` group in single-line format for geocoding."""
    street = strip_zero_number("res_address1") if strip_zero else col("res_address1")
    return voters.select(
        *per,
        join_address_lines(street, "res_address2").alias("res_address"),
        street.alias("res_address1"),
        "res_city",
        default_state("res_state", state).alias("res_state"),
        "res_zipcode",
    ).distinct()


def list_changes(entries: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the entries ``added`` or ``removed`` in each snapshot relative to the previous one."""
    key = [name for name in entries.columns if name != "extract_date"]
    entry_snapshots = entries.groupBy(key).agg(
        collect_set(snapshot_no(dates)).alias("numbers")
    )
    next_numbers = transform("numbers", lambda number: number + 1)
    changes = {
        "added": array_except("numbers", next_numbers),
        "removed": array_remove(array_except(next_numbers, "numbers"), len(dates) + 1),
    }
    unpivoted = entry_snapshots.withColumns(changes).unpivot(
        key, list(changes), "change_type", "changed_in"
    )
    exploded = unpivoted.withColumn("number", explode("changed_in"))
    extract_date = element_at(date_array(dates), col("number")).alias("extract_date")
    return exploded.select(extract_date, *key, "change_type")
