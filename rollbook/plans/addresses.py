"""The address report and the address list export."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from rollbook.analytics.quality import key_violations
from rollbook.operators import addresses
from rollbook.operators.counties import county_voters
from rollbook.operators.numbering import number_rows
from rollbook.operators.snapshots import get_latest_snapshot, snapshot, snapshot_dates
from rollbook.plans.report import log, show
from rollbook.storage.store import Store, partition_name_column

DIRECTORY = "address_directory"
ZIPCODES = "voter_zipcode"
DUPLICATE_IDS = "repeated_ids"

# Offsets of the report's sample pages, large enough to skip the blank and malformed entries.
ZIPCODE_OFFSET = 200
SHARED_ADDRESS_OFFSET = 5000

STRIPPED_LIST = "address_list_stripped"
RAW_LIST = "address_list_raw"
COUNTY_LISTS = "address_lists"
LIST_CHANGES = "address_list_changes"


class AddressReport(NamedTuple):
    """The number of duplicate ids per snapshot, and the two sample pages."""

    repeated_ids: dict[date, int]
    zipcode_page: list[Row]
    shared_address_page: list[Row]


def publish_address_report(
    store: Store, voters: DataFrame, current_date: date, previous_date: date
) -> AddressReport:
    """Rebuild the address and ZIP code tables from the current snapshot and log a page of each.

    Duplicate ids in either snapshot inflate the counts. They are published and logged, but do
    not fail the report.
    """
    with store.change() as txn:
        txn.replace(
            DIRECTORY, addresses.address_directory(snapshot(voters, current_date))
        )
        both_snapshots = voters.filter(
            col("extract_date").isin(current_date, previous_date)
        )
        txn.replace(DUPLICATE_IDS, key_violations(both_snapshots))
        txn.replace(ZIPCODES, addresses.zipcode_totals(txn.written(DIRECTORY)))
    duplicate_counts = dict(
        store.read(DUPLICATE_IDS).groupBy("extract_date").count().collect()
    )
    for day, count in sorted(duplicate_counts.items()):
        log.warning(
            "%d voter ids repeat in the snapshot of %s; see %s",
            count,
            day,
            DUPLICATE_IDS,
        )
    zipcodes = addresses.zipcode_pages(store.read(ZIPCODES), [ZIPCODE_OFFSET])
    shared_addresses = addresses.shared_address_pages(
        store.read(DIRECTORY), [SHARED_ADDRESS_OFFSET]
    )
    return AddressReport(
        duplicate_counts,
        show("ZIP codes", zipcodes),
        show("shared addresses", shared_addresses),
    )


def export_address_lists(
    store: Store, voters: DataFrame, county: str
) -> dict[str, DataFrame]:
    """Export a county's current residences as two sorted CSVs; return both with row numbers."""
    residents = county_voters(get_latest_snapshot(voters), county)
    address_lists = {}
    with store.change() as txn:
        for name in (STRIPPED_LIST, RAW_LIST):
            addresses_df = addresses.address_list(
                residents, strip_zero=name == STRIPPED_LIST
            )
            address_lists[name] = number_rows(addresses_df, addresses.LIST_ORDER)
            txn.export_csv(name, address_lists[name].drop("row_no"))
    return address_lists


def publish_county_lists(store: Store, voters: DataFrame) -> DataFrame:
    """Export every county's latest address list, and publish and return the change log."""
    dates = snapshot_dates(voters)
    with_county = voters.filter(col("county_code") != "")
    addresses_df = addresses.address_list(
        with_county, strip_zero=False, per=["extract_date", "county_code"]
    )
    latest = snapshot(addresses_df, max(dates, default=None))
    latest = latest.withColumn("county", partition_name_column("county_code"))
    sorted_df = latest.drop("extract_date", "county_code").orderBy(
        "county", *addresses.LIST_ORDER
    )
    with store.change() as txn:
        txn.export_csv(COUNTY_LISTS, sorted_df, "county")
        txn.replace(LIST_CHANGES, addresses.list_changes(addresses_df, dates))
    return store.read(LIST_CHANGES)
