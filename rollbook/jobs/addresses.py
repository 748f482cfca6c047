"""Address reports and address list exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.analytics import electorate
from rollbook.jobs.changes import DEFAULT_CURRENT, DEFAULT_PREVIOUS
from rollbook.jobs.extracts import DEFAULT_COUNTY
from rollbook.operators import addresses
from rollbook.operators.snapshots import snapshot
from rollbook.plans import addresses as reports
from rollbook.sources.tables import read_table
from rollbook.storage.store import Store


def _read_snapshot(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    return snapshot(read_table(spark, data_dir, "voter"), day)


def residence_counts(
    spark: SparkSession, data_dir: str, *, day: date = DEFAULT_CURRENT
) -> DataFrame:
    """Count a snapshot's voters by residential address, without normalization."""
    return addresses.address_counts(_read_snapshot(spark, data_dir, day), mail=False)


def mailing_address_counts(
    spark: SparkSession, data_dir: str, *, day: date = DEFAULT_CURRENT
) -> DataFrame:
    """Count a snapshot's voters by mailing address, without normalization."""
    return addresses.address_counts(_read_snapshot(spark, data_dir, day), mail=True)


def address_directory(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = DEFAULT_CURRENT,
    out: str | None = None,
) -> DataFrame:
    """Rebuild the table of a snapshot's residential and mailing addresses with usage counts."""
    directory = addresses.address_directory(_read_snapshot(spark, data_dir, day))
    return Store(spark, out).publish(reports.DIRECTORY, directory)


def address_report_zipcodes(
    spark: SparkSession,
    data_dir: str,
    *,
    current: date = DEFAULT_CURRENT,
    previous: date = DEFAULT_PREVIOUS,
    out: str | None = None,
) -> DataFrame:
    """Publish a snapshot's address report and return address usage counts by city and ZIP code."""
    store = Store(spark, out)
    reports.publish_address_report(
        store, read_table(spark, data_dir, "voter"), current, previous
    )
    return store.read(reports.ZIPCODES)


def zipcode_page(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = DEFAULT_CURRENT,
    offset: int = reports.ZIPCODE_OFFSET,
) -> DataFrame:
    """Return the first page, and the page at ``offset``, of ZIP codes used more than four times."""
    directory = addresses.address_directory(_read_snapshot(spark, data_dir, day))
    return addresses.zipcode_pages(addresses.zipcode_totals(directory), [0, offset])


def shared_address_page(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = DEFAULT_CURRENT,
    offset: int = reports.SHARED_ADDRESS_OFFSET,
) -> DataFrame:
    """Return the first page, and the page at ``offset``, of addresses used more than twice."""
    directory = addresses.address_directory(_read_snapshot(spark, data_dir, day))
    return addresses.shared_address_pages(directory, [0, offset])


def export_address_list_stripped(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str = DEFAULT_COUNTY,
    out: str | None = None,
) -> DataFrame:
    """Export a county's residences as sorted CSV; return the list with house number 0 stripped."""
    voters = read_table(spark, data_dir, "voter")
    return reports.export_address_lists(Store(spark, out), voters, county)[
        reports.STRIPPED_LIST
    ]


def export_address_list_raw(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str = DEFAULT_COUNTY,
    out: str | None = None,
) -> DataFrame:
    """Export a county's residences as sorted CSV; return the list with raw street values."""
    voters = read_table(spark, data_dir, "voter")
    return reports.export_address_lists(Store(spark, out), voters, county)[
        reports.RAW_LIST
    ]


def address_list_changes(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Update each county's address list and log the additions and removals per snapshot.

    Each list is exported as CSV to ``out/exports/address_lists/county=<code>``.
    """
    return reports.publish_county_lists(
        Store(spark, out), read_table(spark, data_dir, "voter")
    )


def household_mailing_list(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Export a statewide CSV with one row per household of active, unsuppressed voters."""
    store, table = Store(spark, out), "households"
    households = electorate.household_mailing_list(read_table(spark, data_dir, "voter"))
    with store.change() as txn:
        txn.replace(table, households)
        txn.export_csv("mailing_list", txn.written(table))
    return store.read(table)


def crowded_addresses_by_county(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank the street addresses with the most registered voters in each county."""
    return electorate.crowded_addresses(read_table(spark, data_dir, "voter"), places)
