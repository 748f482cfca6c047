"""Track when each name, address and precinct was first and last seen."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.analytics import changes
from rollbook.functions.dates import filename_to_date
from rollbook.operators import ledger, sightings
from rollbook.operators.sightings import (
    ADDRESSES,
    PERSONS,
    PRECINCTS,
    TRACKERS,
    Tracker,
)
from rollbook.plans import observations
from rollbook.plans.observations import ACTION_LOG, STATISTICS
from rollbook.plans.progress import pending_dates, record_dates
from rollbook.sources.tables import shallow_clone_tables, read_table
from rollbook.storage.store import Store


def _update_tracker_table(
    spark: SparkSession, data_dir: str, tracker: Tracker, out: str | None
) -> DataFrame:
    """Upsert unprocessed snapshots into a tracker's table and return the table."""
    store = Store(spark, out)
    voters = read_table(spark, data_dir, "voter")
    pending = pending_dates(store, tracker.table, voters)
    if pending or not store.has(tracker.table):
        with store.change() as transaction:
            pending_voters = voters.filter(col("extract_date").isin(pending))
            observations.upsert_sightings(store, transaction, pending_voters, [tracker])
            record_dates(store, transaction, tracker.table, pending)
    return store.read(tracker.table)


def _unmerged_and_versions(
    spark: SparkSession, data_dir: str, tracker: Tracker
) -> tuple[DataFrame, DataFrame]:
    """Return sightings from snapshots not in the action log, and versions from logged snapshots."""
    voters = read_table(spark, data_dir, "voter")
    logged_dates = ledger.logged_dates(read_table(spark, data_dir, ACTION_LOG))
    is_merged = col("extract_date").isin(*logged_dates)
    return tracker.sightings(voters.filter(~is_merged)), tracker.intervals(
        voters.filter(is_merged)
    )


def build_observations(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Merge new snapshots into the person, address and district tables; return a summary."""
    store = Store(spark, out)
    observations.fold_snapshots(store, read_table(spark, data_dir, "voter"))
    return observations.summary(store)


def track_persons(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Maintain each voter's name and birth date history."""
    return _update_tracker_table(spark, data_dir, PERSONS, out)


def track_addresses(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Maintain each voter's residence and mailing address history."""
    return _update_tracker_table(spark, data_dir, ADDRESSES, out)


def track_districts(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Maintain each voter's precinct history, including the associated districts."""
    return _update_tracker_table(spark, data_dir, PRECINCTS, out)


def log_status_counts(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Count voters by status in each snapshot not yet in the action log, and log it exactly once.

    The log entry also marks the snapshot as merged, so any sighting tables in ``out`` are updated.
    """
    store = Store(spark, out)
    shallow_clone_tables(store, data_dir, ACTION_LOG)
    existing_trackers = [tracker for tracker in TRACKERS if store.has(tracker.table)]
    merged_dates = observations.fold_snapshots(
        store, read_table(spark, data_dir, "voter"), existing_trackers
    )
    new_counts = store.read(STATISTICS).filter(
        filename_to_date("extract_file").isin(merged_dates)
    )
    return new_counts.select("extract_file", "voter_status", "voters")


def classify_person_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview whether each unmerged sighting adds a voter or a version, or widens an interval."""
    unmerged, versions = _unmerged_and_versions(spark, data_dir, PERSONS)
    return sightings.classify_sightings(unmerged, versions, PERSONS.key)


def widened_district_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which existing precinct intervals the unmerged snapshots widen, and by how much."""
    unmerged, versions = _unmerged_and_versions(spark, data_dir, PRECINCTS)
    return sightings.widened_intervals(unmerged, versions, PRECINCTS.key)


def uncovered_address_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmerged address sightings that are not covered by an existing address interval."""
    unmerged, versions = _unmerged_and_versions(spark, data_dir, ADDRESSES)
    return sightings.uncovered_rows(unmerged, versions, ADDRESSES.key)


def residences_as_of(
    spark: SparkSession, data_dir: str, *, day: date = date(2019, 2, 19)
) -> DataFrame:
    """Look up each voter's registered residence as of a date between snapshots."""
    return changes.residences_as_of(read_table(spark, data_dir, "voter"), day)
