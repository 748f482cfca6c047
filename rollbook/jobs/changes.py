"""Detect and report changes between snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.analytics import changes, migration
from rollbook.operators import diff
from rollbook.operators.snapshots import snapshot
from rollbook.sources.codes import read_lookup
from rollbook.sources.tables import read_table
from rollbook.storage.store import Store

DEFAULT_CURRENT = date(2019, 8, 13)
DEFAULT_PREVIOUS = date(2019, 7, 9)


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    current: date = DEFAULT_CURRENT,
    previous: date = DEFAULT_PREVIOUS,
) -> DataFrame:
    """List the voters who are new or have changed county since the previous snapshot."""
    voters = read_table(spark, data_dir, "voter")
    return diff.snapshot_diff(snapshot(voters, current), snapshot(voters, previous))


def split_new_and_known_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the voters in each snapshot who do not appear in any earlier snapshot."""
    voters = read_table(spark, data_dir, "voter").select(
        "extract_date",
        "voter_id",
        "county_code",
        "name_last",
        "name_first",
        "registration_date",
    )
    return diff.flag_new_voters(voters)


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a field-level change feed from the full snapshots."""
    return changes.field_change_log(read_table(spark, data_dir, "voter"))


def voter_versions(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 history of each voter's county, precinct, party and status."""
    versions = changes.voter_versions(read_table(spark, data_dir, "voter"))
    return Store(spark, out).publish("voter_versions", versions)


def roll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find voters who dropped off the roll and reappeared in a later snapshot."""
    return changes.roll_gaps(read_table(spark, data_dir, "voter"))


def roll_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each county's additions, removals and moves between consecutive snapshots."""
    return changes.roll_churn(read_table(spark, data_dir, "voter"))


def county_migration_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the moves between each pair of counties."""
    voters = read_table(spark, data_dir, "voter")
    return changes.county_migration_flows(voters, read_lookup(spark, data_dir))


def zipcode_migration_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ZIP codes by the steady-state voter distribution implied by observed moves."""
    return migration.zipcode_migration_rank(read_table(spark, data_dir, "voter"))


def party_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise party and status transitions between snapshots."""
    return changes.party_status_transitions(read_table(spark, data_dir, "voter"))


def precinct_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect redrawn boundaries: voters whose precinct changed although they did not move."""
    return changes.precinct_reassignments(read_table(spark, data_dir, "voter"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how many voters in each new-voter cohort remain registered and active."""
    return changes.cohort_retention(read_table(spark, data_dir, "voter"))
