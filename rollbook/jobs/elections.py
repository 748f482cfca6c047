"""Reports on the voting history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.analytics import turnout
from rollbook.sources.codes import read_lookup
from rollbook.sources.tables import read_roll, read_table


def ballots_with_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each history record to the voter's county, precinct and party as of election day."""
    return turnout.ballots_with_precinct(*read_roll(spark, data_dir))


def precinct_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnout among each precinct's current voters for each past election."""
    return turnout.precinct_turnout(*read_roll(spark, data_dir))


def voting_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count voters by election, county and voting method, including rejected ballots."""
    history = read_table(spark, data_dir, "voter_history")
    return turnout.voting_method_mix(history, read_lookup(spark, data_dir))


def voter_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each current voter's voting frequency, recency and most common method."""
    return turnout.voter_participation(*read_roll(spark, data_dir))


def history_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find voter-election pairs whose history codes changed between snapshots."""
    return turnout.history_revisions(read_table(spark, data_dir, "voter_history"))


def history_merge_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records dropped when history is merged by voter instead of by election."""
    return turnout.history_merge_gap(read_table(spark, data_dir, "voter_history"))


def history_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each county takes to report an election's records."""
    return turnout.history_reporting_lag(read_table(spark, data_dir, "voter_history"))


def conflicting_ballot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find voters with multiple distinct counted-ballot records for the same election."""
    return turnout.conflicting_ballot_records(
        read_table(spark, data_dir, "voter_history")
    )
