"""Publish county extracts as standalone datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.layouts import HISTORY, VOTER, Layout
from rollbook.operators import counties
from rollbook.operators.snapshots import get_latest_date, snapshot
from rollbook.plans.ingest import SNAPSHOTS
from rollbook.storage.store import Store, partition_name


def county_store(parent: Store, county: str) -> Store:
    """Return the store for a county's extract, in a subdirectory named after the county."""
    return parent.subfolder(f"county_{partition_name(county)}")


def extract_county(
    store: Store, voters: DataFrame, history: DataFrame, county: str
) -> None:
    """Publish a county's voters and their history, overwriting any previous extract."""
    with store.change() as txn:
        txn.replace(VOTER.table, counties.county_voters(voters, county))
        residents = txn.written(VOTER.table)
        txn.replace(HISTORY.table, counties.county_history(history, residents, county))


def prune_to_county(store: Store, county: str) -> DataFrame:
    """Atomically prune both stored tables to one county; return the kept and deleted counts.

    Imported snapshots keep their partitioning, so later deliveries can still be imported.
    """
    voters = store.read(VOTER.table)
    history = store.read(HISTORY.table)
    with store.change() as txn:
        replace = (
            txn.replace_snapshots if store.mark("purpose") == SNAPSHOTS else txn.replace
        )
        replace(VOTER.table, counties.prune_voters(voters, county))
        replace(HISTORY.table, counties.county_history(history, voters, county))
    return counties.deletion_counts(
        voters, store.read(VOTER.table), VOTER.table
    ).unionByName(
        counties.deletion_counts(history, store.read(HISTORY.table), HISTORY.table)
    )


def split_counties(store: Store, voters: DataFrame, history: DataFrame) -> DataFrame:
    """Publish the latest snapshot partitioned by county; return the size of each extract.

    Rebalancing writes a small county to one file and spreads a large one over many tasks.
    """
    latest_date = get_latest_date(voters)
    latest_voters = snapshot(voters, latest_date).filter(col("county_code") != "")
    routed_df = counties.route_history(snapshot(history, latest_date), latest_voters)
    with store.change() as txn:
        txn.claim("county extracts")
        txn.replace(
            VOTER.table, latest_voters.hint("rebalance", "county_code"), "county_code"
        )
        txn.replace(
            HISTORY.table,
            routed_df.hint("rebalance", "extract_county"),
            "extract_county",
        )
    return counties.extract_sizes(latest_voters, snapshot(history, latest_date))


def read_county(store: Store, layout: Layout, county: str) -> DataFrame:
    """Read one county's voter or history partition, without accessing other counties' files."""
    return store.read(layout.table, layout.schema, parts=[county])
