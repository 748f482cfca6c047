"""Micro-batch handlers that merge snapshot rows into stored tables.

A batch may contain any subset of rows from any snapshots. Each handler produces the same final
table regardless of how the input is ordered or batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollbook.layouts import HISTORY, VOTER
from rollbook.operators import diff, merge, snapshots
from rollbook.storage.store import Transaction, Store

CURRENT_RECORDS = "current records"
STATUS_COUNTS = "status_counts"
STATUS_KEY = ["extract_date", "county_code", "voter_status"]
COUNTY_OBSERVATIONS = "county_sightings"
COUNTY_MOVES = "county_moves"


def _union_with_stored(store: Store, table: str, df: DataFrame) -> DataFrame:
    return df.unionByName(store.read(table, df.schema))


def update_current_roll(store: Store, change: Transaction, voters: DataFrame) -> None:
    """Upsert the latest record per voter. Late-arriving older rows never overwrite newer ones."""
    change.claim(CURRENT_RECORDS)
    change.replace(
        VOTER.table,
        merge.get_latest_records(_union_with_stored(store, VOTER.table, voters)),
    )


def update_master_history(
    store: Store, change: Transaction, history: DataFrame
) -> None:
    """Upsert history, keeping the latest snapshot's records for each voter and election."""
    change.claim(CURRENT_RECORDS)
    change.replace(
        HISTORY.table,
        merge.get_latest_history(_union_with_stored(store, HISTORY.table, history)),
    )


def update_status_counts(store: Store, change: Transaction, voters: DataFrame) -> None:
    """Add a batch's rows to the counts by snapshot, county and status."""
    counts_df = _union_with_stored(
        store, STATUS_COUNTS, voters.selectExpr(*STATUS_KEY, "1L AS voters")
    )
    change.replace(
        STATUS_COUNTS,
        counts_df.groupBy(STATUS_KEY).agg(F.sum("voters").alias("voters")),
    )


def select_rows_with_county(voters: DataFrame) -> DataFrame:
    """Select the voter ID, date and county from rows with a non-empty county code."""
    return voters.filter(col("county_code") != "").select(
        *snapshots.VOTER_SNAPSHOT_KEY, "county_code"
    )


def update_county_moves(store: Store, change: Transaction, located: DataFrame) -> None:
    """Recompute county moves for each voter in the batch from their full observation history.

    Late data can redate or retract a move, so observations are kept in an append-only table.
    """
    change.append(COUNTY_OBSERVATIONS, located)
    batch_df = change.written(COUNTY_OBSERVATIONS)
    previous_df = diff.existing_voters(
        store.read(COUNTY_OBSERVATIONS, batch_df.schema), batch_df
    )
    recomputed_df = snapshots.moves(
        batch_df.unionByName(previous_df), "county_code"
    ).withColumnsRenamed({"origin": "from_county", "destination": "to_county"})
    unaffected_df = diff.new_voters(
        store.read(COUNTY_MOVES, recomputed_df.schema), batch_df
    )
    change.replace(COUNTY_MOVES, recomputed_df.unionByName(unaffected_df))
