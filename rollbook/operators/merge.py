"""Consolidate full snapshots into master tables.

Merges are insert-only: snapshots are applied in order, each adding the rows whose key is not yet
in the master. Each key therefore keeps all its rows from the first merged snapshot that contains
it, and any number of snapshots can be merged in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    lit,
    struct,
    substring_index,
    unix_date,
    when,
)

from rollbook.layouts import HISTORY, VOTER
from rollbook.operators.keyed import null_safe_join, with_join_hint
from rollbook.operators.snapshots import (
    date_array,
    snapshot,
    snapshot_dates,
    snapshot_no,
)

VOTER_KEY = ["voter_id"]
VOTER_ELECTION_KEY = ["voter_id", "election_date"]

PURGED = "PURGED"


def find_rows_to_insert(
    master: DataFrame | None,
    snapshots: DataFrame,
    key: Sequence[str],
    merge_dates: Sequence[date],
) -> DataFrame:
    """Return the rows to insert into the master when merging snapshots in ``merge_dates`` order.

    Each key's source snapshot is determined from the key columns alone. If there is no master,
    the first snapshot is loaded in full as the seed. The remaining snapshots add few keys, so their
    wide rows can usually be filtered without a shuffle. Duplicate rows within a key's source
    snapshot are preserved.
    """
    extract_date = col("extract_date")
    seed_count = 1 if master is None and merge_dates else 0
    seed = snapshot(snapshots, merge_dates[0]) if seed_count else snapshots.limit(0)
    if len(merge_dates) == seed_count:
        return seed
    if len(merge_dates) == 1:
        return null_safe_join(
            snapshot(snapshots, merge_dates[0]), master.select(*key), key, "left_anti"
        )
    ranked_keys = snapshots.filter(extract_date.isin(*merge_dates)).select(
        *key, snapshot_no(merge_dates).alias("turn")
    )
    if master is not None:
        ranked_keys = ranked_keys.unionByName(master.select(*key, lit(0).alias("turn")))
    new_keys = (
        ranked_keys.groupBy(*key)
        .agg(F.min("turn").alias("turn"))
        .filter(col("turn") > seed_count)
        .select(
            *key, get(date_array(merge_dates), col("turn") - 1).alias("extract_date")
        )
    )
    candidate_rows = snapshots.filter(extract_date.isin(*merge_dates[seed_count:]))
    new_rows = null_safe_join(
        candidate_rows, with_join_hint(new_keys), [*key, "extract_date"], "left_semi"
    )
    return seed.unionByName(new_rows)


def get_latest_rows_per_key(snapshots: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows for each key from the latest snapshot that contains it."""
    return find_rows_to_insert(None, snapshots, key, snapshot_dates(snapshots)[::-1])


def get_latest_records(voters: DataFrame) -> DataFrame:
    """Return the latest record per voter ID, breaking ties by lowest values. Safe to reapply to the same input."""
    value_cols = [name for name in VOTER.columns if name != "voter_id"]
    sort_key = struct((-unix_date("extract_date")).alias("staleness"), *value_cols)
    latest = voters.groupBy("voter_id").agg(F.min(sort_key).alias("record"))
    return latest.select("voter_id", "record.*").select(VOTER.columns)


def get_latest_history(history: DataFrame) -> DataFrame:
    """Return the distinct records for each (voter, election) pair from its latest snapshot.

    Most records repeat across snapshots, so they are deduplicated first. This leaves each pair with
    one row per county, election type and history code, even for heavily skewed IDs.
    """
    deduplicated = history.groupBy(HISTORY.names).agg(
        F.max("extract_date").alias("extract_date")
    )
    latest_date = F.max("extract_date").over(Window.partitionBy(*VOTER_ELECTION_KEY))
    with_latest_date = deduplicated.withColumn("newest", latest_date)
    return with_latest_date.filter(col("extract_date") == col("newest")).drop("newest")


def mark_purged(master: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Set a master row's status to ``PURGED <date>`` using the first later snapshot missing its ID.

    Rows already marked as purged keep their original purge date.
    """
    dates_by_voter = snapshots.groupBy("voter_id").agg(
        collect_set("extract_date").alias("listed_on")
    )
    missing_dates = array_except(
        date_array(snapshot_dates(snapshots)), coalesce("listed_on", date_array([]))
    )
    purge_date = array_min(
        F.filter(missing_dates, lambda day: day > col("extract_date"))
    )
    status = col("voter_status")
    existing_purge_status = when(status.startswith(PURGED), status)
    new_purge_status = concat(lit(f"{PURGED} "), purge_date.cast("string"))
    return (
        null_safe_join(master, dates_by_voter, VOTER_KEY, "left")
        .withColumn(
            "voter_status", coalesce(existing_purge_status, new_purge_status, status)
        )
        .drop("listed_on")
    )


def count_newly_purged(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the net increase in purged rows per purge date between two versions of a master table."""
    return (
        after.select("voter_status", lit(1).alias("sign"))
        .unionByName(before.select("voter_status", lit(-1).alias("sign")))
        .filter(col("voter_status").startswith(PURGED))
        .groupBy(
            substring_index("voter_status", " ", -1).try_cast("date").alias("purged_on")
        )
        .agg(F.sum("sign").alias("flagged"))
        .filter(col("flagged") > 0)
    )
