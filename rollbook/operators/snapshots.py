"""Snapshot selection and ordering, and voter deduplication within each snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    expr,
    get,
    lag,
    lit,
    struct,
    xxhash64,
)

from rollbook.layouts import VOTER
from rollbook.operators.keyed import fits_broadcast
from rollbook.storage.scratch import checkpoint
from rollbook.storage.store import get_manifest_dates

VOTER_SNAPSHOT_KEY = ["voter_id", "extract_date"]


def snapshot_dates(*dfs: DataFrame) -> list[date]:
    """Return the snapshot dates in the given tables, oldest first. There is at most one per day.

    Dates of imported snapshots come from the store's manifest, which avoids a scan.
    """
    manifest_dates = [get_manifest_dates(df) for df in dfs]
    if None not in manifest_dates:
        return sorted(set().union(*manifest_dates))
    dates_df = reduce(DataFrame.union, [df.select("extract_date") for df in dfs])
    return sorted(day for (day,) in dates_df.distinct().collect())


def date_array(dates: Sequence[date]) -> Column:
    """Convert a list of dates to an array literal."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"CAST(array({literals}) AS array<date>)")


def snapshot_no(dates: Sequence[date], date_col: str = "extract_date") -> Column:
    """Return the 1-based position of ``date_col`` in the list of snapshot dates."""
    return array_position(date_array(dates), col(date_col)).cast("int")


def next_snapshot_date(dates: Sequence[date], date_col: str = "extract_date") -> Column:
    """Return the date of the next snapshot, or null for the last one."""
    return get(date_array(dates), snapshot_no(dates, date_col))


def get_latest_date(df: DataFrame) -> date | None:
    """Return the latest snapshot date, or None if the table is empty."""
    manifest_dates = get_manifest_dates(df)
    return (
        max(manifest_dates)
        if manifest_dates
        else df.agg(F.max("extract_date")).first()[0]
    )


def snapshot(df: DataFrame, extract_date: date | None) -> DataFrame:
    """Filter to one snapshot. The date is a literal, so the scan prunes all other snapshots."""
    return df.filter(col("extract_date") == lit(extract_date).cast("date"))


def get_latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    return snapshot(df, get_latest_date(df))


def split_possible_duplicates(voters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split voters into rows whose id is unique within its snapshot, and possible duplicates.

    Duplicate ids are rare, and finding them by a hash of id and date shuffles eight bytes per row
    instead of whole records. If there are too many to broadcast, all rows are possible duplicates.
    """
    key_hash = xxhash64(*VOTER_SNAPSHOT_KEY)
    counts = voters.groupBy(key_hash.alias("_repeated")).count()
    duplicate_hashes = checkpoint(counts.filter(col("count") > 1).select("_repeated"))
    if not fits_broadcast(duplicate_hashes):
        return voters.limit(0), voters
    join_condition = key_hash == col("_repeated")
    return (
        voters.join(broadcast(duplicate_hashes), join_condition, "left_anti"),
        voters.join(broadcast(duplicate_hashes), join_condition, "left_semi"),
    )


def deduplicate_voters(voters: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``voter_id``, ``extract_date`` and ``columns``, with one row per id and snapshot.

    Among duplicates, the row that sorts first is kept: fields are compared in file order, nulls
    first. Fields after the last requested one cannot affect the result and are not read. Partial
    aggregation reduces the rows of a skewed id in each task before the shuffle.
    """
    num_fields = max(VOTER.names.index(name) for name in columns) + 1
    sort_cols = [name for name in VOTER.names[:num_fields] if name != "voter_id"]
    unique_df, candidates = split_possible_duplicates(voters)
    min_df = candidates.groupBy(VOTER_SNAPSHOT_KEY).agg(
        F.min(struct(*sort_cols)).alias("lowest")
    )
    deduplicated_df = min_df.select(
        *VOTER_SNAPSHOT_KEY, *[f"lowest.{name}" for name in columns]
    )
    return unique_df.select(*VOTER_SNAPSHOT_KEY, *columns).unionByName(deduplicated_df)


def get_current_roll(voters: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest snapshot, deduplicated by voter id."""
    return deduplicate_voters(get_latest_snapshot(voters), columns)


def with_previous(
    df: DataFrame, columns: Sequence[str], key_cols: Sequence[str] = ("voter_id",)
) -> DataFrame:
    """Add ``prev_date`` and ``prev_<column>`` from the previous record of each key.

    ``df`` must have one row per key and date, so window size is bounded by the snapshot count.
    """
    window = Window.partitionBy(*key_cols).orderBy("extract_date")
    lag_cols = {f"prev_{name}": lag(name).over(window) for name in columns}
    return df.withColumns({"prev_date": lag("extract_date").over(window), **lag_cols})


def min_per_voter_snapshot(df: DataFrame, column: str) -> DataFrame:
    """Return the minimum of ``column`` for each voter id and snapshot."""
    return df.groupBy(VOTER_SNAPSHOT_KEY).agg(F.min(column).alias(column))


def moves(df: DataFrame, location_col: str) -> DataFrame:
    """Find changes in the non-null ``location_col`` between consecutive records of a voter.

    Returns ``voter_id``, ``extract_date``, ``prev_date``, ``origin`` and ``destination``.
    """
    lagged_df = with_previous(min_per_voter_snapshot(df, location_col), [location_col])
    origin = col(f"prev_{location_col}")
    destination = col(location_col)
    return lagged_df.filter(origin != destination).select(
        *VOTER_SNAPSHOT_KEY,
        "prev_date",
        origin.alias("origin"),
        destination.alias("destination"),
    )
