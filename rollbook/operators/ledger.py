"""Ledgers that track which snapshots have been merged.

A ledger has one row per snapshot file, and files are named by date. Its size is independent of the
number of voters, so its dates are safe to collect to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct, zeroifnull

from rollbook.frames import create_arrow_dataframe
from rollbook.functions.dates import (
    DEFAULT_NAMING,
    SnapshotNaming,
    date_to_filename,
    filename_to_date,
)
from rollbook.functions.text import is_distinct_from
from rollbook.operators.numbering import number_rows

MERGED_STATUS = "ok"
MERGE_ACTION = "MERGE"


def snapshot_filenames(
    spark: SparkSession, dates: Sequence[date], naming: SnapshotNaming = DEFAULT_NAMING
) -> DataFrame:
    """Return the snapshot ``filename`` for each date."""
    dates_df = create_arrow_dataframe(
        spark, [(day,) for day in dates], "extract_date date"
    )
    return dates_df.select(date_to_filename("extract_date", *naming).alias("filename"))


def parse_snapshot_dates(
    files: DataFrame,
    filename_col: str = "filename",
    naming: SnapshotNaming = DEFAULT_NAMING,
) -> set[date]:
    """Parse snapshot dates from filenames, ignoring names that do not match the naming pattern."""
    dates = files.select(
        filename_to_date(filename_col, *naming).alias("extract_date")
    ).dropna()
    return {day for (day,) in dates.distinct().collect()}


def register_extracts(
    ledger: DataFrame,
    files: DataFrame,
    now: datetime,
    seed_date: date | None = None,
    naming: SnapshotNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Append unregistered snapshot files to the merge ledger as pending entries flagged ``is_new``.

    New ``fid`` values continue from the current maximum, seed snapshot first and then by filename.
    """
    new_files = (
        files.select(
            "filename", filename_to_date("filename", *naming).alias("extract_date")
        )
        .filter(col("extract_date").isNotNull())
        .join(ledger, "filename", "left_anti")
    )
    seed_first_order = [
        is_distinct_from("extract_date", lit(seed_date).cast("date")),
        "filename",
    ]
    max_fid = ledger.agg(coalesce(F.max("fid"), lit(0))).scalar()
    new_entries = number_rows(new_files, seed_first_order, "fid").withColumns(
        {"fid": max_fid + col("fid"), "merge_date": lit(now), "is_new": lit(True)}
    )
    return ledger.withColumn("is_new", lit(False)).unionByName(
        new_entries, allowMissingColumns=True
    )


def pending_extracts(ledger: DataFrame) -> DataFrame:
    """Return pending ledger entries with a ``queue_no`` assigned in descending filename order."""
    pending = ledger.filter(col("merge_status").isNull())
    queued = number_rows(pending, [desc("filename"), "fid"], "queue_no")
    return queued.withColumn("queue_no", col("queue_no").cast("int"))


def with_queue_numbers(ledger: DataFrame) -> DataFrame:
    """Return the full ledger with ``queue_no`` set on pending entries."""
    processed = ledger.filter(col("merge_status").isNotNull())
    return processed.unionByName(pending_extracts(ledger), allowMissingColumns=True)


class MergeProgress(NamedTuple):
    """Registered snapshot dates, dates with a non-null merge status, and the highest merge order."""

    registered: set[date]
    merged: set[date]
    last_turn: int


def get_merge_progress(
    ledger: DataFrame, naming: SnapshotNaming = DEFAULT_NAMING
) -> MergeProgress:
    """Summarize merge progress in a single scan of the ledger."""
    day = filename_to_date("filename", *naming)
    progress_cols = [
        day.alias("day"),
        col("merge_status").isNotNull(),
        zeroifnull("merge_order"),
    ]
    entries = ledger.filter(day.isNotNull()).select(progress_cols).collect()
    return MergeProgress(
        {day for day, _, _ in entries},
        {day for day, is_merged, _ in entries if is_merged},
        max((merge_order for _, _, merge_order in entries), default=0),
    )


def mark_merged(ledger: DataFrame, merged: DataFrame) -> DataFrame:
    """Mark the files in ``merged`` as merged, updating their ledger entries with its non-null values."""
    merged = merged.withColumn("merge_status", lit(MERGED_STATUS))
    update_cols = [name for name in merged.columns if name != "filename"]
    updates = merged.select("filename", struct(*update_cols).alias("update"))
    update_exprs = {name: coalesce(f"update.{name}", name) for name in update_cols}
    # The ledger is stored as one file, so a single-partition join avoids a shuffle.
    joined = ledger.coalesce(1).join(
        updates.coalesce(1).hint("merge"), "filename", "left"
    )
    return joined.withColumns(update_exprs).select(ledger.columns)


def ledger_report(ledger: DataFrame) -> DataFrame:
    """Return the full merge ledger sorted by snapshot date."""
    return ledger.coalesce(1).sortWithinPartitions("extract_date", "filename")


def logged_dates(action_log: DataFrame) -> set[date]:
    """Return the snapshot dates recorded as merged in the action log."""
    return parse_snapshot_dates(
        action_log.filter(col("action") == MERGE_ACTION), "info"
    )


def build_merge_log_entries(
    spark: SparkSession, dates: Sequence[date], now: datetime
) -> DataFrame:
    """Build an action log merge entry for each snapshot date."""
    return snapshot_filenames(spark, dates).select(
        lit(now).alias("action_date"),
        lit(MERGE_ACTION).alias("action"),
        lit(None).cast("string").alias("result"),
        col("filename").alias("info"),
    )


def status_counts(voters: DataFrame, now: datetime) -> DataFrame:
    """Count voter rows per snapshot file and status for the statistics table."""
    counts = voters.groupBy("extract_date", "voter_status").agg(
        count("*").alias("voters")
    )
    return counts.select(
        lit(now).alias("action_date"),
        date_to_filename("extract_date").alias("extract_file"),
        "voters",
        "voter_status",
    )


def arrival_order(
    files: DataFrame, naming: SnapshotNaming = DEFAULT_NAMING
) -> list[date]:
    """Return snapshot dates sorted by file arrival time, breaking ties by latest snapshot first."""
    extract_date = filename_to_date("filename", *naming).alias("extract_date")
    arrival_times = files.select(extract_date, "arrived_at").dropna()
    ordered = arrival_times.coalesce(1).sortWithinPartitions(
        "arrived_at", desc("extract_date")
    )
    return [row.extract_date for row in ordered.collect()]
