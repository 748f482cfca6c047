"""Snapshot inventory: stored files, ledger entries, row counts and deliveries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from rollbook.functions.dates import (
    SnapshotNaming,
    date_to_filename,
    date_to_label,
    filename_to_date,
    label_to_date,
)
from rollbook.operators.ledger import MERGE_ACTION

TABLES = (
    "voter",
    "voter_history",
    "snapshot_files",
    "merge_log",
    "voter_action_log",
    "delivery_archives",
)


def snapshot_inventory(
    tables: Mapping[str, DataFrame], naming: SnapshotNaming
) -> DataFrame:
    """Return one row per date that has loaded rows, a stored file or an entry in either ledger.

    A snapshot can be reimported if its file is stored and a delivery exactly matches its label.
    """
    voters, history, files, merges, actions, archives = (
        tables[name] for name in TABLES
    )
    extract_date = col("extract_date")
    file_date = filename_to_date("filename", *naming)
    is_merged = col("merge_status").isNotNull()
    label_date = label_to_date("delivery")
    merge_actions = actions.filter(col("action") == MERGE_ACTION)
    sources = {
        "voter_rows": voters.select(extract_date),
        "history_rows": history.select(extract_date),
        "stored": files.select(file_date),
        "merged": merges.filter(is_merged).select(file_date),
        "pending": merges.filter(~is_merged).select(file_date),
        "tracked": merge_actions.select(filename_to_date("info", *naming)),
        "delivered": archives.filter(
            date_to_label(label_date) == col("delivery")
        ).select(label_date),
    }
    tagged = [df.withColumn("as", lit(name)) for name, df in sources.items()]
    counts = (
        reduce(DataFrame.union, tagged)
        .filter(extract_date.isNotNull())
        .groupBy(extract_date)
    )
    counts = counts.agg(*(count_if(col("as") == name).alias(name) for name in sources))

    def has_rows(*source_names: str) -> Column:
        return sum(map(col, source_names)) > 0

    merge_state = when(has_rows("merged"), "merged").when(
        has_rows("pending"), "pending"
    )
    return counts.filter(has_rows(*sources.keys() - {"delivered"})).select(
        extract_date,
        date_to_filename(extract_date, *naming).alias("filename"),
        date_to_label(extract_date).alias("delivery"),
        has_rows("stored").alias("stored"),
        merge_state.otherwise("unregistered").alias("merge_state"),
        has_rows("tracked").alias("tracked"),
        (has_rows("stored") & has_rows("delivered")).alias("can_reimport"),
        "voter_rows",
        "history_rows",
    )
