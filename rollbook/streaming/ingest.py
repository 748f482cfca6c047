"""Micro-batch handlers that load incoming archives or lines into dated snapshots.

A delivery may span many batches, so each batch is appended to its snapshot and never overwrites it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.layouts import VOTER
from rollbook.plans import ingest
from rollbook.plans.county_files import load_lines
from rollbook.plans.ingest import DELIVERIES, DELIVERY_SCHEMA, QUARANTINE, Delivery
from rollbook.sources.archives import (
    DETAIL_KIND,
    REGISTRATION_KIND,
    is_named,
    read_archive_folder,
)
from rollbook.storage.store import Transaction, Store


def load_arrived_archives(
    store: Store, change: Transaction, archives: DataFrame
) -> None:
    """Append a batch of archives to the snapshots of their deliveries.

    Detail archives are loaded while a delivery has no registration archive and retracted if one
    arrives later, so the result matches loading all archives in a single batch.
    """
    stored_rows = store.read(DELIVERIES, DELIVERY_SCHEMA).collect()
    known_deliveries = {row.delivery: Delivery(*row) for row in stored_rows}
    batch_deliveries, upgraded_deliveries = [], []
    for incoming in ingest.find_deliveries(archives):
        existing = known_deliveries.setdefault(incoming.delivery, incoming)
        if (existing.voter_kind, incoming.voter_kind) == (
            DETAIL_KIND,
            REGISTRATION_KIND,
        ):
            known_deliveries[incoming.delivery] = incoming
            upgraded_deliveries.append(incoming)
        batch_deliveries.append(known_deliveries[incoming.delivery])
    if upgraded_deliveries:
        _retract_detail_archives(store, change, upgraded_deliveries)
    dates = {d.extract_date for d in batch_deliveries}
    affected_deliveries = [
        d for d in known_deliveries.values() if d.extract_date in dates
    ]
    ingest.record_deliveries(change, store.spark, affected_deliveries)
    ingest.load_archives(change, archives, batch_deliveries)


def _retract_detail_archives(
    store: Store, change: Transaction, upgraded_deliveries: Sequence[Delivery]
) -> None:
    dates = {d.extract_date for d in upgraded_deliveries}
    is_upgraded = col("delivery").isin([d.delivery for d in upgraded_deliveries])
    is_detail_reject = (
        is_upgraded & (col("table_name") == VOTER.table) & ~is_named(REGISTRATION_KIND)
    )
    voters_df, quarantine_df = (
        store.read(table, parts=dates) for table in (VOTER.table, QUARANTINE)
    )
    change.drop_parts(VOTER.table, dates)
    change.append_snapshots(VOTER.table, voters_df.filter(~is_upgraded))
    change.drop_parts(QUARANTINE, dates)
    change.append(QUARANTINE, quarantine_df.filter(~is_detail_reject), "extract_date")


def load_landed_archives(
    store: Store, change: Transaction, archives: DataFrame, landing: str
) -> None:
    """Load a landing folder batch plus new empty files, which trigger a batch but yield no rows."""
    empty_files_df = read_archive_folder(store.spark, landing).filter(
        col("size_bytes") == 0
    )
    quarantine_df = store.read(QUARANTINE, "archive_id bigint, reason string")
    quarantine_df = quarantine_df.filter(col("reason") == ingest.UNREADABLE)
    unreported_df = empty_files_df.join(quarantine_df, "archive_id", "left_anti")
    load_arrived_archives(store, change, archives.unionByName(unreported_df))


def load_arrived_lines(store: Store, change: Transaction, arrived: DataFrame) -> None:
    """Append a batch of lines to the snapshots for their extract dates."""
    load_lines(change, arrived)
