"""Repair the extract dates of snapshots written by legacy loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from rollbook.operators.corrections import repair_extract_dates
from rollbook.plans.report import show
from rollbook.storage.store import Store

LEGACY = "legacy_voter"


def repair_snapshots(store: Store) -> DataFrame:
    """Repair extract dates and overwrite the stored snapshots if any row changed.

    Returns the repaired rows with a ``changed`` flag, which is not stored.
    """
    repaired = repair_extract_dates(store.read(LEGACY))
    counts = (
        repaired.filter("changed")
        .groupBy("extract_file")
        .agg(count("*").alias("changed"))
    )
    if show("rows whose extract date was wrong", counts):
        with store.change() as txn:
            txn.replace(LEGACY, repaired.drop("changed"))
    return repaired
