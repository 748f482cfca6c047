"""Streaming jobs that incrementally update stored tables as files are added to an input table.

Each job processes the files that have arrived since its last run with the same ``out``, and returns
the updated table. ``rollbook.streaming.runner.start`` runs the same updates continuously.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.layouts import HISTORY, VOTER
from rollbook.operators.sightings import (
    ADDRESS_FIELDS,
    ADDRESSES,
    PERSONS,
    TRACKED_FIELDS,
)
from rollbook.operators.snapshots import VOTER_SNAPSHOT_KEY
from rollbook.plans.county_files import summarize_line_counts
from rollbook.plans.ingest import county_counts
from rollbook.plans.observations import upsert_sightings
from rollbook.sources.archives import stream_archive_folder
from rollbook.sources.tables import stream_table
from rollbook.storage.store import Store
from rollbook.streaming import ingest, upserts
from rollbook.streaming.runner import process_available, with_cached_batch


def stream_ingest_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Ingest each new archive into snapshots exactly once; return the counts by county.

    ``landing`` is a directory of ``<delivery label>/<archive>.zip`` to watch instead of the table.
    """
    store = Store(spark, out)
    if landing:
        archives = stream_archive_folder(spark, landing)
        process_batch = partial(ingest.load_landed_archives, landing=landing)
    else:
        archives = stream_table(spark, data_dir, "delivery_archives")
        process_batch = ingest.load_arrived_archives
    process_available(archives, store, "archives", process_batch)
    return county_counts(store)


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Ingest county file lines into snapshots as they arrive; return line counts per file."""
    store = Store(spark, out)
    lines = stream_table(spark, data_dir, "extract_lines")
    process_available(lines, store, "lines", ingest.load_arrived_lines)
    return summarize_line_counts(store)


def stream_track_persons(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Upsert sightings into the person, address and district tables; return the person table."""
    store = Store(spark, out)
    voters = stream_table(spark, data_dir, VOTER.table)
    tracked = voters.select(*VOTER_SNAPSHOT_KEY, *TRACKED_FIELDS)
    process_available(tracked, store, "sightings", with_cached_batch(upsert_sightings))
    return store.read(PERSONS.table)


def stream_track_addresses(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Upsert first-seen and last-seen dates into the address table."""
    store = Store(spark, out)
    voters = stream_table(spark, data_dir, VOTER.table)
    process_batch = partial(upsert_sightings, trackers=[ADDRESSES])
    process_available(
        voters.select(*VOTER_SNAPSHOT_KEY, *ADDRESS_FIELDS),
        store,
        "addresses",
        process_batch,
    )
    return store.read(ADDRESSES.table)


def stream_current_roll(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Maintain the latest record per voter. Late-arriving snapshots never overwrite newer data."""
    store = Store(spark, out)
    voters = stream_table(spark, data_dir, VOTER.table)
    process_available(voters, store, "current_roll", upserts.update_current_roll)
    return store.read(VOTER.table)


def stream_history_upsert(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Upsert into the master history, with newer snapshots superseding older records."""
    store = Store(spark, out)
    history = stream_table(spark, data_dir, HISTORY.table)
    process_available(history, store, "master_history", upserts.update_master_history)
    return store.read(HISTORY.table)


def stream_status_counts(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Maintain running counts by snapshot, county and status while snapshots are still arriving."""
    store = Store(spark, out)
    voters = stream_table(spark, data_dir, VOTER.table)
    process_available(
        voters.select(upserts.STATUS_KEY),
        store,
        "status_counts",
        upserts.update_status_counts,
    )
    return store.read(upserts.STATUS_COUNTS)


def stream_county_moves(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Maintain a table of moves between counties, correcting it for late-arriving snapshots."""
    store = Store(spark, out)
    voters = stream_table(spark, data_dir, VOTER.table)
    process_available(
        upserts.select_rows_with_county(voters),
        store,
        "county_moves",
        upserts.update_county_moves,
    )
    return store.read(upserts.COUNTY_MOVES)
