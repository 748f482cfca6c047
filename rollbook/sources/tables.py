"""Read input tables from a data directory using explicit schemas.

A data directory either contains one ``NAME.parquet`` file or directory per table, or is a store
published by an upstream job, such as an import or a county extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.layouts import HISTORY, VOTER
from rollbook.storage import files
from rollbook.storage.store import Store

_VOTER_FIELDS = ", ".join(f"{name} string" for name in VOTER.names)
_ARCHIVES_SCHEMA = "archive_id bigint, delivery string, archive_name string, received_at timestamp, content binary"

SCHEMAS = {
    "voter": VOTER.schema,
    "voter_history": HISTORY.schema,
    "legacy_voter": f"extract_file string, {_VOTER_FIELDS}, extract_date string",
    "delivery_archives": _ARCHIVES_SCHEMA,
    "corrected_archives": _ARCHIVES_SCHEMA,
    "extract_lines": "line_id bigint, delivery_date date, filename string, raw_line binary",
    "listing_pages": (
        "page_id bigint, site string, delivery string, folder string, fetched_at timestamp, "
        "html string"
    ),
    "held_files": (
        "site string, delivery string, filename string, size_bytes bigint, stored_at timestamp"
    ),
    "code_texts": "file_id bigint, filename string, body string",
    "code_lookup": "field_name string, code string, definition string",
    "snapshot_files": "filename string, size_bytes bigint, arrived_at timestamp",
    "merge_log": (
        "fid bigint, extract_date date, filename string, merge_date timestamp, merge_status string"
    ),
    "voter_action_log": "action_date timestamp, action string, result string, info string",
}

# Approximate maximum input bytes per micro-batch when a stream processes a backlog.
STREAM_BATCH_BYTES = 1 << 40


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table lazily. There is no schema inference, so no data file is opened yet."""
    store = Store(spark, data_dir)
    if store.has(table):
        return store.read(table, SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(f"{store.root}/{table}.parquet")


def read_optional_table(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame | None:
    """Read a table from the data directory, or return None if it does not exist."""
    store = Store(spark, data_dir)
    table_exists = store.has(table) or files.exists(
        spark, f"{store.root}/{table}.parquet"
    )
    return read_table(spark, data_dir, table) if table_exists else None


def read_roll(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the voter and history tables, including all snapshots."""
    return read_table(spark, data_dir, VOTER.table), read_table(
        spark, data_dir, HISTORY.table
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batch_bytes: int = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Read ``NAME.parquet`` as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    path = f"{data_dir}/{table}.parquet"
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(
        f"{data_dir}/{{{table}.parquet}}" if files.is_file(spark, path) else path
    )


def shallow_clone_tables(store: Store, data_dir: str, *tables: str) -> None:
    """Shallow-clone the input tables that are missing from the store, without copying data."""
    missing = [table for table in tables if not store.has(table)]
    if not missing:
        return
    with store.change() as txn:
        for table in missing:
            schema = read_table(store.spark, data_dir, table).schema
            txn.link(table, Store(store.spark, data_dir), schema)
