"""A Parquet table store with atomic multi-table commits.

Overwriting Parquet in place deletes the old data before the new data exists. Instead, a job writes
each result to a new subfolder, then commits a small, versioned manifest that lists each table's
subfolders (its segments, under the ``pieces`` key). A run that fails early commits nothing.
Appends and single-snapshot replacements write only the new rows.

CSV exports serve tools that cannot read the manifest, so the latest is always at ``exports/NAME``.

The store never deletes data; ``Store.unused_folders`` lists what is safe to clean up. Concurrent
writers are not supported.
"""

from __future__ import annotations

import copy
import hashlib
import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from functools import reduce
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, lit, sha2, when
from pyspark.sql.types import StructType

from rollbook.frames import create_arrow_dataframe
from rollbook.functions.text import as_column
from rollbook.storage import files, partitions, scratch

log = logging.getLogger("rollbook")

MANIFESTS = "_published"
EXPORTS = "exports"
PREVIOUS_EXPORTS = "_earlier_exports"
MAX_CONCURRENT_WRITES = 6

# Spark's defaults would trim values and escape quotes with a backslash.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SAFE_PARTITION_PATTERN = "[A-Z0-9_-]{1,40}"

_manifest_dates: WeakKeyDictionary[DataFrame, set[date]] = WeakKeyDictionary()


def get_manifest_dates(df: DataFrame) -> set[date] | None:
    """Return the manifest's snapshot dates for an untransformed ``Store.read`` result, if known."""
    return _manifest_dates.get(df)


def partition_name(value: object) -> str:
    """Return a partition value's folder name. Dates and codes are kept; other text is hashed."""
    text = "" if value is None else str(value)
    return (
        text
        if re.fullmatch(_SAFE_PARTITION_PATTERN, text)
        else hashlib.sha256(text.encode()).hexdigest()
    )


def partition_name_column(value: Column | str) -> Column:
    """Return the column expression equivalent of ``partition_name``."""
    text = coalesce(as_column(value).cast("string"), lit(""))
    return when(text.rlike(rf"\A{_SAFE_PARTITION_PATTERN}\z"), text).otherwise(
        sha2(text, 256)
    )


def _partition_names(table: str, segments: list[dict], parts: Collection) -> set[str]:
    if any(segment["part"] is None for segment in segments):
        raise ValueError(f"{table!r} was not written in parts")
    return {partition_name(part) for part in parts}


def _split_by_date(segment: dict, dates: Collection[date]) -> list[dict]:
    """Split a segment into date partitions. A ``mixed`` partition filters its folder by date."""
    if segment.get("snapshot") or segment.get("mixed"):
        return [segment]
    return [{**segment, "part": partition_name(day), "mixed": True} for day in dates]


class Store:
    """The committed tables under ``root``, which defaults to a new path in shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else scratch.new_scratch_path(spark, "store")
        )
        self._latest: dict = {"version": 0, "tables": {}, "marks": {}}

    def subfolder(self, name: str) -> Store:
        """Return an independent store rooted at a subfolder of this one."""
        return Store(self.spark, f"{self.root}/{name}")

    def tables(self) -> list[str]:
        """List table names, excluding exports and models."""
        return sorted(
            name
            for name, entry in self._manifest()["tables"].items()
            if entry["schema"]
        )

    def has(self, table: str) -> bool:
        """Return whether a table, export or model with this name has been committed."""
        return table in self._manifest()["tables"]

    def read(
        self,
        table: str,
        schema: StructType | str | None = None,
        parts: Collection | None = None,
    ) -> DataFrame:
        """Read the latest committed version of a table, optionally only the given partitions.

        If ``schema`` is given, a missing table is read as an empty DataFrame.
        """
        entry = self._manifest()["tables"].get(table)
        if entry is None and schema is None:
            raise LookupError(f"{self.root} has no table {table!r}")
        segments = entry["pieces"] if entry else []
        if parts is not None:
            selected_parts = _partition_names(table, segments, parts)
            segments = [
                segment for segment in segments if segment["part"] in selected_parts
            ]
        return self._scan(segments, schema or entry["schema"])

    def find(self, table: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self.read(table) if self.has(table) else None

    def parts(self, table: str) -> dict[str, list[str]]:
        """Map each partition name to its folders, which change when the partition is rewritten."""
        paths_by_partition: dict[str, list[str]] = {}
        for segment in self._manifest()["tables"].get(table, {}).get("pieces", []):
            if segment["part"] is not None:
                paths_by_partition.setdefault(segment["part"], []).append(
                    segment["path"]
                )
        return paths_by_partition

    def folders(self, table: str) -> list[str]:
        """Return the current data folders of a table, export or model."""
        return [
            self._locate(segment)
            for segment in self._manifest()["tables"][table]["pieces"]
        ]

    def mark(self, name: str) -> Any:
        """Return a metadata value committed with the tables, such as a batch ID."""
        return self._manifest()["marks"].get(name)

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and aborted runs. Do not call during a write."""
        tables = self._manifest()["tables"]
        segments = [segment for entry in tables.values() for segment in entry["pieces"]]
        referenced_paths = {
            "/".join(segment["path"].split("/")[:2]) for segment in segments
        }
        return [
            f"{self.root}/{table}/{name}"
            for table in (*sorted(tables), PREVIOUS_EXPORTS)
            for name in files.list_names(self.spark, f"{self.root}/{table}")
            if f"{table}/{name}" not in referenced_paths
        ]

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit all its writes if the block exits without an error."""
        manifest = self._manifest()
        manifest["version"] += 1
        with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
            transaction = Transaction(self, manifest, pool)
            yield transaction
            transaction.wait()
        path = self._manifest_path(manifest["version"])
        files.create_text(self.spark, path, json.dumps(manifest, indent=1))
        self._latest = manifest
        for name, folder in transaction.exports.items():
            self._put_in_place(name, folder)
        log.info("published %s", ", ".join(transaction.new_folders) or self.root)

    def publish(
        self, table: str, df: DataFrame, part: Column | str | None = None
    ) -> DataFrame:
        """Overwrite a table in its own transaction and read it back."""
        with self.change() as transaction:
            transaction.replace(table, df, part)
        return self.read(table)

    def _put_in_place(self, name: str, folder: str) -> None:
        """Move a new export to its stable path, archiving the previous one in a separate folder."""
        export_path = f"{self.root}/{EXPORTS}/{name}"
        if files.exists(self.spark, export_path):
            backup_path = f"{self.root}/{PREVIOUS_EXPORTS}/{name}-before-{self._latest['version']}"
            files.move(self.spark, export_path, backup_path)
        files.move(self.spark, folder, export_path)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{MANIFESTS}/{version:010d}.json"

    def _manifest(self) -> dict:
        """Return a copy of the latest manifest, reloading it only if a newer version exists."""
        version = self._latest["version"]
        folder = f"{self.root}/{MANIFESTS}"
        if files.exists(
            self.spark, self._manifest_path(version + 1) if version else folder
        ):
            names = [
                n for n in files.list_names(self.spark, folder) if n.endswith(".json")
            ]
            if names:
                self._latest = json.loads(
                    files.read_text(self.spark, f"{folder}/{names[-1]}")
                )
        return copy.deepcopy(self._latest)

    def _locate(self, segment: dict) -> str:
        return (
            segment["path"]
            if segment.get("linked")
            else f"{self.root}/{segment['path']}"
        )

    def _scan(self, segments: list[dict], schema: StructType | str) -> DataFrame:
        if not segments:
            return create_arrow_dataframe(self.spark, [], schema)
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        plain_folders: list[str] = []
        dates_by_folder: dict[str, list[date]] = {}
        folders_by_base: dict[str, list[str]] = {}
        for segment in segments:
            folder = self._locate(segment)
            if segment.get("snapshot"):
                folders_by_base.setdefault(folder.rsplit("/", 2)[0], []).append(folder)
            elif segment.get("mixed"):
                dates_by_folder.setdefault(folder, []).append(
                    date.fromisoformat(segment["part"])
                )
            else:
                plain_folders.append(folder)
        scans = (
            [self.spark.read.schema(schema).parquet(*plain_folders)]
            if plain_folders
            else []
        )
        scans += [
            partitions.read_dates(self.spark, *item, schema)
            for item in dates_by_folder.items()
        ]
        scans += [
            partitions.read_snapshots(self.spark, *item, schema)
            for item in folders_by_base.items()
        ]
        df = reduce(DataFrame.union, scans)
        if not plain_folders:
            _manifest_dates[df] = {
                date.fromisoformat(segment["part"]) for segment in segments
            }
        return df


class Transaction:
    """A set of writes committed atomically. Writes start immediately and run concurrently."""

    def __init__(self, store: Store, manifest: dict, pool: ThreadPoolExecutor):
        self._store = store
        self._manifest = manifest
        self._pool = pool
        self._writes: list[tuple[str, Future]] = []
        self.new_folders: list[str] = []
        self.exports: dict[str, str] = {}

    def append(
        self, table: str, df: DataFrame, part: Column | str | None = None
    ) -> None:
        """Append rows, creating the table or adding new columns to its schema as needed.

        Each value of ``part`` gets a partition that can be read or dropped independently.
        """
        if part is None:
            self._write(table, df, df.write)
        else:
            keyed_df = df.withColumn("part", partition_name_column(part))
            self._write(table, df, keyed_df.write.partitionBy("part"), "part")

    def append_snapshots(
        self, table: str, df: DataFrame, small_counties: Sequence[str] = ()
    ) -> None:
        """Append rows with one partition per date, subpartitioned by county for pruning.

        The ``small_counties`` share a subpartition.
        """
        self._write(
            table, df, partitions.snapshot_writer(df, small_counties), partitions.DATE
        )

    def replace_snapshots(self, table: str, df: DataFrame) -> None:
        """Overwrite a table using the same partition layout as ``append_snapshots``."""
        self._entry(table)["pieces"] = []
        self.append_snapshots(table, df)

    def replace(
        self, table: str, df: DataFrame, part: Column | str | None = None
    ) -> None:
        """Overwrite a table. ``df`` may safely be derived from the table's current contents."""
        self._entry(table)["pieces"] = []
        self.append(table, df, part)

    def drop_parts(self, table: str, parts: Collection) -> None:
        """Exclude the committed rows of these partitions from the next version."""
        entry = self._entry(table)
        dropped_parts = _partition_names(table, entry["pieces"], parts)
        entry["pieces"] = [
            segment
            for segment in entry["pieces"]
            if segment["part"] not in dropped_parts
        ]

    def link(
        self,
        table: str,
        source: Store,
        schema: StructType,
        dates: Collection[date] | None = None,
    ) -> None:
        """Shallow clone a table from another store or data folder, without copying its data.

        If ``dates`` lists all its snapshot dates, each becomes a separately droppable partition.
        """
        entry = source._manifest()["tables"].get(table)
        source_segments = (
            entry["pieces"] if entry else [{"path": f"{table}.parquet", "part": None}]
        )
        if dates is not None:
            source_segments = [
                part
                for segment in source_segments
                for part in _split_by_date(segment, dates)
            ]
        segments = [
            {
                **segment,
                "path": files.to_absolute_path(source.spark, source._locate(segment)),
                "linked": True,
            }
            for segment in source_segments
        ]
        self._entry(table).update(schema=schema.toDDL(), pieces=segments)

    def save(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Replace a non-table artifact, such as a model. ``write_fn`` writes it to a new folder."""
        self._entry(name)["pieces"] = []
        self._start(name, write_fn)

    def export_csv(self, name: str, df: DataFrame, *partition_columns: str) -> None:
        """Replace the CSV export at ``exports/NAME``, partitioned by any ``partition_columns``.

        If ``df`` is sorted, reading the files in name order preserves its sort order.
        """
        folder = self.exports[name] = f"{self._store.root}/{self._new_path(name)}"

        def write_csv() -> list[dict]:
            df.write.options(**CSV_OPTIONS).partitionBy(*partition_columns).csv(folder)
            return [{"path": f"{EXPORTS}/{name}", "part": None}]

        self._entry(name)["pieces"] = []
        self._submit(name, write_csv)

    def claim(self, purpose: str) -> None:
        """Set or validate the store's purpose, so a master table cannot overwrite snapshots."""
        current_purpose = self._manifest["marks"].setdefault("purpose", purpose)
        if current_purpose != purpose:
            raise ValueError(
                f"{self._store.root} holds {current_purpose}; use another folder for {purpose}"
            )

    def set_mark(self, name: str, value: Any) -> None:
        """Set a small JSON metadata value to be committed with the tables."""
        self._manifest["marks"][name] = value

    def written(self, table: str) -> DataFrame:
        """Wait for this transaction's writes to a table and read back the new rows."""
        segments = [
            s for name, future in self._writes if name == table for s in future.result()
        ]
        return self._store._scan(segments, self._entry(table)["schema"])

    def wait(self) -> None:
        """Wait for all writes and register their segments in the manifest."""
        for table, future in self._writes:
            segments = self._entry(table)["pieces"]
            segments.extend(
                segment for segment in future.result() if segment not in segments
            )

    def _entry(self, table: str) -> dict:
        return self._manifest["tables"].setdefault(
            table, {"schema": None, "pieces": []}
        )

    def _write(
        self, table: str, df: DataFrame, writer: DataFrameWriter, partition_by: str = ""
    ) -> None:
        entry = self._entry(table)
        existing_fields = StructType.fromDDL(entry["schema"]) if entry["pieces"] else []
        merged_fields = {
            field.name: field for field in (*existing_fields, *df.schema.toNullable())
        }
        entry["schema"] = StructType(list(merged_fields.values())).toDDL()
        self._start(
            table, writer.options(**files.PARQUET_OPTIONS).parquet, partition_by
        )

    def _new_path(self, table: str, prefix: str = "") -> str:
        path = f"{table}/{prefix}v{self._manifest['version']}-{uuid.uuid4().hex[:12]}"
        self.new_folders.append(f"{self._store.root}/{path}")
        return path

    def _start(
        self, table: str, write_fn: Callable[[str], None], partition_by: str = ""
    ) -> None:
        """Submit a write to a new folder, with one segment per ``partition_by`` value if set."""
        is_snapshot = partition_by == partitions.DATE
        # Partition discovery across multiple writes requires every folder level to be name=value.
        path = self._new_path(table, "write=" if is_snapshot else "")
        folder = f"{self._store.root}/{path}"

        def write_segments() -> list[dict]:
            write_fn(folder)
            if not partition_by:
                return [{"path": path, "part": None}]
            return [
                {
                    "path": f"{path}/{name}",
                    "part": name[len(partition_by) + 1 :],
                    "snapshot": is_snapshot,
                }
                for name in files.list_names(self._store.spark, folder)
                if name.startswith(f"{partition_by}=")
            ]

        self._submit(table, write_segments)

    def _submit(self, table: str, task: Callable[[], list[dict]]) -> None:
        thread_target = inheritable_thread_target(self._store.spark)(task)
        self._writes.append((table, self._pool.submit(thread_target)))
