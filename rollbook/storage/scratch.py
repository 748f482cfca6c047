"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rollbook.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Rows holding whole files or packed arrays can be megabytes each, so limit row groups by byte size.
BULK_OPTIONS = {
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 64,
}

_staged_paths: ContextVar[list[str]] = ContextVar("staged")
_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_folder or _temporary_folder(sc.master))
    return (configured_folder or sc.getCheckpointDir()).rstrip("/")


def _temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="rollbook-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/rollbook/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and ordering."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, **options: object) -> DataFrame:
    """Materialize ``df`` as a Parquet staging table, passing ``options`` to the writer.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size
    statistics, which matters for wide rows and iterative jobs.
    """
    folder = new_scratch_path(df.sparkSession, "stage")
    df.write.options(**files.PARQUET_OPTIONS | options).parquet(folder)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    _staged_paths.get([]).append(folder)
    _folder_by_df[staged_df] = folder
    return staged_df


def stage_bulk(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Stage a DataFrame with large rows, then release the shuffle files used to compute it."""
    staged_df = stage(df, compression=compression, **BULK_OPTIONS)
    release_shuffles(df.sparkSession)
    return staged_df


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of unused shuffle files, which Spark only does after garbage collection."""
    # Spark's listeners keep a reference to the latest query, so run an empty one to replace it.
    spark.range(0).collect()
    spark.sparkContext._jvm.System.gc()


def drop_staged(*staged_dfs: DataFrame) -> None:
    """Delete staging tables returned by ``stage``. They must not be read afterwards."""
    for df in staged_dfs:
        _delete_folder(df.sparkSession, _folder_by_df.pop(df))


def _delete_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = files.resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all tables staged inside the block. Consume results before exiting."""
    staged_folders: list[str] = []
    token = _staged_paths.set(staged_folders)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for folder in staged_folders:
            _delete_folder(spark, folder)
