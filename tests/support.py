"""Shared test data builders and comparison helpers. All people and addresses are synthetic."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.frames import create_arrow_dataframe
from rollbook.layouts import VOTER
from rollbook.sources.tables import SCHEMAS
from rollbook.storage import files

JAN, FEB, MAR, APR = (date(2019, month, 8) for month in (1, 2, 3, 4))
NOON = datetime(2020, 1, 1, 12, tzinfo=UTC)


def voter(voter_id: str, day: date = JAN, **overrides) -> tuple:
    """Build a voter row. The county defaults to MAN and other fields to empty strings."""
    assert overrides.keys() <= set(VOTER.names)
    values = {"county_code": "MAN", "voter_id": voter_id, **overrides}
    return (*(values.get(name, "") for name in VOTER.names), day)


def record(voter_id, election, code="Y", day=JAN, county="MAN", kind="GEN") -> tuple:
    """Build a voter history row."""
    return (county, voter_id, election, kind, code, day)


def table(spark, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    return create_arrow_dataframe(spark, rows, SCHEMAS[table_name])


def write_table(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows to one Parquet file with the table's schema. Requires an active SparkSession."""
    schema = SCHEMAS[table_name]
    schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_data_folder(folder: Path, **tables: Iterable[tuple]) -> str:
    for table_name, rows in tables.items():
        write_table(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison that counts duplicates."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(round(v, 10) if isinstance(v, float) else v for v in row) for row in rows
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stopped(
    after_publishing: bool = False, surfaces_as: type[Exception] = InterruptedError
):
    """Simulate a crash after a run writes its files, just before or just after it commits them."""
    original_create_text = files.create_text

    def interrupt_commit(*args):
        if after_publishing:
            original_create_text(*args)
        raise InterruptedError

    with patch.object(files, "create_text", interrupt_commit), pytest.raises(
        surfaces_as
    ):
        yield


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)
