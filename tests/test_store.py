from __future__ import annotations

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from rollbook.frames import create_arrow_dataframe
from rollbook.sources.tables import (
    shallow_clone_tables,
    read_optional_table,
    read_table,
)
from rollbook.storage import files, scratch
from rollbook.storage.store import Store
from tests.support import to_multiset, write_data_folder, voter


def words(spark, *values):
    return create_arrow_dataframe(spark, [(value,) for value in values], "word string")


def test_append_adds_rows_and_publish_overwrites(spark, store):
    for value in "ab":
        with store.change() as txn:
            txn.append("t", words(spark, value))
    assert to_multiset(store.read("t")) == to_multiset([("a",), ("b",)])
    assert to_multiset(
        store.publish("t", store.read("t").filter("word = 'b'"))
    ) == to_multiset([("b",)])
    assert len(store.unused_folders()) == 2
    assert not set(store.unused_folders()) & set(store.folders("t"))


def test_reading_missing_table_raises_unless_schema_is_given(store):
    assert store.find("t") is None
    assert store.read("t", "word string").isEmpty()
    with pytest.raises(LookupError):
        store.read("t")


def test_failed_write_commits_nothing(spark, store):
    store.publish("t", words(spark, "old"))
    with pytest.raises(PySparkException), store.change() as txn:
        txn.replace("t", words(spark, "new"))
        txn.replace(
            "u", spark.range(1).select(raise_error("lost").cast("int").alias("x"))
        )
    assert store.tables() == ["t"]
    assert to_multiset(store.read("t")) == to_multiset([("old",)])


def test_concurrent_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.change() as txn:
        txn.replace("t", words(spark, "slow"))
        Store(spark, store.root).publish("t", words(spark, "fast"))
    assert to_multiset(store.read("t")) == to_multiset([("fast",)])


def test_partitions_preserve_any_value_and_can_be_read_and_dropped_individually(
    spark, store
):
    values = ["MAN", "man", " ", "../x", "é", "007", "a=b%", "x" * 400, None]
    assert to_multiset(
        store.publish("t", words(spark, *values), part="word")
    ) == to_multiset(zip(values))
    for value in values:
        assert to_multiset(store.read("t", parts=[value])) == to_multiset([(value,)])
    with store.change() as txn:
        txn.drop_parts("t", values[1:])
    assert to_multiset(store.read("t")) == to_multiset([("MAN",)])


def test_partition_operations_raise_on_unpartitioned_table(spark, store):
    store.publish("t", words(spark, "a"))
    with pytest.raises(ValueError):
        store.read("t", parts=["a"])
    with pytest.raises(ValueError), store.change() as txn:
        txn.drop_parts("t", ["a"])


def test_csv_export_preserves_spaces_quotes_and_backslashes(spark, store):
    values = [" padded ", 'O"NEIL', "a\\b", "x, y\\"]
    with store.change() as txn:
        txn.export_csv("list", words(spark, *values).coalesce(1))
    (csv_path,) = Path(store.folders("list")[0]).glob("*.csv")
    assert list(csv.reader(csv_path.read_text().splitlines())) == [
        ["word"],
        *([v] for v in values),
    ]


def test_shallow_clone_changes_independently_of_source(spark, store, tmp_path):
    source_dir = write_data_folder(tmp_path / "in", voter=[voter("1"), voter("2")])
    shallow_clone_tables(store, source_dir, "voter")
    store.publish("voter", store.read("voter").filter("voter_id = '1'"))
    shallow_clone_tables(store, source_dir, "voter")
    assert read_table(spark, store.root, "voter").count() == 1
    assert read_table(spark, source_dir, "voter").count() == 2
    assert read_optional_table(spark, source_dir, "merge_log") is None


def test_scratch_space_uses_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Store(spark).root.startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in file for file in scratch.stage(spark.range(3)).inputFiles()
    )


def test_temporary_stages_cleans_up_only_tables_staged_in_its_scope(spark):
    outer_df = scratch.stage(spark.range(3))
    with scratch.temporary_stages(spark):
        temp_files = scratch.stage(outer_df).inputFiles()
    assert not any(files.exists(spark, file) for file in temp_files)
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
