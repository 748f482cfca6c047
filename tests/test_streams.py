"""Test that streaming output is independent of batch boundaries, input order and restarts."""

from __future__ import annotations

import random
from pathlib import Path
from shutil import copytree, ignore_patterns

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from rollbook.cli import all_jobs
from rollbook.jobs import streams
from rollbook.jobs.sightings import build_observations
from rollbook.sources.tables import read_table, stream_table
from rollbook.streaming import runner, upserts
from tests.messy_roll import write_messy_roll
from tests.support import (
    FEB,
    JAN,
    MAR,
    NOON,
    to_multiset,
    final_plan,
    stopped,
    voter,
    write_table,
    make_zip,
)

INPUTS = {
    "stream_ingest_archives": "delivery_archives",
    "stream_ingest_lines": "extract_lines",
    "stream_track_persons": "voter",
    "stream_track_addresses": "voter",
    "stream_current_roll": "voter",
    "stream_history_upsert": "voter_history",
    "stream_status_counts": "voter",
    "stream_county_moves": "voter",
}


def write_stream_input(data_dir: Path, table_name: str, rows) -> str:
    landing_dir = data_dir / f"{table_name}.parquet"
    write_table(
        landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", table_name, rows
    )
    return str(data_dir)


@pytest.mark.parametrize("name", INPUTS)
def test_incremental_runs_with_failures_and_replays_match_single_run(
    spark, store, tmp_path, name
):
    job, source_table = all_jobs()[name], INPUTS[name]
    full_input_dir = write_messy_roll(tmp_path / "whole", seed=4)
    rows = read_table(spark, full_input_dir, source_table).collect()
    random.Random(0).shuffle(rows)
    job(spark, write_stream_input(tmp_path, source_table, rows[0::3]), out=store.root)
    for batch, after_commit in ((rows[1::3], False), (rows[2::3], True)):
        with stopped(after_commit, StreamingQueryException):
            job(
                spark, write_stream_input(tmp_path, source_table, batch), out=store.root
            )
    assert to_multiset(job(spark, str(tmp_path), out=store.root)) == to_multiset(
        job(spark, full_input_dir)
    )


def test_streamed_observations_match_batch_build(spark, sample_dir, store, tmp_path):
    stream_store = store.subfolder("streamed")
    batch_store = store.subfolder("built")
    rows = read_table(spark, sample_dir, "voter").collect()
    for batch in (rows[5000:], rows[:5000]):
        streams.stream_track_persons(
            spark, write_stream_input(tmp_path, "voter", batch), out=stream_store.root
        )
    build_observations(spark, sample_dir, out=batch_store.root)
    assert stream_store.tables() == ["voter_address", "voter_districts", "voter_person"]
    assert all(
        to_multiset(stream_store.read(name)) == to_multiset(batch_store.read(name))
        for name in stream_store.tables()
    )


def test_registration_archive_supersedes_earlier_detail_archives(
    spark, store, tmp_path
):
    # Each synthetic archive has one valid line and one line of invalid UTF-8.
    archive_names = [
        "Detail_1",
        "History",
        "Registration_1",
        "Detail_2",
        "Registration_2",
    ]
    for archive_id, name in enumerate(archive_names):
        content = make_zip({"a.txt": b"MAN\t%d\n\xff" % archive_id})
        write_stream_input(
            tmp_path,
            "delivery_archives",
            [(archive_id, "Oct_14_2020", f"{name}.zip", NOON, content)],
        )
        streams.stream_ingest_archives(spark, str(tmp_path), out=store.root)
    assert to_multiset(store.read("voter"), "voter_id") == to_multiset([("2",), ("4",)])
    assert to_multiset(store.read("quarantine"), "archive_id") == to_multiset(
        [(1,), (2,), (4,)]
    )


def test_zip_files_are_ingested_on_arrival(spark, store, tmp_path):
    delivery_dir = tmp_path / "landing" / "Jan_8_2019"
    delivery_dir.mkdir(parents=True)
    for volume in (1, 2):
        (delivery_dir / f"Voter Detail {volume}.zip").write_bytes(
            make_zip({"a.txt": b"MAN\t1"})
        )
        options = {"landing": str(delivery_dir.parent), "out": store.root}
        counts = streams.stream_ingest_archives(spark, "", **options)
        assert to_multiset(counts) == to_multiset(
            [("Jan_8_2019", JAN, "voter", "MAN", volume, 1)]
        )


def test_late_arriving_snapshot_updates_county_move_date(spark, store, tmp_path):
    def ingest_and_get_moves(*rows):
        return to_multiset(
            streams.stream_county_moves(
                spark, write_stream_input(tmp_path, "voter", rows), out=store.root
            )
        )

    observations = [
        voter(i, day, county_code=c)
        for i in "12"
        for day, c in ((JAN, "MAN"), (MAR, "LEE"))
    ]
    assert ingest_and_get_moves(*observations) == to_multiset(
        (i, MAR, JAN, "MAN", "LEE") for i in "12"
    )
    assert ingest_and_get_moves(voter("1", FEB, county_code="LEE")) == to_multiset(
        [("1", FEB, JAN, "MAN", "LEE"), ("2", MAR, JAN, "MAN", "LEE")]
    )


def test_running_stream_processes_backlog_in_bounded_micro_batches(
    spark, store, tmp_path
):
    for day in (JAN, FEB):
        write_stream_input(tmp_path, "voter", [voter("1", day)])
    stream_df = stream_table(spark, str(tmp_path), "voter", batch_bytes=1)
    query = runner.start(
        stream_df, store, "counts", upserts.update_status_counts, every="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.mark("counts")["batch"] == 1
    assert to_multiset(store.read(upserts.STATUS_COUNTS)) == to_multiset(
        (day, "MAN", "", 1) for day in (JAN, FEB)
    )


def test_store_with_missing_checkpoint_rejects_reprocessing(spark, store, tmp_path):
    streams.stream_status_counts(
        spark, write_stream_input(tmp_path, "voter", [voter("1")]), out=store.root
    )
    store_copy_dir = copytree(
        store.root, tmp_path / "copy", ignore=ignore_patterns("_checkpoints")
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        streams.stream_status_counts(spark, str(tmp_path), out=str(store_copy_dir))


def test_micro_batches_use_adaptive_execution_for_skew_handling(spark, store, tmp_path):
    plans = []

    def capture_plan(store, txn, batch_df):
        plans.append(final_plan(batch_df.distinct()))

    stream_df = stream_table(
        spark, write_stream_input(tmp_path, "voter", [voter("1")]), "voter"
    )
    runner.process_available(stream_df, store, "plans", capture_plan)
    assert len(plans) == 1 and "AdaptiveSparkPlan" in plans[0]


def test_stream_without_input_returns_empty_table(spark, tmp_path):
    (tmp_path / "voter.parquet").mkdir()
    assert streams.stream_current_roll(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("step", [1, -1])
def test_registration_history_archive_supersedes_detail_in_either_order(
    spark, store, tmp_path, step
):
    archives = [
        (1, "Jan_8_2019", "Detail.zip", NOON, make_zip({"a.txt": b"ALA\t2"})),
        (
            2,
            "Jan_8_2019",
            "Registration_History.zip",
            NOON,
            make_zip({"a.txt": b"MAN\t1"}),
        ),
    ]
    for archive in archives[::step]:
        data_dir = write_stream_input(tmp_path, "delivery_archives", [archive])
        counts = streams.stream_ingest_archives(spark, data_dir, out=store.root)
    expected = to_multiset([("voter", "MAN"), ("voter_history", "MAN")])
    assert to_multiset(counts, "table_name", "county_code") == expected


def test_empty_zip_file_is_quarantined_once(spark, store, tmp_path):
    delivery_dir = tmp_path / "landing" / "Jan_8_2019"
    delivery_dir.mkdir(parents=True)
    for name, content in {
        "History.zip": b"",
        "Detail.zip": make_zip({"a.txt": b"MAN\t1"}),
    }.items():
        (delivery_dir / name).write_bytes(content)
        streams.stream_ingest_archives(
            spark, "", landing=str(delivery_dir.parent), out=store.root
        )
        assert to_multiset(store.read("quarantine"), "archive_name") == to_multiset(
            [("History.zip",)]
        )


@pytest.mark.parametrize(
    ("name", "row"),
    [
        ("stream_track_persons", voter("1")),
        ("stream_ingest_lines", (1, JAN, "a.txt", b"MAN\t1")),
    ],
)
def test_micro_batch_is_read_once(spark, tmp_path, monkeypatch, name, row):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(
        lambda: read_count.add(1) is None, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        streams,
        "stream_table",
        lambda *args: stream_table(*args).filter(count_reads_udf()),
    )
    assert (
        all_jobs()[name](
            spark, write_stream_input(tmp_path, INPUTS[name], [row])
        ).count()
        == 1
    )
    assert read_count.value == 1
