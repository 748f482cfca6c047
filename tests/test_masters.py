from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.jobs import sightings
from rollbook.layouts import HISTORY
from rollbook.operators import diff, ledger, merge
from tests.support import (
    FEB,
    JAN,
    MAR,
    NOON,
    to_multiset,
    write_data_folder,
    record,
    table,
    voter,
)

RECORDS = st.builds(
    record,
    st.sampled_from(["1", "01", ""]),
    st.sampled_from(["10/30/2018", "", None]),
    st.sampled_from("AY"),
    st.sampled_from([JAN, FEB, MAR]),
)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.none() | st.lists(RECORDS, max_size=3),
    st.lists(RECORDS, min_size=8, max_size=25),
    st.lists(st.sampled_from([JAN, FEB, MAR]), unique=True),
    st.sampled_from([merge.VOTER_KEY, merge.VOTER_ELECTION_KEY]),
)
def test_single_pass_merge_matches_sequential(
    spark, existing_rows, rows, merge_order, merge_key
):
    def get_key(row):
        return tuple(row[HISTORY.columns.index(name)] for name in merge_key)

    expected = []
    for extract_date in merge_order:
        seen_keys = {get_key(row) for row in (existing_rows or []) + expected}
        expected += [
            row
            for row in rows
            if row[-1] == extract_date and get_key(row) not in seen_keys
        ]
    existing_df = (
        None if existing_rows is None else table(spark, "voter_history", existing_rows)
    )
    inserts_df = merge.find_rows_to_insert(
        existing_df, table(spark, "voter_history", rows), merge_key, merge_order
    )
    assert to_multiset(inserts_df) == to_multiset(expected)


def test_empty_ledger_starts_ids_at_one_and_queues_latest_first(spark):
    filenames_df = ledger.snapshot_filenames(spark, [FEB, JAN, MAR])
    ledger_df = ledger.register_extracts(
        table(spark, "merge_log", []), filenames_df, NOON
    )
    pending = ledger.pending_extracts(ledger_df).select("fid", "extract_date").collect()
    assert pending == [(3, MAR), (2, FEB), (1, JAN)]


def test_splits_snapshot_into_new_and_existing_voters(spark):
    rows = [voter("1"), voter("1"), voter("01"), voter("")]
    snapshot_df = table(spark, "voter", rows)
    existing_df = table(spark, "voter", rows[:2])
    assert to_multiset(diff.existing_voters(snapshot_df, existing_df)) == to_multiset(
        rows[:2]
    )
    assert to_multiset(diff.new_voters(snapshot_df, existing_df)) == to_multiset(
        rows[2:]
    )


@pytest.mark.parametrize("job", [sightings.track_persons])
def test_incremental_run_reads_only_new_snapshots(spark, store, tmp_path, job):
    for name, rows in {"a": [("1", JAN)], "b": [("unread", JAN), ("2", FEB)]}.items():
        history_rows = [
            record(voter_id, "e", day=extract_date) for voter_id, extract_date in rows
        ]
        voter_rows = [voter(*row) for row in rows]
        input_dir = write_data_folder(
            tmp_path / name, voter=voter_rows, voter_history=history_rows
        )
        result_df = job(spark, input_dir, out=store.root)
    assert to_multiset(result_df, "voter_id") == to_multiset([("1",), ("2",)])
