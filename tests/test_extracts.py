"""Test the tables and exports written by the county, address and repair jobs."""

from __future__ import annotations

import csv
from pathlib import Path

from rollbook.jobs import addresses, extracts
from rollbook.layouts import HISTORY, VOTER
from rollbook.plans import addresses as reports
from rollbook.plans import counties
from rollbook.sources.tables import read_table
from tests.support import (
    FEB,
    JAN,
    to_multiset,
    write_data_folder,
    record,
    settings,
    stopped,
    table,
    voter,
)

VOTERS = [voter("1"), voter("2", county_code="ALA"), voter("3", county_code=None)]
RECORDS = [record("1", "e", county="ALA"), record("2", "e"), record("3", "e")]


def read_csv_rows(store, export_name) -> list[dict]:
    rows = []
    for path in sorted(Path(store.root, "exports", export_name).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_county_extract_is_idempotent_and_readable_as_data_folder(
    spark, store, tmp_path
):
    input_dir = write_data_folder(tmp_path / "in", voter=VOTERS, voter_history=RECORDS)
    for _ in range(2):
        extracts.extract_county_voters(spark, input_dir, out=store.root)
    assert to_multiset(
        read_table(spark, f"{store.root}/county_MAN", "voter")
    ) == to_multiset(VOTERS[:1])
    assert to_multiset(
        read_table(spark, f"{store.root}/county_MAN", "voter_history")
    ) == to_multiset(RECORDS[:1])


def test_pruning_is_atomic_across_tables(spark, store):
    store.publish("voter", table(spark, "voter", VOTERS))
    store.publish("voter_history", table(spark, "voter_history", RECORDS))
    with stopped():
        counties.prune_to_county(store, "MAN")
    assert store.read("voter").count() == store.read("voter_history").count() == 3
    counties.prune_to_county(store, "MAN")
    assert to_multiset(store.read("voter")) == to_multiset([VOTERS[0], VOTERS[2]])
    assert to_multiset(store.read("voter_history")) == to_multiset(RECORDS[:1])
    assert counties.prune_to_county(store, "MAN").filter("deleted > 0").isEmpty()


def test_split_partitions_by_county_and_drops_stale_partitions(spark, store, tmp_path):
    first_dir = write_data_folder(
        tmp_path / "first", voter=VOTERS, voter_history=RECORDS
    )
    extracts.split_all_counties(spark, first_dir, out=store.root)
    assert to_multiset(counties.read_county(store, HISTORY, "ALA")) == to_multiset(
        RECORDS[1:2]
    )
    assert len(counties.read_county(store, VOTER, "ALA").inputFiles()) == 1
    second_dir = write_data_folder(
        tmp_path / "second", voter=VOTERS[:1], voter_history=RECORDS
    )
    extracts.split_all_counties(spark, second_dir, out=store.root)
    assert counties.read_county(store, VOTER, "ALA").isEmpty()


def test_csv_export_is_ordered_across_files_and_overwrites_previous(
    spark, sample_dir, store
):
    addresses.export_address_list_raw(spark, sample_dir, county="none", out=store.root)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        addresses_df = addresses.export_address_list_stripped(
            spark, sample_dir, out=store.root
        )
    expected = addresses_df.orderBy("row_no").drop("row_no").fillna("").collect()
    assert len(list(Path(store.folders(reports.STRIPPED_LIST)[0]).glob("*.csv"))) > 1
    assert read_csv_rows(store, reports.STRIPPED_LIST) == [
        row.asDict() for row in expected
    ]
    assert len(read_csv_rows(store, reports.RAW_LIST)) >= len(expected)


def test_exports_mailing_list(spark, sample_dir, store):
    households = addresses.household_mailing_list(
        spark, sample_dir, out=store.root
    ).collect()
    exported_rows = [row.values() for row in read_csv_rows(store, "mailing_list")]
    assert to_multiset(exported_rows) == to_multiset(
        map(str, row) for row in households
    )


def test_address_report_tolerates_duplicate_ids(spark, store):
    rows = [
        voter("1", JAN),
        voter("1", JAN),
        *[voter("2", FEB, res_address1="1 ELM")] * 2,
    ]
    report = reports.publish_address_report(
        store, table(spark, "voter", rows), FEB, JAN
    )
    assert report.repeated_ids == {JAN: 1, FEB: 1}
    assert to_multiset(
        store.read(reports.DIRECTORY), "instances", "address1"
    ) == to_multiset([(2, "1 ELM")])


def test_repair_and_redaction_are_idempotent(spark, sample_dir, store):
    repaired_df = extracts.repair_extract_dates(spark, sample_dir, out=store.root)
    assert to_multiset(store.read("legacy_voter")) == to_multiset(
        repaired_df.drop("changed")
    )
    assert (
        extracts.repair_extract_dates(spark, sample_dir, out=store.root)
        .filter("changed")
        .isEmpty()
    )
    redacted_df = extracts.redact_suppressed(spark, sample_dir, out=store.root)
    assert to_multiset(
        extracts.redact_suppressed(spark, f"{store.root}/redacted")
    ) == to_multiset(redacted_df)


def test_county_address_lists_use_stable_paths_and_drop_stale_partitions(
    spark, store, tmp_path
):
    jan_rows = [
        voter("1", res_address1="2 OAK"),
        voter("2", county_code="ALA", res_address1=None),
    ]
    feb_rows = [
        voter(n, FEB, res_address1=f"{n} OAK", res_address2=" ") for n in "3212"
    ]
    for name, rows in {"a": jan_rows, "b": jan_rows + feb_rows}.items():
        input_dir = write_data_folder(tmp_path / name, voter=rows)
        changes_df = addresses.address_list_changes(spark, input_dir, out=store.root)
    assert to_multiset(
        changes_df, "extract_date", "county_code", "res_address", "change_type"
    ) == to_multiset(
        [
            (JAN, "MAN", "2 OAK", "added"),
            (JAN, "ALA", None, "added"),
            (FEB, "ALA", None, "removed"),
            (FEB, "MAN", "1 OAK", "added"),
            (FEB, "MAN", "3 OAK", "added"),
        ]
    )
    csv_paths = Path(store.root, "exports").rglob("*.csv")
    assert {path.parent.name for path in csv_paths} == {"county=MAN"}
    exported_rows = read_csv_rows(store, "address_lists/county=MAN")
    assert [row["res_address"] for row in exported_rows] == ["1 OAK", "2 OAK", "3 OAK"]
