"""Test reports on small inputs against hand-computed results: nulls, ties, gaps and duplicates."""

from __future__ import annotations

from datetime import date

import pytest

from rollbook.cli import all_jobs
from tests.support import (
    APR,
    FEB,
    JAN,
    MAR,
    to_multiset,
    write_data_folder,
    record,
    voter,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: to_multiset(
        all_jobs()[job_name](spark, write_data_folder(tmp_path, **tables))
    )


def test_churn_deduplicates_by_sort_order_and_distinguishes_null_from_empty(run):
    rows = [
        voter("stays"),
        voter("stays", FEB),
        voter("leaves"),
        voter("moves", county_code=""),
        voter("moves", FEB, county_code=None),
        voter("moves", FEB, county_code="MAN"),
        *[voter("joins", FEB)] * 2,
    ]
    assert run("roll_churn", voter=rows) == to_multiset(
        [
            (FEB, "MAN", 2, 1, 1, 0, 0, 2),
            (FEB, "", 1, 0, 0, 0, 1, 0),
            (FEB, None, 0, 0, 0, 1, 0, 1),
        ]
    )


def test_attribute_change_or_snapshot_gap_closes_version(run):
    party_by_date = {JAN: None, FEB: None, MAR: "", APR: None}
    rows = [
        voter("1", day, party_affiliation=party) for day, party in party_by_date.items()
    ]
    rows += [voter("2"), voter("2", MAR), voter("2", MAR, precinct="9")]
    assert run("voter_versions", voter=rows) == to_multiset(
        [
            ("1", 1, "MAN", "", None, "", JAN, MAR),
            ("1", 2, "MAN", "", "", "", MAR, APR),
            ("1", 3, "MAN", "", None, "", APR, None),
            ("2", 1, "MAN", "", "", "", JAN, FEB),
            ("2", 2, "MAN", "", "", "", MAR, APR),
        ]
    )


def test_cohort_retention_includes_snapshots_with_no_retained_voters(run):
    rows = [voter("1"), voter("01"), voter("2", FEB, voter_status="act")]
    rows += [voter("1", MAR, voter_status=status) for status in ("ACT", "ACT", None)]
    assert run("cohort_retention", voter=rows) == to_multiset(
        [
            (JAN, JAN, 2, 2, 0, 1.0),
            (JAN, FEB, 2, 0, 0, 0.0),
            (JAN, MAR, 2, 1, 1, 0.5),
            (FEB, FEB, 1, 1, 0, 1.0),
            (FEB, MAR, 1, 0, 0, 0.0),
        ]
    )


def test_turnout_counts_eligible_voters_using_latest_records(run):
    registration_dates = {
        "1": "10/30/2018",
        "2": "01/01/2000",
        "3": "10/31/2018",
        "4": "1/1/2000",
    }
    rows = [
        voter(voter_id, registration_date=day, precinct=None)
        for voter_id, day in registration_dates.items()
    ]
    history = [record(voter_id, "10/30/2018", county="LEE") for voter_id in "11234"]
    history += [record("2", "10/30/2018", "B", FEB), record("1", "02/30/2018")]
    assert run("precinct_turnout", voter=rows, voter_history=history) == to_multiset(
        [(date(2018, 10, 30), "MAN", None, 2, 1, 0.5)]
    )


def test_participation_counts_distinct_dates_and_breaks_ties_alphabetically(run):
    history = [
        *[record("1", "11/08/2016", "Y")] * 3,
        record("1", "08/28/2018", "E", kind="PRI"),
        record("1", "10/30/2018", "N"),
        record("1", "2018-10-30", "Y"),
    ]
    rows = [voter("1"), voter("1"), voter("")]
    assert run("voter_participation", voter=rows, voter_history=history) == to_multiset(
        [
            ("1", 2, 1, 1, date(2016, 11, 8), date(2018, 8, 28), "E"),
            ("", 0, 0, 0, None, None, None),
        ]
    )


def test_district_mismatch_requires_strict_majority_of_non_blank_values(run):
    districts_by_split = {
        "a": ["7", "7", "07", "", None],
        "b": ["1", "1", "2", "3"],
        "": ["1", "1", "2"],
    }
    rows = [
        voter(f"{split}{n}", precinct="1", precinct_split=split, cong_dist=district)
        for split, districts in districts_by_split.items()
        for n, district in enumerate(districts)
    ]
    assert run("district_mismatches", voter=[*rows, rows[2]]) == to_multiset(
        [("a2", "cong_dist", "MAN", "1", "a", "07", "7", 3)]
    )
