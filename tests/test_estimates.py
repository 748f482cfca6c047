"""Test sketches, sampling and iterative algorithms against exact results."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from rollbook.analytics.electorate import county_audit_sample
from rollbook.jobs import changes, electorate
from rollbook.sources.tables import read_table
from tests.messy_roll import write_messy_roll
from tests.support import (
    FEB,
    JAN,
    MAR,
    to_multiset,
    write_data_folder,
    connect_duckdb,
    table,
    voter,
)

CURRENT_ROLL_SQL = """(SELECT DISTINCT ON (voter_id) * FROM voter
    WHERE extract_date = (SELECT max(extract_date) FROM voter) ORDER BY ALL NULLS FIRST)"""


@pytest.fixture(scope="module")
def messy_dir(spark, tmp_path_factory):
    return write_messy_roll(tmp_path_factory.mktemp("messy"), seed=5)


@pytest.fixture(scope="module", params=["messy", "wide"])
def data_dir(request, messy_dir, tmp_path_factory):
    """Provide either edge-case rows or data whose cardinality far exceeds sketch capacity."""
    if request.param == "messy":
        return messy_dir
    rows = [
        voter(
            str(n),
            extract_date,
            county_code="MAN" if n % 3 else "ALA",
            res_address1=f"{n if n % 5 else 40_000 // (n % 9973 + 1)} OAK ST",
            birth_date=f"01/{n % 28 + 1:02}/{1920 + n % 83}",
            email=f"{extract_date}" if n % 4 == 0 else "",
        )
        for extract_date, start_id in ((JAN, 0), (FEB, 10_000), (MAR, 45_000))
        for n in range(start_id, start_id + 50_000)
    ]
    return write_data_folder(tmp_path_factory.mktemp("wide"), voter=rows)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT grouping(county_code) = 1, county_code, count(*), count(DISTINCT voter_id),
            count(DISTINCT [res_address1, res_address2, res_city, res_zipcode])
        FROM voter GROUP BY ROLLUP (county_code)"""
    )
    actual = {
        row[:3]: row[3:]
        for row in electorate.approx_distinct_voters(spark, data_dir).collect()
    }
    assert actual == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in exact.fetchall()
    }


def test_sketches_update_without_rereading_old_snapshots(spark, store, tmp_path):
    batches = {
        "old": [voter("1"), voter("2")],
        "new": [voter("9"), voter("2", FEB), voter("3", FEB)],
    }
    for name, rows in batches.items():
        input_dir = write_data_folder(tmp_path / name, voter=rows)
        result_df = electorate.approx_distinct_voters(spark, input_dir, out=store.root)
    assert to_multiset(
        result_df.filter("statewide"), "row_count", "voters"
    ) == to_multiset([(4, 3)])


def test_approx_snapshot_overlap_is_within_tolerance(spark, data_dir):
    rows = connect_duckdb(data_dir).sql("FROM voter").fetchall()

    def expected_jaccard(dates, column_index):
        a, b = ({row[column_index] for row in rows if row[-1] == day} for day in dates)
        return pytest.approx(len(a & b) / len(a | b), abs=0.03)

    date_pairs = combinations(sorted({row[-1] for row in rows}), 2)
    actual = {
        row[:2]: row[2:]
        for row in electorate.approx_snapshot_overlap(spark, data_dir).collect()
    }
    assert actual == {
        dates: (expected_jaccard(dates, 1), expected_jaccard(dates, slice(-1)))
        for dates in date_pairs
    }


def test_age_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT extract_date, county_code, list(age ORDER BY age)
        FROM (SELECT *, extract_date - try_strptime(birth_date, '%m/%d/%Y')::DATE AS age FROM voter)
        WHERE age >= 0 AND length(birth_date) = 10 GROUP BY ALL"""
    )
    ages = {row[:2]: row[2] for row in exact.fetchall()}
    actual = electorate.approx_age_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.row_count for row in actual} == {
        key: len(ages[key]) for key in ages
    }
    for row in actual:
        n = row.row_count
        for q, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            ranks = [
                rank for rank, age in enumerate(ages[row[:2]], 1) if age == estimate
            ]
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_frequent_addresses_include_all_heavy_hitters_and_no_rare_addresses(
    spark, data_dir
):
    occurrences = connect_duckdb(data_dir).sql(
        """SELECT upper(regexp_replace(trim(line, ' '), ' +', ' ', 'g')) AS street,
            left(coalesce(zipcode, ''), 5)
        FROM (SELECT unnest([res_address1, mail_address1]) AS line,
            unnest([res_zipcode, mail_zipcode]) AS zipcode FROM voter)
        WHERE street NOT IN ('', '*')"""
    )
    exact = Counter(occurrences.fetchall())
    max_error = 0.0005 * exact.total()
    actual = {
        r[:2]: r.uses
        for r in electorate.approx_frequent_addresses(spark, data_dir).collect()
    }
    assert (
        actual.keys()
        >= {address for address, n in exact.items() if n >= 2 * max_error}
        != set()
    )
    assert all(
        exact[a] >= max_error and abs(n - exact[a]) <= max_error
        for a, n in actual.items()
    )


def test_audit_sample_is_unbiased_and_deterministic(spark, data_dir):
    voters_df = read_table(spark, data_dir, "voter")
    county_by_voter = dict(
        connect_duckdb(data_dir)
        .sql(f"SELECT voter_id, county_code FROM {CURRENT_ROLL_SQL}")
        .fetchall()
    )
    county_sizes = Counter(county_by_voter.values())
    sample_size = len(county_by_voter) // 12
    sample_df = county_audit_sample(voters_df, sample_size, seed=1)
    assert to_multiset(sample_df.drop("voter_id")) == to_multiset(
        (county, draw + 1, county_size, county_size / min(county_size, sample_size))
        for county, county_size in county_sizes.items()
        for draw in range(min(county_size, sample_size))
    )
    assert to_multiset(sample_df, "voter_id", "county_code") <= to_multiset(
        county_by_voter.items()
    )
    assert to_multiset(
        county_audit_sample(voters_df.repartition(5), sample_size, seed=1)
    ) == to_multiset(sample_df)
    assert to_multiset(
        county_audit_sample(voters_df, sample_size, seed=2)
    ) != to_multiset(sample_df)
    ranks = {
        voter_id: rank / len(county_by_voter)
        for rank, voter_id in enumerate(sorted(county_by_voter))
    }
    sampled_ranks = [ranks[row.voter_id] for row in sample_df.collect()]
    assert np.mean(sampled_ranks) == pytest.approx(
        0.5, abs=1 / len(sampled_ranks) ** 0.5
    )


def test_raking_weights_match_per_voter_reference(spark, messy_dir):
    voters = connect_duckdb(messy_dir).sql(
        f"""SELECT voter_id, county_code, party_affiliation, gender,
            day_phone_number IN ('5550100', '5550101') AND is_suppressed IS DISTINCT FROM 'Y'
        FROM {CURRENT_ROLL_SQL}"""
    )
    voters = voters.fetchall()
    weights = {row[:4]: 1.0 for row in voters if row[4]}
    for margin in [1, 2, 3] * 20:
        target, current = Counter(row[margin] for row in voters), Counter()
        for row, weight in weights.items():
            current[row[margin]] += weight
        weights = {
            r: w * target[r[margin]] / current[r[margin]] for r, w in weights.items()
        }
    actual = electorate.phone_survey_weights(spark, messy_dir).collect()
    assert {row[:4]: row.weight for row in actual} == pytest.approx(weights)


def test_migration_rank_matches_closed_form_pagerank(spark, tmp_path):
    zip_histories = [
        ["00501", "34205", "00501"],
        ["00501", "34205", "99999"],
        ["12345", "34205"],
        ["77777"],
    ]
    rows = [
        voter(str(n), extract_date, res_zipcode=zipcode + "1234")
        for n, zip_history in enumerate(zip_histories)
        for extract_date, zipcode in zip((JAN, FEB, MAR), zip_history)
    ]
    rows += [
        rows[0],
        *(voter("0", res_zipcode=extra_zip) for extra_zip in ("88888", "0050", None)),
    ]
    edges = [edge for zip_history in zip_histories for edge in pairwise(zip_history)]
    zipcodes = sorted({zipcode for edge in edges for zipcode in edge})
    flows = np.array(
        [[edges.count((src, dst)) for src in zipcodes] for dst in zipcodes], dtype=float
    )
    transitions = np.where(flows.sum(axis=0) > 0, flows, 1)
    scores = np.linalg.solve(
        np.eye(4) - 0.85 * transitions / transitions.sum(axis=0), np.full(4, 0.15 / 4)
    )
    actual = sorted(
        changes.zipcode_migration_rank(
            spark, write_data_folder(tmp_path, voter=rows)
        ).collect()
    )
    assert [row[:3] for row in actual] == list(
        zip(zipcodes, flows.sum(axis=1), flows.sum(axis=0))
    )
    assert [row.score for row in actual] == pytest.approx(scores, rel=1e-3)


def test_recomputes_sketch_for_reimported_snapshot(spark, store):
    roll_store = store.subfolder("roll")
    sketch_dir = store.subfolder("sketches").root
    for rows in ([voter("1"), voter("2", FEB)], [voter("2")]):
        with roll_store.change() as transaction:
            transaction.drop_parts("voter", [JAN])
            transaction.append_snapshots("voter", table(spark, "voter", rows))
        result_df = electorate.approx_distinct_voters(
            spark, roll_store.root, out=sketch_dir
        )
    assert to_multiset(
        result_df.filter("statewide"), "row_count", "voters"
    ) == to_multiset([(2, 1)])
