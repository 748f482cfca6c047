"""Evaluate the models against held-out outcomes."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import combinations, product
from string import ascii_uppercase

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col

from rollbook.jobs import learning
from rollbook.models import linkage, removal, segments, voting
from rollbook.sources.tables import read_roll
from tests.messy_roll import write_messy_roll
from tests.support import FEB, JAN, to_multiset, connect_duckdb, record, table, voter


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~labels).sum()
    )


def join_ground_truth(
    result_df, data_dir, truth_sql: str, key="voter_id"
) -> pd.DataFrame:
    actual_pdf = result_df.toPandas()
    expected_pdf = connect_duckdb(data_dir).sql(truth_sql).df()
    joined_pdf = actual_pdf.merge(expected_pdf, on=key, validate="1:1")
    assert len(joined_pdf) == len(actual_pdf) == len(expected_pdf)
    return joined_pdf


def test_turnout_model_outperforms_ballot_count_baseline(spark, data_dir, store):
    pdf = join_ground_truth(
        learning.turnout_propensity(spark, data_dir, out=store.root),
        data_dir,
        """SELECT voter_id, count(*) FILTER (election_date = '10/30/2018') > 0 AS truth,
            count(DISTINCT election_date) FILTER (extract_date = '2018-10-09') AS baseline
        FROM (SELECT DISTINCT voter_id FROM voter WHERE extract_date = '2018-10-09')
        LEFT JOIN (FROM voter_history WHERE history_code IN ('A', 'E', 'Y')) USING (voter_id)
        GROUP BY ALL""",
    )
    assert (pdf.voted == pdf.truth).all()
    assert roc_auc(pdf.score, pdf.truth) > roc_auc(pdf.baseline, pdf.truth)
    assert ((pdf.score - pdf.truth) ** 2).mean() < 0.9 * pdf.truth.var(ddof=0)
    metrics = dict(store.read("quality").collect())
    assert metrics["area_under_curve"] == pytest.approx(roc_auc(pdf.score, pdf.truth))
    assert metrics["baseline_area_under_curve"] == pytest.approx(
        roc_auc(pdf.baseline, pdf.truth)
    )
    assert LogisticRegressionModel.load(store.folders("model")[0]).numClasses == 2


def test_method_forecast_outperforms_constant_baseline(spark, data_dir):
    pdf = join_ground_truth(
        learning.voting_method_forecast(spark, data_dir),
        data_dir,
        """SELECT voter_id, if(min(code) = max(code), min(code), '') AS truth
        FROM (SELECT DISTINCT voter_id FROM voter WHERE extract_date = '2018-10-09')
        LEFT JOIN (SELECT voter_id, history_code AS code FROM voter_history
            WHERE code IN ('A', 'E', 'Y') AND election_date = '10/30/2018') USING (voter_id)
        GROUP BY ALL""",
    )
    assert (pdf.actual.fillna("") == pdf.truth).all()
    probs = pdf[["p_post", "p_early", "p_polls"]].to_numpy()
    assert (probs >= 0).all() and np.allclose(probs.sum(axis=1), 1, rtol=0, atol=1e-12)
    has_label = pdf.truth != ""
    one_hot = pd.get_dummies(pdf.truth[has_label]).to_numpy(float)
    assert ((probs[has_label] - one_hot) ** 2).mean() < 0.9 * one_hot.var(axis=0).mean()


def test_removal_risk_outperforms_inactive_flag_baseline(spark, data_dir):
    pdf = join_ground_truth(
        learning.removal_risk(spark, data_dir),
        data_dir,
        """SELECT voter_id, count(*) FILTER (extract_date = '2019-09-10') = 0 AS truth,
            count(*) FILTER (extract_date = '2019-06-11' AND voter_status = 'INA') > 0 AS baseline
        FROM voter GROUP BY ALL HAVING bool_or(extract_date = '2019-06-11')""",
    )
    assert (pdf.dropped == pdf.truth).all()
    tolerance = 0 if pdf.truth.sum() >= 500 else 0.05
    assert roc_auc(pdf.score, pdf.truth) > roc_auc(pdf.baseline, pdf.truth) - tolerance
    assert 0.5 < pdf.score.mean() / pdf.truth.mean() < 2


@pytest.mark.parametrize(
    "forecast",
    [voting.forecast_turnout, voting.forecast_method, removal.forecast_removal],
)
def test_scores_on_messy_data_ignore_future_rows_and_row_order(
    spark, tmp_path, forecast
):
    tables = read_roll(spark, write_messy_roll(tmp_path, seed=6))
    as_of = date(2019, 6, 11)
    target_date = date(2019, 7, 9)
    as_of_tables = [
        df.where(col("extract_date") <= as_of).repartition(3) for df in tables
    ]
    scores_df, as_of_scores_df = (
        forecast(*inputs, as_of, target_date)[1] for inputs in (tables, as_of_tables)
    )
    assert to_multiset(scores_df, *scores_df.columns[:2]) == to_multiset(
        as_of_scores_df, *scores_df.columns[:2]
    )
    assert all(0 <= row[1] <= 1 for row in scores_df.collect())


def test_precinct_segments_are_compact(spark, data_dir, store):
    pdf = join_ground_truth(
        learning.precinct_segments(spark, data_dir, out=store.root),
        data_dir,
        """WITH ballots AS (
            SELECT voter_id, history_code AS code
            FROM voter_history WHERE extract_date = '2019-09-10' AND election_date = '10/30/2018'
        )
        SELECT county_code, precinct, [
            count(*) FILTER (voter_status = 'INA'),
            count(*) FILTER (trim(mail_address1, ' ') <> ''),
            count(*) FILTER (voter_id IN (SELECT voter_id FROM ballots WHERE code ~ '[AEY]')),
            count(*) FILTER (voter_id IN (SELECT voter_id FROM ballots WHERE code = 'A'))
        ] AS counts
        FROM (SELECT DISTINCT ON (voter_id) * FROM voter
            WHERE extract_date = '2019-09-10' ORDER BY ALL NULLS FIRST)
        WHERE county_code || precinct IS NOT NULL GROUP BY ALL""",
        key=segments.PRECINCT_KEY,
    )
    features = pdf[segments.SHARE_COLUMNS].to_numpy()
    assert np.allclose(features * pdf[["voters"]].to_numpy(), np.stack(pdf.counts))
    centroids = pdf.groupby("segment")[segments.SHARE_COLUMNS].mean().to_numpy()
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == store.read("segment_centres").count() == 5
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert ((features - centroids[pdf.segment]) ** 2).mean() <= 0.7 * features.var(
        axis=0
    ).mean()


def test_linkage_finds_injected_duplicates_and_ignores_placeholder_matches(spark):
    # All records are synthetic. A third share a placeholder birth date and phone number.
    rng = random.Random(0)
    names = ["".join(rng.choices(ascii_uppercase, k=6)) for _ in range(500)]
    people = [
        {
            "name_last": rng.choice(names),
            "name_first": rng.choice(names),
            "name_middle": rng.choice(ascii_uppercase),
            "birth_date": f"{date(1930, 1, 1) + timedelta(rng.randrange(25_000)):%m/%d/%Y}",
            "res_address1": f"{n} {rng.choice(names)} ST",
            "day_phone_number": rng.choice([f"{n:07}", "", None]),
        }
        for n in range(3000)
    ]
    for person in people[2000:]:
        person.update(birth_date="01/01/1900", day_phone_number="9999999")
    rows = [voter(f"a{n}", **person) for n, person in enumerate(people)]
    for n, person in enumerate(people[:200]):
        edits = [
            {},
            {"name_last": rng.choice(names)},
            {"name_first": person["name_first"][1:]},
        ]
        rows.append(
            voter(
                f"b{n}",
                **{**person, "res_address1": f"{n} NEW RD", **rng.choice(edits)},
            )
        )
    scored_df, _ = linkage.link_records(
        table(spark, "voter", [*rows, rows[0], voter("")])
    )
    actual = set(
        to_multiset(scored_df.where("match_probability > 0.5"), *linkage.PAIR_KEY)
    )
    expected = {(f"a{n}", f"b{n}") for n in range(200)}
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_linkage_finds_pairs_despite_lower_id_with_same_surname_or_later_name_change(
    spark,
):
    shared_fields = {"birth_date": "02/03/1970", "name_last": "GARCIA"}
    rows = [
        voter("1", name_first="MARIA", **shared_fields),
        voter("2", name_first="JONATHAN", res_address1="1 ELM", **shared_fields),
        voter("3", name_first="JONATHON", res_address1="1 ELM", **shared_fields),
        voter("4", name_first="MARIA", **shared_fields),
        voter("4", FEB, name_first="MARY", name_last="LEE", birth_date="02/03/1970"),
    ]
    scored_df, _ = linkage.link_records(table(spark, "voter", rows))
    assert to_multiset(scored_df, *linkage.PAIR_KEY) == to_multiset(
        [("1", "4"), ("2", "3")]
    )


def test_linkage_pairs_on_contact_when_surname_and_another_field_differ(
    spark, monkeypatch
):
    # All people, emails and phone numbers are synthetic.
    monkeypatch.setattr(linkage, "SLICE_RECORDS", 5)
    changes = [{"name_first": "ANNE"}, {"birth_date": ""}, {"birth_date": "12/12/1912"}]
    rows, expected = [], []
    for n, (change, contact_col) in enumerate(
        product(changes, ["email", "day_phone_number"])
    ):
        value = f"ann{n}@example.org" if contact_col == "email" else f"555010{n}"
        person = {
            "name_first": "ANNA",
            "birth_date": f"02/03/197{n}",
            contact_col: value,
        }
        rows.append(voter(f"a{n}", name_last=f"OLD{n}{n}", **person))
        rows.append(voter(f"b{n}", name_last=f"NEW{n}{n}", **{**person, **change}))
        expected.append((f"a{n}", f"b{n}"))
    shared_email_ids = [f"c{n:02}" for n in range(12)]
    rows += [
        voter(n, name_last=n, name_first="BOB", email="bob@example.org")
        for n in shared_email_ids
    ]
    placeholder_contacts = {"email": " None@example.org", "day_phone_number": "0000000"}
    for last, first, year in [
        ("LEE", "EVE", 1950),
        ("STONE", "EVE", 1960),
        ("KIM", "MAX", 1960),
    ]:
        person = {"name_last": last, "name_first": first, "birth_date": f"01/01/{year}"}
        rows.append(voter(last, **person, **placeholder_contacts))
    scored_df, _ = linkage.link_records(table(spark, "voter", rows))
    assert to_multiset(scored_df, *linkage.PAIR_KEY) == to_multiset(
        [*expected, *combinations(shared_email_ids, 2)]
    )


def test_linkage_scores_all_candidate_pairs_in_each_block(spark, monkeypatch):
    monkeypatch.setattr(linkage, "SLICE_RECORDS", 2)
    rng = random.Random(1)
    choices = {
        "name_last": ["LEE", "LEA", "STONE"],
        "name_first": ["ANN", "ANNE", "BOB"],
        "name_middle": ["A", "B", None],
        "birth_date": ["01/02/1970", "03/04/1980", None],
        "email": ["a@example.org", "b@example.org", None],
    }
    people = {
        f"{n:02}": {k: rng.choice(v) for k, v in choices.items()} for n in range(60)
    }

    def is_candidate(a, b):
        exact_matches = {name for name in a if a[name] and a[name] == b[name]}
        fuzzy_matches = {
            name
            for name in a
            if {a[name], b[name]} in ({"LEE", "LEA"}, {"ANN", "ANNE"})
        }
        is_variant = len(fuzzy_matches) == 1 and exact_matches | fuzzy_matches >= {
            "birth_date",
            "name_last",
            "name_first",
        }
        return is_variant or any(
            exact_matches >= set(rule) for rule in linkage.BLOCKING_RULES
        )

    expected = [
        (a, b) for a, b in combinations(people, 2) if is_candidate(people[a], people[b])
    ]
    scored_df, _ = linkage.link_records(
        table(spark, "voter", [voter(n, **people[n]) for n in people])
    )
    assert to_multiset(scored_df, *linkage.PAIR_KEY) == to_multiset(expected)


def test_single_ballot_election_counts_as_voting_opportunity_in_its_county(spark):
    voter_rows = [voter(str(n), county_code=("MAN", "LEE")[n % 2]) for n in range(400)]
    history_rows = [
        record(str(n), election_date, county=("MAN", "LEE")[n % 2], kind=election_type)
        for n in range(300)
        for election_date, election_type in (
            ("03/01/2016", "PRI"),
            ("11/08/2016", "GEN"),
        )
    ]
    history_df = table(
        spark, "voter_history", [*history_rows, record("0", "05/01/2018", kind="OTH")]
    )
    _, scored_df = voting.forecast_turnout(
        table(spark, "voter", voter_rows), history_df, JAN, FEB
    )
    scores = dict(scored_df.select("voter_id", "score").collect())
    assert scores["2"] < scores["1"] == scores["3"]
