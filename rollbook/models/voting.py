"""Forecast whether and how each voter will vote in an upcoming general election.

The models are trained on the most recent general elections, using voting history from before each
election day. Features for the target election are computed the same way. Data dated after the
``as_of`` snapshot is excluded from the models to prevent leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_union,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    floor,
    greatest,
    least,
    lit,
    size,
    var_pop,
    when,
    year,
    zeroifnull,
)

from rollbook.analytics.turnout import is_counted, with_election_day
from rollbook.functions.dates import completed_years, record_date
from rollbook.functions.text import is_stated
from rollbook.layouts import COUNTED_CODES
from rollbook.models.classifier import SCORE_DIGITS, Classifier
from rollbook.operators.keyed import null_safe_join, with_join_hint
from rollbook.operators.snapshots import date_array, snapshot
from rollbook.storage.scratch import stage

METHOD_PROBABILITY_COLUMNS = dict(zip(COUNTED_CODES, ["p_post", "p_early", "p_polls"]))

# General elections are held every two years. Training data comes from the most recent cycles.
CYCLE_DAYS = 730.5
TRAINING_ELECTIONS = 2

# Ages outside this range come from placeholder birth dates and are imputed with the default age.
PLAUSIBLE_AGES = (16, 105)
DEFAULT_AGE = 45

# Smoothing term added to a voter's eligible election count to down-weight short histories.
PRIOR_ELECTION_COUNT = 3


class Election(NamedTuple):
    """An election's date, type and ballot count."""

    day: date
    is_general: bool
    ballots: int


def _past_elections(ballots: DataFrame) -> list[Election]:
    """Return the elections in the ballot history, oldest first, with at most one per date."""
    is_general = 2 * count_if(col("election_type") == "GEN") > count("*")
    ballot_counts = ballots.groupBy("election_date").agg(
        is_general.alias("is_general"), count("*").alias("cast")
    )
    election_rows = (
        with_election_day(ballot_counts)
        .select("election_day", "is_general", "cast")
        .collect()
    )
    return sorted(Election(*row) for row in election_rows)


def _select_training_dates(
    elections: Sequence[Election], election_day: date, num_cycles: int
) -> list[date]:
    """Return the date of the largest general election in each of the last ``num_cycles`` cycles with one."""
    date_by_cycle: dict[int, date] = {}
    for election in sorted(elections, key=lambda election: election.ballots):
        cycle = round((election_day - election.day).days / CYCLE_DAYS)
        if election.is_general and cycle > 0:
            date_by_cycle[cycle] = election.day
    return [date_by_cycle[cycle] for cycle in sorted(date_by_cycle)[:num_cycles]]


def _voting_records(voters: DataFrame, ballots: DataFrame) -> DataFrame:
    """Build one row per voter ID with ballot dates by history code.

    ``since`` is the date the voter became eligible. ``held`` contains the dates of all elections
    recorded by the voter's county, regardless of size.
    """
    profiles = voters.groupBy("voter_id").agg(
        F.min("county_code").alias("county_code"),
        F.min(record_date("birth_date")).alias("born"),
        F.min(record_date("registration_date")).alias("registered"),
        bool_or(col("voter_status").eqNullSafe("INA")).alias("inactive"),
        bool_or(is_stated("mail_address1")).alias("has_mail"),
    )
    date_aggregates = [
        collect_set(when(col("history_code") == code, col("election_day"))).alias(code)
        for code in METHOD_PROBABILITY_COLUMNS
    ]
    ballot_dates = with_election_day(ballots).groupBy("voter_id").agg(*date_aggregates)
    county_elections = with_election_day(
        ballots.select("county_code", "election_date").distinct()
    )
    county_dates = county_elections.groupBy("county_code").agg(
        collect_set("election_day").alias("held")
    )
    profiles = profiles.join(ballot_dates, "voter_id", "left")
    return (
        null_safe_join(profiles, with_join_hint(county_dates), ["county_code"], "left")
        .withColumns(
            {
                name: coalesce(name, date_array([]))
                for name in (*METHOD_PROBABILITY_COLUMNS, "held")
            }
        )
        .withColumn("voted_on", array_distinct(concat(*METHOD_PROBABILITY_COLUMNS)))
        .withColumn("since", least("registered", array_min("voted_on")))
    )


def _was_eligible(day: Column) -> Column:
    return col("since").isNull() | (col("since") <= day)


def _expand_by_election(
    records: DataFrame, election_dates: Sequence[date]
) -> DataFrame:
    """Explode records to one row per election ``day``, adding ``age`` on that date in decades."""
    years = completed_years("born", "day")
    age = when(years.between(*PLAUSIBLE_AGES), years).otherwise(DEFAULT_AGE)
    exploded = records.withColumn("day", explode(date_array(election_dates)))
    return exploded.withColumn("age", floor(age / 10))


def _turnout_features(elections: Sequence[Election]) -> dict[str, Column]:
    """Build turnout features, including smoothed voted and missed rates for prior general and other elections."""
    day = col("day")

    def prior_eligible_dates(is_general: bool) -> Column:
        dates_of_type = date_array(
            [
                election.day
                for election in elections
                if election.is_general == is_general
            ]
        )
        held_dates = array_intersect(dates_of_type, array_union("held", "voted_on"))
        return F.filter(
            held_dates, lambda held_date: (held_date < day) & _was_eligible(held_date)
        )

    dates_by_type = {
        "generals": prior_eligible_dates(True),
        "others": prior_eligible_dates(False),
    }
    smoothed_total = sum(map(size, dates_by_type.values())) + PRIOR_ELECTION_COUNT
    features = {
        "newcomer": ~_was_eligible(date_sub(day, 365)),
        "presidential": year(day) % 4 == 0,
    }
    for election_type, dates in dates_by_type.items():
        features[f"{election_type}_used"] = (
            size(array_intersect(dates, "voted_on")) / smoothed_total
        )
        features[f"{election_type}_missed"] = (
            size(array_except(dates, "voted_on")) / smoothed_total
        )
    return features


def _method_features() -> dict[str, Column]:
    """Build features for each voting method: its share of prior ballots and whether it was used last."""
    prior_dates = {
        code: F.filter(code, lambda day: day < col("day"))
        for code in METHOD_PROBABILITY_COLUMNS
    }
    all_prior_dates = concat(*prior_dates.values())
    features = {}
    for code, dates in prior_dates.items():
        is_latest_method = array_contains(dates, array_max(all_prior_dates))
        features[f"share_{code}"] = size(dates) / (size(all_prior_dates) + 1)
        features[f"last_{code}"] = coalesce(is_latest_method, lit(False))
    return features


def _build_train_and_predict_sets(
    voters: DataFrame,
    history: DataFrame,
    as_of: date,
    election_day: date,
    training_elections: int,
) -> tuple[list[Election], DataFrame, DataFrame]:
    """Return past elections, training rows for recent general elections, and prediction rows."""
    ballots = history.filter((col("extract_date") <= as_of) & is_counted())
    elections = [
        election
        for election in _past_elections(ballots)
        if election.day < min(as_of, election_day)
    ]
    training_dates = _select_training_dates(elections, election_day, training_elections)
    records = stage(_voting_records(snapshot(voters, as_of), ballots))
    train_df = _expand_by_election(records, training_dates).filter(
        _was_eligible(col("day"))
    )
    return elections, train_df, _expand_by_election(records, [election_day])


def _outcomes(history: DataFrame, election_day: date) -> DataFrame:
    """Return each voter ID's counted ballot codes for one election, across all snapshots."""
    ballots = history.filter(
        (col("election_date") == f"{election_day:%m/%d/%Y}") & is_counted()
    )
    return ballots.groupBy("voter_id").agg(collect_set("history_code").alias("codes"))


def forecast_turnout(
    voters: DataFrame,
    history: DataFrame,
    as_of: date,
    election_day: date,
    training_elections: int = TRAINING_ELECTIONS,
) -> tuple[Classifier, DataFrame]:
    """Return the fitted model and each voter's ``score``, ``voted`` flag and ``baseline`` ballot count."""
    elections, train_df, predict_df = _build_train_and_predict_sets(
        voters, history, as_of, election_day, training_elections
    )
    features = _turnout_features(elections)
    labeled_df = train_df.withColumns(
        {**features, "label": array_contains("voted_on", col("day"))}
    )
    classifier = Classifier.fit(labeled_df, [*features, "age", "inactive"])
    predict_df = predict_df.withColumns(features)
    scored = classifier.predict(predict_df).join(
        _outcomes(history, election_day), "voter_id", "left"
    )
    ballots_by_voter = snapshot(history, as_of).filter(is_counted()).groupBy("voter_id")
    baselines = ballots_by_voter.agg(count_distinct("election_date").alias("baseline"))
    return classifier, scored.join(baselines, "voter_id", "left").select(
        "voter_id",
        F.round(col("chances")[1], SCORE_DIGITS).alias("score"),
        col("codes").isNotNull().alias("voted"),
        zeroifnull("baseline").alias("baseline"),
    )


def forecast_method(
    voters: DataFrame,
    history: DataFrame,
    as_of: date,
    election_day: date,
    training_elections: int = TRAINING_ELECTIONS,
) -> tuple[Classifier, DataFrame]:
    """Return the fitted model and each voter's method probabilities and ``actual`` method, if unambiguous."""
    _, train_df, predict_df = _build_train_and_predict_sets(
        voters, history, as_of, election_day, training_elections
    )
    features = _method_features()
    labels = [
        when(array_contains(code, col("day")), i)
        for i, code in enumerate(METHOD_PROBABILITY_COLUMNS)
    ]
    labeled_df = train_df.withColumns({**features, "label": coalesce(*labels)}).dropna(
        subset="label"
    )
    classifier = Classifier.fit(
        labeled_df,
        [*features, "age", "has_mail"],
        classes=len(METHOD_PROBABILITY_COLUMNS),
    )
    predict_df = predict_df.withColumns(features)
    p_post, p_early = (F.round(col("chances")[i], SCORE_DIGITS) for i in (0, 1))
    p_polls = greatest(F.round(1 - p_post - p_early, SCORE_DIGITS), lit(0.0))
    scored = classifier.predict(predict_df).join(
        _outcomes(history, election_day), "voter_id", "left"
    )
    return classifier, scored.select(
        "voter_id",
        *[
            prob.alias(name)
            for prob, name in zip(
                (p_post, p_early, p_polls), METHOD_PROBABILITY_COLUMNS.values()
            )
        ],
        when(size("codes") == 1, col("codes")[0]).alias("actual"),
    )


def method_quality(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the squared error (Brier score) of the forecasts and of the best constant baseline."""
    one_hot = {
        name: (col("actual") == code).cast("double")
        for code, name in METHOD_PROBABILITY_COLUMNS.items()
    }
    errors = forecasts.agg(
        avg(sum((col(name) - label) ** 2 for name, label in one_hot.items())).alias(
            "squared_error"
        ),
        sum(var_pop(label) for label in one_hot.values()).alias(
            "constant_squared_error"
        ),
    )
    return errors.first().asDict()
