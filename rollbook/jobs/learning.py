"""Jobs that train a model, publish it with its output, and return the output."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.models import linkage, removal, segments, voting
from rollbook.models.classifier import binary_quality
from rollbook.plans.forecasts import publish_forecast
from rollbook.sources.tables import read_roll, read_table
from rollbook.storage.store import Store

DEFAULT_ELECTION = date(2018, 10, 30)
DEFAULT_ELECTION_ROLL = date(2018, 10, 9)


def turnout_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_ELECTION_ROLL,
    election_day: date = DEFAULT_ELECTION,
    training_elections: int = voting.TRAINING_ELECTIONS,
    out: str | None = None,
) -> DataFrame:
    """Predict each voter's turnout probability for a general election, training on past ones."""
    roll = read_roll(spark, data_dir)
    classifier, scores = voting.forecast_turnout(
        *roll, as_of, election_day, training_elections
    )
    evaluate = partial(binary_quality, outcome="voted")
    return publish_forecast(Store(spark, out), classifier, scores, evaluate).drop(
        "baseline"
    )


def voting_method_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_ELECTION_ROLL,
    election_day: date = DEFAULT_ELECTION,
    training_elections: int = voting.TRAINING_ELECTIONS,
    out: str | None = None,
) -> DataFrame:
    """Predict each voter's voting method: by mail, early or on election day."""
    roll = read_roll(spark, data_dir)
    classifier, scores = voting.forecast_method(
        *roll, as_of, election_day, training_elections
    )
    return publish_forecast(
        Store(spark, out), classifier, scores, voting.method_quality
    )


def removal_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = date(2019, 6, 11),
    horizon: date = date(2019, 9, 10),
    out: str | None = None,
) -> DataFrame:
    """Predict which voters risk removal, so they can be asked to confirm their registration."""
    classifier, scores = removal.forecast_removal(
        *read_roll(spark, data_dir), as_of, horizon
    )
    evaluate = partial(binary_quality, outcome="dropped")
    return publish_forecast(Store(spark, out), classifier, scores, evaluate).drop(
        "baseline"
    )


def precinct_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    election_day: date = DEFAULT_ELECTION,
    kinds: int = 5,
    seed: int = 1,
    out: str | None = None,
) -> DataFrame:
    """Cluster precincts by inactivity, use of mailing addresses and voting habits."""
    shares = segments.precinct_shares(*read_roll(spark, data_dir), election_day)
    precincts, centroids = segments.segment_precincts(shares, kinds, seed)
    Store(spark, out).publish("segment_centres", centroids.coalesce(1))
    return precincts


def learned_record_linkage(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Fit linkage weights for name, birth date, address and contact fields, and score ID pairs."""
    scored_pairs, weights = linkage.link_records(read_table(spark, data_dir, "voter"))
    store = Store(spark, out)
    with store.change() as txn:
        txn.replace("linkage_weights", weights.coalesce(1))
        txn.replace("linked_pairs", scored_pairs)
    return store.read("linked_pairs")
