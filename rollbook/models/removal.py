"""Forecast which voters will be removed from the voter roll.

The model estimates the probability of removal between consecutive snapshots, then compounds it over
the monthly deliveries up to the horizon. Only ids that never reappear are labelled as removed, so a
county file that is missing for a month is not mistaken for a purge.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, floor, greatest, lit, when

from rollbook.analytics.turnout import is_counted
from rollbook.functions.dates import completed_years, record_date
from rollbook.models.classifier import SCORE_DIGITS, Classifier
from rollbook.operators.snapshots import VOTER_SNAPSHOT_KEY, snapshot

DAYS_PER_DELIVERY = 30.4
FEATURES = [
    "inactive",
    "youth",
    "elderly",
    "no_ballots",
    "inactive_no_ballots",
    "inactive_elderly",
]


def _build_features(voters: DataFrame, history: DataFrame) -> DataFrame:
    """Build one feature row per voter id and snapshot, using only data from that snapshot."""
    voter_attributes = voters.groupBy(VOTER_SNAPSHOT_KEY).agg(
        bool_or(col("voter_status").eqNullSafe("INA")).alias("inactive"),
        F.min(record_date("birth_date")).alias("born"),
    )
    ballot_counts = history.filter(is_counted()).groupBy(VOTER_SNAPSHOT_KEY).count()
    raw_age = completed_years("born", "extract_date")
    age = when(raw_age.between(16, 110), raw_age).otherwise(50)
    no_ballots = col("count").isNull()
    return voter_attributes.join(ballot_counts, VOTER_SNAPSHOT_KEY, "left").withColumns(
        {
            "youth": greatest(7 - floor(age / 10), lit(0)),
            "elderly": age >= 80,
            "no_ballots": no_ballots,
            "inactive_no_ballots": col("inactive") & no_ballots,
            "inactive_elderly": col("inactive") & (age >= 80),
        }
    )


def forecast_removal(
    voters: DataFrame, history: DataFrame, as_of: date, horizon: date
) -> tuple[Classifier, DataFrame]:
    """Return the model and each voter id's ``score``, ``dropped`` outcome and ``baseline`` flag."""
    within_cutoff = col("extract_date") <= as_of
    last_seen = F.max("extract_date").over(Window.partitionBy("voter_id"))
    train_df = (
        _build_features(voters.filter(within_cutoff), history.filter(within_cutoff))
        .withColumn("label", col("extract_date") == last_seen)
        .filter(col("extract_date") < as_of)
    )
    classifier = Classifier.fit(train_df, FEATURES)
    num_deliveries = max(1, round((horizon - as_of).days / DAYS_PER_DELIVERY))
    predictions = classifier.predict(
        _build_features(snapshot(voters, as_of), snapshot(history, as_of))
    )
    horizon_voters = (
        snapshot(voters, horizon)
        .select("voter_id", lit(True).alias("stayed"))
        .distinct()
    )
    return classifier, predictions.join(horizon_voters, "voter_id", "left").select(
        "voter_id",
        F.round(1 - col("chances")[0] ** num_deliveries, SCORE_DIGITS).alias("score"),
        col("stayed").isNull().alias("dropped"),
        col("inactive").cast("int").alias("baseline"),
    )
