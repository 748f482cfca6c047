"""Cluster precincts into segments with k-means."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, count, count_if, lit, trim

from rollbook.analytics.turnout import is_counted
from rollbook.frames import create_arrow_dataframe
from rollbook.operators.snapshots import get_latest_date, deduplicate_voters, snapshot
from rollbook.storage.scratch import checkpoint

PRECINCT_KEY = ["county_code", "precinct"]
SHARE_COLUMNS = ["inactive", "mailed", "voted", "postal"]


def precinct_shares(
    voters: DataFrame, history: DataFrame, election_day: date
) -> DataFrame:
    """Compute clustering features for each precinct in the latest snapshot.

    These are the shares of voters who are inactive, have a mailing address, voted and voted by mail.
    """
    latest_date = get_latest_date(voters)
    current_voters = deduplicate_voters(
        snapshot(voters, latest_date), [*PRECINCT_KEY, "voter_status", "mail_address1"]
    )
    ballots = (
        snapshot(history, latest_date)
        .filter((col("election_date") == f"{election_day:%m/%d/%Y}") & is_counted())
        .groupBy("voter_id")
        .agg(bool_or(col("history_code") == "A").alias("by_post"))
    )
    conditions = [
        col("voter_status") == "INA",
        trim("mail_address1") != "",
        col("by_post").isNotNull(),
        col("by_post"),
    ]
    shares = [
        (count_if(condition) / count("*")).alias(name)
        for condition, name in zip(conditions, SHARE_COLUMNS)
    ]
    joined = current_voters.dropna(subset=PRECINCT_KEY).join(
        ballots, "voter_id", "left"
    )
    return joined.groupBy(PRECINCT_KEY).agg(count("*").alias("voters"), *shares)


def segment_precincts(
    shares: DataFrame, num_clusters: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the precincts with their assigned ``segment``, and the centroid of each segment."""
    points = checkpoint(shares.sortWithinPartitions(PRECINCT_KEY))
    if points.isEmpty():
        assignments = points.withColumn("segment", lit(0))
        centroids = []
    else:
        points = points.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=100, predictionCol="segment"
        ).fit(points)
        assignments = model.transform(points).drop("features")
        centroids = [
            (n, *centroid.tolist()) for n, centroid in enumerate(model.clusterCenters())
        ]
    schema = ", ".join(["segment int", *(f"{name} double" for name in SHARE_COLUMNS)])
    return assignments, create_arrow_dataframe(shares.sparkSession, centroids, schema)
