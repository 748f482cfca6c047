"""Split the voter roll by county. History is assigned to the voter's county, wherever it was recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from rollbook.functions.text import is_distinct_from
from rollbook.operators.keyed import null_safe_join, with_join_hint
from rollbook.operators.snapshots import VOTER_SNAPSHOT_KEY


def county_voters(voters: DataFrame, county: str) -> DataFrame:
    """Filter voter rows to one county."""
    return voters.filter(col("county_code") == county)


def county_history(history: DataFrame, voters: DataFrame, county: str) -> DataFrame:
    """Return history rows for voters registered in the county in the same snapshot."""
    voter_keys = county_voters(voters, county).select(VOTER_SNAPSHOT_KEY).distinct()
    return null_safe_join(
        history, with_join_hint(voter_keys), VOTER_SNAPSHOT_KEY, "left_semi"
    )


def prune_voters(voters: DataFrame, county: str) -> DataFrame:
    """Drop voters from other counties, keeping rows with a null county."""
    return voters.filter(col("county_code").isNull() | (col("county_code") == county))


def deletion_counts(before: DataFrame, after: DataFrame, table_name: str) -> DataFrame:
    """Count retained and deleted rows per snapshot and county."""
    key = ["extract_date", "county_code"]
    combined = before.select(*key, lit(False).alias("is_kept")).unionByName(
        after.select(*key, lit(True).alias("is_kept"))
    )
    retained_count = count_if("is_kept")
    counts = combined.groupBy(key).agg(
        retained_count.alias("kept"),
        (count_if(~col("is_kept")) - retained_count).alias("deleted"),
    )
    return counts.select(lit(table_name).alias("table_name"), "*")


def route_history(history: DataFrame, voters: DataFrame) -> DataFrame:
    """Return each history row in a snapshot once per ``extract_county`` its voter is registered in."""
    voter_counties = voters.select(
        "voter_id", col("county_code").alias("extract_county")
    ).distinct()
    return null_safe_join(history, voter_counties, ["voter_id"])


def extract_sizes(voters: DataFrame, history: DataFrame) -> DataFrame:
    """Return voter and history counts per county extract, including history recorded out of county."""
    voter_counts = voters.groupBy("county_code").agg(
        count("*").alias("voter_rows"), count_distinct("voter_id").alias("voters")
    )
    routed = route_history(history.groupBy("voter_id", "county_code").count(), voters)
    out_of_county_count = when(
        is_distinct_from("county_code", "extract_county"), col("count")
    )
    history_counts = routed.groupBy("extract_county").agg(
        F.sum("count").alias("history_rows"),
        F.sum(out_of_county_count).alias("history_elsewhere"),
    )
    history_counts = history_counts.withColumnRenamed("extract_county", "county_code")
    return voter_counts.join(history_counts, "county_code", "left").fillna(0)
