"""Compare snapshots to identify new voters, existing voters and county changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollbook.operators.keyed import null_safe_join, with_join_hint


def new_voters(snapshot: DataFrame, existing: DataFrame) -> DataFrame:
    """Return snapshot rows whose voter ID is not in ``existing``."""
    return null_safe_join(
        snapshot, existing.select("voter_id").distinct(), ["voter_id"], "left_anti"
    )


def existing_voters(snapshot: DataFrame, existing: DataFrame) -> DataFrame:
    """Return snapshot rows whose voter ID is in ``existing``."""
    return null_safe_join(
        snapshot, existing.select("voter_id").distinct(), ["voter_id"], "left_semi"
    )


def flag_new_voters(voters: DataFrame) -> DataFrame:
    """Add an ``is_new`` flag that is true when the voter ID appears in no earlier snapshot."""
    first_seen = voters.groupBy("voter_id").agg(
        F.min("extract_date").alias("first_seen")
    )
    joined = null_safe_join(voters, first_seen, ["voter_id"])
    is_new = col("extract_date") == col("first_seen")
    return joined.withColumn("is_new", is_new).drop("first_seen")


def snapshot_diff(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return current rows whose previous county is missing or different, with the previous values.

    Counties are compared on distinct (ID, county) pairs and names are joined back afterwards, so
    rows with duplicate IDs only fan out for pairs that belong in the result.
    """
    current_rows = current.select("voter_id", "county_code", "name_last")
    prev_rows = previous.select(
        "voter_id",
        col("name_last").alias("prev_name_last"),
        col("county_code").alias("prev_county_code"),
    )
    prev_county = col("prev_county_code")
    county_pairs = null_safe_join(
        current_rows.drop("name_last").distinct(),
        prev_rows.drop("prev_name_last").distinct(),
        ["voter_id"],
        "left",
    )
    changes = with_join_hint(
        county_pairs.filter(prev_county.isNull() | (prev_county != col("county_code")))
    )
    prev_key = ["voter_id", "prev_county_code"]
    current_changed = null_safe_join(current_rows, changes, ["voter_id", "county_code"])
    prev_changed = null_safe_join(prev_rows, changes, prev_key, "left_semi")
    return null_safe_join(current_changed, prev_changed, prev_key, "left").select(
        *current_rows.columns, "prev_name_last", "prev_county_code"
    )
