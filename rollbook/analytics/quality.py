"""Data quality checks on loaded snapshots: keys, fields, codes, county files and districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    map_from_arrays,
    max_by,
    median,
    posexplode,
    trim,
    when,
)

from rollbook.layouts import DISTRICTS, HISTORY, VOTER
from rollbook.operators.keyed import broadcast_if_small, null_safe_join
from rollbook.operators.snapshots import (
    VOTER_SNAPSHOT_KEY,
    date_array,
    get_current_roll,
    snapshot_dates,
    split_possible_duplicates,
)
from rollbook.sources.codes import HISTORY_LABELS, VOTER_LABELS, code_table

# A county load is flagged "short" below this fraction of its median voter count, and "doubled" at
# or above this many rows per id.
MIN_LOAD_RATIO = 0.5
DOUBLE_LOAD_ROWS_PER_ID = 1.5


def key_violations(voters: DataFrame) -> DataFrame:
    """Find ids with multiple rows in a snapshot; ``distinct_rows`` is 1 for exact duplicates."""
    _, possible_duplicates = split_possible_duplicates(voters)
    return (
        possible_duplicates.groupBy(VOTER.columns)
        .count()
        .groupBy("extract_date", "voter_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            count_distinct("county_code").alias("counties"),
        )
        .filter(col("row_count") > 1)
    )


def field_quality_profile(voters: DataFrame) -> DataFrame:
    """Profile missing, padded and over-length values per field and snapshot.

    Values are pre-aggregated so that each distinct value is checked only once.
    """
    value = col("value")
    field_index = col("place")
    trimmed = trim(value)
    checks = {
        "row_count": lit(True),
        "null_values": value.isNull(),
        "empty_values": value == "",
        "space_values": (value != "") & (trimmed == ""),
        "padded_values": (trimmed != "") & (trimmed != value),
        "over_width": length(value)
        > lit([field.width for field in VOTER.fields])[field_index],
    }
    metrics = [
        *[
            F.sum(when(cond, col("count")).otherwise(0)).alias(n)
            for n, cond in checks.items()
        ],
        F.max(length(value)).alias("max_length"),
        count(value).alias("distinct_values"),
    ]
    return (
        voters.select(
            "extract_date", posexplode(array(*VOTER.names)).alias("place", "value")
        )
        .groupBy("extract_date", "place", "value")
        .count()
        .groupBy("extract_date", "place")
        .agg(*metrics)
        .withColumn("place", lit(VOTER.names)[field_index])
        .withColumnRenamed("place", "field_name")
    )


def unknown_codes(
    voters: DataFrame, history: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Report code values missing from the lookup, including nulls, by table and field."""

    def unpivot_codes(df: DataFrame, table: str, fields: list[str]) -> DataFrame:
        unpivoted = df.unpivot(VOTER_SNAPSHOT_KEY, fields, "field_name", "code")
        return unpivoted.withColumn("table_name", lit(table))

    return (
        unpivot_codes(voters, VOTER.table, list(VOTER_LABELS))
        .unionByName(unpivot_codes(history, HISTORY.table, list(HISTORY_LABELS)))
        .join(broadcast_if_small(lookup), ["field_name", "code"], "left_anti")
        .groupBy("table_name", "field_name", "code")
        .agg(
            count("*").alias("row_count"),
            count_distinct("voter_id").alias("voters"),
            F.min("extract_date").alias("first_seen"),
            F.max("extract_date").alias("last_seen"),
        )
    )


def county_load_check(
    voters: DataFrame, history: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Classify each expected county load per snapshot from its counts and median voter count."""
    keys = ["extract_date", "county_code"]
    all_dates = explode(date_array(snapshot_dates(voters, history))).alias(
        "extract_date"
    )
    expected_loads = code_table(lookup, "county_code").select(all_dates, "county_code")
    voter_counts = voters.groupBy(keys).agg(
        count("*").alias("voter_rows"), count_distinct("voter_id").alias("voters")
    )
    history_counts = history.groupBy(keys).agg(count("*").alias("history_rows"))
    load_status = (
        when(col("voter_rows") == 0, "missing")
        .when(col("voters") < MIN_LOAD_RATIO * col("usual_voters"), "short")
        .when(col("voter_rows") >= DOUBLE_LOAD_ROWS_PER_ID * col("voters"), "doubled")
        .when(col("history_rows") == 0, "no_history")
        .otherwise("ok")
    )
    return (
        expected_loads.join(voter_counts, keys, "left")
        .join(history_counts, keys, "left")
        .fillna(0)
        .withColumn(
            "usual_voters", median("voters").over(Window.partitionBy("county_code"))
        )
        .withColumn("verdict", load_status)
    )


def district_mismatches(voters: DataFrame) -> DataFrame:
    """Find current voters whose district differs from the strict majority in their precinct split.

    Majorities are computed over the few distinct assignments per split, so voter rows are joined
    only to the mismatched assignments.
    """
    split_keys = ["county_code", "precinct", "precinct_split"]
    group_keys = [*split_keys, "district_type"]
    assignment_keys = [*split_keys, "districts"]
    roll = (
        get_current_roll(voters, [*split_keys, *DISTRICTS])
        .filter(" AND ".join(f"{name} != ''" for name in split_keys))
        .select("voter_id", *split_keys, array(*DISTRICTS).alias("districts"))
    )
    exploded_districts = explode(map_from_arrays(lit(DISTRICTS), "districts"))
    counts = (
        roll.groupBy(assignment_keys)
        .count()
        .select("*", exploded_districts.alias("district_type", "district"))
        .filter(col("district") != "")
    )
    majorities = (
        counts.groupBy(*group_keys, "district")
        .agg(F.sum("count").alias("voters"))
        .groupBy(group_keys)
        .agg(
            max_by("district", "voters").alias("expected_district"),
            F.max("voters").alias("agreeing"),
            F.sum("voters").alias("split_voters"),
        )
        .filter("2 * agreeing > split_voters")
    )
    mismatches = null_safe_join(counts, majorities, group_keys).filter(
        "district != expected_district"
    )
    return null_safe_join(roll, mismatches, assignment_keys).select(
        "voter_id",
        "district_type",
        *split_keys,
        "district",
        "expected_district",
        "split_voters",
    )


def orphan_history(voters: DataFrame, history: DataFrame) -> DataFrame:
    """Find ids with history but no voter row in a snapshot, with last and next listed dates."""
    combined = voters.select(
        *VOTER_SNAPSHOT_KEY, lit(True).alias("is_listing")
    ).unionByName(history.select(*VOTER_SNAPSHOT_KEY, lit(False).alias("is_listing")))
    voter_snapshots = combined.groupBy("extract_date", "voter_id").agg(
        count_if(~col("is_listing")).alias("history_rows"),
        bool_or("is_listing").alias("is_listed"),
    )
    listed_date = when(col("is_listed"), col("extract_date"))
    voter_window = Window.partitionBy("voter_id")
    nearest_dates = {
        "last_listed": F.max(listed_date).over(voter_window.orderBy("extract_date")),
        "next_listed": F.min(listed_date).over(
            voter_window.orderBy("extract_date").rowsBetween(
                0, Window.unboundedFollowing
            )
        ),
    }
    is_listed_before, is_listed_after = (
        col(name).isNotNull() for name in nearest_dates
    )
    orphan_kind = (
        when(is_listed_before & is_listed_after, "gap")
        .when(is_listed_before, "former")
        .when(is_listed_after, "early")
        .otherwise("unknown")
    )
    orphans = voter_snapshots.withColumns(nearest_dates).filter(~col("is_listed"))
    return orphans.drop("is_listed").withColumn("kind", orphan_kind)
