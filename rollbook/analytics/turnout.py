"""Turnout and voting method analytics, and changes to the voting history across snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from rollbook.functions.dates import record_date
from rollbook.layouts import COUNTED_CODES
from rollbook.operators.keyed import null_safe_join
from rollbook.operators.merge import (
    VOTER_ELECTION_KEY,
    get_latest_history,
    get_latest_rows_per_key,
)
from rollbook.operators.snapshots import (
    date_array,
    get_latest_snapshot,
    deduplicate_voters,
    get_current_roll,
    with_previous,
)
from rollbook.sources.codes import decode_codes
from rollbook.storage.scratch import stage


def with_election_day(history: DataFrame) -> DataFrame:
    """Parse ``election_date`` into ``election_day`` and drop records with an invalid date."""
    parsed = history.withColumn("election_day", record_date("election_date"))
    return parsed.filter(col("election_day").isNotNull())


def is_counted() -> Column:
    """Return a predicate that matches history records for counted ballots."""
    return col("history_code").isin(COUNTED_CODES)


def counted_ballots(history: DataFrame) -> DataFrame:
    """Return the distinct counted-ballot records from the master history merged by election."""
    return with_election_day(get_latest_history(history).filter(is_counted()))


def _concat_distinct_codes() -> Column:
    """Aggregate a group's distinct history codes into a sorted, comma-separated string."""
    return array_join(sort_array(collect_set("history_code")), ",")


def ballots_with_precinct(voters: DataFrame, history: DataFrame) -> DataFrame:
    """Join each master history record to the voter's registration as of election day.

    Each snapshot row is valid until the voter's next snapshot, and the first row also covers all
    earlier dates. The as-of join on voter ID therefore matches exactly one row for a known voter.
    """
    voter_window = Window.partitionBy("voter_id").orderBy("extract_date")
    intervals = deduplicate_voters(
        voters, ["county_code", "precinct", "party_affiliation"]
    ).select(
        col("voter_id").alias("roll_id"),
        col("extract_date").alias("roll_date"),
        col("county_code").alias("roll_county"),
        "precinct",
        "party_affiliation",
        lag("extract_date").over(voter_window).isNull().alias("is_first"),
        lead("extract_date").over(voter_window).alias("until"),
    )
    records = with_election_day(
        get_latest_rows_per_key(history, VOTER_ELECTION_KEY)
    ).select("voter_id", "election_day", "election_type", "history_code")
    day = col("election_day")
    roll_date = col("roll_date")
    valid_to = col("until")
    join_conditions = [
        col("voter_id").eqNullSafe(col("roll_id")),
        col("is_first") | (roll_date <= day),
        valid_to.isNull() | (day < valid_to),
    ]
    basis = (
        when(roll_date <= day, "before")
        .when(roll_date > day, "after")
        .otherwise("none")
    )
    return records.join(intervals, join_conditions, "left").select(
        *records.columns,
        basis.alias("basis"),
        "roll_date",
        "roll_county",
        "precinct",
        "party_affiliation",
    )


def precinct_turnout(voters: DataFrame, history: DataFrame) -> DataFrame:
    """Compute turnout per election and precinct among current voters registered by election day.

    Voters are pre-aggregated by their first eligible election, so only the counts are exploded
    across later elections. This collects the distinct election dates to the driver.
    """
    days = with_election_day(history.select("election_date").distinct()).select(
        "election_day"
    )
    elections = date_array(sorted(day for (day,) in days.collect()))
    precinct_keys = ["county_code", "precinct"]
    group_keys = ["election_day", *precinct_keys]
    roll = (
        get_current_roll(voters, [*precinct_keys, "registration_date"])
        .withColumn("registered", record_date("registration_date"))
        .select("voter_id", *precinct_keys, "registered")
    )
    first_eligible_day = array_min(
        F.filter(elections, lambda day: day >= col("registered"))
    )
    eligible = (
        roll.groupBy(*precinct_keys, "registered")
        .count()
        .groupBy(*precinct_keys, first_eligible_day.alias("first_chance"))
        .agg(F.sum("count").alias("count"))
        .withColumn("election_day", explode(elections))
        .filter(col("election_day") >= col("first_chance"))
        .groupBy(group_keys)
        .agg(F.sum("count").alias("eligible"))
    )
    voted = (
        counted_ballots(history)
        .select("voter_id", "election_day")
        .join(roll, "voter_id")
        .filter(col("registered") <= col("election_day"))
        .groupBy(group_keys)
        .agg(count_distinct("voter_id").alias("voted"))
    )
    counts = null_safe_join(eligible, voted, group_keys, "left").fillna(0, "voted")
    return counts.withColumn("turnout", col("voted") / col("eligible"))


def voting_method_mix(history: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count voters by election, county and history code, with their share of the county total."""
    group_keys = ["election_day", "county_code"]
    counts = (
        get_latest_history(history)
        .groupBy("election_date", "county_code", "history_code")
        .agg(count_distinct("voter_id").alias("voters"))
    )
    share = col("voters") / F.sum("voters").over(Window.partitionBy(*group_keys))
    return decode_codes(
        with_election_day(counts), lookup, {"history_code": "definition"}
    ).select(*group_keys, "history_code", "definition", "voters", share.alias("share"))


def voter_participation(voters: DataFrame, history: DataFrame) -> DataFrame:
    """Summarise each current voter's voting frequency, recency and most common method."""
    flags = {
        "generals": col("election_type") == "GEN",
        "primaries": col("election_type") == "PRI",
        **{f"by_{code}": col("history_code") == code for code in COUNTED_CODES},
    }
    voter_elections = (
        counted_ballots(history)
        .groupBy(*VOTER_ELECTION_KEY, "election_day")
        .agg(*[bool_or(flag).alias(name) for name, flag in flags.items()])
    )
    method_counts = {code: count_if(f"by_{code}") for code in sorted(COUNTED_CODES)}
    max_count = greatest(*method_counts.values())
    voter_stats = voter_elections.groupBy("voter_id").agg(
        count("*").cast("int").alias("elections"),
        count_if("generals").cast("int").alias("generals"),
        count_if("primaries").cast("int").alias("primaries"),
        F.min("election_day").alias("first_vote"),
        F.max("election_day").alias("last_vote"),
        coalesce(
            *[when(n == max_count, code) for code, n in method_counts.items()]
        ).alias("usual_method"),
    )
    current_voters = get_latest_snapshot(voters).select("voter_id").distinct()
    return current_voters.join(voter_stats, "voter_id", "left").fillna(0)


def conflicting_ballot_records(history: DataFrame) -> DataFrame:
    """Find voters with multiple distinct counted-ballot records for the same election."""
    record_counts = (
        get_latest_history(history)
        .filter(is_counted())
        .groupBy(*VOTER_ELECTION_KEY, "extract_date")
        .agg(
            count("*").cast("int").alias("records"),
            size(collect_set("county_code")).alias("counties"),
            _concat_distinct_codes().alias("codes"),
        )
    )
    return with_election_day(record_counts.filter(col("records") > 1)).select(
        "voter_id", "election_day", "extract_date", "records", "counties", "codes"
    )


def history_revisions(history: DataFrame) -> DataFrame:
    """Find voter-election pairs whose codes changed since the previous snapshot containing them.

    A single shuffle collects each pair's distinct (snapshot, code) values. Nearly all pairs have
    the same code in every snapshot and are filtered out right after that aggregation.
    """
    snapshot_codes = (
        history.filter((col("election_date") != "") & (col("history_code") != ""))
        .groupBy(VOTER_ELECTION_KEY)
        .agg(collect_set(struct("extract_date", "history_code")).alias("reports"))
        .filter(size(array_distinct("reports.history_code")) > 1)
        .select(*VOTER_ELECTION_KEY, inline("reports"))
        .groupBy(*VOTER_ELECTION_KEY, "extract_date")
        .agg(_concat_distinct_codes().alias("codes"))
    )
    transitions = with_previous(snapshot_codes, ["codes"], VOTER_ELECTION_KEY)
    return transitions.filter(col("codes") != col("prev_codes")).selectExpr(
        *VOTER_ELECTION_KEY,
        "extract_date",
        "prev_date",
        "prev_codes AS old_codes",
        "codes AS new_codes",
    )


def history_merge_gap(history: DataFrame) -> DataFrame:
    """Find voter-election pairs missing from the latest snapshot that contains the voter.

    Merging the master history by voter drops these pairs; merging by election retains them.
    """
    snapshot_counts = history.groupBy(*VOTER_ELECTION_KEY, "extract_date").count()
    pairs = snapshot_counts.groupBy(VOTER_ELECTION_KEY).agg(
        F.max("extract_date").alias("last_seen"),
        max_by("count", "extract_date").alias("lost_rows"),
    )
    pairs = stage(pairs)
    latest_dates = pairs.groupBy("voter_id").agg(F.max("last_seen").alias("kept_date"))
    dropped = null_safe_join(pairs, latest_dates, ["voter_id"]).filter(
        col("last_seen") < col("kept_date")
    )
    return dropped.select(*VOTER_ELECTION_KEY, "last_seen", "kept_date", "lost_rows")


def history_reporting_lag(history: DataFrame) -> DataFrame:
    """Compute each county's reporting lag for elections held after the earliest snapshot."""
    min_extract_date = lit(history.agg(F.min("extract_date")).first()[0]).cast("date")
    group_keys = ["election_day", "county_code"]
    group_window = Window.partitionBy(*group_keys)
    running_total = F.sum("records").over(group_window.orderBy("first_reported"))
    return (
        with_election_day(history)
        .filter(col("election_day") > min_extract_date)
        .groupBy(*group_keys, "voter_id")
        .agg(F.min("extract_date").alias("first_reported"))
        .groupBy(*group_keys, "first_reported")
        .agg(count("*").alias("records"))
        .select(
            *group_keys,
            "first_reported",
            datediff("first_reported", "election_day").alias("lag_days"),
            "records",
            (running_total / F.sum("records").over(group_window)).alias(
                "cumulative_share"
            ),
        )
    )
