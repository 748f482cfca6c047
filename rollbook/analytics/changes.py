"""Reports on changes to the voter roll between snapshots.

Every report first deduplicates to one row per voter id and snapshot. This bounds each per-voter
window partition by the number of snapshots, regardless of how many input rows the id has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    struct,
    trim,
    when,
)

from rollbook.functions.text import is_distinct_from
from rollbook.layouts import RESIDENCE, STATE_DISTRICTS, VOTER, WITHHELD
from rollbook.operators.keyed import broadcast_if_small, null_safe_join
from rollbook.operators.sightings import interval_bounds
from rollbook.operators.snapshots import (
    date_array,
    moves,
    next_snapshot_date,
    deduplicate_voters,
    snapshot_dates,
    snapshot_no,
    with_previous,
)
from rollbook.sources.codes import code_table


def _with_previous_values(voters: DataFrame, columns: Sequence[str]) -> DataFrame:
    return with_previous(deduplicate_voters(voters, columns), columns)


def _missed(dates: Sequence[date]) -> Column:
    """Count the snapshots missed since the voter's previous record; null for the first record."""
    return snapshot_no(dates) - snapshot_no(dates, "prev_date") - 1


def _any_changed(columns: Sequence[str]) -> Column:
    return is_distinct_from(
        array(*columns), array(*[f"prev_{name}" for name in columns])
    )


def _explode_field_changes(columns: Sequence[str]) -> Column:
    """Unpivot each column into a row of ``field_name``, ``old_value`` and ``new_value``."""
    stack_args = ", ".join(f"'{name}', prev_{name}, {name}" for name in columns)
    return expr(
        f"stack({len(columns)}, {stack_args}) AS (field_name, old_value, new_value)"
    )


def field_change_log(voters: DataFrame) -> DataFrame:
    """Return one row for each field that changed since the voter's previous record."""
    fields = [name for name in VOTER.names if name != "voter_id"]
    records = deduplicate_voters(voters, fields)
    records = records.select(
        "voter_id", "extract_date", struct(*fields).alias("record")
    )
    changed = with_previous(records, ["record"]).filter(
        col("record") != col("prev_record")
    )
    prev_exprs = [f"prev_record.{name} AS prev_{name}" for name in fields]
    key_cols = ["voter_id", "extract_date", "prev_date"]
    return (
        changed.selectExpr(*key_cols, "record.*", *prev_exprs)
        .select(*key_cols, _explode_field_changes(fields))
        .filter(is_distinct_from("old_value", "new_value"))
    )


def voter_versions(voters: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each voter's county, precinct, party and status.

    A version spans consecutive snapshots with the same values. ``valid_to`` is exclusive, and null
    for open versions. A version ends with the record preceding the next version, so only start
    rows are kept and all three windows share one shuffle.
    """
    tracked_cols = ["county_code", "precinct", "party_affiliation", "voter_status"]
    dates = snapshot_dates(voters)
    voter_window = Window.partitionBy("voter_id")
    ordered_window = voter_window.orderBy("extract_date")
    version_starts = (
        _with_previous_values(voters, tracked_cols)
        .withColumn("last_seen", F.max("extract_date").over(voter_window))
        .filter(is_distinct_from(_missed(dates), lit(0)) | _any_changed(tracked_cols))
        .withColumn(
            "run_end", coalesce(lead("prev_date").over(ordered_window), "last_seen")
        )
    )
    return version_starts.select(
        "voter_id",
        row_number().over(ordered_window).alias("version_no"),
        *tracked_cols,
        col("extract_date").alias("valid_from"),
        next_snapshot_date(dates, "run_end").alias("valid_to"),
    )


def roll_gaps(voters: DataFrame) -> DataFrame:
    """Return one row for each time a voter id reappears after missing at least one snapshot."""
    lagged = _with_previous_values(voters, ["county_code", "voter_status"])
    return lagged.select(
        "voter_id",
        col("prev_date").alias("last_seen"),
        col("extract_date").alias("back_on"),
        _missed(snapshot_dates(voters)).alias("missed"),
        col("prev_county_code").alias("old_county"),
        col("prev_voter_status").alias("old_status"),
        col("county_code").alias("new_county"),
        col("voter_status").alias("new_status"),
    ).filter(col("missed") > 0)


def roll_churn(voters: DataFrame) -> DataFrame:
    """Reconcile each county's opening and closing voter counts between consecutive snapshots.

    Each record is counted twice: in the closing balance of its own snapshot, and in the opening
    balance of the next.
    """
    dates = snapshot_dates(voters)
    window = Window.partitionBy("voter_id").orderBy("extract_date")

    def presence_at(offset: int) -> Column:
        """Classify the voter's presence in the previous (-1) or next (+1) snapshot."""
        is_listed = lead("place", offset).over(window).eqNullSafe(col("place") + offset)
        has_moved = is_distinct_from(
            lead("county_code", offset).over(window), "county_code"
        )
        return when(~is_listed, "absent").when(has_moved, "elsewhere").otherwise("here")

    def build_entry(day: Column, side: str, other_col: str) -> Column:
        return struct(
            day.alias("day"), lit(side).alias("side"), col(other_col).alias("other")
        )

    def count_voters(side: str, other: str | None = None) -> Column:
        condition = (col("side") == side) & (
            lit(other is None) | (col("other") == other)
        )
        return F.sum(when(condition, col("count")).otherwise(0))

    presence_counts = (
        deduplicate_voters(voters, ["county_code"])
        .withColumn("place", snapshot_no(dates))
        .withColumns({"before": presence_at(-1), "after": presence_at(1)})
        .groupBy("extract_date", "county_code", "before", "after")
        .count()
    )
    closing = build_entry(col("extract_date"), "closing", "before")
    opening = build_entry(next_snapshot_date(dates), "opening", "after")
    return (
        presence_counts.select("county_code", "count", inline(array(closing, opening)))
        .filter(col("day").isin(dates[1:]))
        .groupBy(col("day").alias("extract_date"), "county_code")
        .agg(
            count_voters("opening").alias("opening"),
            count_voters("closing", "absent").alias("added"),
            count_voters("opening", "absent").alias("dropped"),
            count_voters("closing", "elsewhere").alias("moved_in"),
            count_voters("opening", "elsewhere").alias("moved_out"),
            count_voters("closing").alias("closing"),
        )
    )


def county_migration_flows(voters: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count moves, distinct voters and net moves per ordered pair of counties in the lookup."""
    counties = broadcast_if_small(code_table(lookup, "county_code"))
    with_valid_county = voters.join(counties, "county_code", "left_semi")
    flows = (
        moves(with_valid_county, "county_code")
        .groupBy(
            col("origin").alias("from_county"), col("destination").alias("to_county")
        )
        .agg(count("*").alias("moves"), count_distinct("voter_id").alias("voters"))
    )
    pair = ("from_county", "to_county")
    gross_moves = F.sum("moves").over(Window.partitionBy(least(*pair), greatest(*pair)))
    return flows.withColumn("net_moves", 2 * col("moves") - gross_moves)


def party_status_transitions(voters: DataFrame) -> DataFrame:
    """Compute party and status transition counts and shares between consecutive snapshots."""
    fields = ["party_affiliation", "voter_status"]
    keys = ["extract_date", "field_name", "old_value"]
    return (
        _with_previous_values(voters, fields)
        .filter(_missed(snapshot_dates(voters)) == 0)
        .select("extract_date", _explode_field_changes(fields))
        .groupBy(*keys, "new_value")
        .agg(count("*").alias("voters"))
        .withColumn(
            "share", col("voters") / F.sum("voters").over(Window.partitionBy(*keys))
        )
    )


def precinct_reassignments(voters: DataFrame) -> DataFrame:
    """Count voters whose precinct changed while their known residence stayed the same."""
    address_cols = ["county_code", "res_address1", "res_address2", "res_zipcode"]
    has_street = (trim("res_address1") != "") & (col("res_address1") != WITHHELD)
    return (
        _with_previous_values(voters, [*address_cols, "precinct", *STATE_DISTRICTS])
        .filter(col("precinct") != col("prev_precinct"))
        .filter(
            (_missed(snapshot_dates(voters)) == 0)
            & has_street
            & ~_any_changed(address_cols)
        )
        .groupBy(
            "extract_date",
            "county_code",
            col("prev_precinct").alias("old_precinct"),
            col("precinct").alias("new_precinct"),
        )
        .agg(
            count("*").alias("voters"),
            count_if(_any_changed(STATE_DISTRICTS)).alias("district_changes"),
        )
    )


def cohort_retention(voters: DataFrame) -> DataFrame:
    """Compute listed and active counts and retention per first-seen cohort and snapshot."""
    extract_date = col("extract_date")
    voter_activity = voters.groupBy("voter_id").agg(
        F.min(extract_date).alias("cohort_date"),
        collect_set(extract_date).alias("listed_on"),
        collect_set(when(col("voter_status") == "ACT", extract_date)).alias(
            "active_on"
        ),
    )
    return (
        voter_activity.withColumn(
            "extract_date", explode(date_array(snapshot_dates(voters)))
        )
        .filter(extract_date >= col("cohort_date"))
        .groupBy("cohort_date", "extract_date")
        .agg(
            count("*").alias("cohort_size"),
            count_if(array_contains("listed_on", extract_date)).alias("listed"),
            count_if(array_contains("active_on", extract_date)).alias("active"),
        )
        .withColumn("retention", col("listed") / col("cohort_size"))
    )


def residences_as_of(voters: DataFrame, as_of: date) -> DataFrame:
    """Return residences whose observed date range includes ``as_of``, with a count per voter."""
    versions = voters.groupBy("voter_id", *RESIDENCE).agg(*interval_bounds())
    current = versions.filter(
        lit(as_of).between(col("first_instance"), col("last_instance"))
    )
    counts = current.groupBy("voter_id").agg(count("*").cast("int").alias("candidates"))
    return null_safe_join(current, counts, ["voter_id"])
