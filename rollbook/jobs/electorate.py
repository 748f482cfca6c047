"""Summary statistics, sampling and approximate aggregations for the electorate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.analytics import electorate, raking, sketches
from rollbook.operators.snapshots import snapshot_dates
from rollbook.sources import codes
from rollbook.sources.tables import read_table
from rollbook.storage.store import Store

SKETCHES_TABLE = "county_sketches"


def decode_voter_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add readable labels for the county, party, race, gender and status codes."""
    voters = read_table(spark, data_dir, "voter")
    lookup = codes.read_lookup(spark, data_dir)
    code_and_label_cols = [name for pair in codes.VOTER_LABELS.items() for name in pair]
    decoded = codes.decode_codes(voters, lookup, codes.VOTER_LABELS)
    return decoded.select("voter_id", "extract_date", *code_and_label_cols)


def registration_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each snapshot's voters by county, party and status, including all subtotals."""
    return electorate.registration_totals(read_table(spark, data_dir, "voter"))


def district_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the voters in each congressional, legislative, commission and school district."""
    return electorate.district_profiles(read_table(spark, data_dir, "voter"))


def county_audit_sample(
    spark: SparkSession, data_dir: str, *, draws: int = 100, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of each county's voters for a manual audit."""
    return electorate.county_audit_sample(
        read_table(spark, data_dir, "voter"), draws, seed
    )


def phone_survey_weights(
    spark: SparkSession, data_dir: str, *, passes: int = 20
) -> DataFrame:
    """Weight voters with a phone number by raking to the roll's county, party and gender totals."""
    return raking.phone_survey_weights(read_table(spark, data_dir, "voter"), passes)


def approx_distinct_voters(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Estimate each county's all-time distinct voters and residences from per-snapshot sketches.

    Sketches are computed incrementally, only for snapshots added or reimported since the last run.
    """
    store = Store(spark, out)
    voters = read_table(spark, data_dir, "voter")
    partitions = Store(spark, data_dir).parts("voter")
    checkpoint = store.mark(SKETCHES_TABLE) or {}
    sources = {str(day): partitions.get(str(day), []) for day in snapshot_dates(voters)}
    pending = [
        date.fromisoformat(day)
        for day in sources
        if checkpoint.get(day) != sources[day]
    ]
    with store.change() as txn:
        txn.drop_parts(SKETCHES_TABLE, pending)
        new_sketches = sketches.county_sketches(
            voters.filter(col("extract_date").isin(pending))
        )
        txn.append(SKETCHES_TABLE, new_sketches, part="extract_date")
        txn.set_mark(SKETCHES_TABLE, checkpoint | sources)
    return sketches.distinct_estimates(store.read(SKETCHES_TABLE))


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise snapshot similarity to detect duplicate or heavily changed deliveries."""
    return sketches.snapshot_overlap(read_table(spark, data_dir, "voter"))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the age distribution of each county's roll in each snapshot."""
    return sketches.age_quantiles(read_table(spark, data_dir, "voter"))


def approx_frequent_addresses(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find high-frequency addresses, such as residence halls and mail forwarding services."""
    return sketches.frequent_addresses(read_table(spark, data_dir, "voter"), share)
