"""Jobs that copy or rewrite the stored roll: county extracts, redaction and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.layouts import HISTORY, VOTER
from rollbook.operators import corrections
from rollbook.plans import counties, repair
from rollbook.sources.tables import shallow_clone_tables, read_roll, read_table
from rollbook.storage.store import Store

DEFAULT_COUNTY = "MAN"


def _extract_county(
    spark: SparkSession, data_dir: str, county: str, out: str | None
) -> Store:
    store = counties.county_store(Store(spark, out), county)
    counties.extract_county(store, *read_roll(spark, data_dir), county)
    return store


def extract_county_voters(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str = DEFAULT_COUNTY,
    out: str | None = None,
) -> DataFrame:
    """Extract a county's voters and history to ``out/county_<code>``; return the voters."""
    return _extract_county(spark, data_dir, county, out).read(VOTER.table)


def extract_county_history(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str = DEFAULT_COUNTY,
    out: str | None = None,
) -> DataFrame:
    """Extract a county's voters and history to ``out/county_<code>``; return the history."""
    return _extract_county(spark, data_dir, county, out).read(HISTORY.table)


def prune_to_county(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str = DEFAULT_COUNTY,
    out: str | None = None,
) -> DataFrame:
    """Prune the roll in ``out`` (initially a clone of the input) to one county; return counts."""
    store = Store(spark, out)
    shallow_clone_tables(store, data_dir, VOTER.table, HISTORY.table)
    return counties.prune_to_county(store, county)


def split_all_counties(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Split the latest snapshot into one extract per county; return the size of each."""
    return counties.split_counties(Store(spark, out), *read_roll(spark, data_dir))


def redact_suppressed(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish a copy of all snapshots with suppressed voters' personal fields redacted."""
    store = Store(spark, out).subfolder("redacted")
    redacted = corrections.redact_suppressed(read_table(spark, data_dir, VOTER.table))
    return store.publish(VOTER.table, redacted)


def repair_extract_dates(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Reset the extract date of legacy snapshot rows to the date in their file name."""
    store = Store(spark, out)
    shallow_clone_tables(store, data_dir, repair.LEGACY)
    return repair.repair_snapshots(store)
