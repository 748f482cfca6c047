"""Data quality checks and entity resolution jobs for the loaded snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.analytics import duplicates, quality
from rollbook.sources.codes import read_lookup
from rollbook.sources.tables import read_roll, read_table


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids within a snapshot and classify them as exact duplicates or conflicts."""
    return quality.key_violations(read_table(spark, data_dir, "voter"))


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of every snapshot for missing, padded and over-length values."""
    return quality.field_quality_profile(read_table(spark, data_dir, "voter"))


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes in the voter and history tables that are missing from the lookup tables."""
    return quality.unknown_codes(
        *read_roll(spark, data_dir), read_lookup(spark, data_dir)
    )


def county_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect county files that are missing from a snapshot, truncated or loaded twice."""
    return quality.county_load_check(
        *read_roll(spark, data_dir), read_lookup(spark, data_dir)
    )


def district_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find voters whose district differs from the majority district of their precinct split."""
    return quality.district_mismatches(read_table(spark, data_dir, "voter"))


def orphan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history records with no voter in the same snapshot; flag matches in other snapshots."""
    return quality.orphan_history(*read_roll(spark, data_dir))


def duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of current voter ids with the same name and birth date."""
    return duplicates.duplicate_registrations(read_table(spark, data_dir, "voter"))


def similar_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of current voter ids with the same birth date whose names differ by one typo."""
    return duplicates.similar_registrations(read_table(spark, data_dir, "voter"))


def similar_address_spellings(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Find near-duplicate street address spellings that the directory treats as distinct."""
    return duplicates.similar_address_spellings(
        read_table(spark, data_dir, "voter"), threshold
    )


def registration_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that likely belong to one person, linking names and emails across snapshots."""
    return duplicates.registration_clusters(read_table(spark, data_dir, "voter"))


def coresidence_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group voters who have shared a residence, directly or transitively."""
    return duplicates.coresidence_groups(read_table(spark, data_dir, "voter"))
