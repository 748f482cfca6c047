"""Electorate reports: registration totals, district profiles, households and audit samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    least,
    lit,
    median,
    trim,
    when,
    xxhash64,
)

from rollbook.functions.addresses import zip5
from rollbook.functions.dates import completed_years, record_date
from rollbook.functions.text import is_stated, null_to_empty, tidy
from rollbook.layouts import (
    COUNTY_DISTRICTS,
    DISTRICTS,
    HOME_COUNTRY,
    HOME_COUNTRY_NAMES,
    HOME_STATE,
    RESIDENCE,
)
from rollbook.operators.addresses import ADDRESS, LINES, mailing_address, residence
from rollbook.operators.keyed import null_safe_join, top_per_group
from rollbook.operators.snapshots import (
    get_latest_snapshot,
    deduplicate_voters,
    get_current_roll,
)


def registration_totals(voters: DataFrame) -> DataFrame:
    """Count voters per snapshot by county, party and status, for all eight grouping sets.

    The cube runs on pre-aggregated counts to avoid expanding each voter row eight times.
    """
    grouping_flags = {
        "county_code": "all_counties",
        "party_affiliation": "all_parties",
        "voter_status": "all_statuses",
    }
    return (
        deduplicate_voters(voters, list(grouping_flags))
        .groupBy("extract_date", *grouping_flags)
        .count()
        .cube("extract_date", *grouping_flags)
        .agg(
            *[
                (grouping(name) == 1).alias(flag)
                for name, flag in grouping_flags.items()
            ],
            F.sum("count").alias("voters"),
        )
        .filter(col("extract_date").isNotNull())
    )


def district_profiles(voters: DataFrame) -> DataFrame:
    """Compute total and active voter counts and age statistics per district on the current roll.

    The exact median is cheap because Spark stores a count per distinct age, not every value.
    """
    birth_date = col("born")
    as_of = col("extract_date")
    is_county_district = col("district_type").isin(COUNTY_DISTRICTS)
    return (
        get_current_roll(
            voters, ["county_code", "birth_date", "voter_status", *DISTRICTS]
        )
        .withColumn("born", record_date("birth_date"))
        .withColumn(
            "age", when(birth_date <= as_of, completed_years(birth_date, as_of))
        )
        .unpivot(
            ["county_code", "voter_status", "age"],
            DISTRICTS,
            "district_type",
            "district",
        )
        .filter(col("district") != "")
        .withColumn("county_code", when(is_county_district, col("county_code")))
        .groupBy("district_type", "county_code", "district")
        .agg(
            count("*").alias("voters"),
            count_if(col("voter_status") == "ACT").alias("active"),
            count_if(col("age") < 30).alias("under_30"),
            count_if(col("age") >= 65).alias("from_65"),
            median("age").alias("median_age"),
        )
    )


def household_mailing_list(voters: DataFrame) -> DataFrame:
    """Return one normalized postal address per household of active, non-suppressed voters.

    Uses the mailing address when present and falls back to the residence address.
    """

    def has_text(*line_cols: str) -> Column:
        return trim(concat_ws("", *line_cols)) != ""

    latest = get_latest_snapshot(voters)
    mail_fields = [f"mail_{part}" for part in ADDRESS]
    roll = deduplicate_voters(latest, [*RESIDENCE, *mail_fields, "voter_status"])
    has_mail_address = has_text(*[f"mail_{line}" for line in LINES])
    has_address = has_mail_address | has_text("res_address1", "res_address2")
    recipients = roll.filter((col("voter_status") == "ACT") & has_address).select(
        "voter_id",
        when(has_mail_address, mailing_address()).otherwise(residence()).alias("to"),
    )
    is_domestic = col("country").isin("", *HOME_COUNTRY_NAMES)
    domestic_overrides = {
        "state": when(is_domestic & (col("state") == ""), HOME_STATE),
        "zipcode": when(is_domestic, zip5("zipcode")),
        "country": when(is_domestic, HOME_COUNTRY),
    }
    suppressed = (
        latest.filter(col("is_suppressed") == "Y").select("voter_id").distinct()
    )
    return (
        recipients.join(suppressed, "voter_id", "left_anti")
        .select(
            "voter_id",
            *[tidy(null_to_empty(f"to.{part}")).alias(part) for part in ADDRESS],
        )
        .withColumns(
            {part: coalesce(expr, part) for part, expr in domestic_overrides.items()}
        )
        .groupBy(ADDRESS)
        .agg(count("*").alias("voters"), F.min("voter_id").alias("addressee_id"))
    )


def crowded_addresses(
    voters: DataFrame, top_n: int, voter_threshold: int = 2
) -> DataFrame:
    """Return each county's ``top_n`` street addresses by voter count, with their unit counts.

    Only addresses with more than ``voter_threshold`` voters are ranked.
    """
    unit = when(trim("res_address2") != "", tidy("res_address2"))
    buildings = (
        get_latest_snapshot(voters)
        .filter(is_stated("res_address1"))
        .select(
            "county_code",
            tidy("res_address1").alias("street"),
            zip5("res_zipcode").alias("zip5"),
            "voter_id",
            unit.alias("unit"),
        )
        .groupBy("county_code", "street", "zip5")
        .agg(
            count_distinct("voter_id").alias("voters"),
            count_distinct("unit").alias("units"),
        )
        .filter(col("voters") > voter_threshold)
    )
    order_by = [desc("voters"), "street", "zip5"]
    ranked = top_per_group(buildings, ["county_code"], order_by, top_n, "place")
    return ranked.select("county_code", "place", "street", "zip5", "voters", "units")


def county_audit_sample(voters: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Draw a simple random sample of each county's current voters, with sampling weights.

    Voters are ranked by a seeded hash of their id, so the sample is independent of row order.
    """
    roll = get_current_roll(voters, ["county_code"]).drop("extract_date")
    id_hash = xxhash64(lit(seed).cast("bigint"), "voter_id")
    sample = top_per_group(
        roll, ["county_code"], [id_hash, "voter_id"], sample_size, "draw_no"
    )
    county_counts = roll.groupBy("county_code").agg(count("*").alias("county_voters"))
    weight = col("county_voters") / least("county_voters", lit(sample_size))
    return null_safe_join(sample, county_counts, ["county_code"]).select(
        "county_code", "draw_no", "voter_id", "county_voters", weight.alias("weight")
    )
