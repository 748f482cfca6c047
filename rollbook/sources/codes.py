"""The six code tables, stored as one lookup of ``field_name``, ``code`` and ``definition``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollbook.frames import create_arrow_dataframe
from rollbook.operators.keyed import broadcast_if_small
from rollbook.sources.tables import SCHEMAS, read_optional_table

# Codes are at most three characters long, so a valid code table stays below this limit.
MAX_CODES = 50_000

# The codes and definitions that the state publishes with its voter roll.
STATE_CODES = {
    "county_code": {
        "ALA": "Alachua",
        "BAK": "Baker",
        "BAY": "Bay",
        "BRA": "Bradford",
        "BRE": "Brevard",
        "BRO": "Broward",
        "CAL": "Calhoun",
        "CHA": "Charlotte",
        "CIT": "Citrus",
        "CLA": "Clay",
        "CLL": "Collier",
        "CLM": "Columbia",
        "DAD": "Miami-Dade",
        "DES": "Desoto",
        "DIX": "Dixie",
        "DUV": "Duval",
        "ESC": "Escambia",
        "FLA": "Flagler",
        "FRA": "Franklin",
        "GAD": "Gadsden",
        "GIL": "Gilchrist",
        "GLA": "Glades",
        "GUL": "Gulf",
        "HAM": "Hamilton",
        "HAR": "Hardee",
        "HEN": "Hendry",
        "HER": "Hernando",
        "HIG": "Highlands",
        "HIL": "Hillsborough",
        "HOL": "Holmes",
        "IND": "Indian River",
        "JAC": "Jackson",
        "JEF": "Jefferson",
        "LAF": "Lafayette",
        "LAK": "Lake",
        "LEE": "Lee",
        "LEO": "Leon",
        "LEV": "Levy",
        "LIB": "Liberty",
        "MAD": "Madison",
        "MAN": "Manatee",
        "MON": "Monroe",
        "MRN": "Marion",
        "MRT": "Martin",
        "NAS": "Nassau",
        "OKA": "Okaloosa",
        "OKE": "Okeechobee",
        "ORA": "Orange",
        "OSC": "Osceola",
        "PAL": "Palm Beach",
        "PAS": "Pasco",
        "PIN": "Pinellas",
        "POL": "Polk",
        "PUT": "Putnam",
        "SAN": "Santa Rosa",
        "SAR": "Sarasota",
        "SEM": "Seminole",
        "STJ": "St. Johns",
        "STL": "St. Lucie",
        "SUM": "Sumter",
        "SUW": "Suwannee",
        "TAY": "Taylor",
        "UNI": "Union",
        "VOL": "Volusia",
        "WAK": "Wakulla",
        "WAL": "Walton",
        "WAS": "Washington",
    },
    "party_affiliation": {
        "AIP": "American's Party of Florida",
        "CFP": "Constitution Party of Florida",
        "DEM": "Florida Democratic Party",
        "ECO": "Ecology Party of Florida",
        "GRE": "Green Party of Florida",
        "IND": "Independent Party of Florida",
        "LPF": "Libertarian Party of Florida",
        "NPA": "No Party Affiliation",
        "PSL": "Party for Socialism and Liberation - Florida",
        "REF": "Reform Party of Florida",
        "REP": "Republican Party of Florida",
    },
    "race": {
        "1": "American Indian or Alaska Native",
        "2": "Asian or Pacific Islander",
        "3": "Black, Not Hispanic",
        "4": "Hispanic",
        "5": "White, Not Hispanic",
        "6": "Other",
        "7": "Multi-racial",
        "9": "unknown",
    },
    "gender": {"F": "Female", "M": "Male", "U": "Unknown"},
    "voter_status": {"ACT": "Active", "INA": "Inactive"},
    "history_code": {
        "A": "Voted Absentee",
        "B": "Absentee Ballot - Not Counted",
        "E": "Voted Early",
        "N": "Did Not Vote",
        "P": "Provisional Ballot - Not Counted",
        "Y": "Voted at Polls",
    },
}

VOTER_LABELS = {
    "county_code": "county_label",
    "party_affiliation": "party_label",
    "race": "race_label",
    "gender": "gender_label",
    "voter_status": "status_label",
}
HISTORY_LABELS = {"county_code": "county_label", "history_code": "history_label"}


def state_lookup(spark: SparkSession) -> DataFrame:
    """Build a lookup table from the state's published codes."""
    rows = [
        (field, *entry)
        for field, codes in STATE_CODES.items()
        for entry in codes.items()
    ]
    return create_arrow_dataframe(spark, rows, SCHEMAS["code_lookup"])


def read_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``code_lookup`` from the data directory, falling back to the published codes."""
    custom_lookup = read_optional_table(spark, data_dir, "code_lookup")
    return state_lookup(spark) if custom_lookup is None else custom_lookup


def code_table(lookup: DataFrame, field: str) -> DataFrame:
    """Return one field's codes, in a column named after the field, with their ``definition``."""
    entries = lookup.filter(col("field_name") == field)
    return entries.select(col("code").alias(field), "definition")


def listed_codes(lookup: DataFrame, field: str) -> Column:
    """Return one field's codes as an array literal, for reports that list every code."""
    codes = code_table(lookup, field).select(field).limit(MAX_CODES + 1).collect()
    if len(codes) > MAX_CODES:
        raise ValueError(f"the lookup lists more than {MAX_CODES} codes for {field}")
    return lit(sorted({code for (code,) in codes})).cast("array<string>")


def decode_codes(df: DataFrame, lookup: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Add a label column for each code column in ``labels``. Unknown codes get a null label."""
    lookup = broadcast_if_small(lookup)
    for field, label in labels.items():
        definitions = code_table(lookup, field).withColumnRenamed("definition", label)
        df = df.join(definitions, field, "left")
    return df
