"""Record linkage for voter ids and addresses. Matches are unconfirmed and need clerical review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    least,
    length,
    lit,
    struct,
    substring_index,
    trim,
)

from rollbook.functions.addresses import zip5
from rollbook.functions.dates import record_date
from rollbook.functions.text import is_stated, null_to_empty, tidy, normalize_or_null
from rollbook.operators.components import (
    connected_components,
    group_members,
    star_edges,
)
from rollbook.operators.keyed import null_safe_join
from rollbook.operators.similarity import one_edit_pairs, trigram_pairs
from rollbook.operators.snapshots import get_latest_snapshot, get_current_roll
from rollbook.storage.scratch import stage

NAME_COLUMNS = ["name_last", "name_first"]
IDENTITY_COLUMNS = [*NAME_COLUMNS, "birth_date"]

# Above these limits, an email is treated as a placeholder and a residence as an institution.
MAX_IDS_PER_EMAIL = 10
MAX_IDS_PER_RESIDENCE = 10


def _filter_identifiable(df: DataFrame) -> DataFrame:
    return df.filter((col("voter_id") != "") & record_date("birth_date").isNotNull())


def _filter_complete_names(df: DataFrame) -> DataFrame:
    """Keep rows with a voter id, a valid birth date and both names, and normalize the names."""
    valid = _filter_identifiable(df).filter(
        is_stated("name_last") & is_stated("name_first")
    )
    return valid.select(
        *[tidy(name).alias(name) for name in NAME_COLUMNS], "birth_date", "voter_id"
    )


def duplicate_registrations(voters: DataFrame) -> DataFrame:
    """Return the members of each group sharing names and birth date in the latest snapshot."""
    return group_members(
        _filter_complete_names(get_latest_snapshot(voters)), IDENTITY_COLUMNS
    )


def name_variants(people: DataFrame) -> DataFrame:
    """Find id pairs that match on birth date and one name, with the other at edit distance 1.

    Distinct spellings are matched before ids are joined back, so repeated names add no comparisons.
    """
    block_keys = ["birth_date", "differing_field", "other_name"]
    names = people.selectExpr(
        "voter_id",
        "birth_date",
        "stack(2, 'name_last', name_last, name_first, 'name_first', name_first, name_last)"
        " AS (differing_field, value, other_name)",
    )
    pairs = stage(one_edit_pairs(names.drop("voter_id").distinct(), block_keys))
    for side in "ab":
        person = struct("voter_id", "value").alias(side)
        voters_by_name = names.select(
            *block_keys, col("value").alias(f"value_{side}"), person
        )
        pairs = null_safe_join(voters_by_name, pairs, [*block_keys, f"value_{side}"])
    low = least("a", "b")
    high = greatest("a", "b")
    return pairs.select(
        low["voter_id"].alias("voter_id_a"),
        high["voter_id"].alias("voter_id_b"),
        "birth_date",
        "differing_field",
        low["value"].alias("value_a"),
        high["value"].alias("value_b"),
    )


def similar_registrations(voters: DataFrame) -> DataFrame:
    """Apply ``name_variants`` to the current roll."""
    return name_variants(
        stage(_filter_complete_names(get_current_roll(voters, IDENTITY_COLUMNS)))
    )


def similar_address_spellings(voters: DataFrame, threshold: float) -> DataFrame:
    """Find similar street line pairs across all snapshots, blocked by ZIP code and house number."""
    spellings = (
        voters.filter((length("res_zipcode") >= 5) & trim("res_address1").contains(" "))
        .select(zip5("res_zipcode").alias("zip5"), tidy("res_address1").alias("value"))
        .distinct()
        .withColumn("house_number", substring_index("value", " ", 1))
    )
    return trigram_pairs(spellings, ["zip5", "house_number"], threshold).selectExpr(
        "zip5", "value_a AS street_a", "value_b AS street_b", "similarity"
    )


def registration_clusters(voters: DataFrame) -> DataFrame:
    """Cluster voter ids linked transitively by birth date plus either both names or an email."""
    match_cols = [
        normalize_or_null(name).alias(name) for name in (*NAME_COLUMNS, "email")
    ]
    records = stage(
        _filter_identifiable(voters)
        .select("voter_id", "birth_date", *match_cols)
        .distinct()
    )
    with_email = records.dropna(subset="email")
    personal_emails = (
        with_email.groupBy("email")
        .agg(count_distinct("voter_id").alias("ids"))
        .filter(col("ids").between(2, MAX_IDS_PER_EMAIL))
    )
    by_name = group_members(records.dropna(subset=NAME_COLUMNS), IDENTITY_COLUMNS)
    by_email = group_members(
        null_safe_join(with_email, personal_emails, ["email"], "left_semi"),
        ["birth_date", "email"],
    )
    clusters = connected_components(star_edges(by_name).union(star_edges(by_email)))
    return clusters.toDF("voter_id", "cluster_id", "cluster_size")


def coresidence_groups(voters: DataFrame) -> DataFrame:
    """Assign every id a connected component, linking ids that share a residence in a snapshot."""
    keys = {
        "extract_date": col("extract_date"),
        "street": tidy("res_address1"),
        "unit": tidy(null_to_empty("res_address2")),
        "zip5": zip5(null_to_empty("res_zipcode")),
    }
    valid = voters.filter(
        (col("voter_id") != "") & is_stated("res_address1")
    ).withColumns(keys)
    members = group_members(valid, list(keys)).filter(
        col("group_size") <= MAX_IDS_PER_RESIDENCE
    )
    groups = connected_components(star_edges(members))
    voter_ids = voters.select("voter_id").distinct()
    return voter_ids.join(groups, "voter_id", "left").select(
        "voter_id",
        coalesce("lowest_id", "voter_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
