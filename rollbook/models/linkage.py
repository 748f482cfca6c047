"""Unsupervised record linkage: score how likely two voter ids are to be the same person.

Uses the Fellegi-Sunter model. Each field of a pair compares as equal, near, different or missing.
The u probabilities (for non-matches) are estimated from the voter roll: from term frequency for
equal values, so that a placeholder phone number carries little weight, and from random pairs
otherwise. The m probabilities (for matches) are fitted by expectation maximisation over aggregated
comparison patterns.

All historical records of an id are used, and two ids are scored on their best-matching records.
Fields are assumed to be independent, so twins at the same address can score high.
"""

from __future__ import annotations

import math
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    concat,
    count,
    count_distinct,
    exp,
    explode,
    length,
    levenshtein,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from rollbook.analytics.duplicates import name_variants
from rollbook.frames import create_arrow_dataframe
from rollbook.functions.addresses import zip5
from rollbook.functions.dates import record_date
from rollbook.functions.text import normalize_or_null
from rollbook.operators.keyed import null_safe_join, with_join_hint
from rollbook.storage.scratch import stage

FIELDS = [
    "name_last",
    "name_first",
    "name_middle",
    "birth_date",
    "address",
    "email",
    "phone",
]
COMPARISON_LEVELS = ["different", "near", "equal", "missing"]
DIFFERENT, NEAR, EQUAL, MISSING = range(len(COMPARISON_LEVELS))

# Regexes for placeholder contact details, applied to the normalised value. Detection is by pattern
# only, so a real email or phone is used no matter how many ids share it.
PLACEHOLDER_PATTERNS = {
    "email": r"\A(NONE|NO|NO[-_. ]?E?MAIL|N/A|UNKNOWN)(@|\z)",
    "phone": r"\A([0-9])\1*\z|(0{7}|9{7})\z",
}

# A personal email or phone needs only one other matching field, so these rules still apply after a
# surname change combined with a second change. They treat placeholders as missing.
CONTACT_RULES = list(product(["birth_date", "name_first"], ["email", "phone"]))

# Records are compared if they match on any of these rules, or if they have the same birth date, one
# name equal and the other at edit distance 1. Every rule includes first name or birth date, so
# sharing a household is not enough to form a block.
BLOCKING_RULES = [
    *CONTACT_RULES,
    ("birth_date", "name_last", "name_first"),
    ("birth_date", "name_first", "name_middle"),
    *(
        (*identity_fields, contact_field)
        for identity_fields in combinations(
            ["birth_date", "name_last", "name_first"], 2
        )
        for contact_field in ("address", "email", "phone")
    ),
]

# To limit skew, large blocks are salted into slices of about this many records, joined separately.
SLICE_RECORDS = 500

EM_ITERATIONS = 100
PAIR_KEY = ["voter_id_a", "voter_id_b"]


class MatchWeights(NamedTuple):
    """The m (``same``) and u (``strangers``) probabilities and the prior log odds of a match.

    Both probability arrays are indexed by field and comparison level.
    """

    same: np.ndarray
    strangers: np.ndarray
    prior: float


def person_records(voters: DataFrame) -> DataFrame:
    """Return each distinct ``record`` per id: an array of normalised ``FIELDS``, null if missing."""
    derived_fields = {
        "birth_date": record_date("birth_date").cast("string"),
        "address": concat(
            normalize_or_null("res_address1"), lit(" "), zip5("res_zipcode")
        ),
        "phone": concat("day_phone_area_code", normalize_or_null("day_phone_number")),
    }
    record = array(
        *[
            derived_fields[f] if f in derived_fields else normalize_or_null(f)
            for f in FIELDS
        ]
    )
    voters_with_id = voters.filter(col("voter_id") != "")
    return voters_with_id.select("voter_id", record.alias("record")).distinct()


def _field(name: str) -> Column:
    return col("record")[FIELDS.index(name)]


def _has_blocking_fields(rule: tuple[str, ...]) -> Column:
    """Check whether a record has every field required by a blocking rule."""
    has_all_fields = concat(*map(_field, rule)).isNotNull()
    if rule not in CONTACT_RULES:
        return has_all_fields
    _, contact_field = rule
    return has_all_fields & ~_field(contact_field).rlike(
        PLACEHOLDER_PATTERNS[contact_field]
    )


def _block_pairs(entries: DataFrame) -> DataFrame:
    """Return all pairs of entries, ``a`` and ``b``, that match on a blocking rule."""
    blocking_keys = [
        when(_has_blocking_fields(rule), xxhash64(lit(n), *map(_field, rule)))
        for n, rule in enumerate(BLOCKING_RULES)
    ]
    members = entries.select(
        "entry", explode(array(*blocking_keys)).alias("block")
    ).dropna()
    id_hash = xxhash64("entry.voter_id")
    block_stats = members.groupBy("block").agg(
        ceil(count("*") / SLICE_RECORDS).alias("slices"),
        (F.min(id_hash) < F.max(id_hash)).alias("mixed"),
    )
    members = stage(
        null_safe_join(members, with_join_hint(block_stats.filter("mixed")), ["block"])
    )
    salt = pmod(xxhash64("entry"), "slices")
    all_salts = explode(sequence(lit(0), col("slices") - 1))
    left = members.select("block", salt.alias("slice"), col("entry").alias("a"))
    right = members.select("block", all_salts.alias("slice"), col("entry").alias("b"))
    # Spark's size estimate ignores the per-slice replication, so it might broadcast the right side.
    return left.join(right.hint("merge"), ["block", "slice"]).select("a", "b")


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Return the distinct record pairs with different ids that the blocking rules generate."""
    entries = records.withColumn("entry", struct("voter_id", "record"))
    identity_cols = [
        _field(name).alias(name) for name in ("birth_date", "name_last", "name_first")
    ]
    variants = name_variants(
        entries.select(col("entry").alias("voter_id"), *identity_cols).dropna()
    )
    pairs = _block_pairs(entries).union(variants.select(PAIR_KEY))
    pairs = pairs.filter(col("a.voter_id") < col("b.voter_id")).distinct()
    flattened = pairs.select("a.voter_id", "b.voter_id", "a.record", "b.record")
    return flattened.toDF(*PAIR_KEY, "record_a", "record_b")


def _comparison_levels() -> Column:
    def compare_field(a: Column, b: Column) -> Column:
        is_near = (length(a) > 2) & (levenshtein(a, b, 1) == 1)
        return (
            when(a.isNull() | b.isNull(), MISSING)
            .when(a == b, EQUAL)
            .when(is_near, NEAR)
            .otherwise(DIFFERENT)
        )

    return zip_with("record_a", "record_b", compare_field).alias("levels")


def compare_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Return the comparison ``levels`` and ``rarity`` of each id pair's best-matching records.

    Rarity is the negative log of the fraction of ids that have a value, summed over equal fields.
    """
    values = records.select(
        "voter_id", posexplode("record").alias("field", "value")
    ).dropna()
    counts = stage(
        values.groupBy("field", "value").agg(count_distinct("voter_id").alias("ids"))
    )
    totals_by_field = dict(counts.groupBy("field").agg(F.sum("ids")).collect())
    totals = lit([float(totals_by_field.get(field, 0)) for field in range(len(FIELDS))])
    field = col("field")
    record_pair = struct("record_a", "record_b").alias("records")
    exact_matches = pairs.select(
        *PAIR_KEY, record_pair, _comparison_levels(), "record_a"
    )
    exact_matches = exact_matches.select(
        "*", posexplode("record_a").alias("field", "value")
    )
    exact_matches = exact_matches.filter(col("levels")[field] == EQUAL)
    return (
        null_safe_join(exact_matches, counts.hint("merge"), ["field", "value"])
        .groupBy(*PAIR_KEY, "records", "levels")
        .agg(F.sum(log(totals[field] / col("ids"))).alias("rarity"))
        .groupBy(*PAIR_KEY)
        .agg(F.max(struct(F.round("rarity", 9), "levels", "rarity")).alias("closest"))
        .select(*PAIR_KEY, "closest.levels", "closest.rarity")
    )


def _level_probabilities(levels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate smoothed level probabilities per field. Missing values contribute no evidence."""
    level_counts = (
        np.stack(
            [np.bincount(column, counts, len(COMPARISON_LEVELS)) for column in levels.T]
        )
        + 0.5
    )
    probs = level_counts / level_counts[:, :MISSING].sum(axis=1, keepdims=True)
    probs[:, MISSING] = 1
    return probs


def _collect_patterns(pattern_counts: DataFrame) -> list[np.ndarray]:
    """Collect ``levels`` and the other columns to the driver as arrays.

    The row count is bounded by the model's comparison patterns, not by the size of the voter roll.
    """
    rows = np.array(
        sorted((*levels, *rest) for levels, *rest in pattern_counts.collect()),
        dtype=float,
    )
    rows = rows.reshape(-1, len(FIELDS) + len(pattern_counts.columns) - 1)
    return [rows[:, : len(FIELDS)].astype(int), *rows[:, len(FIELDS) :].T]


def _sample_random_pairs(records: DataFrame, num_voters: int) -> DataFrame:
    """Hash the ids into buckets and pair the first and last record of each bucket."""
    bucket = pmod(xxhash64("voter_id"), lit(num_voters // 2 + 1))
    sort_key = struct(F.hash("voter_id"), "record")
    buckets = records.groupBy(bucket).agg(
        F.min(sort_key)["record"].alias("record_a"),
        F.max(sort_key)["record"].alias("record_b"),
        (F.min("voter_id") < F.max("voter_id")).alias("mixed"),
    )
    return buckets.filter("mixed")


def fit_weights(comparisons: DataFrame, records: DataFrame) -> MatchWeights:
    """Fit the model, treating all non-candidate pairs as non-matches."""
    num_voters = records.select("voter_id").distinct().count()
    total_pairs = max(math.comb(num_voters, 2), 1)
    random_pairs = _sample_random_pairs(records, num_voters).select(
        _comparison_levels()
    )
    u_probs = _level_probabilities(
        *_collect_patterns(random_pairs.groupBy("levels").count())
    )
    u_probs[:, EQUAL] = 1
    # Pairs with the same pattern and similar rarity are fitted as a group, using their mean rarity.
    pattern_groups = comparisons.groupBy("levels", F.round("rarity", 1).alias("band"))
    levels, _, rarity, counts = _collect_patterns(
        pattern_groups.agg(avg("rarity"), count("*"))
    )
    posterior = np.full(len(counts), 0.5)
    for _ in range(EM_ITERATIONS):
        m_probs = _level_probabilities(levels, counts * posterior)
        prior = math.log((counts @ posterior + 0.5) / total_pairs)
        log_bayes_factors = np.log(m_probs / u_probs)[
            np.arange(len(FIELDS)), levels
        ].sum(axis=1)
        posterior = 1 / (1 + np.exp(-(prior + log_bayes_factors + rarity)))
    return MatchWeights(m_probs, u_probs, prior)


def link_records(voters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the scored candidate pairs and a table of the fitted weights.

    ``match_weight`` is the natural log of the Bayes factor for a match versus a non-match.
    """
    records = stage(person_records(voters))
    comparisons = stage(compare_pairs(candidate_pairs(records), records))
    weights = fit_weights(comparisons, records)
    level_weights = np.log(weights.same / weights.strangers).tolist()
    levels = [col("levels")[field_idx] for field_idx in range(len(FIELDS))]
    match_weight = col("rarity") + sum(
        lit(row)[level] for row, level in zip(level_weights, levels)
    )
    scored = comparisons.select(
        *PAIR_KEY,
        *[
            lit(COMPARISON_LEVELS)[level].alias(name)
            for name, level in zip(FIELDS, levels)
        ],
        match_weight.alias("match_weight"),
        (1 / (1 + exp(-(match_weight + weights.prior)))).alias("match_probability"),
    )
    weight_rows = [
        (
            name,
            level,
            weights.same[field_idx, level_idx],
            level_weights[field_idx][level_idx],
            weights.prior,
        )
        for field_idx, name in enumerate(FIELDS)
        for level_idx, level in enumerate(COMPARISON_LEVELS[:MISSING])
    ]
    schema = "field_name string, level string, share double, weight double, prior_log_odds double"
    return scored, create_arrow_dataframe(voters.sparkSession, weight_rows, schema)
