"""Approximate aggregates that use fixed-size, mergeable sketches to avoid shuffling voter rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    datediff,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    substr,
    substring_index,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from rollbook.functions.addresses import zip5
from rollbook.functions.dates import record_date
from rollbook.functions.text import fingerprint, is_stated, null_to_empty, tidy
from rollbook.layouts import VOTER
from rollbook.operators.snapshots import date_array, snapshot_dates
from rollbook.storage.scratch import checkpoint

# 2**14 entries give distinct counts and overlaps a standard error below one percent.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 1000

# Table-wide sketches are first merged into this many groups, so no single task reads them all.
MERGE_GROUPS = 64


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def county_sketches(voters: DataFrame) -> DataFrame:
    """Build row counts and HyperLogLog sketches of ids and residences per snapshot and county."""
    residence_hash = fingerprint(
        "res_address1", "res_address2", "res_city", "res_zipcode"
    )
    return voters.groupBy("extract_date", "county_code").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(fingerprint("voter_id"), SKETCH_BITS).alias("voters"),
        hll_sketch_agg(residence_hash, SKETCH_BITS).alias("residences"),
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids and residences across all snapshots, per county and statewide."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("voters", "residences")
    ]
    totals = sketches.rollup("county_code").agg(
        (grouping("county_code") == 1).alias("statewide"),
        F.sum("row_count").alias("row_count"),
        *estimates,
    )
    return totals.select(
        "statewide", "county_code", "row_count", "voters", "residences"
    )


def snapshot_overlap(voters: DataFrame) -> DataFrame:
    """Estimate the Jaccard index of ids and full records per snapshot pair using theta sketches."""
    hashes = {"id": fingerprint("voter_id"), "record": fingerprint(*VOTER.names)}
    sketches = checkpoint(
        voters.select(
            "extract_date", *[expr.alias(name) for name, expr in hashes.items()]
        )
        .groupBy("extract_date", _merge_group())
        .agg(*[theta_sketch_agg(name, SKETCH_BITS).alias(name) for name in hashes])
        .groupBy("extract_date")
        .agg(*[theta_union_agg(name, SKETCH_BITS).alias(name) for name in hashes])
    )

    def estimate_jaccard(name: str) -> Column:
        # Size the union to hold both sketches so it samples at the same rate as the intersection.
        union = theta_union(f"{name}_a", f"{name}_b", SKETCH_BITS + 2)
        intersection = theta_intersection(f"{name}_a", f"{name}_b")
        jaccard = theta_sketch_estimate(intersection) / theta_sketch_estimate(union)
        return jaccard.alias(f"{name}_overlap")

    return (
        sketches.toDF("date_a", "id_a", "record_a")
        .withColumn("date_b", explode(date_array(snapshot_dates(sketches))))
        .filter(col("date_a") < col("date_b"))
        .join(sketches.toDF("date_b", "id_b", "record_b"), "date_b")
        .select("date_a", "date_b", estimate_jaccard("id"), estimate_jaccard("record"))
    )


def age_quantiles(voters: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of age in days per snapshot and county."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    age = when(col("days") >= 0, col("days"))
    return (
        voters.withColumn("days", datediff("extract_date", record_date("birth_date")))
        .groupBy("extract_date", "county_code")
        .agg(
            count(age).alias("row_count"),
            percentile_approx(age, list(quantiles.values()), QUANTILE_ACCURACY).alias(
                "ages"
            ),
        )
        .filter(col("row_count") > 0)
        .withColumns({name: col("ages")[i] for i, name in enumerate(quantiles)})
        .drop("ages")
    )


def frequent_addresses(voters: DataFrame, min_support: float) -> DataFrame:
    """Find all street addresses that account for at least ``min_support`` of all occurrences.

    No address below half that frequency is returned. A frequent-items sketch with m counters has
    an error of at most 3.5 / m of the total count. With 16 / min_support counters that is under
    min_support / 4, so a cutoff of 0.75 * min_support satisfies both guarantees.
    """
    capacity = round(16 / min_support)
    address_structs = [
        struct(
            col(f"{kind}_address1").alias("line"),
            col(f"{kind}_zipcode").alias("zipcode"),
        )
        for kind in ("res", "mail")
    ]
    # Normalized streets have no consecutive or trailing spaces, so this separator is unambiguous.
    separator = "  "
    address = concat_ws(separator, tidy("line"), null_to_empty(zip5("zipcode")))
    top_k = f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {round(2 / min_support)})"
    street = substring_index("item", separator, 1)
    return (
        voters.select(inline(array(*address_structs)))
        .filter(is_stated("line"))
        .select(address.alias("address"))
        .groupBy(_merge_group())
        .agg(
            F.expr(f"approx_top_k_accumulate(address, {capacity})").alias("sketch"),
            count("*").alias("uses"),
        )
        # Spark fails when combining zero sketches; grouping by a constant avoids it on empty input.
        .groupBy(lit("all"))
        .agg(F.expr(top_k).alias("top"), F.sum("uses").alias("all_uses"))
        .select(inline("top"), "all_uses")
        .filter(col("count") >= 0.75 * min_support * col("all_uses"))
        .select(
            street.alias("street"),
            substr("item", length(street) + len(separator) + 1).alias("zip5"),
            col("count").alias("uses"),
        )
    )
