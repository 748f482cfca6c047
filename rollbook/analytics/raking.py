"""Compute phone survey weights by raking (iterative proportional fitting).

Voters with the same county, party and gender always have the same weight, so the roll is
aggregated to one cell per combination and only the cells are raked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from rollbook.functions.text import is_distinct_from
from rollbook.operators.keyed import broadcast_if_small, null_safe_join
from rollbook.operators.snapshots import get_current_roll
from rollbook.storage.scratch import drop_staged, stage

MARGINS = ["county_code", "party_affiliation", "gender"]


def _rake(cells: DataFrame, num_iterations: int) -> DataFrame:
    """Fit weights to each margin in turn, staging each iteration and dropping the previous one."""
    cells = stage(cells.withColumn("weight", lit(1.0)))
    adjustment = try_divide(F.sum("listed"), F.sum(col("reached") * col("weight")))
    for _ in range(num_iterations):
        prev_cells = cells
        for margin in MARGINS:
            factors = cells.groupBy(margin).agg(
                coalesce(adjustment, lit(1.0)).alias("factor")
            )
            cells = null_safe_join(cells, factors, [margin])
            cells = cells.withColumn("weight", col("weight") * col("factor")).drop(
                "factor"
            )
        cells = stage(cells)
        drop_staged(prev_cells)
    return cells


def phone_survey_weights(voters: DataFrame, num_iterations: int) -> DataFrame:
    """Weight current voters with a usable phone number to match the full roll's marginal totals."""
    has_phone = col("day_phone_number").rlike(r"\A(?!0{7})[0-9]{7}\z")
    is_reachable = has_phone & is_distinct_from("is_suppressed", lit("Y"))
    roll = get_current_roll(voters, [*MARGINS, "is_suppressed", "day_phone_number"])
    counts = [count("*").alias("listed"), count_if(is_reachable).alias("reached")]
    cells = _rake(roll.groupBy(MARGINS).agg(*counts), num_iterations)
    weighted = null_safe_join(
        roll.filter(is_reachable), broadcast_if_small(cells), MARGINS
    )
    return weighted.select("voter_id", *MARGINS, "weight")
