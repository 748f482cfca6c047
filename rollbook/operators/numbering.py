"""Consecutive row numbering that scales to tables and groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from rollbook.frames import create_arrow_dataframe
from rollbook.operators.keyed import null_safe_join
from rollbook.storage.scratch import checkpoint

# monotonically_increasing_id stores the row position in these low bits and the partition ID above.
_POSITION_BITS = 33

# IDs are bucketed into runs by dropping the low 16 bits, and runs into ranges by dropping 24 more.
_RUN_BITS = 16
_RANGE_BITS = 24


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "row_no"
) -> DataFrame:
    """Sort a DataFrame globally and number its rows from 1. The result stays sorted.

    Each row's position within its partition is offset by the row count of all preceding partitions.
    Only these per-partition totals are collected and broadcast.
    """
    ordered = checkpoint(
        df.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    ordered = ordered.withColumn("_partition", shiftright("_id", _POSITION_BITS))
    partition_sizes = sorted(ordered.groupBy("_partition").count().collect())
    starts = accumulate((size for _, size in partition_sizes), initial=1)
    partition_offsets = create_arrow_dataframe(
        df.sparkSession,
        [(partition, start) for (partition, _), start in zip(partition_sizes, starts)],
        "_partition bigint, _start bigint",
    )
    row_number = col("_start") + col("_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    return ordered.join(broadcast(partition_offsets), "_partition").select(
        row_number.alias(output_col), *df.columns
    )


def number_within_group(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    output_col: str,
    predicate: Column,
) -> DataFrame:
    """Number all rows in each group by a unique bigint ID, then return those matching ``predicate``.

    The row number is the sum of the row's position in its run of IDs, the row count of earlier runs
    in its range, and the row count of earlier ranges. No window partition exceeds 2**24 rows,
    regardless of group size or ID distribution.
    """

    def count_preceding_rows(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("_rows").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("_rows")

    run_key = [*group_cols, "_run"]
    range_key = [*group_cols, "_range"]
    df = df.withColumn("_run", shiftright(id_col, _RUN_BITS))
    run_counts = df.groupBy(*run_key).agg(count("*").alias("_rows"))
    run_counts = run_counts.withColumn("_range", shiftright("_run", _RANGE_BITS))
    range_counts = run_counts.groupBy(*range_key).agg(F.sum("_rows").alias("_rows"))
    offsets = null_safe_join(
        run_counts.select(
            *range_key,
            "_run",
            count_preceding_rows(range_key, "_run").alias("_in_range"),
        ),
        range_counts.select(
            *range_key,
            count_preceding_rows(group_cols, "_range").alias("_before_range"),
        ),
        range_key,
    ).select(*run_key, (col("_in_range") + col("_before_range")).alias("_offset"))
    run_row_number = F.row_number().over(Window.partitionBy(*run_key).orderBy(id_col))
    numbered = null_safe_join(
        df.withColumn(output_col, run_row_number).filter(predicate), offsets, run_key
    )
    return numbered.withColumn(output_col, col("_offset") + col(output_col)).drop(
        "_run", "_offset"
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add a ``before`` column with the sum of ``amount`` over the preceding rows in each group.

    Rows are ordered by ``bucket``, then by ``order``. Each window covers either one bucket or a
    group's bucket totals, so no task processes an entire group.
    """
    key = [*group_cols, "_bucket"]
    df = df.withColumns({"_bucket": bucket, "_amount": amount})

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum("_amount").over(window.rowsBetween(Window.unboundedPreceding, -1))

    bucket_totals = df.groupBy(*key).agg(F.sum("_amount").alias("_amount"))
    bucket_offsets = bucket_totals.select(
        *key, sum_preceding(group_cols, ["_bucket"]).alias("_origin")
    )
    joined = df.withColumn("before", sum_preceding(key, order)).join(
        bucket_offsets, key
    )
    prefix_sum = zeroifnull("_origin") + zeroifnull("before")
    return joined.withColumn("before", prefix_sum).drop("_bucket", "_amount", "_origin")


def paginate(
    df: DataFrame, order: Sequence[str], offsets: Sequence[int], page_size: int
) -> DataFrame:
    """Sort a DataFrame and return the pages at ``offsets``, with a global 1-based ``row_no``.

    Each task keeps only enough rows to reach the end of the last page, and only those are numbered.
    """
    top_rows = (
        df.orderBy(*order)
        .limit(max(offsets) + page_size)
        .coalesce(1)
        .sortWithinPartitions(*order)
    )
    numbered = top_rows.select((monotonically_increasing_id() + 1).alias("row_no"), "*")
    page_filters = [
        col("row_no").between(offset + 1, offset + page_size) for offset in offsets
    ]
    return numbered.filter(reduce(or_, page_filters))
