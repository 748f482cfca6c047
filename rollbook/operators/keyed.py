"""Join and ranking helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from rollbook.storage.scratch import checkpoint

# Maximum row count and data size for a broadcast.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 64 << 20

# Maximum hash table size per task in a shuffle hash join.
HASHED_ROWS_PER_TASK = 500_000
HASH_JOIN_BYTES_PER_TASK = 32 << 20

RANKING_SALT_BUCKETS = 256


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key_and_split(df: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition by key and input split, so each task writes few keys and skewed keys are spread out."""
    with_split_id = df.withColumn("_split", spark_partition_id())
    return with_split_id.repartition(get_shuffle_partitions(df), "_split", *key).drop(
        "_split"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality, keeping the key columns from ``left``.

    Also use this to join a per-key aggregate back to its source rows. A plain join would reuse the
    aggregate's partitioning, and adaptive query execution (AQE) can only split a skewed partition
    when both sides are shuffled for the join itself, as they are in a null-safe join.
    """
    aliases = {name: f"_right_{name}" for name in key}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _measure_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and total byte size of the values cast to strings, in one pass."""
    row_bytes = octet_length(
        concat_ws("", *(df[name].cast("string") for name in df.columns))
    )
    return df.agg(count("*"), zeroifnull(F.sum(row_bytes))).first()


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a stored or checkpointed table to check whether it is within the broadcast limits."""
    row_count, size_bytes = _measure_size(df)
    return row_count <= BROADCAST_ROWS and size_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table, such as a lookup table, if it is small enough."""
    return broadcast(df) if fits_broadcast(df) else df


def with_join_hint(keys: DataFrame) -> DataFrame:
    """Checkpoint a table of distinct keys and hint the cheapest join strategy for its size.

    Small tables are broadcast to avoid shuffling the other side; AQE would learn their size too
    late for that. Medium tables use a shuffle hash join to avoid a sort. Larger tables fall back
    to a sort-merge join, which can spill to disk.
    """
    keys = checkpoint(keys)
    row_count, size_bytes = _measure_size(keys)
    if row_count <= BROADCAST_ROWS and size_bytes <= BROADCAST_BYTES:
        return broadcast(keys)
    num_tasks = get_shuffle_partitions(keys)
    use_hash_join = (
        row_count <= HASHED_ROWS_PER_TASK * num_tasks
        and size_bytes <= HASH_JOIN_BYTES_PER_TASK * num_tasks
    )
    return keys.hint("shuffle_hash" if use_hash_join else "merge")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered from 1 in ``rank_col``.

    Input rows are expected to be distinct. No task ranks an entire group: for small limits, Spark
    already applies a window group limit before the shuffle, and larger limits are first applied
    within salted buckets of each group.
    """

    def rank_and_limit(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*group_cols, *salt_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, rank).filter(col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(df, pmod(xxhash64(*df.columns), lit(RANKING_SALT_BUCKETS)))
    return rank_and_limit(df)
