"""Exact similarity self-joins that avoid comparing all pairs within a block.

Both joins take distinct ``value`` strings and a blocking key, ``block``, and return the matching
pairs ``value_a`` < ``value_b`` of each block. Candidates come from joining on short signatures,
chosen so that every true match shares one. The join verifies them, so it emits only true matches.

Spark estimates a signature table's size from the compressed source strings, though it is hundreds
of times larger in memory. These tables therefore use sort-merge joins and are never broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_union,
    call_function,
    col,
    desc,
    explode,
    expr,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    row_number,
    shiftright,
    size,
    when,
    zeroifnull,
)

from rollbook.functions.text import single_deletions, trigrams
from rollbook.operators.keyed import null_safe_join
from rollbook.storage.scratch import stage

# Floating-point tolerance, so that pairs exactly at the threshold are not excluded.
_EPSILON = 1e-9

# Number of 64-bit words in the bitmask of a trigram set.
_MASK_WORDS = 2

# Approximate maximum number of trigrams that one task generates and counts.
TRIGRAMS_PER_TASK = 250_000


def _drop_singleton_blocks(values: DataFrame, block: Sequence[str]) -> DataFrame:
    """Drop blocks that contain only one value. Usually few rows remain."""
    multi_value_blocks = (
        values.groupBy(*block).count().filter(col("count") > 1).drop("count")
    )
    return stage(null_safe_join(values, multi_value_blocks, block, "left_semi"))


def _match_by_signature(
    signatures: DataFrame, block: Sequence[str], is_match: Column
) -> DataFrame:
    """Self-join on block and ``signature``, and return the distinct pairs satisfying ``is_match``.

    Non-key columns are suffixed with ``_a`` and ``_b``.
    """
    join_keys = [*block, "signature"]
    other_cols = [name for name in signatures.columns if name not in join_keys]
    left, right = (
        signatures.withColumnsRenamed({c: f"{c}_{side}" for c in other_cols})
        for side in "ab"
    )
    candidates = left.join(right.hint("merge"), join_keys)
    pairs = candidates.filter((col("value_a") < col("value_b")) & is_match)
    return pairs.select(*block, "value_a", "value_b").distinct()


def one_edit_pairs(values: DataFrame, block: Sequence[str]) -> DataFrame:
    """Return pairs with a Levenshtein distance of exactly one.

    The signatures are the string itself and its single-character deletions. Regardless of block
    size, only strings within one insertion of a signature can share it.
    """
    signatures = _drop_singleton_blocks(values, block).withColumn(
        "signature", explode(single_deletions("value"))
    )
    return _match_by_signature(
        signatures, block, levenshtein("value_a", "value_b", 1) == 1
    )


def _trigram_mask_word(trigrams_col: str, word_index: int) -> Column:
    """Build one 64-bit word of a bitmask in which each trigram's hash sets one bit."""

    def set_bit(mask: Column, trigram: Column) -> Column:
        bit = pmod(F.hash(trigram), lit(64 * _MASK_WORDS))
        in_word = (shiftright(bit, 6) == word_index).cast("bigint")
        return mask.bitwiseOR(call_function("shiftleft", in_word, bit % 64))

    return aggregate(trigrams_col, lit(0).cast("bigint"), set_bit)


def _repartition_by_trigram_count(values: DataFrame) -> DataFrame:
    """Repartition staged values by trigram count, as an input split has too many for one task."""
    total_chars = values.agg(zeroifnull(F.sum(length("value")))).first()[0]
    cores = values.sparkSession.sparkContext.defaultParallelism
    return values.repartition(
        max(total_chars // TRIGRAMS_PER_TASK + 1, cores), *values.columns
    )


def trigram_pairs(
    values: DataFrame, block: Sequence[str], threshold: float
) -> DataFrame:
    """Return pairs whose trigram Jaccard index, ``similarity``, is at least ``threshold``.

    Uses prefix filtering: with each string's trigrams ordered rarest first within its block, a
    matching pair must share one early enough for the rest to reach the required overlap (Xiao et
    al., "Efficient similarity joins for near duplicate detection", 2008). This avoids generating
    candidates from trigrams common to a whole block. Bitmasks then prune most candidates, since
    the Hamming distance of two masks is a lower bound on the symmetric difference of their sets.
    """
    join_keys = [*block, "signature"]
    masks = {
        f"mask{word}": _trigram_mask_word("grams", word) for word in range(_MASK_WORDS)
    }
    trigrams_df = (
        _repartition_by_trigram_count(_drop_singleton_blocks(values, block))
        .withColumn("grams", trigrams("value"))
        .withColumns({"size": size("grams"), **masks})
        .withColumn("signature", explode("grams"))
        .drop("grams")
    )
    shared_trigrams = trigrams_df.groupBy(join_keys).count().filter(col("count") > 1)
    frequency_window = Window.partitionBy(*block, "value").orderBy(
        desc("count"), "signature"
    )
    signatures = (
        null_safe_join(trigrams_df, shared_trigrams.hint("merge"), join_keys)
        .withColumn("remaining", row_number().over(frequency_window))
        .filter(col("remaining") >= threshold * col("size") - _EPSILON)
        .drop("count")
    )
    total_size = col("size_a") + col("size_b")
    hamming_distance = sum(expr(f"bit_count({mask}_a ^ {mask}_b)") for mask in masks)
    max_overlap = least(
        "remaining_a", "remaining_b", (total_size - hamming_distance) / 2
    )
    can_match = max_overlap >= total_size * (threshold / (1 + threshold)) - _EPSILON
    trigram_sets = trigrams("value_a"), trigrams("value_b")
    similarity = size(array_intersect(*trigram_sets)) / size(array_union(*trigram_sets))
    matches = _match_by_signature(
        signatures, block, when(can_match, similarity >= threshold)
    )
    return matches.withColumn("similarity", similarity)
