"""Mix sources to target weights on a low-discrepancy schedule.

Each source is read as a stream of documents, reshuffled every epoch and split into blocks with a
fixed word count. The mix is a sequence of *slots*. Slot ``i`` maps to ``i`` times the golden ratio,
modulo 1, and is assigned to the source whose range of the unit interval contains that point. A
source's ``r``-th slot gets its ``r``-th block. These points cover the interval evenly, so any
contiguous range of the mix, not just the whole, is within a few blocks of the target weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.frames import create_arrow_dataframe
from rollbook.llm import arrays, corpus
from rollbook.operators.keyed import null_safe_join
from rollbook.operators.numbering import with_exclusive_prefix_sum
from rollbook.storage.scratch import stage

WEIGHT_CYCLE = (5, 2, 1)
MAX_EPOCHS = 3
BLOCK_WORDS = 1024

# Limit the number of sources, since they are collected to the driver and broadcast.
MAX_SOURCES = 100_000

_WORD = re.compile(corpus.WORD_PATTERN)
_SOURCE_SCHEMA = (
    "source string, source_no int, source_size bigint, target double, quota bigint"
)


def capped_targets(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing the excess until no target exceeds its cap."""
    exact_weights = [Fraction(weight) for weight in weights]
    if any(weight < 0 for weight in exact_weights):
        raise ValueError("weights must not be negative")
    targets = [Fraction(0)] * len(exact_weights)
    remaining_weight = sum(exact_weights)
    active_sources = [source for source, weight in enumerate(exact_weights) if weight]
    for source in sorted(
        active_sources, key=lambda source: caps[source] / exact_weights[source]
    ):
        targets[source] = min(
            total * exact_weights[source] / remaining_weight, Fraction(caps[source])
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def _schedule_blocks(
    sources_df: DataFrame, quotas: Sequence[int], block_words: int
) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each source. The result includes unused slots."""
    block_counts = [-(-quota // block_words) for quota in quotas]
    n_blocks = max(sum(block_counts), 1)
    boundaries = [
        (end << 64) // n_blocks for end in accumulate(block_counts) if end < n_blocks
    ]

    @arrow_udf("int")
    def assign_source(slots: pa.Array) -> pa.Array:
        points = (slots.to_numpy().astype(np.uint64) + 1) * arrays.GOLDEN_GAMMA
        return pa.array(
            np.searchsorted(np.array(boundaries, np.uint64), points, "right"),
            pa.int32(),
        )

    # Gaps between n golden-ratio points are below 2 / n, so doubling the slots covers every block.
    slots_df = sources_df.sparkSession.range(2 * n_blocks).toDF("slot")
    slots_df = slots_df.withColumn("source_no", assign_source("slot"))
    bucket = floor(col("slot") / math.isqrt(2 * n_blocks))
    ranked_df = with_exclusive_prefix_sum(
        slots_df, ["source_no"], bucket, ["slot"], lit(1)
    )
    return ranked_df.select("source_no", col("before").alias("block"), "slot")


def _build_blocks(
    ledger_df: DataFrame, n_rows: int, block_words: int, seed: int
) -> DataFrame:
    """Split documents into the segments that fill each source's blocks, up to its word quota."""
    epochs = sequence(lit(0), expr("(quota - 1) div source_size"))
    doc_epochs_df = ledger_df.filter((col("size") > 0) & (col("quota") > 0))
    doc_epochs_df = doc_epochs_df.withColumn("epoch", explode(epochs))
    doc_epochs_df = doc_epochs_df.withColumn(
        "lot", xxhash64(lit(seed), "epoch", "doc_id", "text_key")
    )
    bucket = shiftright("lot", 63 - n_rows.bit_length() // 2)
    offsets_df = with_exclusive_prefix_sum(
        doc_epochs_df, ["source_no", "epoch"], bucket, ["lot", "row_no"], col("size")
    )
    offsets_df = offsets_df.withColumn(
        "start", col("epoch") * col("source_size") + col("before")
    )
    offsets_df = offsets_df.withColumn(
        "end", least(col("start") + col("size"), "quota")
    )
    block_ids = expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
    segments_df = offsets_df.filter(col("start") < col("end")).withColumn(
        "block", explode(block_ids)
    )
    segment_start = greatest("start", col("block") * block_words)
    segment_end = least("end", (col("block") + 1) * block_words)
    return segments_df.withColumns(
        {
            "offset": segment_start % block_words,
            "first_word": segment_start - col("start"),
            "n_words": segment_end - segment_start,
        }
    )


def _take_first_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    def truncate(text: str | None, count: int) -> str | None:
        return (
            text and text[: next(islice(_WORD.finditer(text), count - 1, None)).end()]
        )

    return pa.array(map(truncate, texts.to_pylist(), counts.to_pylist()), pa.string())


def _identity_columns() -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        make_valid_utf8(col("source").cast("string")).alias("source"),
        corpus.text_key().alias("text_key"),
    ]


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources.

    ``pieces`` is the schedule. Each row places ``n_words`` words of a document, starting at
    ``first_word``, at word ``offset`` of ``slot``, for one ``epoch`` of its ``source``. Slots are
    ascending, with a few gaps at the end where a source has reached its quota.
    """

    ledger: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return the number of words taken from each input row.

        Columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        """
        usage_df = self.pieces.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
        return self.ledger.join(usage_df, "row_no", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def _readings(self) -> DataFrame:
        """Return each ledger row once per epoch that uses it, with the ``n_words`` used."""
        counts_df = self.pieces.groupBy("row_no", "epoch").agg(
            F.sum("n_words").alias("n_words")
        )
        join_key = struct("doc_id", "source", "text_key")
        return counts_df.join(self.ledger, "row_no").withColumn("row", join_key)

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the plan's input rows unchanged, once per epoch that uses them.

        The document that crosses a source's target is included if at least half of it is
        scheduled, or if the source would otherwise contribute nothing. Rows with the same id,
        source and text are interchangeable.
        """
        n_words = col("n_words")
        selected_df = self._readings().filter(
            (2 * n_words >= col("size")) | (n_words == col("quota"))
        )
        return corpus.join_on_key(
            docs,
            struct(*_identity_columns()),
            selected_df.select("row"),
            "inner",
            once=True,
        )

    def materialise(self, docs: DataFrame) -> DataFrame:
        """Return the plan's input rows, once per epoch that uses them.

        Each source's last document is truncated after the word that reaches the target. Rows with
        the same id, source and text are interchangeable.
        """
        limit_col = corpus.unique_column_name(docs, "n_words")
        limits_df = self._readings().select(
            "row", nullif("n_words", "size").alias(limit_col)
        )
        joined_df = corpus.join_on_key(
            docs, struct(*_identity_columns()), limits_df, "inner", once=True
        )
        text_to_truncate = when(col(limit_col).isNotNull(), corpus.valid_text())
        truncated_text = arrow_udf(_take_first_words, "string")(
            text_to_truncate, limit_col
        )
        return joined_df.withColumn("text", coalesce(truncated_text, "text")).drop(
            limit_col
        )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float] = WEIGHT_CYCLE,
    share: float = 1,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix containing ``share`` times the total word count of ``docs``.

    ``weights`` is either a mapping from source to weight (0 if missing) or a sequence cycled over
    the sources in code point order. No source is read more than ``max_epochs`` times; any shortfall
    is redistributed to the others. Each source contributes its target, rounded to a whole word.

    A null source is treated as a separate source and sorts last. Texts that are null or contain no
    words have size 0 and are never selected, while long texts span multiple blocks. Rows with null
    or duplicate ids are counted individually. Only ``doc_id``, ``source`` and ``text`` are read,
    and empty input produces an empty mix. Raises ``ValueError`` if there are more than
    ``MAX_SOURCES`` sources.
    """
    row_no = monotonically_increasing_id().alias("row_no")
    doc_sizes_df = stage(
        docs.select(*_identity_columns(), corpus.word_count().alias("size"), row_no)
    )
    totals_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("words"), F.count("*").alias("rows")
    )
    source_stats = totals_df.limit(MAX_SOURCES + 1).collect()
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources")
    source_stats.sort(key=lambda row: (row.source is None, row.source))
    names = [row.source for row in source_stats]
    sizes = [row.words for row in source_stats]
    if isinstance(weights, Mapping):
        source_weights = [weights.get(name, 0) for name in names]
    else:
        source_weights = list(islice(cycle(weights), len(names)))
    caps = [max_epochs * size for size in sizes]
    targets = capped_targets(Fraction(share) * sum(sizes), source_weights, caps)
    quotas = [round(target) for target in targets]

    source_rows = zip(names, range(len(names)), sizes, map(float, targets), quotas)
    sources_df = create_arrow_dataframe(docs.sparkSession, source_rows, _SOURCE_SCHEMA)
    ledger_df = null_safe_join(doc_sizes_df, broadcast(sources_df), ["source"])
    blocks_df = _build_blocks(
        ledger_df, sum(row.rows for row in source_stats), block_words, seed
    )
    schedule_df = blocks_df.join(
        _schedule_blocks(sources_df, quotas, block_words), ["source_no", "block"]
    )
    columns = [
        "slot",
        "offset",
        "source",
        "epoch",
        "doc_id",
        "row_no",
        "first_word",
        "n_words",
    ]
    return MixPlan(ledger_df, stage(schedule_df.select(*columns)))
