"""Remove long substrings that occur more than once in the corpus, using a suffix array.

Suffixes with a common prefix are adjacent in the array (Lee et al., "Deduplicating training data
makes language models better", 2022). Before sorting, identical texts are deduplicated and
``repeat_screen`` filters out text that provably has no duplicates. Neither step loses a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from rollbook.llm import arrays, corpus, exchange
from rollbook.llm.repeat_screen import find_candidate_ranges
from rollbook.llm.suffix_array import RANGE_SUFFIXES, BlockedText, tied_suffixes
from rollbook.storage.scratch import drop_staged, stage, stage_bulk

MIN_BYTES = 200

_BLOCK_BYTES = 1 << 20
_PASSAGE_WINDOWS = 1 << 16

# Align similar passages modulo 3**3 so that three recursion levels of the sort sample the same
# suffixes from each, which can then be deduplicated.
_PERIOD = 27

_BLOCK_SCHEMA = (
    "block bigint, symbols binary, wanted binary, passages binary, size bigint"
)
_SPAN_SCHEMA = "text_key binary, start bigint, end bigint"


def _extract_passages(
    texts: DataFrame, candidate_ranges: DataFrame, window: int
) -> DataFrame:
    """Extract candidate ranges as overlapping passages of bounded size, colocating similar ones."""
    starts = sequence("first", "last", lit(_PASSAGE_WINDOWS))
    chunks = candidate_ranges.withColumn("first", explode(starts))
    size = least(col("last") - col("first") + 1, lit(_PASSAGE_WINDOWS)) + window - 1
    passages = chunks.join(texts, "text_key").select(
        "text_key",
        "first",
        "lead",
        pmod(col("first") - col("lead_at"), lit(_PERIOD)).alias("indent"),
        substring("text", (col("first") + 1).cast("int"), size.cast("int")).alias(
            "passage"
        ),
    )
    return passages.hint("rebalance", "lead").sortWithinPartitions("lead")


def _build_passage_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Pack passages into blocks, setting ``wanted`` where a full window fits in the passage."""
    chunks = (
        b[rows]
        for b in batches
        for rows in arrays.bounded_slices(b["passage"], _BLOCK_BYTES)
    )
    for block_id, passages in exchange.assign_block_ids(chunks):
        data, bounds = arrays.flatten_bytes(passages["passage"])
        sizes = np.diff(bounds)
        padding = passages["indent"].to_numpy()
        padded_bounds = arrays.lengths_to_offsets(
            -(-(padding + sizes) // _PERIOD) * _PERIOD
        )
        starts = padded_bounds[:-1] + padding
        passage_idx = arrays.lengths_to_segment_ids(sizes)
        offsets = np.arange(len(data)) - bounds[passage_idx]
        symbols = np.zeros(padded_bounds[-1], np.uint8)
        mask = np.zeros(padded_bounds[-1], bool)
        symbols[starts[passage_idx] + offsets] = data
        mask[starts[passage_idx] + offsets] = offsets + window <= sizes[passage_idx]
        shifts = passages["first"].to_numpy() - starts
        yield pa.record_batch(
            {
                "block": [block_id],
                "symbols": [arrays.pack(symbols[:, None])],
                "wanted": [arrays.pack(mask)],
                "passages": [
                    arrays.pack(passages.select(["text_key"]), starts, shifts)
                ],
                "size": [len(symbols)],
            }
        )


def _emit_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte span in the source text covered by each run of tied suffixes."""
    for batch in batches:
        for mask, passages, tied in zip(
            batch["wanted"], batch["passages"], batch["tied"]
        ):
            keys, starts, shifts = arrays.unpack(passages)
            positions = np.flatnonzero(arrays.unpack(mask)[0])[arrays.unpack(tied)[0]]
            runs = arrays.find_run_offsets(positions - np.arange(len(positions)))
            firsts = positions[runs[:-1]]
            lasts = positions[runs[1:] - 1]
            passage_idx = np.searchsorted(starts, firsts, "right") - 1
            spans = keys.take(passage_idx).append_column(
                "start", firsts + shifts[passage_idx]
            )
            yield spans.append_column("end", lasts + window + shifts[passage_idx])


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted list for each text."""
    by_start = Window.partitionBy("text_key").orderBy("start")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", col("start") > prev_max_end)
    runs = flagged.withColumn("run", count_if("opens").over(by_start)).groupBy(
        "text_key", "run"
    )
    runs = runs.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return runs.groupBy("text_key").agg(sorted_spans.alias("spans"))


def _spans_by_text(docs: DataFrame, window: int, range_suffixes: int) -> DataFrame:
    df = docs.select(
        corpus.text_key().alias("text_key"), corpus.text_bytes().alias("text")
    )
    df = df.withColumn("size", F.length("text").cast("bigint")).filter(
        col("size") >= window
    )
    texts = stage_bulk(
        df.groupBy("text_key", "size").agg(
            count("*").alias("copies"), first("text").alias("text")
        )
    )
    duplicates = stage(texts.filter(col("copies") > 1).select("text_key", "size"))
    candidate_ranges = stage_bulk(find_candidate_ranges(texts, window))
    passages = _extract_passages(texts, candidate_ranges, window)
    blocks = stage_bulk(
        passages.mapInArrow(
            partial(_build_passage_blocks, window=window), _BLOCK_SCHEMA
        )
    )
    drop_staged(texts, candidate_ranges)

    symbols = blocks.select("block", "symbols", "wanted")
    length = corpus.total(blocks, "size")
    tied = tied_suffixes(BlockedText(symbols, 1, length, range_suffixes), window)
    flagged_blocks = blocks.select("block", "wanted", "passages").join(tied, "block")
    spans = flagged_blocks.mapInArrow(
        partial(_emit_duplicate_spans, window=window), _SPAN_SCHEMA
    )
    merged = stage(
        _merge_spans(spans.union(duplicates.select("text_key", lit(0), "size")))
    )
    drop_staged(duplicates, blocks, tied)
    return merged


def _iter_retained_segments(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        bounds = [
            0,
            *(offset for span in text_spans or [] for offset in span.values()),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _remove_spans_from_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _iter_retained_segments(texts, spans)), pa.binary())


def _remove_spans_from_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def decode_segments(segments: list[bytes]) -> str:
        return "".join(segment.decode(errors="ignore") for segment in segments)

    return pa.array(
        map(decode_segments, _iter_retained_segments(texts, spans)), pa.string()
    )


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, range_suffixes: int = RANGE_SUFFIXES
) -> DataFrame:
    """Add ``spans`` (maximal duplicate byte ranges of ``text``) and ``kept_bytes`` (the rest).

    A byte is a duplicate if it is part of a substring of ``min_bytes`` UTF-8 bytes that also occurs
    elsewhere in the same or another text. All occurrences are marked, including the first and any
    that overlap. Matches never cross text boundaries. Each span has a ``start`` and an exclusive
    ``end`` byte offset. Each task sorts about ``range_suffixes`` suffixes.

    Texts that are null, empty or shorter than ``min_bytes`` have no spans. Rows with identical text
    are duplicates regardless of their ids. Texts are never truncated, and empty input returns no
    rows.
    """
    spans_df = _spans_by_text(docs, min_bytes, range_suffixes)
    df = corpus.join_on_key(docs, corpus.text_key(), spans_df, "left")
    kept_bytes = arrow_udf(_remove_spans_from_bytes, "binary")(
        corpus.text_bytes(), "spans"
    )
    return df.withColumns(
        {"spans": coalesce("spans", array()), "kept_bytes": kept_bytes}
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, range_suffixes: int = RANGE_SUFFIXES
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, leaving other columns unchanged.

    A multi-byte character split by a span boundary is removed entirely. All rows are preserved,
    even if their text becomes empty, and null text stays null.
    """
    spans_col = corpus.unique_column_name(docs, "spans")
    spans_df = _spans_by_text(docs, min_bytes, range_suffixes).withColumnRenamed(
        "spans", spans_col
    )
    df = corpus.join_on_key(docs, corpus.text_key(), spans_df, "left")
    no_spans = col(spans_col).isNull()
    udf_input = when(no_spans, lit(b"")).otherwise(corpus.text_bytes())
    deduped = arrow_udf(_remove_spans_from_text, "string")(udf_input, spans_col)
    return df.withColumn("text", when(no_spans, col("text")).otherwise(deduped)).drop(
        spans_col
    )
