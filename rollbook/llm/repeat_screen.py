"""Filter out text that cannot be part of a long duplicate substring before suffix sorting.

Each window of the minimum match length has an *anchor*: a slightly shorter substring that starts
at whichever of its first few positions has the lowest hash (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). The anchor depends only on the window's bytes, so equal windows have equal
anchors, and a unique anchor implies a unique window. Hash collisions only cause false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm import arrays, corpus, exchange

MIN_WINDOW_BYTES = 16
ANCHOR_CHOICES = 32

_BLOCK_WINDOWS = 1 << 20
_POSITION_BITS = 24
_OWNER_BYTES = 16 << 20

_CANDIDATE_RANGE_SCHEMA = (
    "text_key binary, first bigint, last bigint, lead bigint, lead_at bigint"
)


def _find_anchor_positions(
    words: np.ndarray, n_windows: int, n_choices: int
) -> np.ndarray:
    """Return the minimum-hash position among the first ``n_choices`` positions of each window."""
    keys = (
        words[: n_windows + n_choices - 1] * arrays.GOLDEN_GAMMA
        >> _POSITION_BITS
        << _POSITION_BITS
    )
    keys |= np.arange(len(keys), dtype=np.uint64)
    width = 1
    while width < n_choices:
        step = min(width, n_choices - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return (keys & (1 << _POSITION_BITS) - 1).view(np.int64)


def _iter_blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """Yield overlapping chunks of the concatenated texts, each with its text keys and offsets."""
    for batch in batches:
        data, bounds = arrays.flatten_bytes(batch["text"])
        for start in range(0, len(data) - window + 1, _BLOCK_WINDOWS):
            chunk = data[start : start + _BLOCK_WINDOWS + window - 1]
            low = np.searchsorted(bounds, start, "right") - 1
            high = np.searchsorted(bounds, start + len(chunk))
            yield chunk, batch.select(["text_key"])[low:high], bounds[
                low : high + 1
            ] - start


def _emit_anchor_counts(
    batches: Iterator[pa.RecordBatch], window: int, owners: int
) -> Iterator[pa.RecordBatch]:
    n_choices = min(ANCHOR_CHOICES, window // 4)
    anchor_length = window - n_choices + 1
    for block_id, (data, keys, bounds) in exchange.assign_block_ids(
        _iter_blocks(batches, window)
    ):
        words = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
        positions = _find_anchor_positions(words, len(data) - window + 1, n_choices)
        # Windows that cross a text boundary have no anchor.
        for end in bounds[1:]:
            positions[max(end - window + 1, 0) : end] = -1
        runs = arrays.find_run_offsets(positions)
        anchors = positions[runs[:-1]]
        starts = anchors[anchors >= 0]
        hashes = np.zeros((anchors >= 0).sum(), np.uint64)
        for offset in range(0, anchor_length, 8):
            arrays.absorb(hashes, words[min(offset, anchor_length - 8) :][starts])
        fingerprints, counts, slots = arrays.sum_by_key(
            hashes >> 64 - exchange.FINGERPRINT_BITS, np.ones(len(hashes), bool)
        )
        leads = np.where(anchors >= 0, anchors - runs[:-1] + 1, 0)
        context = arrays.pack(keys, bounds, np.diff(runs), leads, slots)
        yield exchange.build_frequency_messages(
            block_id, fingerprints, counts, owners, context
        )


def _merge_adjacent_runs(
    answers: np.ndarray,
    keys: pa.RecordBatch,
    bounds: np.ndarray,
    lengths: np.ndarray,
    leads: np.ndarray,
    slots: np.ndarray,
) -> pa.Table:
    """Merge adjacent runs of windows with duplicate anchors into candidate ranges."""
    runs = arrays.lengths_to_offsets(lengths)
    scores = np.zeros(len(lengths), np.int64)
    scores[leads > 0] = answers[slots]
    repeated = np.flatnonzero(scores)
    ranges = arrays.find_run_offsets(repeated - np.arange(len(repeated)))
    by_score = np.lexsort(
        (-scores[repeated], arrays.lengths_to_segment_ids(np.diff(ranges)))
    )
    most_frequent = repeated[by_score[ranges[:-1]]]
    firsts = runs[repeated[ranges[:-1]]]
    lasts = runs[repeated[ranges[1:] - 1] + 1] - 1
    text_idx = np.searchsorted(bounds, firsts, "right") - 1
    return pa.table(
        {
            "text_key": keys["text_key"].take(text_idx),
            "first": firsts - bounds[text_idx],
            "last": lasts - bounds[text_idx],
            "lead": scores[most_frequent],
            "lead_at": runs[most_frequent]
            + leads[most_frequent]
            - 1
            - bounds[text_idx],
        }
    )


def find_candidate_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Find the offset ranges where a duplicate substring may start.

    ``texts`` is a materialised table of ``text_key``, ``text`` and ``size``. Each output row gives
    the ``first`` and ``last`` offset of a range. ``lead`` identifies its most frequent anchor,
    located at ``lead_at``; ranges with the same ``lead`` have similar content.
    """
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"repeats must be at least {MIN_WINDOW_BYTES} bytes long")
    owners = exchange.choose_owner_count(
        texts, corpus.total(texts, "size"), _OWNER_BYTES
    )
    emit_counts = partial(_emit_anchor_counts, window=window, owners=owners)
    messages = texts.select("text_key", "text").mapInArrow(
        emit_counts, exchange.MESSAGE_SCHEMA
    )
    return exchange.read_frequencies(
        messages, _merge_adjacent_runs, _CANDIDATE_RANGE_SCHEMA
    )
