"""Distributed suffix sorting using the difference cover {1, 2} modulo 3 (DC3).

Implements the algorithm of Kärkkäinen, Sanders and Burkhardt ("Linear work suffix array
construction", 2006), limited to the comparison depth requested by the caller:

1. Sort the symbol triples at positions 1 and 2 modulo 3, and replace each with its rank.
2. Recurse on this reduced text, which is two thirds as long and needs a third of the depth.
3. Merge in the suffixes at positions 0 modulo 3. Any two suffixes reach sampled positions after a
   common shift of at most two symbols, so comparing them takes only a few symbols and a rank.
4. Compare adjacent suffixes in the result the same way. Those equal to the full depth are *tied*.

The text is split into blocks, and no compared prefix crosses a block boundary. Each sort is global:
sampled splitters range-partition the keys, each block sends its distinct keys to their ranges, and
one task ranks each range. Keys are thus deduplicated before the shuffle, and comparisons are exact
rather than hash-based.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm import arrays, exchange
from rollbook.llm.suffix_keys import (
    DifferenceCoverOrder,
    BytewiseOrder,
    as_byte_matrix,
    as_byte_strings,
    distinct_rows,
    hstack_bytes,
    windows,
)
from rollbook.storage.scratch import drop_staged, stage_bulk

RANGE_SUFFIXES = 1 << 20

# Cap the range count because splitters are selected on the driver and sent to every task.
MAX_RANGES = 1 << 18
_SAMPLES_PER_RANGE = 32

# Each range reserves this multiple of its expected number of ranks.
_RANK_HEADROOM = 16

# Prefixes of up to this many symbols are no wider than merge keys, so they are sorted directly.
_DIRECT_DEPTH = 6

_BLOCKS_SCHEMA = "block bigint, symbols binary, wanted binary"


@dataclass(frozen=True)
class BlockedText:
    """A materialised table of ``block``, ``symbols`` and ``wanted``, totalling ``length`` symbols.

    ``symbols`` is a packed byte matrix with one big-endian symbol of ``width`` bytes per row.
    ``wanted`` is a packed boolean mask of the positions whose suffixes should be ranked.
    """

    blocks: DataFrame
    width: int
    length: int
    range_suffixes: int = RANGE_SUFFIXES

    def range_size(self) -> int:
        """Return the suffix count per range: ``range_suffixes``, or fewer to avoid idle tasks."""
        n_ranges = exchange.choose_owner_count(
            self.blocks, self.length, self.range_suffixes
        )
        if n_ranges > MAX_RANGES:
            raise ValueError(f"{self.length} suffixes need a greater range_suffixes")
        return max(self.length // n_ranges, _SAMPLES_PER_RANGE)


def _sample_positions(length: int) -> np.ndarray:
    """Return the sampled positions in reduced-text order: 1 modulo 3, then 2 modulo 3."""
    return np.concatenate([np.arange(0, length, 3) + 1, np.arange(0, length, 3) + 2])


def _required_sample_mask(mask: np.ndarray) -> np.ndarray:
    """Return a mask of sampled positions within the first three symbols of a requested suffix."""
    required = np.zeros(len(mask) + 2, bool)
    for step in range(3):
        required[step : len(mask) + step] |= mask
    return np.concatenate([required[1:-1:3], required[2::3]])


def _requested_positions(block: dict) -> np.ndarray:
    return np.flatnonzero(block["wanted"])


def _prefixes(block: dict, starts: np.ndarray, depth: int) -> np.ndarray:
    return windows(block["symbols"], starts, depth)


def _difference_cover_records(
    block: dict, starts: np.ndarray, depth: int, order: DifferenceCoverOrder
) -> np.ndarray:
    required = _required_sample_mask(block["wanted"]).reshape(2, -1)
    ranks_by_position = np.zeros((required.size, order.rank), np.uint8)
    as_byte_strings(ranks_by_position).reshape(-1, 2).T[required] = as_byte_strings(
        block["ranks"]
    )
    triple_idx, phases = np.divmod(starts, 3)
    return hstack_bytes(
        windows(block["symbols"], starts, 2),
        windows(ranks_by_position, 2 * triple_idx + (phases == 2), 2),
        windows(block["symbols"], starts + depth - order.tail, order.tail),
        phases.astype(np.uint8)[:, None],
    )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
    for batch in batches:
        columns = batch.drop_columns("block").column_names
        for row, block_id in enumerate(batch["block"].to_pylist()):
            yield block_id, {
                name: arrays.unpack(batch[name][row])[0] for name in columns
            }


def _pack_block(block_id: int, **parts: np.ndarray) -> pa.RecordBatch:
    packed = {name: [arrays.pack(part)] for name, part in parts.items()}
    return pa.record_batch({"block": [block_id], **packed})


def _argsort_by_range(range_ids: np.ndarray) -> np.ndarray:
    return np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )


@dataclass(frozen=True)
class _SortSpec:
    """A global sort of each block's ``records(block, starts)`` at positions ``starts(block)``."""

    order: BytewiseOrder | DifferenceCoverOrder
    starts: Callable[[dict], np.ndarray]
    records: Callable[[dict, np.ndarray], np.ndarray]
    range_size: int

    def sample(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fraction = min(_SAMPLES_PER_RANGE / self.range_size, 1)
        for block_id, block in _unpack_blocks(batches):
            rng = np.random.default_rng(block_id)
            starts = self.starts(block)
            sampled = rng.choice(
                starts, rng.binomial(len(starts), fraction), replace=False
            )
            yield pa.record_batch({"payload": [self.records(block, sampled).tobytes()]})

    def send(
        self, batches: Iterator[pa.RecordBatch], splitters: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for block_id, block in _unpack_blocks(batches):
            records, inverse = distinct_rows(self.records(block, self.starts(block)))
            range_ids = self.order.count_below(splitters, records)
            order = _argsort_by_range(range_ids)
            # Inverse indices are mostly consecutive, so their deltas compress well.
            deltas = np.diff(inverse, prepend=0).astype(np.uint32)
            context = arrays.pack(block_id, block["wanted"], deltas, range_ids)
            yield exchange.build_messages(
                block_id, as_byte_strings(records)[order], range_ids[order], context
            )

    def rank_range(self, records: np.ndarray, _: int) -> np.ndarray:
        """Rank the records within one range, encoding each result as ``2 * rank + is_tied``."""
        order, is_new_key = self.order.sort(as_byte_matrix(records))
        ranks = np.cumsum(is_new_key) - 1
        if ranks[-1] >= _RANK_HEADROOM * self.range_size:
            raise OverflowError(
                "a range got far more suffixes than its sample foretold"
            )
        replies = np.empty(len(order), np.uint32)
        replies[order] = 2 * ranks + (np.bincount(ranks)[ranks] > 1)
        return replies


def _run_sort(
    spec: _SortSpec, blocks: DataFrame, result_fn: Callable[..., dict], schema: str
) -> tuple[DataFrame, int]:
    """Sort and stage ``result_fn(ranks, tied, mask)`` per block; also return the rank width."""
    record_dtype = np.dtype(f"S{spec.order.width}")
    sample_table = blocks.mapInArrow(spec.sample, "payload binary").toArrow()
    sample = as_byte_matrix(exchange.decode_records(sample_table, record_dtype))
    splitters = sample[
        spec.order.sort(sample)[0][_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    ]
    stride = _RANK_HEADROOM * spec.range_size
    width = -(-((len(splitters) + 1) * stride - 1).bit_length() // 8)

    def decode_replies(
        replies: np.ndarray, block_id: int, *context: np.ndarray
    ) -> pa.Table:
        mask, deltas, range_ids = context
        encoded = np.empty(len(range_ids), np.int64)
        inverse = np.cumsum(deltas.view(np.int32))
        encoded[_argsort_by_range(range_ids)] = replies
        ranks = as_byte_matrix((range_ids * stride + (encoded >> 1)).astype(">u8"))[
            :, -width:
        ]
        tied = (encoded & 1 > 0) | (np.bincount(inverse) > 1)
        parts = result_fn(ranks.take(inverse, axis=0), tied[inverse], mask)
        return pa.table(_pack_block(block_id, **parts))

    messages = blocks.mapInArrow(
        partial(spec.send, splitters=splitters), exchange.MESSAGE_SCHEMA
    )
    replies = exchange.answer_messages(messages, record_dtype, spec.rank_range)
    return (
        stage_bulk(
            exchange.read_replies(replies, np.dtype(np.uint32), decode_replies, schema)
        ),
        width,
    )


def _extract_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_id, block in _unpack_blocks(batches):
        triples = _prefixes(block, _sample_positions(len(block["wanted"])), 3)
        yield _pack_block(
            block_id, symbols=triples, wanted=_required_sample_mask(block["wanted"])
        )


def _build_reduced_text(text: BlockedText) -> BlockedText:
    """Build the reduced text by ranking sampled triples. Triples of single bytes are used as is."""
    if text.width == 1:
        reduced = stage_bulk(text.blocks.mapInArrow(_extract_triples, _BLOCKS_SCHEMA))
        width = 3
    else:
        triple_spec = _SortSpec(
            BytewiseOrder(3 * text.width),
            lambda block: _sample_positions(len(block["wanted"])),
            partial(_prefixes, depth=3),
            text.range_size(),
        )
        reduced, width = _run_sort(
            triple_spec,
            text.blocks,
            lambda ranks, _, mask: {
                "symbols": ranks,
                "wanted": _required_sample_mask(mask),
            },
            _BLOCKS_SCHEMA,
        )
    return replace(text, blocks=reduced, width=width, length=text.length * 2 // 3)


def _sort_suffixes(text: BlockedText, depth: int, column: str) -> tuple[DataFrame, int]:
    """Return a staged table of ``block`` and either ``ranks`` or ``tied``, plus the rank width."""

    def run(
        order: BytewiseOrder | DifferenceCoverOrder,
        records: Callable,
        blocks: DataFrame,
    ) -> tuple:
        return _run_sort(
            _SortSpec(order, _requested_positions, records, text.range_size()),
            blocks,
            lambda ranks, tied, _: {column: {"ranks": ranks, "tied": tied}[column]},
            f"block bigint, {column} binary",
        )

    if depth <= _DIRECT_DEPTH:
        return run(
            BytewiseOrder(depth * text.width),
            partial(_prefixes, depth=depth),
            text.blocks,
        )
    reduced_text = _build_reduced_text(text)
    reduced_depth = (depth - 2) // 3
    sample_ranks, rank_width = _sort_suffixes(reduced_text, reduced_depth, "ranks")
    drop_staged(reduced_text.blocks)
    order = DifferenceCoverOrder(text.width, rank_width, depth - 3 * reduced_depth)
    records = partial(_difference_cover_records, depth=depth, order=order)
    merged = run(order, records, text.blocks.join(sample_ranks, "block"))
    drop_staged(sample_ranks)
    return merged


def suffix_ranks(text: BlockedText, depth: int) -> DataFrame:
    """Return the inverse suffix array as packed ``ranks`` of the requested suffixes per ``block``.

    Ranks are big-endian byte rows that sort in the same order as the suffixes' first ``depth``
    symbols. Each requested suffix must have at least that many symbols left in its block.
    """
    return _sort_suffixes(text, depth, "ranks")[0]


def tied_suffixes(text: BlockedText, depth: int) -> DataFrame:
    """Return a packed ``tied`` mask per ``block``, marking requested suffixes that share a rank."""
    return _sort_suffixes(text, depth, "tied")[0]
