"""Batched corpus-wide key lookups for blocks of text, packing many keys into each shuffled row.

Shingles, word pairs and suffixes are too numerous to shuffle as one row each. Instead, a block
packs its distinct keys into *messages*: one row of fixed-width records per *owner*, which handles
one shard of the key space. Grouping by owner co-locates equal keys; grouping the replies by block
routes the results back to their source. Keys are deduplicated within a block, so hot keys do not
cause skew, and callers choose the number of owners to bound the size of each shard.

A retried task must produce the same messages, so blocks must come from a materialized table or
from sorted partitions, and results must not depend on message order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from rollbook.llm.arrays import (
    binary_array,
    flatten_bytes,
    release_memory,
    find_run_offsets,
    sum_by_key,
    unpack,
)

MESSAGE_SCHEMA = "block bigint, owner int, payload binary"

# To increase parallelism, shards may shrink to this fraction of their maximum size. Below that, the
# overhead of one row per block and owner would outweigh the payload.
_MIN_LOAD_FRACTION = 1 / 8

FINGERPRINT_BITS = 56
_COUNT_BITS = 8
_MAX_COUNT = (1 << _COUNT_BITS) - 1


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_owner_count(df: DataFrame, total_load: int, max_load: int) -> int:
    """Choose enough owners to keep each within ``max_load`` and use the available parallelism."""
    parallelism = min(
        _get_shuffle_partitions(df),
        math.ceil(total_load / (max_load * _MIN_LOAD_FRACTION)),
    )
    return max(math.ceil(total_load / max_load), parallelism, 1)


def group_by_owner(messages: DataFrame) -> GroupedData:
    """Group messages by owner, assigning owners round-robin for better balance than hashing."""
    return messages.repartitionById(_get_shuffle_partitions(messages), "owner").groupBy(
        "owner"
    )


def assign_block_ids(blocks: Iterable) -> Iterator[tuple[int, object]]:
    """Enumerate this task's blocks with ids that are unique across the stage."""
    return enumerate(blocks, TaskContext.get().partitionId() << 32)


def build_messages(
    block_id: int,
    records: np.ndarray,
    owners: np.ndarray,
    metadata: bytes | None = None,
) -> pa.RecordBatch:
    """Build one message per owner from records sorted in ascending order of ``owners``.

    Packed ``metadata`` is sent to a negative owner id and returned unchanged with the replies.
    """
    offsets = find_run_offsets(owners)
    owner_ids = owners[offsets[:-1]].astype(np.int32)
    payloads = binary_array(records, offsets)
    if metadata is not None:
        owner_ids = np.append(
            owner_ids, np.int32(~((block_id + (block_id >> 32)) % 2**31))
        )
        payloads = pa.concat_arrays([payloads, pa.array([metadata], pa.binary())])
    block_ids = np.full(len(owner_ids), block_id, np.int64)
    return pa.record_batch(
        {"block": block_ids, "owner": owner_ids, "payload": payloads}
    )


def decode_records(messages: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    """Decode message payloads into a single array of records."""
    return flatten_bytes(messages["payload"])[0].view(record_dtype)


def answer_messages(
    messages: DataFrame,
    record_dtype: np.dtype,
    handler: Callable[..., np.ndarray],
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Build replies by calling ``handler(records, owner)``, which returns one value per record.

    If a ``lookup`` table is given, its rows for that ``owner`` are passed as a third argument.
    """

    def reply(owner: int, group: pa.Table, *lookup_rows: pa.Table) -> pa.Table:
        if owner < 0 or not group.num_rows:
            return group
        data, offsets = flatten_bytes(group["payload"])
        results = handler(data.view(record_dtype), owner, *lookup_rows)
        payloads = binary_array(results, offsets // record_dtype.itemsize)
        release_memory()
        return group.set_column(2, "payload", payloads)

    if lookup is None:
        return group_by_owner(messages).applyInArrow(
            lambda key, group: reply(key[0].as_py(), group), MESSAGE_SCHEMA
        )
    cogrouped = messages.groupBy("owner").cogroup(lookup.groupBy("owner"))
    return cogrouped.applyInArrow(
        lambda key, group, lookup_rows: reply(key[0].as_py(), group, lookup_rows),
        MESSAGE_SCHEMA,
    )


def read_replies(
    replies: DataFrame,
    result_dtype: np.dtype,
    callback: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``callback(results, *metadata)`` per block, with results in original record order."""

    def read_block(group: pa.Table) -> pa.Table:
        group = group.sort_by("owner")
        output = callback(
            decode_records(group[1:], result_dtype), *unpack(group["payload"][0])
        )
        release_memory()
        return output

    return replies.groupBy("block").applyInArrow(read_block, schema)


def build_frequency_messages(
    block_id: int,
    fingerprints: np.ndarray,
    counts: np.ndarray,
    owners: int,
    metadata: bytes,
) -> pa.RecordBatch:
    """Build messages containing a block's counts of sorted, distinct 56-bit fingerprints."""
    records = fingerprints << _COUNT_BITS | np.minimum(counts, _MAX_COUNT).astype(
        np.uint64
    )
    return build_messages(
        block_id,
        records,
        (fingerprints >> FINGERPRINT_BITS - 32) * owners >> 32,
        metadata,
    )


def read_frequencies(
    messages: DataFrame, callback: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Aggregate the counts from ``build_frequency_messages`` and pass the results to ``callback``.

    The result is 0 for a fingerprint that occurs once in the corpus. Any other fingerprint is
    returned with its log-scaled count in the high bits, so results sort from rare to frequent.
    """

    def aggregate_counts(records: np.ndarray, _: int) -> np.ndarray:
        fingerprints, totals, inverse = sum_by_key(
            records >> _COUNT_BITS, records & _MAX_COUNT
        )
        log_counts = np.ceil(2 * np.log2(totals)).astype(np.int64)
        return np.where(
            totals > 1, log_counts << FINGERPRINT_BITS | fingerprints.view("i8"), 0
        )[inverse]

    replies = answer_messages(messages, np.dtype(np.uint64), aggregate_counts)
    return read_replies(replies, np.dtype(np.int64), callback, schema)
