"""NumPy and Arrow helpers used inside Spark tasks."""

from __future__ import annotations

import ctypes
import gc
import pickle
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * _SPLITMIX[0]
    values = (values ^ values >> 27) * _SPLITMIX[1]
    return values ^ values >> 31


def absorb(hashes: np.ndarray, values: np.ndarray) -> None:
    """Mix a column of unsigned 64-bit integers into running hashes, in place."""
    hashes ^= values
    hashes *= GOLDEN_GAMMA
    hashes ^= hashes >> 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, plus the final end offset."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the total count per key, and each row's key index."""
    order = np.argsort(keys, kind="stable")
    offsets = find_run_offsets(keys[order])
    inverse_indices = np.empty(len(keys), np.int64)
    inverse_indices[order] = lengths_to_segment_ids(np.diff(offsets))
    totals = np.add.reduceat(counts[order].astype(np.int64), offsets[:-1])
    return keys[order[offsets[:-1]]], totals, inverse_indices


def _combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls become empty."""
    values = _combine_chunks(values.cast(pa.large_binary())).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element holding the bytes of each segment of ``values``."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def flatten_lists(
    lists: pa.Array | pa.ChunkedArray, null: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array's flattened values and offsets, filling null elements with ``null``."""
    lists = _combine_chunks(lists)
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().fill_null(null).to_numpy(), lengths_to_offsets(lengths)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Spark reuses its Python workers, and both the Arrow and C allocators retain freed memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def bounded_slices(values: pa.Array, target_size: int) -> Iterator[slice]:
    """Yield slices of about ``target_size`` bytes or elements, without splitting a text or list.

    For a large batch, unused memory is released after the last slice has been processed.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy() + 1)
    num_slices = -(-offsets[-1] // target_size)
    split_points = find_run_offsets(
        offsets[:-1] * num_slices // max(offsets[-1], 1)
    ).tolist()
    yield from map(slice, split_points, split_points[1:])
    if offsets[-1] > target_size // 8:
        gc.collect()
        release_memory()


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in text order; ``codes`` index into the vocabulary ``spellings``."""

    codes: np.ndarray
    spellings: np.ndarray
    per_text: np.ndarray


def tokenize_lowercase(texts: pa.Array) -> TokenizedWords:
    """Lowercase ASCII letters in binary texts and split on ASCII whitespace."""
    # Avoid Arrow's ascii_lower, which returns corrupt output for sliced arrays.
    data, offsets = flatten_bytes(texts)
    lowercased = binary_array(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    tokens = pc.ascii_split_whitespace(lowercased.view(pa.string()))
    encoded = tokens.flatten().view(pa.binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    return TokenizedWords(
        codes[is_word],
        encoded.dictionary.to_numpy(zero_copy_only=False),
        np.bincount(text_indices, minlength=len(texts)),
    )


def pack(*parts: object) -> bytes:
    """Serialize and compress arrays into one blob. Signed integers are split into byte planes."""

    def encode_part(part: object) -> tuple[bool, object]:
        if isinstance(part, pa.RecordBatch):
            # Copy the rows, since pickling a slice would serialize its entire parent batch.
            return False, part.take(np.arange(part.num_rows))
        if not isinstance(part, np.ndarray) or part.dtype.kind != "i":
            return False, part
        unsigned = part.astype("<u8")
        byte_width = -(-int(unsigned.max(initial=1)).bit_length() // 8)
        return True, [
            unsigned.view(np.uint8)[byte_index::8].copy()
            for byte_index in range(byte_width)
        ]

    return zstandard.compress(pickle.dumps([encode_part(part) for part in parts]), 1)


def unpack(packed: bytes | pa.Scalar) -> list:
    """Deserialize the output of ``pack``. Signed integer arrays are returned as int64."""

    def merge_byte_planes(planes: list[np.ndarray]) -> np.ndarray:
        values = np.zeros(len(planes[0]), "<i8")
        for byte_index, plane in enumerate(planes):
            values.view(np.uint8)[byte_index::8] = plane
        return values

    packed = packed.as_py() if isinstance(packed, pa.Scalar) else packed
    parts = pickle.loads(zstandard.decompress(packed))
    return [
        merge_byte_planes(part) if is_byte_split else part
        for is_byte_split, part in parts
    ]
