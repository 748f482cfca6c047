"""Suffix sort keys stored as byte matrix rows, and the orderings that sort them within a task."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement, product

import numpy as np
import pandas as pd

from rollbook.llm.arrays import absorb, is_run_start


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Convert the rows of a byte matrix to fixed-width strings that compare bytewise."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def as_byte_matrix(values: np.ndarray) -> np.ndarray:
    """View fixed-width values as the rows of a byte matrix."""
    return values.view(np.uint8).reshape(len(values), values.itemsize)


def windows(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the bytes of ``length`` symbols at each start position, zero-padded past the end."""
    width = symbols.shape[1]
    padded = np.append(symbols, np.zeros((length + 3) * width, np.uint8))
    all_windows = np.ndarray(
        len(symbols) + 3, f"V{length * width}", padded, strides=width
    )
    return as_byte_matrix(all_windows[starts])


def hstack_bytes(*parts: np.ndarray) -> np.ndarray:
    """Stack byte matrices horizontally, copying each input row as a single value for speed."""
    parts = [part.view(f"V{part.shape[1]}")[:, 0] for part in parts if part.shape[1]]
    return as_byte_matrix(np.rec.fromarrays(parts).view(np.ndarray))


def _key_prefixes(keys: np.ndarray) -> np.ndarray:
    """Return each key's first eight bytes as a uint64, which is enough for most comparisons."""
    padding = np.zeros((len(keys), max(8 - keys.shape[1], 0)), np.uint8)
    return hstack_bytes(keys[:, :8], padding).view(">u8").ravel().astype(np.uint64)


def _argsort(keys: np.ndarray) -> np.ndarray:
    prefixes = _key_prefixes(keys)
    order = np.argsort(prefixes)
    is_unique = is_run_start(prefixes[order])
    is_unique[:-1] &= is_unique[1:].copy()
    ties = order[~is_unique]
    order[~is_unique] = ties[np.argsort(as_byte_strings(keys)[ties], kind="stable")]
    return order


def _searchsorted_left(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    sorted_prefixes = _key_prefixes(sorted_keys)
    prefixes = _key_prefixes(keys)
    positions = np.searchsorted(sorted_prefixes, prefixes)
    ties = np.flatnonzero(
        np.append(sorted_prefixes, np.uint64(0))[positions] == prefixes
    )
    positions[ties] = np.searchsorted(
        as_byte_strings(sorted_keys), as_byte_strings(keys)[ties]
    )
    return positions


def distinct_rows(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated rows and the inverse indices that reconstruct the input.

    Rows are grouped by hash and compared with one representative per group. Rows that differ
    from it (hash collisions) are all retained.
    """
    padding = np.zeros((len(records), -records.shape[1] % 8), np.uint8)
    words = hstack_bytes(records, padding).view(np.uint64).T
    hashes = np.zeros(len(records), np.uint64)
    for col in words:
        absorb(hashes, col)
    inverse, unique_hashes = pd.factorize(hashes, size_hint=len(hashes) // 4 + 1)
    unique_idx = np.empty(len(unique_hashes), np.int64)
    unique_idx[inverse] = np.arange(len(records))
    match_idx = unique_idx[inverse]
    collisions = np.flatnonzero(
        np.logical_or.reduce([col != col[match_idx] for col in words])
    )
    inverse[collisions] = len(unique_idx) + np.arange(len(collisions))
    return records.take(np.append(unique_idx, collisions), axis=0), inverse


@dataclass(frozen=True)
class BytewiseOrder:
    """Lexicographic ordering for records of ``width`` bytes."""

    width: int

    def sort(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort indices and a mask of sorted records that differ from the previous."""
        order = _argsort(records)
        return order, is_run_start(as_byte_strings(records)[order])

    def count_below(self, splitters: np.ndarray, records: np.ndarray) -> np.ndarray:
        """Count the sorted splitters that are less than each record."""
        return _searchsorted_left(splitters, records)


@dataclass(frozen=True)
class DifferenceCoverOrder:
    """DC3 ordering for suffix records of two symbols, two ranks, ``tail`` symbols and a phase.

    The phase is the start position modulo 3. ``symbol`` and ``rank`` are widths in bytes. The ranks
    belong to the two sampled suffixes among the first three positions. The tail is the end of the
    compared prefix, which the ranks may not cover.
    """

    symbol: int
    rank: int
    tail: int

    @property
    def width(self) -> int:
        return (2 + self.tail) * self.symbol + 2 * self.rank + 1

    def _keys(self, records: np.ndarray, phase: int, other_phase: int) -> np.ndarray:
        """Build the keys for comparing suffixes of ``phase`` with those of ``other_phase``."""
        shift = next(
            step for step in range(3) if (phase + step) % 3 and (other_phase + step) % 3
        )
        sampled_before = sum((phase + step) % 3 > 0 for step in range(shift))
        rank_offset = 2 * self.symbol + sampled_before * self.rank
        return hstack_bytes(
            records[:, : shift * self.symbol],
            records[:, rank_offset : rank_offset + self.rank],
            records[:, 2 * (self.symbol + self.rank) : -1],
        )

    def sort(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort indices and a mask of sorted suffixes that differ from the previous."""
        order = self._merge(records)
        sorted_records = records.take(order, axis=0)
        phase_pairs = sorted_records[:-1, -1] * 3 + sorted_records[1:, -1]
        is_new_key = np.ones(len(order), bool)
        # The merge orders tied suffixes by phase, so a pair with decreasing phase is never tied.
        for a, b in combinations_with_replacement(range(3), 2):
            left_idx = np.flatnonzero(phase_pairs == a * 3 + b)
            left = self._keys(sorted_records.take(left_idx, axis=0), a, b)
            right = self._keys(sorted_records.take(left_idx + 1, axis=0), b, a)
            is_new_key[left_idx + 1] = as_byte_strings(left) != as_byte_strings(right)
        return order, is_new_key

    def _merge(self, records: np.ndarray) -> np.ndarray:
        """Sort each phase, then offset each suffix by its predecessor count in the other phases."""
        runs = []
        for phase in range(3):
            indices = np.flatnonzero(records[:, -1] == phase)
            runs.append(
                indices[
                    _argsort(self._keys(records.take(indices, axis=0), phase, phase))
                ]
            )
        by_phase = [records.take(run, axis=0) for run in runs]
        positions = [np.arange(len(run)) for run in runs]
        for a, b in combinations(range(3), 2):
            keys = np.vstack(
                [self._keys(by_phase[a], a, b), self._keys(by_phase[b], b, a)]
            )
            from_a = np.argsort(as_byte_strings(keys), kind="stable") < len(runs[a])
            positions[a] += np.flatnonzero(from_a) - np.arange(len(runs[a]))
            positions[b] += np.flatnonzero(~from_a) - np.arange(len(runs[b]))
        order = np.empty(len(records), np.int64)
        order[np.concatenate(positions)] = np.concatenate(runs)
        return order

    def count_below(self, splitters: np.ndarray, records: np.ndarray) -> np.ndarray:
        """Count the sorted splitters that are less than each suffix."""
        phase_idx = [np.flatnonzero(records[:, -1] == phase) for phase in range(3)]
        by_phase = [records.take(indices, axis=0) for indices in phase_idx]
        counts = np.zeros(len(records), np.int64)
        for a, b in product(range(3), repeat=2):
            splitter_keys = self._keys(splitters[splitters[:, -1] == b], b, a)
            counts[phase_idx[a]] += _searchsorted_left(
                splitter_keys, self._keys(by_phase[a], a, b)
            )
        return counts
