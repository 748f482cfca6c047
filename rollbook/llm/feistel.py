"""A keyed permutation of 0 .. n-1 that any task can evaluate at any index without a lookup table.

A Feistel network permutes integers of an even bit width. Cycle walking restricts it to 0 .. n-1 by
reapplying the network until the result is below n, which takes under four iterations on average
(Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
"""

from __future__ import annotations

import numpy as np

from rollbook.llm.arrays import GOLDEN_GAMMA, hash_uint64

NUM_ROUNDS = 6


def permute(
    indices: np.ndarray, size: int, key: int, inverse: bool = False
) -> np.ndarray:
    """Apply the keyed permutation of ``range(size)``, or its inverse, to each of ``indices``."""
    values = indices.astype(np.uint64)
    if (values >= size).any():
        raise ValueError(f"numbers must be from 0 to {size - 1}")
    half_bits = max(-(-(size - 1).bit_length() // 2), 1)
    mask = (1 << half_bits) - 1
    seed = hash_uint64(np.array([key % 2**64], np.uint64))
    subkeys = hash_uint64(
        seed + GOLDEN_GAMMA * np.arange(1, NUM_ROUNDS + 1, dtype=np.uint64)
    )
    pending = np.arange(len(values))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for subkey in subkeys[::-1] if inverse else subkeys:
            left, right = right, left ^ hash_uint64(right ^ subkey) & mask
        values[pending] = right << half_bits | left
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)
