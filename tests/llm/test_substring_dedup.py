from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from rollbook.frames import create_arrow_dataframe
from rollbook.llm import arrays, suffix_keys
from rollbook.llm.queries import repeated_substrings
from rollbook.llm.substring_dedup import find_repeats
from rollbook.llm.suffix_array import BlockedText, suffix_ranks
from tests.llm.support import EDGE_CASE_ROWS, documents, mutate_text, generate_text


def brute_force(texts, length):
    """Yield each text's duplicate byte spans and the bytes left after removing them."""
    encoded = [(text or "").encode() for text in texts]

    def hash_windows(data):
        return (
            hash(data[start : start + length])
            for start in range(len(data) - length + 1)
        )

    hash_counts = Counter(
        window_hash for data in encoded for window_hash in hash_windows(data)
    )
    for data in encoded:
        is_duplicate = np.zeros(len(data), bool)
        for start, window_hash in enumerate(hash_windows(data)):
            if hash_counts[window_hash] > 1:
                is_duplicate[start : start + length] = True
        bounds = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        yield list(zip(bounds[::2], bounds[1::2])), np.frombuffer(data, np.uint8)[
            ~is_duplicate
        ].tobytes()


@pytest.mark.parametrize("depth", [7, 77])
def test_ranks_order_suffixes_across_blocks(spark, depth):
    rng = random.Random(depth)
    phrases = [
        bytes(rng.choices(b"\0\0\1\xff", k=rng.randint(5, 40))) for _ in range(3)
    ]
    texts = [
        b"".join(rng.choices(phrases, k=200))[:size] for size in (900, 901, 902, 77, 5)
    ]
    texts.append(bytes(300))
    rows = [
        (
            block_id,
            arrays.pack(np.frombuffer(text, np.uint8)[:, None]),
            arrays.pack(np.arange(len(text)) + depth <= len(text)),
        )
        for block_id, text in enumerate(texts)
    ]
    blocks = create_arrow_dataframe(
        spark, rows, "block bigint, symbols binary, wanted binary"
    )
    actual = sorted(
        suffix_ranks(BlockedText(blocks, 1, 3000, range_suffixes=200), depth).collect()
    )
    ranks = [
        bytes(rank) for row in actual for rank in arrays.unpack(bytes(row.ranks))[0]
    ]
    prefixes = [
        text[i : i + depth] for text in texts for i in range(len(text) - depth + 1)
    ]

    def dense_rank(values):
        rank_by_value = {value: rank for rank, value in enumerate(sorted(set(values)))}
        return [rank_by_value[value] for value in values]

    assert dense_rank(ranks) == dense_rank(prefixes)


def test_distinct_rows_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(suffix_keys, "absorb", lambda hashes, values: None)
    records = np.array([[1, 2], [3, 4], [1, 2], [5, 6]], np.uint8)
    deduplicated, inverse_indices = suffix_keys.distinct_rows(records)
    assert (deduplicated[inverse_indices] == records).all()


def test_boundaries_overlaps_and_edge_cases_match_brute_force(spark):
    digits = "".join(map(str, range(1000, 1300)))
    passage = generate_text(1, 120)
    long_text = generate_text(7, 60_000)
    texts = [
        f"<{digits[:200]}>",
        f"({digits[:200]})",
        f"<{digits[300:499]}>",
        digits[300:499],
    ]
    # A substring split across two adjacent documents does not count as a duplicate.
    texts += [
        digits[600:750],
        digits[750:900],
        digits[600:900],
        "ab" * 100,
        "cd" * 101,
        "e" * 201,
    ]
    texts += [
        f"{generate_text(n, n % 9)} {mutate_text(passage, n, n % 3)} {generate_text(-n, 30)}"
        for n in range(40)
    ]
    texts += [f"é{digits[950:1150]}é", f"©{digits[950:1150]}è", long_text[1000:150_000]]
    rows = [*enumerate(texts, 100), *EDGE_CASE_ROWS]
    actual = find_repeats(
        documents(spark, rows, clashing=True), range_suffixes=50_000
    ).collect()
    assert len(actual) == len(rows) and {row.key for row in actual} == {"extra"}
    expected = brute_force([row.text for row in actual], 200)
    assert [(list(map(tuple, row.spans)), row.kept_bytes) for row in actual] == list(
        expected
    )


def test_finds_duplicate_near_end_of_multi_block_text(spark):
    long_text = random.Random(0).randbytes(2_200_000).hex()
    start = 2**22 - 10
    result = find_repeats(
        documents(spark, [long_text, f"<{long_text[start : start + 20]}>"]),
        min_bytes=20,
    )
    spans = {
        row.doc_id: row.spans for row in result.select("doc_id", "spans").collect()
    }
    assert spans == {0: [(start, start + 20)], 1: [(1, 21)]}


def test_sample_dataset_matches_brute_force(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = set()
    for doc, (spans, kept_bytes) in zip(
        docs, brute_force([doc.text for doc in docs], 200)
    ):
        size = len(doc.text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.add((doc.doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert set(map(tuple, repeated_substrings(spark, sample_dir).collect())) == expected
