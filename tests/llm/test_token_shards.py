from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.byte_bpe import ByteBPE
from rollbook.llm.feistel import permute
from rollbook.llm.token_shards import ShardSet, ShardTokenizer, write_shards
from tests.llm.support import EDGE_CASE_ROWS


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permute_is_bijective_and_round_trips(size):
    slots = permute(np.arange(size), size, key=5)
    assert sorted(slots) == list(range(size))
    assert (permute(slots, size, key=5, inverse=True) == np.arange(size)).all()


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(20_000)
    permutations = [
        indices,
        *(permute(indices, len(indices), key) for key in (0, 1, -1)),
    ]
    assert np.abs(np.corrcoef(permutations) - np.eye(4)).max() < 0.03


def test_edge_case_shards_are_complete_deterministic_and_resumable(
    spark, odd_docs, tmp_path
):
    first_dir = tmp_path / "first shards"
    second_dir = tmp_path / "second"
    index_df = write_shards(
        odd_docs, str(first_dir), ShardTokenizer.from_ranks(), 100, 300
    )
    index = sorted(index_df.collect())
    shards = ShardSet.open(str(first_dir))
    sequences = list(shards.iterate())
    assert [row.slot for row in index] == list(range(shards.sequences))
    digests = [hashlib.sha256(sequence).hexdigest() for sequence in sequences]
    assert [row.tokens_sha256 for row in index] == digests
    sizes = [file.stat().st_size for file in sorted(first_dir.glob("*.bin"))]
    assert (
        set(sizes[:-1]) == {300 * shards.stride}
        and sum(sizes) == len(index) * shards.stride
    )

    slots = permute(np.arange(shards.sequences), shards.sequences, shards.seed)
    assert [index[slot].sequence for slot in slots] == list(range(shards.sequences))
    stream = np.concatenate([sequences[slot][: index[slot].n_tokens] for slot in slots])
    actual = np.split(stream, np.flatnonzero(stream == shards.end_id) + 1)[:-1]
    expected = ByteBPE.from_ranks().encode_batch(
        pa.array([row[1] for row in EDGE_CASE_ROWS])
    )
    assert Counter(tuple(ids[:-1]) for ids in actual) == Counter(
        map(tuple, expected.to_pylist())
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        row[0] for row in EDGE_CASE_ROWS
    }

    assert np.array_equal(list(shards.iterate(start=701)), sequences[701:])
    resumed = sorted(shards.read(spark, start=701).collect())
    assert resumed[0].slot == 701 and np.array_equal(
        [row.ids for row in resumed], sequences[701:]
    )

    write_shards(
        odd_docs.repartition(3), str(second_dir), ByteBPE.from_ranks(), 100, 300
    )
    assert np.array_equal(list(ShardSet.open(str(second_dir)).iterate()), sequences)


def test_writes_no_shards_for_empty_input_and_rejects_overwrite(no_docs, tmp_path):
    tokenizer = ShardTokenizer.from_ranks()
    assert write_shards(no_docs, str(tmp_path), tokenizer).collect() == []
    assert list(ShardSet.open(str(tmp_path)).iterate()) == []
    with pytest.raises(FileExistsError):
        write_shards(no_docs, str(tmp_path), tokenizer)
