from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import arrays
from tests.llm.support import EDGE_CASE_ROWS, generate_text, split_words


@pytest.mark.parametrize("limit", [1, 700, 10**7])
def test_batch_slices_preserve_tokens_and_bytes(limit):
    texts = [
        *(generate_text(n, n).title() for n in range(50)),
        *(row[1] for row in EDGE_CASE_ROWS),
    ]
    batch = pa.array(texts).cast(pa.binary())
    slices = list(arrays.bounded_slices(batch, limit))
    assert [text for row_slice in slices for text in texts[row_slice]] == texts
    for row_slice in slices:
        words = arrays.tokenize_lowercase(batch[row_slice])
        expected = [split_words(text, lower=True) for text in texts[row_slice]]
        assert words.per_text.tolist() == [len(tokens) for tokens in expected]
        assert [word.decode() for word in words.spellings[words.codes]] == sum(
            expected, []
        )
        rebuilt = arrays.binary_array(*arrays.flatten_bytes(batch[row_slice]))
        assert rebuilt.to_pylist() == [
            (text or "").encode() for text in texts[row_slice]
        ]


def test_flatten_lists_handles_slices_and_nulls():
    values, offsets = arrays.flatten_lists(
        pa.array([[1], [2, None], None, [3], [4]])[1:4], null=9
    )
    assert arrays.list_array(values, offsets).to_pylist() == [[2, 9], [], [3]]


def test_pack_unpack_round_trip():
    inputs = [
        np.array([0, 255, 70_000]),
        np.array([-1, 2**62]),
        np.empty(0, int),
        np.eye(2),
    ]
    for expected, actual in zip(
        inputs, arrays.unpack(arrays.pack(*inputs)), strict=True
    ):
        assert np.array_equal(expected, actual)
