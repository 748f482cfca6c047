from __future__ import annotations

import base64
import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from rollbook.frames import create_arrow_dataframe
from rollbook.llm.byte_bpe import RANKS_FILE, SPLIT_PATTERN, ByteBPE, byte_characters
from rollbook.llm.queries import token_round_trip
from tests.llm.support import EDGE_CASE_ROWS

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"  \n\t\r\x1c\x85\xa0  　'st1é€字🙂!", "'ll", " the", "aa"]
)
TEXTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def bpe():
    return ByteBPE.from_ranks()


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], RANKS_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_byte_characters_match_byte_level_alphabet():
    assert sorted(byte_characters()) == sorted(ByteLevel.alphabet())


@given(TEXTS)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
def test_batch_encoding_matches_tiktoken_ids_and_tokenizers_offsets(
    bpe, expected_ids, texts
):
    ids = bpe.encode_batch(pa.array(["cut", "off", *texts])[1:])[1:]
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert bpe.decode_batch(ids).to_pylist() == [text.encode() for text in texts]
    for text, offsets in zip(texts, bpe.offsets_batch(ids).to_pylist()):
        assert [tuple(span.values()) for span in offsets] == bpe.tokenizer.encode(
            text
        ).offsets


def test_encode_decode_round_trips_edge_cases(bpe, expected_ids, odd_docs, no_docs):
    rows = bpe.decode(bpe.encode(odd_docs)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.tokens for row in rows} == {
        "extra"
    }
    for row in rows:
        assert row.ids == expected_ids(row.text or "") and len(row.offsets) == len(
            row.ids
        )
        assert row.decoded_text == (row.text or "")
    assert bpe.decode(bpe.encode(no_docs)).collect() == []


def test_handles_truncated_characters_unknown_ids_and_invalid_utf8(
    spark, bpe, expected_ids
):
    ids = expected_ids("a𓀀")
    ids_df = create_arrow_dataframe(
        spark, [(ids[:-1],), ([-1, None, 10**6],), (None,)], "ids array<int>"
    )
    truncated, unknown, missing = bpe.decode(ids_df).collect()
    assert (truncated.decoded_bytes, truncated.decoded_text) == (
        "a𓀀".encode()[:-1],
        "a�",
    )
    assert (unknown.decoded_text, missing.decoded_text) == ("�" * 3, "")
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert bpe.encode(invalid_df).select("ids").first().ids == expected_ids("a�b")


def test_token_round_trip_digests_match_reference(spark, sample_dir, expected_ids):
    expected = set()
    for doc in spark.read.parquet(f"{sample_dir}/documents.parquet").collect():
        ids = np.array(expected_ids(doc.text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc.text.encode())
        )
        expected.add((doc.doc_id, len(ids), *digests))
    assert set(map(tuple, token_round_trip(spark, sample_dir).collect())) == expected
