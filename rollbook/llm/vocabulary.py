"""Encode a corpus as blocks of word-level token ids, keeping the vocabulary distributed."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit

from rollbook.llm import arrays, corpus, exchange
from rollbook.storage.scratch import stage_bulk

# Token id for out-of-vocabulary words, which do not occur in the training texts.
UNKNOWN_TOKEN_ID = 0

BLOCK_BYTES = 12 << 20

# Words never contain a space, so this end-of-text token cannot collide with one.
_END_TOKEN = b" "

_WORD_DTYPE = np.dtype([("hash", "u8"), ("count", "u4")])
_ENTRY_DTYPE = np.dtype([("number", "i8"), ("count", "i8")])

_BLOCKS_SCHEMA = (
    "block bigint, tokens binary, highest bigint, docs array<struct<doc_id: bigint, "
    "trained: boolean, n_tokens: bigint, n_known: bigint, log_counts: double>>"
)


def _emit_word_counts(
    batches: Iterator[pa.RecordBatch], owners: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    blocks = (
        b[rows]
        for b in batches
        for rows in arrays.bounded_slices(b["text"], block_bytes)
    )
    for block, texts in exchange.assign_block_ids(blocks):
        words = arrays.tokenize_lowercase(texts["text"])
        codes = np.insert(words.codes, np.cumsum(words.per_text), len(words.spellings))
        lengths = words.per_text + 1
        train_mask = np.repeat(texts["trained"].to_numpy(zero_copy_only=False), lengths)
        digests = b"".join(map(xxhash.xxh3_128_digest, [*words.spellings, _END_TOKEN]))
        hashes, partition_hashes = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        records = np.empty(len(hashes), _WORD_DTYPE)
        records["hash"] = hashes
        records["count"] = np.bincount(codes[train_mask], minlength=len(hashes))
        order = np.argsort(partition_hashes % owners, kind="stable")
        block_state = arrays.pack(
            block, texts.drop_columns("text"), lengths, codes, order
        )
        yield exchange.build_messages(
            block, records[order], partition_hashes[order] % owners, block_state
        )


def _assign_token_ids(records: np.ndarray, owner: int, owners: int) -> np.ndarray:
    """Assign ids to an owner's training words, most frequent first, interleaved across owners."""
    _, totals, inverse_indices = arrays.sum_by_key(records["hash"], records["count"])
    entries = np.zeros(len(totals), _ENTRY_DTYPE)
    in_vocab = np.argsort(-totals, kind="stable")[: np.count_nonzero(totals)]
    entries["number"][in_vocab] = (
        UNKNOWN_TOKEN_ID + 1 + owner + owners * np.arange(len(in_vocab))
    )
    entries["count"] = totals
    return entries[inverse_indices]


def _encode_block(
    replies: np.ndarray,
    block: int,
    docs: pa.RecordBatch,
    lengths: np.ndarray,
    codes: np.ndarray,
    order: np.ndarray,
) -> pa.Table:
    entries = np.empty_like(replies)
    entries[order] = replies
    tokens = entries["number"][codes]
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    docs = pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "trained": docs["trained"],
            "n_tokens": lengths,
            "n_known": np.add.reduceat(
                tokens != UNKNOWN_TOKEN_ID, starts, dtype=np.int64
            ),
            "log_counts": np.add.reduceat(
                np.log10(entries["count"] + 1)[codes], starts
            ),
        }
    )
    return pa.table(
        {
            "block": [block],
            "tokens": [arrays.pack(tokens)],
            "highest": [tokens.max()],
            "docs": pa.ListArray.from_arrays(
                [0, docs.num_rows], docs.to_struct_array()
            ),
        }
    )


def encode_corpus(
    docs: DataFrame, is_train: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Encode a corpus as a staged table, one row per ``block`` of about ``block_bytes`` of text.

    ``tokens`` holds the packed ids of the block's lowercased words, with an end token after each
    text, and ``highest`` is the largest id. ``docs`` holds the document metadata in order; its
    ``log_counts`` sums log10(count + 1) over a document's tokens, using counts from the rows where
    ``is_train`` is true.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(is_train, lit(False)).alias("trained"),
        corpus.text_bytes().alias("text"),
    )
    owners = corpus.shares(corpus.total(texts, length("text")), block_bytes)
    messages = texts.sortWithinPartitions("doc_id", "trained", "text").mapInArrow(
        partial(_emit_word_counts, owners=owners, block_bytes=block_bytes),
        exchange.MESSAGE_SCHEMA,
    )
    replies = exchange.answer_messages(
        messages, _WORD_DTYPE, partial(_assign_token_ids, owners=owners)
    )
    return stage_bulk(
        exchange.read_replies(replies, _ENTRY_DTYPE, _encode_block, _BLOCKS_SCHEMA)
    )
