"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

Documents are terminated with an end token, concatenated into one stream and split into fixed-length
*sequences*. A seeded Feistel permutation assigns each sequence a *slot*, its position in the
training order. Each shard stores a range of slots as raw little-endian integers, so a trainer reads
the files sequentially and can resume at any slot by seeking to a multiple of the stride.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from rollbook.frames import create_arrow_dataframe
from rollbook.llm import arrays, byte_bpe, corpus
from rollbook.llm.feistel import permute
from rollbook.sources.unzip import resolve_uri
from rollbook.storage import files
from rollbook.storage.scratch import drop_staged, stage_bulk

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
MANIFEST = "manifest.json"

# Write the shards in several passes to limit peak shuffle storage.
PASSES = 3

_BATCH_BYTES = 16 << 20

# tiktoken is very slow on very long words, so longer lines fall back to the tokenizers library.
_TIKTOKEN_LINE = 1 << 14

_INDEX_SCHEMA = (
    "slot bigint, sequence bigint, shard bigint, n_tokens bigint, doc_ids array<bigint>, "
    "tokens_sha256 string"
)


class ShardTokenizer(byte_bpe.ByteBPE):
    """A ``ByteBPE`` backed by tiktoken: same ids, over twice as fast when only ids are needed."""

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            token: rank for rank, token in enumerate(self.token_bytes[:-1].to_pylist())
        }
        return tiktoken.Encoding(
            "shards",
            pat_str=byte_bpe.SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def _encode_line(self, line: str) -> np.ndarray:
        if len(line) > _TIKTOKEN_LINE:
            return super()._encode_line(line)
        return self._encoding.encode_to_numpy(line, disallowed_special=()).view(
            np.int32
        )


@dataclass(frozen=True)
class ShardSet:
    """A directory of shards, described by its manifest. ``end_id`` also pads the last sequence."""

    uri: str
    index: str
    dtype: str
    end_id: int
    seed: int
    tokens: int
    sequence_tokens: int
    shard_sequences: int

    @classmethod
    def open(cls, uri: str) -> ShardSet:
        """Load the manifest from a directory URI or absolute path. No Spark session is required."""
        fs, path = resolve_uri(uri)
        with fs.open_input_stream(f"{path}/{MANIFEST}") as file:
            return cls(uri, **json.loads(file.read()))

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_tokens)

    @property
    def shards(self) -> range:
        return range(-(-self.sequences // self.shard_sequences))

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_tokens * np.dtype(self.dtype).itemsize

    def shard_uri(self, shard: int) -> str:
        return f"{self.uri}/shard-{shard:08d}.bin"

    def read_shard(self, shard: int, start: int = 0) -> tuple[int, np.ndarray]:
        """Read a shard from slot ``start``. Return the first slot read and the sequence matrix."""
        slot_offset = max(start - shard * self.shard_sequences, 0)
        fs, path = resolve_uri(self.shard_uri(shard))
        with fs.open_input_file(path) as file:
            file.seek(min(slot_offset * self.stride, file.size()))
            matrix = np.frombuffer(file.read(), self.dtype).reshape(
                -1, self.sequence_tokens
            )
        return shard * self.shard_sequences + slot_offset, matrix

    def iterate(self, start: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order, beginning at slot ``start``."""
        for shard in self.shards[start // self.shard_sequences :]:
            yield from self.read_shard(shard, start)[1]

    def read(self, spark: SparkSession, start: int = 0) -> DataFrame:
        """Return the ``slot`` and ``ids`` of each sequence, beginning at slot ``start``."""

        def load_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard_id for batch in batches for shard_id in batch["id"].to_pylist()
            ):
                first_slot, matrix = self.read_shard(shard, start)
                rows = np.arange(len(matrix) + 1)
                ids = arrays.list_array(
                    matrix.ravel().astype("i4"), rows * self.sequence_tokens
                )
                yield pa.record_batch({"slot": first_slot + rows[:-1], "ids": ids})

        shards = spark.range(start // self.shard_sequences, len(self.shards))
        return shards.mapInArrow(load_shards, "slot bigint, ids array<int>")


def _tokenize(
    batches: Iterator[pa.RecordBatch], tokenizer: byte_bpe.ByteBPE, dtype: str
) -> Iterator[pa.RecordBatch]:
    """Yield each document's tokens with ``start`` and ``end`` offsets within partition ``part``."""
    partition_id = TaskContext.get().partitionId()
    token_count = 0
    for batch in batches:
        for rows in arrays.bounded_slices(batch["text"], _BATCH_BYTES):
            ids, offsets = arrays.flatten_lists(
                tokenizer.encode_batch(batch["text"][rows])
            )
            terminated_ids = np.insert(ids.astype(dtype), offsets[1:], tokenizer.size)
            offsets += np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "part": np.full(len(offsets) - 1, partition_id),
                    "start": token_count + offsets[:-1],
                    "end": token_count + offsets[1:],
                    "tokens": arrays.binary_array(terminated_ids, offsets),
                }
            )
            token_count += len(terminated_ids)


def _split_documents(
    token_stream: DataFrame, layout: ShardSet, shards: range
) -> DataFrame:
    """Split documents at sequence boundaries and keep the chunks that belong to ``shards``."""
    seq_len = layout.sequence_tokens
    itemsize = np.dtype(layout.dtype).itemsize

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in batches:
            data, offsets = arrays.flatten_bytes(docs["tokens"])
            starts = docs["start"].to_numpy()
            ends = docs["end"].to_numpy()
            chunk_counts = (ends - 1) // seq_len - starts // seq_len + 1
            doc_idx = arrays.lengths_to_segment_ids(chunk_counts)
            chunk_idx = (
                np.arange(len(doc_idx))
                - arrays.lengths_to_offsets(chunk_counts)[doc_idx]
            )
            sequences = starts[doc_idx] // seq_len + chunk_idx
            chunk_starts = np.maximum(sequences * seq_len, starts[doc_idx])
            chunk_offsets = np.append(
                offsets[doc_idx] + (chunk_starts - starts[doc_idx]) * itemsize,
                len(data),
            )
            slots = permute(sequences, layout.sequences, layout.seed)
            shard_ids = slots // layout.shard_sequences
            chunks = {
                "shard": shard_ids,
                "slot": slots,
                "first": chunk_starts,
                "doc_id": docs["doc_id"].take(doc_idx),
                "tokens": arrays.binary_array(data, chunk_offsets),
            }
            yield pa.record_batch(chunks).filter(
                (shard_ids >= shards.start) & (shard_ids < shards.stop)
            )

    schema = "shard bigint, slot bigint, first bigint, doc_id bigint, tokens binary"
    return token_stream.mapInArrow(split_batches, schema)


def _write_shard(chunks: pa.Table, layout: ShardSet) -> pa.Table:
    """Write one shard via a temporary file and return its index. Retries are idempotent."""
    chunks = chunks.sort_by([("slot", "ascending"), ("first", "ascending")])
    shard = chunks["shard"][0].as_py()
    slots = chunks["slot"].to_numpy()
    data, byte_offsets = arrays.flatten_bytes(chunks["tokens"])
    tokens = data.view(layout.dtype)
    slot_offsets = arrays.find_run_offsets(slots)
    token_counts = np.diff(byte_offsets[slot_offsets]) // tokens.itemsize
    matrix = np.full(
        (len(token_counts), layout.sequence_tokens), layout.end_id, layout.dtype
    )
    matrix[np.arange(layout.sequence_tokens) < token_counts[:, None]] = tokens

    fs, path = resolve_uri(layout.shard_uri(shard))
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(temp_path) as file:
        file.write(matrix.ravel().view(np.uint8))
    fs.move(temp_path, path)
    return pa.table(
        {
            "slot": slots[slot_offsets[:-1]],
            "sequence": chunks["first"].to_numpy()[slot_offsets[:-1]]
            // layout.sequence_tokens,
            "shard": np.full(len(token_counts), shard),
            "n_tokens": token_counts,
            "doc_ids": arrays.list_array(
                chunks["doc_id"].combine_chunks(), slot_offsets
            ),
            "tokens_sha256": [
                hashlib.sha256(sequence).hexdigest() for sequence in matrix
            ],
        }
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer: byte_bpe.ByteBPE,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
    seed: int = 0,
) -> DataFrame:
    """Write ``doc_id`` and ``text`` rows as shards to a shared ``output_dir`` and return the index.

    The index has one row per ``slot``: its ``sequence`` in the stream, ``shard``, ``n_tokens``
    before padding, ordered ``doc_ids`` and ``tokens_sha256``. The same rows and seed produce
    byte-identical shards. The manifest is written last as a commit marker: a directory that has one
    raises ``FileExistsError``, and a run that did not write one can be retried.

    Every row is included without truncation, even with a null or duplicate id. Null or empty text
    produces only an end token, and long text spans multiple sequences. Other columns are ignored.
    Empty input produces a manifest and no shards.
    """
    spark = docs.sparkSession
    if min(sequence_tokens, shard_sequences) < 1:
        raise ValueError("sequence_tokens and shard_sequences must be positive")
    if files.exists(spark, f"{output_dir}/{MANIFEST}"):
        raise FileExistsError(f"{output_dir} already holds shards")
    dtype = "<u2" if tokenizer.size < 1 << 16 else "<u4"
    texts = docs.select(col("doc_id").cast("bigint"), corpus.valid_text().alias("text"))
    texts = texts.withColumn("lot", xxhash64(lit(seed), "doc_id", "text"))
    tokenized = stage_bulk(
        texts.orderBy("lot", "doc_id").mapInArrow(
            partial(_tokenize, tokenizer=tokenizer, dtype=dtype),
            "doc_id bigint, part bigint, start bigint, end bigint, tokens binary",
        ),
        compression="zstd",
    )

    # Only one row per partition is collected and broadcast.
    partition_sizes = dict(
        sorted(tokenized.groupBy("part").agg(F.max("end")).collect())
    )
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offsets = broadcast(
        create_arrow_dataframe(spark, offsets, "part bigint, origin bigint")
    )
    token_stream = tokenized.join(offsets, "part").selectExpr(
        "doc_id", "origin + start AS start", "origin + end AS end", "tokens"
    )
    layout = ShardSet(
        uri=files.to_uri(spark, output_dir),
        index=f"index-{uuid.uuid4().hex[:12]}",
        dtype=dtype,
        end_id=tokenizer.size,
        seed=seed,
        tokens=sum(partition_sizes.values()),
        sequence_tokens=sequence_tokens,
        shard_sequences=shard_sequences,
    )
    shards_per_pass = corpus.shares(len(layout.shards), PASSES)
    index_parts = [
        stage_bulk(
            _split_documents(
                token_stream, layout, layout.shards[start : start + shards_per_pass]
            )
            .groupBy("shard")
            .applyInArrow(lambda chunks: _write_shard(chunks, layout), _INDEX_SCHEMA)
        )
        for start in layout.shards[::shards_per_pass]
    ]
    index_path = f"{output_dir}/{layout.index}"
    reduce(
        DataFrame.union, index_parts, create_arrow_dataframe(spark, [], _INDEX_SCHEMA)
    ).write.parquet(index_path)
    drop_staged(tokenized, *index_parts)
    manifest = {name: value for name, value in asdict(layout).items() if name != "uri"}
    files.create_text(spark, f"{output_dir}/{MANIFEST}", json.dumps(manifest, indent=1))
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_path)
