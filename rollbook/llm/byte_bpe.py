"""Byte-level BPE encoding and decoding with the tokenizers library, over Arrow batches.

The library merges characters, so every byte is first spelt as one printable character. A file of
ranks is turned into the library's vocabulary and merges through that table, and decoding reads the
table backwards. Tokens may end in the middle of a character. Bytes are therefore joined before
they are read as text, and such a character is within the offsets of each token that has part of it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from rollbook.llm import arrays, corpus

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# The pattern that goes with the rank files. Each match is encoded by itself.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BATCH_BYTES = 3 << 20
BATCH_TOKENS = 1 << 19
_LINE_WORDS = 128
_ROUND_TRIP_COLUMNS = ["ids", "packed_ids", "decoded_bytes"]

# Whether a character that begins with this byte is surely no white space.
_IS_NON_WHITESPACE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


def byte_characters() -> list[str]:
    """The character for each byte: itself if it prints in Latin-1, else the next from U+0100 on."""
    prints = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    stand_ins = map(chr, range(0x100, 0x200))
    return [chr(byte) if prints[byte] else next(stand_ins) for byte in range(256)]


def _word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mark each space that a solid character follows in the same text.

    The pattern always starts a match there, and splits what lies before as if the text ended. So
    texts can be cut, and the cuts be joined in any order, at such spaces.
    """
    marks = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    marks[spaces] = _IS_NON_WHITESPACE[data[1:][spaces]]
    marks[bounds - 1] = False
    return marks


class ByteBPE:
    """A tokenizer, held as the library's JSON so that it travels to tasks cheaply."""

    def __init__(self, definition: str):
        self._definition = definition
        spellings = Tokenizer.from_str(definition).get_vocab()
        to_bytes = {
            ord(character): byte for byte, character in enumerate(byte_characters())
        }
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(spellings.values()) + 2)
        for spelling, number in spellings.items():
            tokens[number] = spelling.translate(to_bytes).encode("latin-1")
        # The bytes of each id, and after the last id those that stand for any unknown one.
        self.token_bytes = pa.array(tokens, pa.binary())
        self.size = len(tokens) - 1

    @classmethod
    def from_ranks(cls, path: str | None = None) -> ByteBPE:
        """Read a file of base64 tokens and ranks; by default the one in ``$TOKENIZER_DIR``.

        Any two tokens that spell a third may merge, and the lower that one's rank, the sooner.
        """
        file = (
            Path(path) if path else Path(os.environ[TOKENIZER_DIR_ENV_VAR], RANKS_FILE)
        )
        lines = (line.split() for line in file.read_bytes().splitlines() if line)
        characters = byte_characters()
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(characters): int(rank)
            for token, rank in lines
        }
        if not ranks.keys() >= set(characters):
            raise ValueError(f"{file} has no token for some single bytes")
        merges = [
            (token[:cut], token[cut:])
            for token in sorted(ranks, key=ranks.get)
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer.to_str())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The library's tokenizer, built on first use."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def _encode_line(self, line: str) -> np.ndarray:
        encoding = self.tokenizer.encode_batch_fast([line], add_special_tokens=False)[0]
        return np.array(encoding.ids, np.int32)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """The ids of each text. A word is encoded once, however often the batch holds it."""
        data, bounds = arrays.flatten_bytes(texts)
        cuts = _word_starts(data, bounds)
        cuts[bounds] = True
        cuts = np.flatnonzero(cuts)
        words = arrays.binary_array(data, cuts).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        ends = encoded.offsets.take(np.searchsorted(cuts, bounds))
        return pa.ListArray.from_arrays(ends, encoded.values)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in lines of many, and divide the ids among them again by their bytes."""
        data, bounds = arrays.flatten_bytes(words)
        opens_line = ~_word_starts(data, bounds)[bounds]
        opens_line[::_LINE_WORDS] = True
        lines = (
            arrays.binary_array(data, bounds[opens_line]).cast(pa.string()).to_pylist()
        )
        ids = np.concatenate([np.empty(0, np.int32), *map(self._encode_line, lines)])
        token_sizes = np.diff(arrays.flatten_bytes(self.token_bytes)[1])
        return arrays.list_array(
            ids, np.searchsorted(arrays.lengths_to_offsets(token_sizes[ids]), bounds)
        )

    def _spell(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all lists of ids, the bounds of the tokens, and those of the lists."""
        numbers, lists = arrays.flatten_lists(ids, null=self.size)
        numbers = np.where((numbers < 0) | (numbers > self.size), self.size, numbers)
        return *arrays.flatten_bytes(self.token_bytes.take(numbers)), lists

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids."""
        data, tokens, lists = self._spell(ids)
        return arrays.binary_array(data, tokens[lists])

    def offsets_batch(self, ids: pa.Array) -> pa.Array:
        """For each token, the ``start`` and exclusive ``end`` of the characters that it touches."""
        data, tokens, lists = self._spell(ids)
        begun = arrays.lengths_to_offsets(data & 0xC0 != 0x80)
        origins = np.repeat(begun[tokens[lists[:-1]]], np.diff(lists))
        edges = [np.maximum(begun[tokens[:-1] + 1] - 1, origins), begun[tokens[1:]]]
        edges = [(edge - origins).astype(np.int32) for edge in edges]
        return arrays.list_array(
            pa.StructArray.from_arrays(edges, ["start", "end"]), lists
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add the token ``ids`` of each whole ``text``, and their character ``offsets``.

        There are no special tokens: their names are ordinary text. A null or empty text has no
        ids, and invalid UTF-8 is encoded as U+FFFD. Only ``text`` is read, so equal texts get equal
        ids; an empty table gives no rows. Offsets are computed only if they are used.
        """
        corpus.limit_arrow_batch_size(docs)
        ids = _make_batched_udf(self.encode_batch, BATCH_BYTES, "array<int>")
        # Marked so that the optimizer does not encode again for each use of the ids.
        encoded = docs.withColumn("ids", ids.asNondeterministic()(corpus.valid_text()))
        offsets = _make_batched_udf(
            self.offsets_batch, BATCH_TOKENS, "array<struct<start: int, end: int>>"
        )
        return encoded.withColumn("offsets", offsets("ids"))

    def decode(self, rows: DataFrame) -> DataFrame:
        """Add ``decoded_bytes``, exactly as the ``ids`` spell them, and ``decoded_text``.

        Null ids give no bytes, and an unknown or null id gives U+FFFD. So does, in the text only, a
        character that is incomplete because the ids were cut out of a longer sequence.
        """
        spell = _make_batched_udf(self.decode_batch, BATCH_TOKENS, "binary")
        decoded = rows.withColumn("decoded_bytes", spell("ids"))
        text = make_valid_utf8(col("decoded_bytes").cast("string"))
        return decoded.withColumn("decoded_text", text)

    def _round_trip_batch(self, texts: pa.Array) -> pa.Array:
        ids = self.encode_batch(texts)
        numbers, bounds = arrays.flatten_lists(ids)
        packed = arrays.binary_array(numbers.astype("<i4", copy=False), bounds)
        spelt = [
            self.decode_batch(ids[rows])
            for rows in arrays.bounded_slices(ids, BATCH_TOKENS)
        ]
        return pa.StructArray.from_arrays(
            [ids, packed, pa.concat_arrays(spelt)], _ROUND_TRIP_COLUMNS
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add ``ids``, and the ``decoded_bytes`` of those, without leaving the task in between.

        Both are as from ``encode`` and ``decode``. ``packed_ids`` has the ids as little-endian
        32-bit integers.
        """
        corpus.limit_arrow_batch_size(docs)
        fields = "ids array<int>, packed_ids binary, decoded_bytes binary"
        both = _make_batched_udf(
            self._round_trip_batch, BATCH_BYTES, fields
        ).asNondeterministic()
        return corpus.with_struct_fields(
            docs, both(corpus.valid_text()), _ROUND_TRIP_COLUMNS
        )


def _make_batched_udf(
    convert: Callable[[pa.Array], pa.Array], limit: int, result: str
) -> Callable[..., Column]:
    """A Spark function that hands ``convert`` about ``limit`` bytes or ids at a time."""

    def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for rows in arrays.bounded_slices(values, limit):
                yield convert(values[rows])

    in_slices.__name__ = convert.__name__
    return arrow_udf(in_slices, result)
