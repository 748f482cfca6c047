"""Document quality scoring based on compression with two zstandard dictionaries.

One dictionary is trained on good texts and one on bad. A text's *margin* is the number of bytes the
good dictionary saves over the bad one, per byte of text, and a sigmoid maps it to a probability.
Texts are compressed in short pieces; otherwise back-references within a long text would outweigh
the dictionary, and the margin would shrink as the text gets longer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from rollbook.llm import corpus
from rollbook.llm.calibration import Sigmoid, fit_sigmoid
from rollbook.storage.scratch import drop_staged, stage

THRESHOLD = 0.7
SAMPLE_ROWS = 20_000
SAMPLE_PIECES = 8_000

PIECE_BYTES = 1024
DICTIONARY_BYTES = 256 << 10
COMPRESSION_LEVEL = 3
CALIBRATION_FOLDS = 3

# Smooth each margin with a prior worth this many bytes of typical text, so that texts too short
# for either dictionary to compress do not get overconfident scores.
PRIOR_BYTES = 64


@dataclass(frozen=True)
class Dictionaries:
    """Serialized compression dictionaries trained on good and bad texts."""

    good: bytes
    bad: bytes

    def savings(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved on each text by using the good dictionary instead of the bad."""
        return _compressed_sizes(texts, self.bad) - _compressed_sizes(texts, self.good)


def _compressed_sizes(texts: Sequence[bytes], dict_data: bytes) -> np.ndarray:
    dictionary = zstandard.ZstdCompressionDict(dict_data)
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_dict_id=False
    ).compress

    def compressed_size(text: bytes) -> int:
        starts = range(0, len(text), PIECE_BYTES)
        return sum(len(compress(text[start : start + PIECE_BYTES])) for start in starts)

    return np.fromiter(map(compressed_size, texts), np.int64)


def _train_dictionary(pieces: list[bytes]) -> bytes:
    """Train a dictionary, falling back to the concatenated pieces if there are too few."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, pieces, k=256, d=6, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES]
    return dictionary.as_bytes()


def _train_dictionaries(pieces: pa.Table) -> Dictionaries:
    good, bad = (
        pieces.filter(pc.field("good") == label)["piece"] for label in (True, False)
    )
    return Dictionaries(
        _train_dictionary(good.to_pylist()), _train_dictionary(bad.to_pylist())
    )


def _compute_margins(
    savings: np.ndarray, sizes: np.ndarray, typical_margin: float
) -> np.ndarray:
    return (savings + typical_margin * PRIOR_BYTES) / (sizes + PRIOR_BYTES)


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted quality model: two dictionaries, the median margin and a calibration curve."""

    dictionaries: Dictionaries
    typical_margin: float
    curve: Sigmoid

    def score(self) -> Column:
        """Return the probability that the full ``text`` is good, or 0 if it is empty or null."""

        @arrow_udf("double")
        def compression_score(texts: pa.Array) -> pa.Array:
            sizes = pc.binary_length(texts).to_numpy()
            savings = self.dictionaries.savings(texts.to_pylist())
            return pa.array(
                self.curve(_compute_margins(savings, sizes, self.typical_margin))
                * (sizes > 0)
            )

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
        return compression_score.asNondeterministic()(corpus.text_bytes())

    def classify(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0).

        Only ``text`` is read, so identical texts get the same score regardless of other columns.
        """
        scored = docs.withColumn("score", self.score())
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to the rows that ``classify`` would predict as good, without adding columns."""
        return docs.filter(self.score() >= threshold)


def _labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    id_hash = xxhash64(col("doc_id").cast("bigint"))
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    valid_labels = valid_labels.select(
        "doc_id", (col("quality") == 1).alias("good")
    ).distinct()
    sampled_labels = broadcast(valid_labels.orderBy(id_hash, "good").limit(max_rows))
    texts = docs.select("doc_id", corpus.text_bytes().alias("text")).filter(
        length("text") > 0
    )
    sample = texts.join(sampled_labels, "doc_id").select("good", "text").distinct()
    return sample.withColumn("fold", pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)))


def _sample_pieces(sample: DataFrame, max_pieces: int) -> pa.Table:
    """Sample up to ``max_pieces`` pieces per label, uniformly across all parts of the texts."""
    starts = sequence(lit(1), length("text"), lit(PIECE_BYTES))
    piece_array = transform(starts, lambda start: substring("text", start, PIECE_BYTES))
    pieces = sample.select("good", "fold", explode(piece_array).alias("piece"))
    good, bad = (
        pieces.filter(col("good") == label)
        .orderBy(xxhash64("piece"), "fold")
        .limit(max_pieces)
        for label in (True, False)
    )
    return good.unionByName(bad).toArrow()


def _out_of_fold_savings(
    sample: DataFrame, pieces: pa.Table, max_rows: int
) -> pa.Table:
    """Compute each sampled text's ``saving`` using dictionaries trained on the other folds."""
    train_splits = [
        pieces.filter(pc.field("fold") != fold) for fold in range(CALIBRATION_FOLDS)
    ]
    fold_dictionaries = [_train_dictionaries(split) for split in train_splits]

    def compute_savings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in batch["fold"].unique().to_pylist():
                fold_rows = batch.filter(pc.equal(batch["fold"], fold))
                savings = fold_dictionaries[fold].savings(fold_rows["text"].to_pylist())
                yield fold_rows.select(["lot", "good", "size"]).append_column(
                    "saving", savings
                )

    texts = sample.withColumns(
        {"lot": xxhash64("text", "good"), "size": length("text")}
    )
    savings_df = texts.mapInArrow(
        compute_savings, "lot bigint, good boolean, size int, saving bigint"
    )
    return savings_df.orderBy("lot").limit(max_rows).toArrow()


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_pieces: int = SAMPLE_PIECES,
) -> CompressionClassifier:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Up to ``sample_rows`` labelled documents are sampled by a hash of their id. The dictionaries
    are trained on up to ``sample_pieces`` pieces per label. The calibration curve is fitted on the
    out-of-fold margins of full texts.

    Null ids, invalid labels and empty texts are ignored. The sample is deduplicated by text and
    label. With a single class, all scores are biased towards it; with no labels, they are 0.5.
    """
    corpus.limit_arrow_batch_size(docs)
    sample = stage(_labelled_sample(docs, labels, sample_rows))
    pieces = _sample_pieces(sample, sample_pieces)
    out_of_fold = _out_of_fold_savings(sample, pieces, sample_rows)
    drop_staged(sample)
    savings, sizes, is_good = (
        out_of_fold[name].to_numpy() for name in ("saving", "size", "good")
    )
    typical_margin = float(np.median(savings / sizes)) if len(sizes) else 0.0
    curve = fit_sigmoid(_compute_margins(savings, sizes, typical_margin), is_good)
    return CompressionClassifier(_train_dictionaries(pieces), typical_margin, curve)
