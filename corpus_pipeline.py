"""Build a filtered, deduplicated, source-weighted and tokenized corpus from raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the
last preserve their input columns, so extra columns pass through. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from rollbook.llm import corpus
from rollbook.llm.byte_bpe import ByteBPE
from rollbook.llm.compression_quality import fit_classifier
from rollbook.llm.jaccard_join import drop_near_duplicates
from rollbook.llm.mixing import plan_mix
from rollbook.llm.queries import training_labels
from rollbook.llm.substring_dedup import remove_repeats
from rollbook.storage.scratch import drop_staged, stage_bulk


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present. Rows with null text keep their existing count."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the compression classifier, dropping null and empty texts.

    The classifier is trained on these documents' ``labels`` in ``sf_dir``. If none is labelled,
    all non-empty texts are kept. Duplicate rows get the same prediction.
    """
    classifier = fit_classifier(docs, training_labels(spark, sf_dir))
    if not (classifier.dictionaries.good or classifier.dictionaries.bad):
        return docs.filter(length(corpus.text_bytes()) > 0)
    return classifier.keep_good(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group (nulls last).

    Texts with no words never match other documents and are kept. Identical rows are kept once.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring. All rows are kept and null texts stay null."""
    return _update_char_counts(remove_repeats(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match the target source weights.

    Documents are never truncated: each source stops at the document boundary nearest its target
    and keeps at least its first document. Null is treated as a separate source, and texts with
    no words are dropped.
    """
    return _update_char_counts(plan_mix(docs).whole_documents(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``source``, ``n_tokens``, ``ids`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. Null or empty text yields no
    ids, and duplicate rows are encoded separately.
    """
    encoded = ByteBPE.from_ranks().round_trip(docs)
    return encoded.select(
        "doc_id",
        "source",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (col("decoded_bytes") == corpus.text_bytes()).alias("round_trip"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output, and return the final result."""
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    staged = []
    for _, transform in STAGES:
        docs = stage_bulk(transform(spark, docs, sf_dir))
        drop_staged(*staged)
        staged = [docs]
    return docs
