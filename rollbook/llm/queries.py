"""Queries that run each operator with default parameters on the full tables in a data directory.

Large outputs are returned as digests. Where a query can be expressed in SQL, ``sql/<query>.sql``
holds a DuckDB reference implementation that the tests compare it against.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, length, lit, sha2, size

from rollbook.llm import (
    byte_bpe,
    compression_quality,
    corpus,
    jaccard_join,
    language_id,
    mixing,
    pitman_yor,
    quality_rules,
    substring_dedup,
    token_shards,
    top_k_search,
)
from rollbook.storage.scratch import new_scratch_path
from rollbook.storage.store import Store

CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
QUERY_ID_STEP = 50


def query_sql(name: str) -> str:
    """Return the reference SQL for the named query."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_corpus_table(spark, data_dir, "documents")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of the documents in the training split."""
    labels = corpus.read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~corpus.held_out(CLASSIFIER_FOLDS))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 80% Jaccard similarity of their five-word shingles."""
    return jaccard_join.similarity_classes(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on three quarters of the labels and score every document."""
    docs = _read_documents(spark, data_dir)
    classifier = compression_quality.fit_classifier(
        docs, training_labels(spark, data_dir)
    )
    held_out = corpus.held_out(CLASSIFIER_FOLDS).alias("held_out")
    return classifier.classify(docs).select("doc_id", held_out, "score", "predicted")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = corpus.held_out(CLASSIFIER_FOLDS)
    model = language_id.fit_identifier(docs.filter(~held_out))
    return model.identify(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six sevenths of the corpus."""
    is_train = ~corpus.held_out(LANGUAGE_MODEL_FOLDS)
    scored = pitman_yor.score_documents(_read_documents(spark, data_dir), is_train)
    return scored.withColumn("trained", ~col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantised inner product."""
    embeddings = corpus.read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k_search.quantise("embedding").alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return top_k_search.top_inner_products(vectors, queries)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the retained bytes."""
    zero = lit(0).cast("bigint")
    n_removed = aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return substring_dedup.find_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        length(corpus.text_bytes()).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    tokenizer = byte_bpe.ByteBPE.from_ranks(ranks)
    return tokenizer.round_trip(_read_documents(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def training_shards(
    spark: SparkSession, data_dir: str, out: str | None = None, ranks: str | None = None
) -> DataFrame:
    """Write all documents as token shards in training order and return the slot index."""
    tokenizer = token_shards.ShardTokenizer.from_ranks(ranks)
    output_dir = out or new_scratch_path(spark, "shards")
    return token_shards.write_shards(
        _read_documents(spark, data_dir), output_dir, tokenizer
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with weights cycling through 5, 2 and 1, and return word usage per document."""
    return mixing.plan_mix(_read_documents(spark, data_dir)).usage()


def rule_verdicts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the quality rule ledger and evaluate every document against the default policy."""
    ledger = quality_rules.write_ledger(
        _read_documents(spark, data_dir), Store(spark, out)
    )
    return quality_rules.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality_rules.BASE.failures() != 0).alias("base_failed"),
        "kept",
        "failed_bits",
    )


def rule_ablations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the quality rule ledger and report the effect of each rule under each policy."""
    ledger = quality_rules.write_ledger(
        _read_documents(spark, data_dir), Store(spark, out)
    )
    return quality_rules.ablations(ledger)
