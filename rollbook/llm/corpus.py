"""Corpus table reader, plus column expressions and DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    row_number,
    sha2,
    substring,
    unhex,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels`` or ``embeddings`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the session's Arrow batches at a few megabytes, unless a size is already configured.

    By default, a batch of texts uses up to 64 MB in both the JVM and the Python worker.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SIZE_CONFIG_KEY, None) is None:
        conf.set(_BATCH_SIZE_CONFIG_KEY, _BATCH_SIZE)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def valid_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_key() -> Column:
    """Return the first 128 bits of the text's SHA-256, for use as a join or grouping key."""
    return unhex(substring(sha2(text_bytes(), 256), 1, 32))


def word_count() -> Column:
    """Return the number of words in ``text``."""
    return regexp_count(valid_text(), lit(WORD_PATTERN)).cast("bigint")


def held_out(n_folds: int, test_fold: int = 2) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to the test fold (false if null)."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(test_fold)


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of an integer column, or 0 for an empty DataFrame."""
    return df.agg(F.sum(column)).first()[0] or 0


def shares(total_size: int, max_size: int) -> int:
    """Return the number of shards of up to ``max_size`` needed for ``total_size``, at least 1."""
    return max(1, -(-total_size // max_size))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add or replace the columns ``names`` from the fields of a struct that is computed once."""
    struct_col = unique_column_name(df, "record")
    fields = {name: col(struct_col)[name] for name in names}
    return df.withColumn(struct_col, struct).withColumns(fields).drop(struct_col)


def join_on_key(
    df: DataFrame, key: Column, lookup: DataFrame, how: str, once: bool = False
) -> DataFrame:
    """Join ``df`` to ``lookup``, matching ``key`` to its first column, then drop the join key.

    If ``once`` is set, ``df`` is first deduplicated to one arbitrary row per key.
    """
    key_col = unique_column_name(df, "key")
    keyed = df.withColumn(key_col, key).drop(*lookup.columns[1:])
    if once:
        row_num_col = unique_column_name(keyed, "place")
        keyed = keyed.withColumn(
            row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        )
        keyed = keyed.filter(col(row_num_col) == 1).drop(row_num_col)
    return keyed.join(
        lookup.withColumnRenamed(lookup.columns[0], key_col), key_col, how
    ).drop(key_col)
