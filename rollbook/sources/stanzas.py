"""Parse plain-text code lists with three lines per record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    substring_index,
    xxhash64,
)

from rollbook.sources.lines import decode_uri

# Matches a non-empty line and the next two lines. An LF at end of file does not start a third line.
_RECORD_PATTERN = r"(?<![^\n])[^\n]++\n[^\n]*+\n(?!\z)[^\n]*+"


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read small text files into the ``code_texts`` schema; ``file_id`` is a hash of the path."""
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        decode_uri("_metadata.file_name").alias("filename"),
        col("value").alias("body"),
    )


def parse_stanzas(texts: DataFrame) -> DataFrame:
    """Parse each three-line record (code, ignored line, definition) into a row.

    Empty lines between records are skipped, and truncated records are dropped.
    """
    records = regexp_extract_all(replace("body", lit("\r")), lit(_RECORD_PATTERN), 0)
    records_df = texts.select(
        "file_id", "filename", posexplode(records).alias("place", "record")
    )
    return records_df.select(
        "file_id",
        "filename",
        (col("place") + 1).alias("record_no"),
        substring_index("record", "\n", 1).alias("code"),
        substring_index("record", "\n", -1).alias("definition"),
    )
