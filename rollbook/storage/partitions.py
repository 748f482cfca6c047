"""Snapshot storage: Parquet partitioned by ``extract_date`` and ``county_code`` for pruning.

Partition paths cannot distinguish '' from null or encode arbitrary text. Rows without a
three-letter county code therefore go to the null partition, with the value in a fallback column.
Small counties can be stored there too, to avoid small files. The layout is transparent to readers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, find_in_set, lit, regexp_extract, when
from pyspark.sql.types import StructType

DATE, COUNTY = "extract_date", "county_code"
_FALLBACK_COUNTY_COLUMN = "odd_county_code"

# Below this row count, the cost of creating and opening a file outweighs any gain from pruning.
MIN_PARTITION_ROWS = 1000


def county_from_filename(filename: str) -> Column:
    """Extract the three-letter county prefix from a file name, or '' if there is none."""
    return regexp_extract(filename, r"(?:\A|/)([A-Z]{3})_[^/]*\z", 1)


def find_small_counties(chunks_df: DataFrame, filename: str) -> dict[str, list[str]]:
    """Return, per table, the counties with fewer than ``MIN_PARTITION_ROWS`` lines on every date.

    ``chunks_df`` describes file chunks by ``table_name``, ``extract_date`` and ``line_count``.
    """
    grouped = chunks_df.groupBy(
        "table_name", county_from_filename(filename).alias(COUNTY), DATE
    )
    counts_df = grouped.agg(F.sum("line_count").alias("lines")).filter(
        col(COUNTY) != ""
    )
    max_counts_df = counts_df.groupBy("table_name", COUNTY).agg(
        F.max("lines").alias("lines")
    )
    small_counties = defaultdict(list)
    for table, county, _ in sorted(
        max_counts_df.filter(col("lines") < MIN_PARTITION_ROWS).collect()
    ):
        small_counties[table].append(county)
    return small_counties


def _is_in_codes(county: Column, codes: Sequence[str]) -> Column:
    return find_in_set(county, lit(",".join(codes))) > 0 if codes else lit(False)


def write_partition_key(filename: str, small_counties: Sequence[str]) -> list[Column]:
    """Return a repartition key by date and file that colocates each date's ``small_counties``."""
    return [
        col(DATE),
        when(
            ~_is_in_codes(county_from_filename(filename), small_counties), col(filename)
        ),
    ]


def snapshot_writer(
    df: DataFrame, small_counties: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer partitioned by date and county; ``small_counties`` share a partition."""
    county = col(COUNTY)
    has_own_partition = county.rlike(r"\A[A-Z]{3}\z") & ~_is_in_codes(
        county, small_counties
    )
    county_columns = {
        COUNTY: when(has_own_partition, county),
        _FALLBACK_COUNTY_COLUMN: when(~has_own_partition, county),
    }
    return df.withColumns(county_columns).write.partitionBy(DATE, COUNTY)


def read_snapshots(
    spark: SparkSession, base_path: str, date_folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given date partitions from the Hive-style layout under ``base_path``."""
    read_schema = StructType(
        [field for field in schema if field.name not in (DATE, COUNTY)]
    )
    read_schema.add(_FALLBACK_COUNTY_COLUMN, "string").add(DATE, "date").add(
        COUNTY, "string"
    )
    df = (
        spark.read.schema(read_schema)
        .option("basePath", base_path)
        .parquet(*date_folders)
    )
    fallback_df = df.filter(col(COUNTY).isNull()).withColumn(
        COUNTY, col(_FALLBACK_COUNTY_COLUMN)
    )
    return df.filter(col(COUNTY).isNotNull()).union(fallback_df).select(schema.names)


def read_dates(
    spark: SparkSession, folder: str, dates: Sequence[date], schema: StructType
) -> DataFrame:
    """Read the rows for the given dates from a folder whose files may span multiple snapshots."""
    read_schema = StructType([field for field in schema if field.name != DATE]).add(
        DATE, "date"
    )
    df = spark.read.schema(read_schema).parquet(folder)
    return df.filter(col(DATE).isin(*dates)).select(schema.names)
