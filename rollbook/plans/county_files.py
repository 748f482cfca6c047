"""Load unzipped, tab-separated county files into a store of dated snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when

from rollbook.layouts import LAYOUTS
from rollbook.operators.keyed import repartition_by_key_and_split
from rollbook.operators.snapshots import snapshot_dates
from rollbook.plans.ingest import SNAPSHOTS
from rollbook.sources import lines
from rollbook.storage import partitions
from rollbook.storage.scratch import drop_staged, stage
from rollbook.storage.store import Transaction, Store

QUARANTINE = "quarantined_lines"
LINE_COUNTS = "line_counts"


def load_lines(txn: Transaction, raw_df: DataFrame) -> None:
    """Append valid lines to the snapshots, quarantine rejected ones, and record the line counts.

    Lines are read and validated once, then staged with a separate column for each output table.
    """
    txn.claim(SNAPSHOTS)
    table = col("table_name")
    text = when(lines.is_accepted(), col("text"))
    staged_df = stage(
        lines.check_lines(lines.tab_separated_files(raw_df))
        .withColumns(
            {layout.table: when(table == layout.table, text) for layout in LAYOUTS}
        )
        .withColumn("raw_line", when(lines.is_rejected(), col("raw_line")))
        .withColumn("skipped", lines.is_empty())
        .drop("text")
    )
    dated_df = staged_df.select("*", lines.delivery_stamp())
    small_counties = partitions.find_small_counties(
        dated_df.withColumn("line_count", lit(1)), "filename"
    )
    for layout in LAYOUTS:
        valid_df = dated_df.withColumnRenamed(layout.table, "text").dropna(
            subset="text"
        )
        valid_df = repartition_by_key_and_split(
            valid_df,
            *partitions.write_partition_key("filename", small_counties[layout.table]),
        )
        parsed_df = lines.split_fields(valid_df, layout, ["extract_date", "filename"])
        txn.append_snapshots(layout.table, parsed_df, small_counties[layout.table])
    txn.append(QUARANTINE, lines.rejected_lines(staged_df), part="delivery_date")
    counts = staged_df.groupBy(*lines.FILE_KEY, "table_name").agg(
        count_if(~col("skipped") & ~lines.is_rejected()).alias("loaded"),
        count_if(lines.is_rejected()).alias("rejected"),
        count_if("skipped").alias("skipped"),
    )
    txn.append(LINE_COUNTS, counts, part="delivery_date")
    txn.wait()
    drop_staged(staged_df)


def quarantine_lines(
    store: Store, table: str, source_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Overwrite and return the rejected lines for only the deliveries in ``source_df``."""
    dates = snapshot_dates(source_df.select(lines.delivery_stamp()))
    with store.change() as txn:
        txn.drop_parts(table, dates)
        txn.append(table, rejected_df, part="delivery_date")
    return store.read(table, parts=dates)


def import_lines(store: Store, raw_df: DataFrame) -> list[date]:
    """Overwrite the snapshots for the input files' delivery dates, and return those dates."""
    dates = snapshot_dates(
        lines.tab_separated_files(raw_df).select(lines.delivery_stamp())
    )
    with store.change() as txn:
        for table in (*(layout.table for layout in LAYOUTS), QUARANTINE, LINE_COUNTS):
            txn.drop_parts(table, dates)
        load_lines(txn, raw_df)
    return dates


def summarize_line_counts(
    store: Store, dates: Sequence[date] | None = None
) -> DataFrame:
    """Return per-file counts of loaded, rejected and skipped lines and of distinct ids loaded."""
    totals = (
        store.read(LINE_COUNTS, parts=dates)
        .groupBy(*lines.FILE_KEY, "table_name")
        .agg(*[F.sum(name).alias(name) for name in ("loaded", "rejected", "skipped")])
    )
    schema = "extract_date date, filename string, voter_id string"
    voter_counts = (
        reduce(
            DataFrame.union,
            [store.read(layout.table, schema, dates) for layout in LAYOUTS],
        )
        .groupBy(col("extract_date").alias("delivery_date"), "filename")
        .agg(count_distinct("voter_id").alias("voters"))
    )
    return totals.join(voter_counts, lines.FILE_KEY, "left").fillna(0, "voters")
