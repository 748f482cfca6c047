"""Read unpacked county files and code lists.

Pass ``folder`` to read files from that directory instead of the table in ``data_dir``. A directory
of county files is treated as a single delivery and requires ``delivery_date``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.layouts import HISTORY, VOTER, Layout
from rollbook.plans.county_files import (
    import_lines,
    summarize_line_counts,
    quarantine_lines,
)
from rollbook.sources import lines, stanzas
from rollbook.sources.tables import read_table
from rollbook.storage.store import Store


def _lines(
    spark: SparkSession, data_dir: str, folder: str | None, day: date | None
) -> DataFrame:
    if folder is None:
        return read_table(spark, data_dir, "extract_lines")
    if day is None:
        raise ValueError("a folder of county files needs a delivery_date")
    return lines.read_line_folder(spark, folder, day)


def _read_tab_separated(raw: DataFrame, layout: Layout, store: Store) -> DataFrame:
    table_lines = lines.tab_separated_files(raw).filter(
        col("table_name") == layout.table
    )
    validated = lines.check_lines(table_lines)
    quarantine_table = f"quarantined_{layout.table}_lines"
    quarantine_lines(
        store, quarantine_table, validated, lines.rejected_lines(validated)
    )
    return lines.split_fields(validated, layout, [lines.delivery_stamp()])


def read_voter_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    delivery_date: date | None = None,
    out: str | None = None,
) -> DataFrame:
    """Parse tab-separated voter files, add the delivery date and quarantine invalid lines."""
    raw = _lines(spark, data_dir, folder, delivery_date)
    return _read_tab_separated(raw, VOTER, Store(spark, out))


def read_history_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    delivery_date: date | None = None,
    out: str | None = None,
) -> DataFrame:
    """Parse tab-separated history files, add the delivery date and quarantine invalid lines."""
    raw = _lines(spark, data_dir, folder, delivery_date)
    return _read_tab_separated(raw, HISTORY, Store(spark, out))


def import_county_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    delivery_date: date | None = None,
    out: str | None = None,
) -> DataFrame:
    """Import tab-separated files, overwriting same-date snapshots; return line counts per file."""
    store = Store(spark, out)
    return summarize_line_counts(
        store, import_lines(store, _lines(spark, data_dir, folder, delivery_date))
    )


def read_fixed_width(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    delivery_date: date | None = None,
    out: str | None = None,
) -> DataFrame:
    """Parse fixed-width voter files, add the delivery date and quarantine invalid lines."""
    raw = _lines(spark, data_dir, folder, delivery_date)
    validated = lines.check_lines(lines.fixed_width_files(raw), tab_separated=False)
    rejects = lines.rejected_lines(validated)
    quarantine_lines(
        Store(spark, out), "quarantined_fixed_width_lines", validated, rejects
    )
    return lines.cut_fields(validated, VOTER, [lines.delivery_stamp()])


def quarantine_bad_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    delivery_date: date | None = None,
    out: str | None = None,
) -> DataFrame:
    """Quarantine invalid lines with their raw bytes, line number and rejection reason."""
    raw = _lines(spark, data_dir, folder, delivery_date)
    validated = lines.check_lines(lines.tab_separated_files(raw))
    store = Store(spark, out)
    rejects = lines.located_rejects(validated)
    return quarantine_lines(store, "quarantine_report", validated, rejects).drop(
        "raw_line"
    )


def read_code_stanzas(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Parse text files of three-line code records into a single lookup table."""
    if folder:
        texts = stanzas.read_text_folder(spark, folder)
    else:
        texts = read_table(spark, data_dir, "code_texts")
    return Store(spark, out).publish("code_table", stanzas.parse_stanzas(texts))
