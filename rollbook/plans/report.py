"""Report pipeline results through the ``rollbook`` logger."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

log = logging.getLogger("rollbook")

# Covers over a century of daily snapshots, so ledgers and per-snapshot counts are not truncated.
MAX_DISPLAY_ROWS = 50_000


def show(title: str, df: DataFrame) -> list[Row]:
    """Log up to ``MAX_DISPLAY_ROWS`` rows as a tab-separated table and return them."""
    rows = df.take(MAX_DISPLAY_ROWS)
    lines = ["\t".join(df.columns), *("\t".join(map(str, row)) for row in rows)]
    log.info("%s\n%s", title, "\n".join(lines))
    return rows
