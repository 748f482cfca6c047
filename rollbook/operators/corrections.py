"""Corrections to stored snapshots that preserve the row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim, when

from rollbook.functions.dates import filename_to_date
from rollbook.functions.text import is_distinct_from
from rollbook.layouts import VOTER, WITHHELD
from rollbook.operators.keyed import null_safe_join, with_join_hint


def repair_extract_dates(df: DataFrame) -> DataFrame:
    """Set the ``extract_date`` string to the date in ``extract_file`` and flag ``changed`` rows.

    Rows whose filename does not parse as a date are left unchanged.
    """
    repaired_date = coalesce(
        filename_to_date("extract_file").cast("string"), "extract_date"
    )
    is_changed = is_distinct_from(repaired_date, "extract_date")
    return df.withColumns({"extract_date": repaired_date, "changed": is_changed})


def redact_suppressed(voters: DataFrame) -> DataFrame:
    """Mask PII fields in all rows for voter IDs marked as suppressed in any snapshot."""
    suppressed_ids = (
        voters.filter(trim("is_suppressed").isin("Y", "y"))
        .select("voter_id")
        .distinct()
    )
    protected_ids = with_join_hint(suppressed_ids.withColumn("is_protected", lit(True)))
    masks = {field.name: WITHHELD for field in VOTER.fields if field.personal}
    masked_cols = {
        name: when(col("is_protected"), mask).otherwise(col(name))
        for name, mask in {**masks, "is_suppressed": "Y"}.items()
    }
    return (
        null_safe_join(voters, protected_ids, ["voter_id"], "left")
        .withColumns(masked_cols)
        .drop("is_protected")
    )
