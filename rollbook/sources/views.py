"""Expose a data directory as Spark SQL views for ad hoc queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.codes import code_table, read_lookup
from rollbook.sources.tables import SCHEMAS, read_optional_table
from rollbook.storage.store import Store

# Maps each coded field to the conventional names of its code table and code column.
CODE_VIEWS = {
    "county_code": ("county_code_lu", "county_code"),
    "party_affiliation": ("party_affiliation_lu", "party_code"),
    "race": ("race_code_lu", "race_code"),
    "gender": ("gender_code_lu", "gender_code"),
    "voter_status": ("voter_status_lu", "status_code"),
    "history_code": ("history_code_lu", "history_code"),
}


def create_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Create a temporary view of every table and of the six code tables; return their names."""
    store = Store(spark, data_dir)
    lookup = read_lookup(spark, data_dir)
    inputs = {name: read_optional_table(spark, data_dir, name) for name in SCHEMAS}
    views = {name: df for name, df in inputs.items() if df is not None}
    views.update({name: store.read(name) for name in store.tables()})
    for field, (name, code_col) in CODE_VIEWS.items():
        views[name] = code_table(lookup, field).withColumnRenamed(field, code_col)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the tables in a data directory."""
    create_views(spark, data_dir)
    return spark.sql(statement)
