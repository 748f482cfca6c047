from __future__ import annotations

import duckdb
import pytest

from rollbook.llm import queries
from tests.support import to_multiset


@pytest.mark.parametrize(
    "name", ["near_duplicate_classes", "nearest_embeddings", "rule_verdicts"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(queries.query_sql(name))
    result = getattr(queries, name)(spark, sample_dir)
    assert result.columns == expected.columns
    assert to_multiset(result.collect()) == to_multiset(expected.fetchall())
