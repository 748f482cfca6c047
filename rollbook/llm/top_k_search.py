"""Exact top-k inner product search over integer vectors, using one ball tree per shard.

Each task searches one shard for one block of queries. Shards are processed in waves of increasing
size, and each query's kth best result from earlier waves is the threshold for the next. The
threshold prunes the trees from the root and keeps all but a few hits per shard out of the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
    xxhash64,
)

from rollbook.llm import arrays, corpus
from rollbook.llm.ball_tree import (
    OVERFLOW_MESSAGE,
    MIN_SCORE_SENTINEL,
    BallTree,
    TopKResults,
)
from rollbook.operators.keyed import top_per_group
from rollbook.storage.scratch import drop_staged, stage

SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192
WAVE_GROWTH = 8

# Every double of at least this magnitude is an integer.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52

_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_no", "query_id", "vec_id", "score")]
)


def _is_finite(x: Column) -> Column:
    return F.abs(x.cast("double")) < float("inf")


def quantise(embedding: Column | str, scale: int = 256) -> Column:
    """Quantise each component to ``floor(scale * x)``. Null or non-finite values become null.

    The results are doubles, which represent them exactly even outside the bigint range.
    """

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return (
            when(
                F.abs(scaled) < _INTEGRAL_DOUBLE_THRESHOLD, floor(scaled).cast("double")
            )
            .when(_is_finite(scaled), scaled)
            .when(_is_finite(x), raise_error("a scaled component overflows a double"))
        )

    return transform(embedding, quantise_component)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("bigint"), "vector")
    if dict(df.dtypes)["vector"] != "array<double>":
        df = df.withColumn("vector", col("vector").cast("array<bigint>"))
    return df.filter(col("vec_id").isNotNull() & forall("vector", _is_finite))


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    flattened = [arrays.flatten_lists(column) for column in columns]
    width = max(np.diff(offsets).max() for _, offsets in flattened)
    matrices = []
    for values, offsets in flattened:
        matrices.append(np.zeros((len(offsets) - 1, width), values.dtype))
        matrices[-1][np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrices


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if not shard.num_rows or not block.num_rows:
        return _HITS_SCHEMA.empty_table()
    vectors, queries = _to_padded_matrices(shard["vector"], block["vector"])
    defaults = {"floor_score": MIN_SCORE_SENTINEL, "floor_id": np.iinfo(np.int64).max}
    thresholds = [
        block[name].fill_null(value).to_numpy() for name, value in defaults.items()
    ]
    top_k = TopKResults(*thresholds, k)
    tree = BallTree(vectors, shard["vec_id"].to_numpy())
    tree.search(queries, block["query_id"].to_numpy(), top_k)
    query_keys = block.select(["query_no", "query_id"]).take(np.nonzero(top_k.found)[0])
    hits = [top_k.ids[top_k.found], top_k.scores[top_k.found]]
    return pa.table([*query_keys.columns, *hits], schema=_HITS_SCHEMA)


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]).cast("bigint"), lit(values[-1])))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Vectors with the query's own id are
    excluded, and ties are broken by the smaller id. If a query has fewer than ``k`` candidates, all
    of them are returned.

    The integers may be stored as doubles. Scores are exact for vectors of any length; an error is
    raised if the magnitude of any of a query's top ``k`` scores reaches 2**63.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate rows are treated as separate candidates or queries. Other
    columns are ignored, and empty input produces no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors, queries = (
        stage(
            _filter_valid_vectors(df).withColumn(
                "row_no", monotonically_increasing_id()
            )
        )
        for df in (vectors, queries)
    )
    shards = range(corpus.shares(vectors.count(), shard_vectors))
    blocks = range(corpus.shares(queries.count(), block_queries))
    vector_shards = vectors.withColumn(
        "shard", pmod(xxhash64("row_no"), lit(len(shards)))
    )
    query_blocks = queries.toDF("query_id", "vector", "query_no")
    query_blocks = query_blocks.withColumn(
        "block", pmod(xxhash64("query_no"), lit(len(blocks)))
    )

    top_k = vectors.sparkSession.createDataFrame(_HITS_SCHEMA.empty_table())
    staged = []
    wave = shards[:1]
    while wave:
        thresholds = top_k.filter(col("rank") == k) if staged else top_k
        thresholds = thresholds.selectExpr(
            "query_no", "score AS floor_score", "vec_id AS floor_id"
        )
        wave_queries = query_blocks.join(thresholds, "query_no", "left").withColumn(
            "shard", _explode_range(wave)
        )
        wave_vectors = vector_shards.filter(col("shard").between(wave[0], wave[-1]))
        vector_groups = wave_vectors.withColumn(
            "block", _explode_range(blocks)
        ).groupBy("shard", "block")
        hits = vector_groups.cogroup(
            wave_queries.groupBy("shard", "block")
        ).applyInArrow(
            lambda shard, block: _search_shard(shard, block, k),
            top_k.drop("rank").schema,
        )
        hits = hits.unionByName(top_k.drop("rank"))
        top_k = stage(
            top_per_group(hits, ["query_no"], [desc("score"), "vec_id"], k, "rank")
        )
        staged.append(top_k)
        wave = shards[wave.stop : wave.stop * WAVE_GROWTH]
    drop_staged(vectors, queries, *staged[:-1])
    overflow_check = when(
        col("score") == MIN_SCORE_SENTINEL, raise_error(OVERFLOW_MESSAGE)
    ).otherwise(True)
    return top_k.filter(overflow_check).select("query_id", "rank", "vec_id", "score")
