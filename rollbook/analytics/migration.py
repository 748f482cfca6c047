"""Rank ZIP codes with PageRank over the voter moves between them.

Each iteration joins the scores to the edges and sums the contributions by destination. Scores are
materialized every few iterations, and only their aggregates are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from rollbook.functions.addresses import zip5
from rollbook.operators.snapshots import moves
from rollbook.storage.scratch import drop_staged, stage

DAMPING = 0.85
RELATIVE_ERROR = 2e-4
STEPS_PER_STAGE = 8


def zipcode_flows(voters: DataFrame) -> DataFrame:
    """Count ``moves`` for each pair of ``origin`` and ``destination`` ZIP codes."""
    with_valid_zip = voters.filter(col("res_zipcode").rlike(r"\A[0-9]{5}"))
    zip_moves = moves(with_valid_zip.withColumn("zip5", zip5("res_zipcode")), "zip5")
    return zip_moves.groupBy("origin", "destination").agg(count("*").alias("moves"))


def _run_pagerank_steps(
    nodes: DataFrame, edges: DataFrame, teleport: float
) -> DataFrame:
    """Run a batch of PageRank iterations, keeping the input scores as ``previous``.

    Each iteration adds ``teleport`` to every score.
    """
    scores = nodes.select("zip5", "score")
    for _ in range(STEPS_PER_STAGE):
        incoming = edges.join(scores, "zip5").groupBy(col("destination").alias("zip5"))
        scores = incoming.agg(
            (teleport + F.sum(col("share") * col("score"))).alias("score")
        )
    return nodes.withColumnRenamed("score", "previous").join(scores, "zip5")


def zipcode_migration_rank(voters: DataFrame) -> DataFrame:
    """Compute the PageRank score of each ZIP code with at least one inbound or outbound move."""
    flows = stage(zipcode_flows(voters))
    nodes = staged = stage(
        flows.selectExpr(
            "stack(2, origin, 0L, moves, destination, moves, 0L) AS (zip5, ins, outs)"
        )
        .groupBy("zip5")
        .agg(F.sum("ins").alias("moves_in"), F.sum("outs").alias("moves_out"))
        .withColumns({"previous": lit(0.0), "score": lit(1.0)})
    )
    edge_weight = (DAMPING * col("moves") / col("moves_out")).alias("share")
    outgoing = flows.withColumnRenamed("origin", "zip5").join(nodes, "zip5")
    # Zero-weight self-loops keep ZIP codes with no inbound moves in each iteration's output.
    self_loops = nodes.select("zip5", "zip5", lit(0.0))
    edges = stage(outgoing.select("zip5", "destination", edge_weight).union(self_loops))
    while True:
        num_nodes, total_score, dangling_score, delta = staged.agg(
            count("*"),
            F.sum("score"),
            F.sum(when(col("moves_out") == 0, col("score")).otherwise(0.0)),
            F.sum(F.abs(col("score") - col("previous"))),
        ).first()
        nodes = staged.withColumn("score", col("score") / (total_score or 1)).drop(
            "previous"
        )
        # The remaining error is bounded by delta, and no score is below (1 - DAMPING) / num_nodes.
        if not num_nodes or delta <= RELATIVE_ERROR * (1 - DAMPING) / num_nodes:
            drop_staged(flows, edges)
            return nodes
        teleport = (1 - DAMPING + DAMPING * dangling_score / total_score) / num_nodes
        prev_staged = staged
        staged = stage(_run_pagerank_steps(nodes, edges, teleport))
        drop_staged(prev_staged)
