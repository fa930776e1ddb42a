"""Graph algorithms on a DataFrame of edges (``source``, ``target``)."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import SaltPlan, join_dimension
from orderloom.runtime.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_count,
    staged,
)

EDGES_PER_TASK = 4_000_000


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    return non_loop_edges.select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    ).distinct()


def _relabel(
    df: DataFrame,
    column: str,
    mapping: DataFrame,
    spread_column: str,
    keys_like: DataFrame,
) -> DataFrame:
    representatives = mapping.toDF(column, "_leader")
    joined = join_dimension(
        df,
        representatives,
        [column],
        "left",
        spread_by=[spread_column],
        keys_like=keys_like,
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass maps a node to the
    lowest-hash node in its neighbourhood. The graph shrinks by a roughly constant factor regardless
    of topology, so a chain of n nodes takes about log n passes, each cheaper than the last.
    """
    edge_checkpointer = IterationCheckpointer()
    label_checkpointer = IterationCheckpointer()
    mappings = []
    edges, edge_count = edge_checkpointer.advance(_to_undirected(edges))
    with ExitStack() as stack:
        while edge_count:
            seed = F.lit(len(mappings))
            hashed_nodes = [
                F.struct(
                    F.xxhash64(seed, column).alias("draw"), F.col(column).alias("node")
                )
                for column in edges.columns
            ]
            endpoints = edges.select(
                F.explode(F.array(*edges.columns)).alias("node"),
                F.least(*hashed_nodes).alias("pick"),
            )
            mapping = stack.enter_context(
                staged(
                    endpoints.groupBy("node").agg(
                        F.min("pick")["node"].alias("component")
                    )
                )
            )
            mappings.append(mapping)
            source_relabelled = _relabel(edges, "source", mapping, "target", edges)
            edges, edge_count = edge_checkpointer.advance(
                _to_undirected(
                    _relabel(source_relabelled, "target", mapping, "source", edges)
                )
            )
        labels, _ = label_checkpointer.advance(
            mappings.pop() if mappings else edges.toDF("node", "component")
        )
        for mapping in reversed(mappings):
            labels, _ = label_checkpointer.advance(
                _relabel(mapping, "component", labels, "node", mapping)
            )
    return labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add the weighted PageRank ``score`` to distinct ``node`` rows. Scores sum to 1.

    ``edges`` should be materialized, with one row and ``weight`` per linked pair. Rank mass lost to
    damping or dangling nodes is redistributed uniformly across all nodes.

    Edges are partitioned once, with hub nodes salted across several tasks, and then cached. Each
    iteration shuffles only scores and uses numeric node IDs, which are faster to join on than names.
    """
    nodes, node_count = materialize_with_count(
        nodes.withColumn("_number", F.monotonically_increasing_id())
    )
    salt_plan = SaltPlan.for_keys(edges, ["source"])
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    source_ids = nodes.select(
        F.col("node").alias("source"), F.col("_number").alias("sender")
    )
    target_ids = nodes.select(
        F.col("node").alias("target"), F.col("_number").alias("receiver")
    )
    indexed_edges = salt_plan.deal(
        join_dimension(edges, target_ids, ["target"], spread_by=["source"]),
        ["receiver"],
    ).join(salt_plan.copy(source_ids.join(out_weights, "source")), salt_plan.keys)
    damped_weight = F.zeroifnull(damping * F.try_divide("weight", "outgoing"))
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.select("_number", "_number", F.lit(0.0))
    transitions = materialize(
        indexed_edges.select("sender", "receiver", damped_weight)
        .union(self_loops)
        .toDF("source", "target", "share")
    )
    salt_plan = SaltPlan.for_keys(transitions, ["source"])
    salted_edges = (
        salt_plan.deal(transitions, ["target"])
        .repartition(_edge_partition_count(transitions), *salt_plan.keys)
        .persist()
    )
    inflows = nodes.select(F.col("_number").alias("source"), F.lit(0.0).alias("inflow"))
    base_score = 1 / max(node_count, 1)
    checkpointer = IterationCheckpointer()
    try:
        for _ in range(iterations):
            contribution = F.col("share") * (F.col("inflow") + base_score)
            next_inflows = (
                salted_edges.join(
                    salt_plan.copy(inflows).hint("shuffle_hash"), salt_plan.keys
                )
                .groupBy(F.col("target").alias("source"))
                .agg(F.sum(contribution).alias("inflow"))
            )
            inflows, total_inflow = checkpointer.advance(
                next_inflows, F.zeroifnull(F.sum("inflow"))
            )
            base_score = (1 - total_inflow) / max(node_count, 1)
    finally:
        salted_edges.unpersist()
    scores = inflows.select(
        F.col("source").alias("_number"), (F.col("inflow") + base_score).alias("score")
    )
    return nodes.join(scores, "_number").drop("_number")


def _edge_partition_count(edges: DataFrame) -> int:
    """Return a multiple of the core count, low enough that most contributions to a node are aggregated map-side."""
    cores = edges.sparkSession.sparkContext.defaultParallelism
    return cores * (edges.count() // (cores * EDGES_PER_TASK) + 1)
