"""Link 64-bit fingerprints within a small Hamming distance, using BK-trees over size-bounded shards.

If the bits are split into more blocks than the radius, any two fingerprints within that radius match
exactly on some combination of blocks (Manku et al., 2007). Each combination assigns a fingerprint to
one bucket, and a bucket's tree is queried only by its members. Buckets are hashed into groups. A typical
group fits in one shard, which is built and searched in the same task. An oversized group is split
across several shards, whose trees are broadcast for cross-shard search.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import bk_tree
from orderloom.operators.joins import join_dimension
from orderloom.runtime.scratch import materialize, materialize_with_metric
from orderloom.runtime.sizing import shuffle_partitions

# Each node takes 32 bytes. Above this many nodes, fall back to a shuffle join.
MAX_BROADCAST_NODES = 500_000
_TARGET_BUCKET_SIZE = 64
_MAX_MASKS = 128
_FOREST_COLUMNS = bk_tree.BKForest._fields


def bucket_masks(count: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two values within ``radius`` match under at least one.

    The masks are sized to keep buckets small for ``count`` values.
    """
    num_blocks = radius + 1
    while num_blocks < 64 and math.comb(num_blocks + 1, radius) <= _MAX_MASKS:
        if count <= _TARGET_BUCKET_SIZE * 2 ** (
            64 * (num_blocks - radius) / num_blocks
        ):
            break
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(combination)
        for combination in itertools.combinations(block_masks, num_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return (``source``, ``target``) edges with the same connected components as all pairs within ``radius``.

    The input must be materialized, and its ``fingerprint`` values must be distinct.
    """
    assignments = _assign_shards(fingerprints, radius, shard_size)

    def build_and_search(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        group_id, shard_id, num_shards = (part.as_py() for part in key)
        forest = bk_tree.build_forest(
            shard["bucket"].to_numpy(), shard["fingerprint"].to_numpy()
        )
        source, target = bk_tree.spanning_edges(
            bk_tree.search(forest, forest.buckets, forest.values, radius)
        )
        shared_forest = {
            name: values if num_shards > 1 else values[:0]
            for name, values in forest._asdict().items()
        }
        row = {
            "group": group_id,
            "shard": shard_id,
            "shards": num_shards,
            "source": source,
            "target": target,
            **shared_forest,
        }
        return pa.Table.from_pylist([row])

    array_fields = ", ".join(
        f"{name} array<long>" for name in ("source", "target", *_FOREST_COLUMNS)
    )
    partitioned = assignments.repartition(
        shuffle_partitions(assignments.sparkSession), "group", "shard"
    )
    shard_results = partitioned.groupBy("group", "shard", "shards").applyInArrow(
        build_and_search, f"group long, shard long, shards long, {array_fields}"
    )
    shards, num_shared_nodes = materialize_with_metric(
        shard_results, F.sum(F.size("values"))
    )
    edges = shards.select(F.inline(F.arrays_zip("source", "target")))
    if not num_shared_nodes:
        return edges
    return edges.unionByName(
        _find_cross_shard_edges(
            shards.filter(F.col("shards") > 1), num_shared_nodes, radius
        )
    )


def _assign_shards(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    count = fingerprints.count()
    masks = bucket_masks(count, radius)
    # Size groups to a quarter of a shard on average, so that random variation alone does not overflow one.
    num_groups = max(1, math.ceil(4 * count * len(masks) / shard_size))
    buckets = [
        F.xxhash64(F.lit(index), F.col("fingerprint").bitwiseAND(mask))
        for index, mask in enumerate(masks)
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    bucketed = bucketed.withColumn("group", F.pmod("bucket", F.lit(num_groups)))
    shard_counts = bucketed.groupBy("group").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    oversized = materialize(shard_counts.filter(F.col("shards") > 1))
    bucketed = join_dimension(
        bucketed, oversized, ["group"], "left", spread_by=["fingerprint"]
    ).fillna({"shards": 1})
    return bucketed.withColumn("shard", F.pmod(F.xxhash64("fingerprint"), "shards"))


def _find_cross_shard_edges(
    shards: DataFrame, num_nodes: int, radius: int
) -> DataFrame:
    """Query each shard's fingerprints against the trees of lower-numbered shards in the same group."""
    queries = shards.filter(F.col("shard") > 0).select(
        "group",
        F.explode(F.sequence(F.lit(0), F.col("shard") - 1)).alias("shard"),
        F.col("buckets").alias("sought_buckets"),
        F.col("values").alias("sought_values"),
    )
    trees = shards.select("group", "shard", *_FOREST_COLUMNS)
    shard_pairs = queries.repartition(
        shuffle_partitions(shards.sparkSession), "group", "shard"
    ).join(
        trees.hint("broadcast" if num_nodes <= MAX_BROADCAST_NODES else "merge"),
        ["group", "shard"],
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                buckets, values, *forest = (cell.values.to_numpy() for cell in row)
                pairs = bk_tree.search(
                    bk_tree.BKForest(*forest), buckets, values, radius
                )
                yield pa.record_batch(
                    list(bk_tree.spanning_edges(pairs)), ["source", "target"]
                )

    return shard_pairs.drop("group", "shard").mapInArrow(
        search_trees, "source long, target long"
    )
