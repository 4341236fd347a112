"""Connected components by iterative graph contraction.

Each iteration merges every node into the neighbour with the lowest random rank. This shrinks both chains and
stars by a constant factor, so the iteration count grows with the logarithm of the graph size, not its diameter
(Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import Scratch

# Once at most this many edges remain, a single task finishes with union-find.
LOCAL_EDGE_THRESHOLD = 200_000


def connected_components(
    edges: DataFrame, scratch: Scratch, max_local_edges: int = LOCAL_EDGE_THRESHOLD
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of its member nodes.

    ``edges`` must have two bigint columns. Self-loops and edges with a null endpoint are ignored.
    """
    edges, metrics = scratch.save_measured(
        edges.toDF("a", "b").filter("a <> b").distinct()
    )
    levels: list[DataFrame] = []
    while metrics["rows"] > max_local_edges:
        levels.append(scratch.save(_pick_representatives(edges, seed=len(levels))))
        edges, metrics = scratch.save_measured(_contract_edges(edges, levels[-1]))
    if metrics["rows"]:
        levels.append(
            scratch.save(
                edges.coalesce(1).mapInArrow(
                    _find_local_components, "node bigint, leader bigint"
                )
            )
        )

    labels_df = levels.pop() if levels else edges.toDF("node", "leader")
    for level_df in reversed(levels):
        joined_df = lookup_join(
            level_df, labels_df.toDF("leader", "final"), "leader", "left"
        )
        labels_df = joined_df.selectExpr("node", "coalesce(final, leader) AS leader")
    return labels_df.withColumnRenamed("leader", "component")


def components_by_shared_values(
    node_values_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute :func:`connected_components` for nodes linked by a shared non-null value.

    ``node_values_df`` has a bigint node column followed by a value column. Linking each node to the smallest
    node with the same value needs one edge per row instead of one per pair.
    """
    node_values_df = node_values_df.toDF("node", "value").filter("value IS NOT NULL")
    bounds_df = node_values_df.groupBy("value").agg(
        F.min("node").alias("lowest"), F.max("node").alias("highest")
    )
    edges = lookup_join(
        node_values_df, bounds_df.filter("lowest < highest"), "value"
    ).select("node", "lowest")
    return connected_components(edges, scratch)


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    rank_a = F.xxhash64("a", F.lit(seed))
    rank_b = F.xxhash64("b", F.lit(seed))
    candidates_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return candidates_df.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def _contract_edges(edges: DataFrame, representatives_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(edges, representatives_df.toDF("a", "leader_a"), "a")
    return (
        lookup_join(
            joined_df, representatives_df.toDF("b", "leader_b"), "b", keys_from=edges
        )
        .filter("leader_a <> leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for batch in batches:
        for a, b in zip(
            batch["a"].to_numpy().tolist(), batch["b"].to_numpy().tolist(), strict=True
        ):
            parents[find_root(a)] = find_root(b)
    nodes = list(parents)
    roots = [find_root(node) for node in nodes]
    yield pa.record_batch(
        {"node": pa.array(nodes, pa.int64()), "leader": pa.array(roots, pa.int64())}
    )
