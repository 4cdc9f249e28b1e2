"""Distributed union-find for graphs that do not fit on a single machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.batches import Batches, rebatch_by_key
from tallylake.llm.steps import CheckpointStore
from tallylake.operators.joins import join_aggregated

MAX_EDGES_PER_BATCH = 1_000_000

_FOREST_SCHEMA = "node long, parent long, moved boolean"


def find_roots(edges_df: DataFrame, checkpoints: CheckpointStore) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum id in its connected component.

    Root nodes have no output row. Each task runs union-find on its local edges, then a join compresses
    paths that cross partitions. This repeats until every node points to its root. Edges are partitioned
    by child node to avoid skew from very large components.
    """
    parents_df = edges_df.toDF("node", "parent").withColumn("moved", F.lit(True))
    forest = checkpoints.save(
        parents_df.mapInArrow(_union_edges, _FOREST_SCHEMA), moved=F.count_if("moved")
    )
    while forest.measures["moved"]:
        grandparents_df = (
            forest.rows.groupBy("node")
            .agg(F.min("parent"))
            .toDF("parent", "grandparent")
        )
        compressed_df = join_aggregated(
            forest.rows, grandparents_df, "parent"
        ).selectExpr(
            "node",
            "coalesce(grandparent, parent) AS parent",
            "grandparent IS NOT NULL AS moved",
        )
        partitioned_df = compressed_df.repartition("node").sortWithinPartitions("node")
        forest = checkpoints.save(
            partitioned_df.mapInArrow(_union_edges_by_node, _FOREST_SCHEMA),
            moved=F.count_if("moved"),
        )
    return forest.rows.selectExpr("node", "parent AS root")


def find_local_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node in each node's connected component. The unions in each pass are vectorised."""
    parents = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    return parents


def _union_edges(batches: Batches) -> Batches:
    for batch in batches:
        endpoints = np.concatenate(
            [batch["node"].to_numpy(), batch["parent"].to_numpy()]
        )
        ids, local_indices = np.unique(endpoints, return_inverse=True)
        nodes, parents = local_indices.reshape(2, -1)
        roots = find_local_roots(nodes, parents, len(ids))
        changed = batch["moved"].true_count > 0 or bool((roots[nodes] != parents).any())
        children = np.flatnonzero(roots != np.arange(len(ids)))
        yield pa.record_batch(
            {
                "node": ids[children],
                "parent": ids[roots[children]],
                "moved": np.full(len(children), changed),
            }
        )


def _union_edges_by_node(batches: Batches) -> Batches:
    return _union_edges(rebatch_by_key(batches, "node", MAX_EDGES_PER_BATCH))
