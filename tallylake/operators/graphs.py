"""Graph algorithms implemented as joins and aggregations over `(source, target)` edges.

Each iteration is checkpointed to shared storage, so query plans stay short and losing an executor costs
at most one iteration. Neighbours are aggregated or joined, never collected, so high-degree nodes are safe.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.frames import cached, alias_columns, union_by_name
from tallylake.operators.joins import KeySet, join_aggregated
from tallylake.storage.scratch import Scratch, truncate_lineage

# Target number of edges per salt bucket when distributing a node's outgoing edges across tasks.
EDGES_PER_LOT = 10_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` that has a neighbour, with the smallest node connected to it as its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which converge in a polylogarithmic number of iterations even on a long chain.
    """
    spark = edges.sparkSession
    canonical_edges = edges.filter("source <> target").selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    with Scratch(spark) as scratch:
        current_edges = scratch.save(canonical_edges.distinct()).rows
        while True:
            checkpoint = scratch.save(
                _small_star(_large_star(current_edges)), moved=F.count_if("moved")
            )
            current_edges = checkpoint.rows.drop("moved")
            if not checkpoint.measures["moved"]:
                break
        components = current_edges.selectExpr(
            "explode(array(high, low)) AS node", "low AS component"
        )
        return truncate_lineage(components.distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the minimum of that node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return join_aggregated(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    rewired_edges = join_aggregated(edges, min_neighbours, "high", "inner").selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved",
    )
    return rewired_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def multi_source_bfs(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a breadth-first search from all `origins` (column `node`) at once, with no depth limit.

    Returns each reachable `node` with its minimum `hops` and the smallest `origin` at that distance.
    The edges are salted and partitioned once, so joining them at each hop shuffles only the frontier.
    """
    spark = edges.sparkSession
    result_scratch = Scratch(spark)
    frontier = result_scratch.save(
        origins.selectExpr("node", "0 AS hops", "node AS origin")
    )
    level_paths = [frontier.path]
    visited_count = frontier.row_count
    with Scratch(spark) as scratch:
        bucket_counts, salted_edges = _salt_edges(
            scratch.save(edges.select("source", "target").distinct()).rows
        )
        hubs = scratch.save(bucket_counts.filter("lots > 1")).rows
        with cached(salted_edges) as cached_edges:
            for hops in count(1):
                visited = spark.read.schema(frontier.rows.schema).parquet(*level_paths)
                salted_frontier = frontier.rows.join(hubs, "node", "left").selectExpr(
                    "node",
                    "explode(sequence(0L, coalesce(lots, 1) - 1)) AS lot",
                    "origin",
                )
                candidates = (
                    cached_edges.join(salted_frontier, ["node", "lot"])
                    .groupBy(F.col("target").alias("node"))
                    .agg(F.lit(hops).alias("hops"), F.min("origin").alias("origin"))
                )
                frontier = result_scratch.save(
                    _filter_unvisited(candidates, visited, visited_count, scratch)
                )
                if not frontier.row_count:
                    return visited
                level_paths.append(frontier.path)
                visited_count += frontier.row_count


def _filter_unvisited(
    candidates: DataFrame, visited: DataFrame, visited_count: int, scratch: Scratch
) -> DataFrame:
    """Return unvisited nodes, sorted within partitions. With few candidates, a large `visited` is not shuffled."""
    if not KeySet(visited.select("node"), visited_count).is_small():
        candidates, candidate_keys = KeySet.save(scratch, candidates, ["node"])
        visited = candidate_keys.narrow(visited)
    return candidates.join(visited, "node", "left_anti").sortWithinPartitions("node")


def _salt_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return bucket counts (`lots`) per source `node`, and edges partitioned and sorted by node and salt (`lot`)."""
    outgoing = edges.withColumnRenamed("source", "node")
    bucket_counts = outgoing.groupBy("node").agg(
        F.ceil(F.count("*") / EDGES_PER_LOT).alias("lots")
    )
    salted_edges = join_aggregated(outgoing, bucket_counts, "node", "inner").withColumn(
        "lot", F.expr("pmod(xxhash64(target), lots)")
    )
    return bucket_counts, salted_edges.drop("lots").repartition(
        "node", "lot"
    ).sortWithinPartitions("node", "lot")


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, passes: int
) -> DataFrame:
    """Return `seeds` with a personalized PageRank `score` column after a fixed number of iterations.

    `seeds` has one row per `node`, with `seed` values that sum to 1. `edges` holds each target's
    `share` of its source's score. The scores of dangling nodes are redistributed to the seeds. Both
    inputs are read more than once and should be materialized.

    The edges are salted and partitioned once, so each iteration shuffles only the scores.
    """
    bucket_counts, salted_edges = _salt_edges(edges)
    nodes = seeds.join(bucket_counts, "node", "left")
    dangling_mass = F.expr("coalesce(sum(IF(lots IS NULL, score, 0)), 0)")
    with Scratch(edges.sparkSession) as scratch, cached(salted_edges) as cached_edges:
        state = scratch.save(
            nodes.selectExpr("node", "seed", "lots", "seed AS score"),
            stranded=dangling_mass,
        )
        for _ in range(passes):
            salted_scores = state.rows.selectExpr(
                "node", "explode(sequence(0L, lots - 1)) AS lot", "score"
            )
            contributions = cached_edges.join(
                salted_scores, ["node", "lot"]
            ).selectExpr("target AS node", "score * share AS gain")
            restart_mass = 1 - damping + damping * state.measures["stranded"]
            score = damping * F.zeroifnull(F.sum("gain")) + restart_mass * F.max("seed")
            scores = (
                union_by_name([state.rows, contributions])
                .groupBy("node")
                .agg(
                    *alias_columns(seed=F.max("seed"), lots=F.max("lots"), score=score)
                )
            )
            state = scratch.save(scores, stranded=dangling_mass)
        return truncate_lineage(seeds.join(state.rows.select("node", "score"), "node"))


def directed_triangles(edges: DataFrame) -> DataFrame:
    """Return each directed three-node cycle once, as an array `legs` of `(weight, source, target)`.

    `edges` must hold distinct pairs with a `weight` and no self-loops, and should be materialized. Each
    cycle is enumerated from its lowest-degree node, which avoids pairing up the neighbours of a hub and
    bounds the work to O(m^1.5) for m edges.
    """
    degrees = truncate_lineage(
        edges.selectExpr("explode(array(source, target)) AS node")
        .groupBy("node")
        .count()
    )
    ranked_edges = truncate_lineage(
        edges.join(degrees.toDF("source", "source_degree"), "source")
        .join(degrees.toDF("target", "target_degree"), "target")
        .selectExpr(
            *edges.columns, "(source_degree, source) < (target_degree, target) AS rises"
        )
    )
    edge_struct = "struct(weight, source, target)"
    incoming = ranked_edges.filter("NOT rises").selectExpr(
        "source AS last", "target AS pivot", f"{edge_struct} AS inward"
    )
    outgoing = ranked_edges.filter("rises").selectExpr(
        "source AS pivot", "target AS next", f"{edge_struct} AS outward"
    )
    closing = ranked_edges.selectExpr(
        "source AS next", "target AS last", f"{edge_struct} AS closing"
    )
    cycles = incoming.join(outgoing, "pivot").join(closing, ["next", "last"])
    return cycles.selectExpr("array(inward, outward, closing) AS legs")
