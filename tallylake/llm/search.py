"""Exact top-k inner product search with term-at-a-time scoring.

Vectors are hash-partitioned into shards and queries into blocks, and each cogroup searches one shard for
one block. It builds an inverted index of the shard, with a posting list per term. Weighted postings are
scatter-added into the dense score arrays of the queries that contain the term, a partial sort selects
each query's top k, and Spark merges the results across shards. Memory per cogroup is bounded by the
shard and block sizes.
"""

from collections.abc import Iterator
from itertools import product
from math import ceil, inf, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm import arrays
from tallylake.llm.batches import flatten_lists

# If the product of two vectors' norms is below this, their inner product fits in a long.
_MAX_LENGTH_PRODUCT = 9.2e18
_INT64_INFO = np.iinfo(np.int64)
# Scores that overflow a long are ranked by the binary sort key `overflow`, which is wide enough for any sum of
# products of doubles. The key sorts after `_FITS` for a positive score, and before it for a negative one.
_OVERFLOW_BYTES, _FITS = 264, b"\x80"
# Number of queries scored together, small enough for their score arrays to stay in the CPU cache.
_QUERY_BATCH_SIZE = 32

_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "overflow": pa.binary(),
    }
)


def quantize(
    embeddings: DataFrame, scale: int = 64, column: str = "embedding"
) -> DataFrame:
    """Return `vec_id` and integer-valued `weights`, computed as `floor(component * scale)`.

    Drops only rows with a null id, a null vector, or a null or non-finite component. Weights are stored
    as doubles, which represent the floor of any double exactly. Raises an error if a finite component
    overflows a double when scaled.
    """

    def is_finite(value: Column) -> Column:
        return F.abs(value.cast("double")) < inf

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        validated = F.when(is_finite(scaled), scaled).otherwise(
            F.raise_error("a component is too large to scale")
        )
        return F.when(
            F.abs(scaled) < 2**52, F.floor(scaled).cast("double")
        ).otherwise(validated)

    valid_df = embeddings.filter(
        F.col("vec_id").isNotNull() & F.forall(column, is_finite)
    )
    weights = F.transform(column, quantize_component)
    return valid_df.select(F.col("vec_id").cast("long"), weights.alias("weights"))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    shard_rows: int = 4_096,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return the top `k` vectors per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantize`. Ties go to the smaller `vec_id`, and a query
    never matches a row with its own id. Shorter or empty vectors are treated as zero-padded. Duplicate
    vectors are separate candidates, and queries with the same id share one ranking. Other columns are
    ignored, and the result is empty if either input is. The average sizes `shard_rows` and `block_rows`
    have no effect on the result.

    Ranks are exact for vectors of any magnitude. A pair whose inner product overflows a long keeps its
    true rank, and its `score` is null.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_shards = max(1, ceil(vectors.count() / shard_rows))
    n_blocks = max(1, ceil(queries.count() / block_rows))
    # The search is CPU-heavy for its input size, so set the partition count instead of leaving it to AQE.
    n_partitions = min(
        n_shards * n_blocks, 16 * vectors.sparkSession.sparkContext.defaultParallelism
    )

    def replicate_and_group(
        rows: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        replicated_df = rows.selectExpr(
            "vec_id",
            "weights",
            f"int(pmod(xxhash64(vec_id), {n_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
        )
        return replicated_df.repartition(n_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        pairs = product(_split_by_norm(block), _split_by_norm(shard.sort_by("vec_id")))
        return pa.Table.from_batches(
            (hits for pair in pairs for hits in _search_shard(*pair, k)), _HITS_SCHEMA
        )

    hits = (
        replicate_and_group(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(replicate_and_group(vectors, "shard", n_shards, "block", n_blocks))
        .applyInArrow(search, "query_id long, vec_id long, score long, overflow binary")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("overflow"), F.desc("score"), "vec_id"
        )
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class _Sparse(NamedTuple):
    """The non-zero weights of a batch of vectors, in coordinate (COO) format."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table) -> "_Sparse":
        weights, offsets = flatten_lists(vectors["weights"].combine_chunks())
        weights = weights.to_numpy()
        nonzero = np.flatnonzero(weights)
        rows = arrays.offsets_to_sequence_ids(offsets)[nonzero]
        return cls(rows, nonzero - offsets[rows], weights[nonzero])

    def lengths(self, n_vectors: int = 0) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.sqrt(
                np.bincount(self.rows, self.weights.astype(float) ** 2, n_vectors)
            )

    def longest(self) -> float:
        return float(self.lengths().max(initial=1))

    def by_term(self, score_type: type) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each term with the rows that contain it and their weights."""
        order = np.argsort(self.terms, kind="stable")
        weights = (
            np.frompyfunc(int, 1, 1)(self.weights)
            if score_type is object
            else self.weights.astype(score_type)
        )
        for entries in np.split(
            order, np.flatnonzero(arrays.run_start_mask(self.terms[order]))
        )[1:]:
            yield int(self.terms[entries[0]]), self.rows[entries], weights[entries]


class _Postings:
    """The posting list of one term in a shard. Long lists are stored as dense arrays without row indices."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, shard_size: int) -> None:
        self.rows, self.weights = rows, weights
        if 16 * len(rows) > shard_size:
            self.rows = None
            self.weights = np.zeros(shard_size, weights.dtype)
            self.weights[rows] = weights

    def scatter(
        self, scores: np.ndarray, query_rows: np.ndarray, query_weights: np.ndarray
    ) -> None:
        indices = query_rows if self.rows is None else np.ix_(query_rows, self.rows)
        scores[indices] += query_weights[:, None] * self.weights


def _split_by_norm(vectors: pa.Table) -> list[pa.Table]:
    """Split off vectors with very large norms, so that only their pairs can need slow arbitrary-precision integers."""
    if not len(vectors):
        return []
    has_small_norm = _Sparse.of(vectors).lengths(len(vectors)) < sqrt(
        _MAX_LENGTH_PRODUCT
    )
    return [
        vectors.filter(mask) for mask in (has_small_norm, ~has_small_norm) if mask.any()
    ]


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    ids = shard["vec_id"].to_numpy()
    vectors = _Sparse.of(shard)
    # No partial sum exceeds the product of the two norms. Use the narrowest type that fits, as it is faster.
    bound = vectors.longest() * _Sparse.of(block).longest()
    wide_type = np.int64 if bound < _MAX_LENGTH_PRODUCT else object
    score_type = next(
        (dtype for dtype in (np.int16, np.int32) if bound < np.iinfo(dtype).max),
        wide_type,
    )
    index = {
        term: _Postings(rows, weights, len(ids))
        for term, rows, weights in vectors.by_term(score_type)
    }

    for start in range(0, len(block), _QUERY_BATCH_SIZE):
        queries = block.slice(start, _QUERY_BATCH_SIZE)
        scores = np.zeros((len(queries), len(ids)), score_type)
        for term, query_rows, weights in _Sparse.of(queries).by_term(score_type):
            if term in index:
                index[term].scatter(scores, query_rows, weights)
        query_ids = queries["vec_id"].to_numpy()
        query_idx, vector_idx = _select_top_k(scores, query_ids[:, None] != ids, k)
        yield pa.record_batch(
            [
                query_ids[query_idx],
                ids[vector_idx],
                *_score_columns(scores[query_idx, vector_idx]),
            ],
            _HITS_SCHEMA,
        )


def _score_columns(scores: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Return the scores as longs (null on overflow) and their `overflow` sort keys."""
    out_of_range = (scores < _INT64_INFO.min) | (scores > _INT64_INFO.max)
    overflow = [_FITS] * len(scores)
    bias = 1 << (8 * _OVERFLOW_BYTES - 1)
    for i in np.flatnonzero(out_of_range):
        overflow[i] = (bias + scores[i]).to_bytes(_OVERFLOW_BYTES, "big")
    return pa.array(
        np.where(out_of_range, 0, scores).astype(np.int64), mask=out_of_range
    ), pa.array(overflow, pa.binary())


def _select_top_k(
    scores: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `k` allowed scores. Ties go to the lowest column."""
    scores = np.where(
        allowed, scores, -inf if scores.dtype == object else np.iinfo(scores.dtype).min
    )
    kth = max(scores.shape[1] - k, 0)
    rows, columns = np.nonzero(
        (scores >= np.partition(scores, kth)[:, kth, None]) & allowed
    )
    top_k = np.lexsort((-scores[rows, columns], rows))[arrays.ranks_in_runs(rows) < k]
    return rows[top_k], columns[top_k]
