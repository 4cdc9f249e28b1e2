"""Cluster near-duplicate documents using SuperMinHash, LSH banding, exact verification and union-find.

Buckets are never collected, expanded into all pairs, or capped:

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. In each LSH bucket, every member is verified against one leader. Skewed leaders are salted.
3. If any member fails, the bucket may still hold matches among its non-leaders. Prefix filtering rebuckets
   these by their rarest shingles, one of which any two similar sets must share (Xiao et al., "Efficient
   Similarity Joins for Near Duplicate Detection", 2008). This separates documents that only share boilerplate.
4. Each prefix bucket also gets a leader. Members still outside their bucket's largest component are then
   verified against the candidates that an exact upper bound on the overlap cannot prune.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.batches import Batches, split_batches_by_bytes, to_list_array
from tallylake.llm.minhash import compute_band_keys, compute_shingle_sets, super_minhash
from tallylake.llm.steps import (
    CheckpointStore,
    select_id_and_text,
    checkpoint_result,
    unique_column_name,
)
from tallylake.llm.union_find import find_roots
from tallylake.operators.joins import SkewedKeys, join_aggregated

_MAX_BATCH_BYTES = 2**18
_PAIR_KEY = ["leader", "doc_id"]
# Each pair carries a full shingle set, so a skewed leader's salt buckets hold far fewer rows than usual.
_PAIRS_PER_LOT = 5_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold for linking documents, and LSH parameters for finding candidate pairs."""

    percent: int = 75  # minimum Jaccard similarity of the shingle sets
    shingle_words: int = 5
    bands: int = 40
    rows_per_band: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError("percent must be from 1 to 100, and all sizes at least 1")

    @property
    def miss_probability(self) -> float:
        """Approximate probability that a pair exactly at the threshold shares no band; 1 in 4 million by default."""
        return (1 - (self.percent / 100) ** self.rows_per_band) ** self.bands

    def reached(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, given their overlap and the sum of their sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group similar documents into connected components, verifying each edge on the full shingle sets.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the component)
    and `kept` (whether the document has that id).

    Null or blank text has no shingles and matches nothing. Long text is not truncated, and the threshold is
    inclusive. Rows sharing an id are treated as one document, which can match on any of their texts. A row
    with a null id matches nothing, has no component and is kept. Other columns are ignored, and empty input
    yields an empty result.
    """
    texts = select_id_and_text(docs)
    with CheckpointStore(docs.sparkSession) as checkpoints:
        sketches = checkpoints.save(_compute_sketches(texts, similarity)).rows
        is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        canonical_ids = (
            sketches.filter(is_linkable)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"))
        )
        exact_duplicates = checkpoints.save(
            join_aggregated(
                sketches.filter(is_linkable), canonical_ids, "digest", "inner"
            )
            .filter("doc_id <> first")
            .select("first", "doc_id", "digest")
        ).rows
        distinct_sketches = sketches.filter(is_linkable).join(
            exact_duplicates, ["doc_id", "digest"], "left_anti"
        )
        roots = _CandidateLinker(
            checkpoints, similarity, texts, distinct_sketches
        ).roots(exact_duplicates.select("first", "doc_id"))

        components = sketches.join(
            roots.toDF("doc_id", "root"), "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "root IS NULL AS kept",
        )
        return checkpoint_result(components)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per `group_near_duplicates` component and all rows with a null id, preserving all columns.

    If several rows share the retained id, the one whose text sorts first is kept.
    """
    duplicate_ids = (
        group_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    retained_df = docs.filter("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    deduped_df = (
        retained_df.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return docs.filter("doc_id IS NULL").unionByName(deduped_df)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, shingle set digest and LSH band keys."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_BYTES):
            shingles, offsets = compute_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            signatures = super_minhash(
                shingles, offsets, similarity.bands * similarity.rows_per_band
            )
            band_keys = compute_band_keys(signatures, similarity.bands).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingle_set)
                        for shingle_set in np.split(shingles, offsets[1:-1])
                    ],
                    "bands": to_list_array(
                        band_keys.ravel(), np.arange(len(batch) + 1) * similarity.bands
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


class _CandidateLinker:
    """Finds enough verified edges to connect all similar documents that share an LSH band."""

    def __init__(
        self,
        checkpoints: CheckpointStore,
        similarity: SimilarityConfig,
        texts: DataFrame,
        sketches: DataFrame,
    ) -> None:
        self.steps = checkpoints
        self.similarity = similarity
        members = sketches.select("doc_id", F.explode("bands").alias("bucket"))
        bucket_stats = members.groupBy("bucket").agg(
            F.min("doc_id").alias("leader"), F.count("*").alias("members")
        )
        self.banded = self._save(
            join_aggregated(
                members, bucket_stats.filter("members > 1"), "bucket", "inner"
            )
        )
        self.sets = self._save(
            self._sets_of(texts.join(self.banded, "doc_id", "left_semi"))
        )

    def roots(self, known_edges: DataFrame) -> DataFrame:
        """Return the root of each document connected to a smaller id through verified or known edges."""
        lsh_pairs = self._verify(self.banded.filter("doc_id <> leader"))
        edges = known_edges.union(lsh_pairs.filter("linked").select(_PAIR_KEY))
        unresolved = self.steps.save(self._unsettled(lsh_pairs.filter("NOT linked")))
        if not unresolved.row_count:
            return find_roots(edges, self.steps)

        members = self._save(
            self._by_rare_shingles(
                self.sets.join(unresolved.rows, "doc_id", "left_semi")
            )
        )
        prefix_pairs = self._verify(
            self._around_centres(members).join(lsh_pairs, _PAIR_KEY, "left_anti")
        )
        roots = find_roots(
            edges.union(prefix_pairs.filter("linked").select(_PAIR_KEY)), self.steps
        )

        remaining_pairs = self._across_groups(members, roots).join(
            lsh_pairs.union(prefix_pairs), _PAIR_KEY, "left_anti"
        )
        new_edges = self._verify(remaining_pairs).filter("linked").select(_PAIR_KEY)
        return (
            roots
            if new_edges.isEmpty()
            else find_roots(roots.union(new_edges), self.steps)
        )

    def _save(self, rows: DataFrame) -> DataFrame:
        return self.steps.save(rows).rows

    def _sets_of(self, texts: DataFrame) -> DataFrame:
        shingle_words = self.similarity.shingle_words

        def shingle_batches(batches: Batches) -> Batches:
            for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_BYTES):
                shingles, offsets = compute_shingle_sets(batch["text"], shingle_words)
                columns = [
                    batch["doc_id"],
                    np.diff(offsets),
                    to_list_array(shingles.view(np.int64), offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "size", "shingles"])

        return texts.distinct().mapInArrow(
            shingle_batches, "doc_id long, size long, shingles array<long>"
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Deduplicate candidate pairs and flag as `linked` those whose exact similarity meets the threshold."""
        overlap = F.size(F.array_intersect("shingles", "leader_shingles")).cast("long")
        is_linked = self.similarity.reached(
            overlap, F.col("size") + F.col("leader_size")
        )
        distinct_pairs = self._save(pairs.select(_PAIR_KEY).distinct())
        leader_sets = self.sets.toDF("leader", "leader_size", "leader_shingles")
        joined_df = SkewedKeys(distinct_pairs, "leader", _PAIRS_PER_LOT).join(
            distinct_pairs.join(self.sets, "doc_id"), leader_sets
        )
        return self._save(joined_df.select(*_PAIR_KEY, is_linked.alias("linked")))

    def _unsettled(self, failed_pairs: DataFrame) -> DataFrame:
        """Return the non-leaders of buckets where a member did not match the leader but may match another."""
        non_leaders = self.banded.filter("members > 2 AND doc_id <> leader")
        unresolved_buckets = (
            non_leaders.join(failed_pairs, _PAIR_KEY, "left_semi")
            .select("bucket")
            .distinct()
        )
        return (
            join_aggregated(non_leaders, unresolved_buckets, "bucket", "left_semi")
            .select("doc_id")
            .distinct()
        )

    def _by_rare_shingles(self, shingle_sets: DataFrame) -> DataFrame:
        """Apply prefix filtering: emit a `bucket` per shingle that could be the rarest shared with a similar set.

        `room` counts the set's shingles up to this one in descending frequency order, which bounds the overlap.
        """
        members = shingle_sets.select(
            "doc_id", "size", F.explode("shingles").alias("bucket")
        )
        shared_shingles = members.groupBy("bucket").count().filter("count > 1")
        frequency_window = Window.partitionBy("doc_id", "size").orderBy(
            F.desc("count"), "bucket"
        )
        return (
            join_aggregated(members, shared_shingles, "bucket", "inner")
            .select(
                "bucket",
                "doc_id",
                "size",
                F.row_number().over(frequency_window).cast("long").alias("room"),
            )
            .filter(100 * F.col("room") >= self.similarity.percent * F.col("size"))
        )

    def _may_link(self) -> Column:
        return self.similarity.reached(
            F.least("room", "leader_room"), F.col("size") + F.col("leader_size")
        )

    def _around_centres(self, members: DataFrame) -> DataFrame:
        """Pair each member with its bucket's leader, the member with the smallest fraction of rarer shingles."""
        leader = F.max(
            F.struct(F.col("room") / F.col("size"), "doc_id", "size", "room")
        ).alias("centre")
        leaders = (
            members.groupBy("bucket")
            .agg(leader)
            .selectExpr(
                "bucket",
                "centre.doc_id AS leader",
                "centre.size AS leader_size",
                "centre.room AS leader_room",
            )
        )
        return (
            join_aggregated(members, leaders, "bucket", "inner")
            .filter("doc_id <> leader")
            .filter(self._may_link())
        )

    def _across_groups(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Return candidate pairs from different components that could still meet the threshold."""
        members_with_roots = members.join(
            roots.toDF("doc_id", "root"), "doc_id", "left"
        ).withColumn("root", F.coalesce("root", "doc_id"))
        multi_component_buckets = (
            members_with_roots.groupBy("bucket", "root")
            .agg(F.count("*").alias("count"), F.min("size").alias("size"))
            .groupBy("bucket")
            .agg(
                *map(
                    F.expr,
                    [
                        "count(*) AS roots",
                        "min(size) AS least",
                        "max((count, root)).root AS main",
                    ],
                )
            )
            .filter("roots > 1")
        )
        candidates = self._save(
            join_aggregated(
                members_with_roots, multi_component_buckets, "bucket", "inner"
            )
            .filter(
                self.similarity.reached(F.col("room"), F.col("size") + F.col("least"))
            )
            .selectExpr(
                "bucket", "doc_id", "size", "room", "root", "root = main AS in_main"
            )
        )
        non_main_df = candidates.filter("NOT in_main").drop("in_main")
        return (
            candidates.join(
                non_main_df.toDF(
                    "bucket", "leader", "leader_size", "leader_room", "leader_root"
                ),
                "bucket",
            )
            .filter("root <> leader_root AND (in_main OR leader < doc_id)")
            .filter(self._may_link())
        )
