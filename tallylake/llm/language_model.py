"""Text scoring with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

A text's tokens are its ASCII-lowercased words followed by one end token. Both factors use additive
smoothing of 0.5, and each class reserves probability mass for one unknown word.

Every word that reaches a minimum count is clustered by its own contexts, with no cap on the number of such
words. Rarer words have too little context for that, so rare and unseen words are hashed into suffix buckets,
which are clustered like words. Every word has its own emission count. The counts and classes of frequent
words are broadcast, and the rest of the vocabulary, however large, is joined.
"""

import json
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.llm.arrays import lengths_to_offsets, offsets_to_sequence_ids, sums
from tallylake.llm.batches import (
    MEGABYTE,
    Batches,
    to_binary_array,
    flat_bytes,
    flatten_lists,
    split_batches_by_bytes,
    to_list_array,
)
from tallylake.llm.steps import (
    CheckpointStore,
    select_id_and_utf8_text,
    checkpoint_result,
)
from tallylake.llm.word_classes import (
    BOUNDARY_ID,
    WORD_ID_DTYPE,
    cluster_words,
    count_bigrams,
)
from tallylake.llm.words import Words, hash_strings, split_words
from tallylake.storage.folders import read_text, write_text

SMOOTHING = 0.5
NUM_SUFFIX_BUCKETS = 512
SUFFIX_LENGTH = 3

# Limits on the number and byte length of the words that are collected and broadcast: under 20 MB in total.
MAX_BROADCAST_WORDS = 2**18
MAX_BROADCAST_WORD_BYTES = 64

_MAX_BATCH_BYTES = 8 * MEGABYTE
_ID_ASSIGNMENT_GROUP_SIZE = 512
_COUNT_DESC_SORT_KEYS = [("n", "descending"), ("word", "ascending")]


@dataclass(frozen=True)
class ClassModel:
    """A trained model. Its vocabulary is stored in the shared folder, so call `save` if it must outlive that folder."""

    vocabulary: DataFrame  # every `word` with its count `n` and its `class`
    frequent: pa.Table  # vocabulary rows of the most frequent words
    n_clustered: int  # number of individually clustered words
    n_texts: int
    pool_classes: np.ndarray  # class of each suffix bucket
    transitions: np.ndarray  # class-to-class transition counts
    class_words: np.ndarray  # number of distinct words in each class

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.transitions.sum())

    @property
    def n_distinct(self) -> int:
        """The number of distinct training tokens."""
        return int(self.class_words.sum()) + bool(self.n_texts)

    def step_scores(self) -> np.ndarray:
        """Return, for each pair of classes, the log10 probability of a token per unit of its smoothed count."""
        counts = self.transitions
        transition_probs = (counts + SMOOTHING) / (counts + SMOOTHING).sum(
            axis=1, keepdims=True
        )
        return np.log10(
            transition_probs / (counts.sum(axis=0) + SMOOTHING * (self.class_words + 1))
        )

    def save(self, path: str) -> None:
        """Write the model to a new folder. `classes.json` is written last, so a partial write cannot be loaded."""
        spark = self.vocabulary.sparkSession
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        spark.createDataFrame(self.frequent).write.parquet(f"{path}/frequent")
        tables = {
            "pool_classes": self.pool_classes,
            "transitions": self.transitions,
            "class_words": self.class_words,
        }
        params = {"n_clustered": self.n_clustered, "n_texts": self.n_texts}
        params |= {name: table.tolist() for name, table in tables.items()}
        write_text(spark, f"{path}/classes.json", json.dumps(params))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClassModel":
        """Load a model written by `save`."""
        params = json.loads(read_text(spark, f"{path}/classes.json"))
        return cls(
            spark.read.parquet(f"{path}/vocabulary"),
            spark.read.parquet(f"{path}/frequent")
            .toArrow()
            .sort_by(_COUNT_DESC_SORT_KEYS),
            params["n_clustered"],
            params["n_texts"],
            np.array(params["pool_classes"]),
            np.array(params["transitions"]),
            np.array(params["class_words"]),
        )


def train_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    min_count: int = 5,
    max_passes: int = 5,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> ClassModel:
    """Count the unigrams and bigrams of all texts, and assign classes by exchange clustering.

    A null or blank text contributes only an end token, long texts are not truncated, and duplicate rows all count.
    Only words that occur fewer than `min_count` times are bucketed by suffix. With empty input, the model
    reduces to its smoothing prior. `broadcast_words` has no effect on the scores.
    """
    if n_classes < 2:
        raise ValueError(
            "there must be a class for words besides that of the end token"
        )
    spark = docs.sparkSession
    texts = select_id_and_utf8_text(docs)
    with CheckpointStore(spark) as checkpoints:
        partial_counts = texts.select("text").mapInArrow(
            _count_words, "word string, pool int, n long"
        )
        is_clustered = F.col("n") >= min_count
        word_counts = checkpoints.save(
            partial_counts.groupBy("word", "pool").agg(F.sum("n").alias("n")),
            own=F.count_if(is_clustered),
        )
        n_clustered = word_counts.measures["own"]
        clustered_words = checkpoints.save(
            _numbered(word_counts.rows.filter(is_clustered), n_clustered),
            last=F.max("unit"),
        )
        n_units = 1 + (clustered_words.measures["last"] or NUM_SUFFIX_BUCKETS)
        with CheckpointStore(spark) as bigram_checkpoints:
            bigram_tiles = checkpoints.save(
                count_bigrams(
                    _save_clustering_units(
                        bigram_checkpoints, texts, clustered_words.rows, broadcast_words
                    ),
                    n_units,
                )
            )
        seeds = [
            row.unit
            for row in clustered_words.rows.orderBy(F.desc("n"), "word")
            .select("unit")
            .take(n_classes - 2)
        ]
        classes, transitions = cluster_words(
            checkpoints, bigram_tiles.rows, n_units, seeds, n_classes, max_passes
        )

        classes = classes.withColumnRenamed("word", "unit")
        bucket_classes_df = classes.filter(
            F.col("unit").between(1, NUM_SUFFIX_BUCKETS)
        ).selectExpr("unit - 1 AS pool", "class")
        rare_words = (
            word_counts.rows.filter(~is_clustered)
            .join(F.broadcast(bucket_classes_df), "pool")
            .drop("pool")
        )
        vocabulary = checkpoint_result(
            clustered_words.rows.join(classes, "unit")
            .drop("unit")
            .unionByName(rare_words)
        )
        bucket_classes = bucket_classes_df.toArrow().sort_by("pool")["class"].to_numpy()

    class_sizes = vocabulary.groupBy("class").count().toArrow()
    words_per_class = np.bincount(
        class_sizes["class"].to_numpy(), class_sizes["count"].to_numpy(), n_classes
    )
    frequent_words = _get_most_frequent_words(vocabulary, broadcast_words)
    n_texts = int(transitions[BOUNDARY_ID].sum())
    return ClassModel(
        vocabulary,
        frequent_words,
        n_clustered,
        n_texts,
        bucket_classes,
        transitions,
        words_per_class,
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each text in full.

    Returns one row per input row: `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` (the
    log10 probability of the text), its `perplexity` per token, and for comparison the `base_score` of a
    unigram model with the same smoothing.

    A null or blank text is scored as a single end token. Duplicate rows get equal scores, null ids are
    preserved, other columns are ignored, and empty input gives an empty result.
    """
    class_dtype = np.min_scalar_type(len(model.transitions))
    transition_scores = model.step_scores()
    n_texts = model.n_texts
    unigram_total = model.n_tokens + SMOOTHING * (model.n_distinct + 1)

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "labels"):
            classes, offsets = _merge_word_labels(batch, class_dtype)
            class_sequence = np.insert(classes, offsets, BOUNDARY_ID)
            n_tokens = np.diff(offsets) + 1
            counts_score = batch["counts_score"].to_numpy() + np.log10(
                n_texts + SMOOTHING
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_tokens,
                    "n_known": batch["n_known"].to_numpy() + bool(n_texts),
                    "base_score": counts_score - n_tokens * np.log10(unigram_total),
                    "score": counts_score
                    + sums(
                        transition_scores[class_sequence[:-1], class_sequence[1:]],
                        lengths_to_offsets(n_tokens),
                    ),
                }
            )

    texts = select_id_and_utf8_text(docs)
    bucket_classes = model.pool_classes.astype(class_dtype)
    partially_labelled = checkpoint_result(
        _label_frequent_words(texts, model.frequent, "class", bucket_classes)
    )
    scored = _join_infrequent_words(
        partially_labelled, model.vocabulary, "class"
    ).mapInArrow(
        score_batches,
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.withColumn(
        "perplexity", F.pow(F.lit(10), -F.col("score") / F.col("n_tokens"))
    )


def _get_most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect at most `limit` words by descending count. The cutoff is computed first, so tasks send no extra rows."""
    short_words = vocabulary.filter(F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    cumulative_words = F.sum("count").over(Window.orderBy(F.desc("n"))).alias("words")
    over_limit = (
        short_words.groupBy("n")
        .count()
        .select("n", cumulative_words)
        .filter(F.col("words") > limit)
    )
    cutoff = over_limit.agg(F.max("n")).first()[0] or 0
    return (
        short_words.filter(F.col("n") > cutoff).toArrow().sort_by(_COUNT_DESC_SORT_KEYS)
    )


def _tokenize_batch(batch: pa.RecordBatch) -> Words:
    return split_words(pc.ascii_lower(batch["text"]))


def _get_suffix_buckets(words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH).dictionary_encode()
    return (hash_strings(suffixes.dictionary) % NUM_SUFFIX_BUCKETS).astype(np.int32)[
        suffixes.indices.to_numpy()
    ]


def _words_to_bytes(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _lookup_word_indices(
    words: pa.Array, word_to_index: dict[bytes, int]
) -> np.ndarray:
    return np.fromiter(
        map(word_to_index.get, _words_to_bytes(words), repeat(len(word_to_index))),
        np.int32,
        len(words),
    )


def _count_words(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_BYTES):
        words, codes, _ = _tokenize_batch(batch)
        yield pa.record_batch(
            {"word": words, "pool": _get_suffix_buckets(words), "n": np.bincount(codes)}
        )


def _numbered(words: DataFrame, n_words: int) -> DataFrame:
    """Assign each word a unique `unit` id, after those reserved for the boundary and suffix buckets. Ids may have gaps."""
    n_groups = 1 + n_words // _ID_ASSIGNMENT_GROUP_SIZE
    group = F.pmod(F.xxhash64("word"), F.lit(n_groups))
    rank_in_group = (
        F.row_number()
        .over(Window.partitionBy(group).orderBy(F.desc("n"), "word"))
        .cast("long")
        - 1
    )
    return words.select(
        "word",
        "n",
        (1 + NUM_SUFFIX_BUCKETS + rank_in_group * n_groups + group).alias("unit"),
    )


def _save_clustering_units(
    checkpoints: CheckpointStore,
    texts: DataFrame,
    clustered_words: DataFrame,
    broadcast_words: int,
) -> DataFrame:
    """Checkpoint each text's `words` as clustering unit ids: the word's own id if it has one, else its suffix bucket's."""

    def merge_labels(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {"words": to_binary_array(*_merge_word_labels(batch, WORD_ID_DTYPE))}
            )

    frequent_words = _get_most_frequent_words(clustered_words, broadcast_words)
    bucket_units = np.arange(1, 1 + NUM_SUFFIX_BUCKETS, dtype=WORD_ID_DTYPE)
    with CheckpointStore(texts.sparkSession) as label_checkpoints:
        partially_labelled = label_checkpoints.save(
            _label_frequent_words(texts, frequent_words, "unit", bucket_units)
        ).rows
        labelled = _join_infrequent_words(
            partially_labelled, clustered_words, "unit"
        ).select("labels", "found")
        return checkpoints.save(labelled.mapInArrow(merge_labels, "words binary")).rows


def _label_frequent_words(
    texts: DataFrame,
    frequent_words: pa.Table,
    label_column: str,
    bucket_labels: np.ndarray,
) -> DataFrame:
    """Compute each text's `labels` by broadcast lookup, treating infrequent words as unknown and listing them for a later join.

    The caller must checkpoint the result, because the generated `row` ids are non-deterministic.
    """
    frequent_broadcast = texts.sparkSession.sparkContext.broadcast(frequent_words)

    def label_batches(batches: Batches) -> Batches:
        # Build the index once per task. Arrow's own lookup would re-index all frequent words for every batch.
        word_to_index = {
            word: index
            for index, word in enumerate(
                _words_to_bytes(frequent_broadcast.value["word"])
            )
        }
        counts, labels = (
            np.append(frequent_broadcast.value[name].to_numpy(), 0)
            for name in ("n", label_column)
        )
        for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_BYTES):
            batch_vocabulary, codes, offsets = _tokenize_batch(batch)
            word_indices = _lookup_word_indices(batch_vocabulary, word_to_index)
            is_frequent = word_indices < len(word_to_index)
            word_labels = np.where(
                is_frequent,
                labels[word_indices],
                bucket_labels[_get_suffix_buckets(batch_vocabulary)],
            ).astype(bucket_labels.dtype)
            is_infrequent = ~is_frequent[codes]
            infrequent_indices = np.flatnonzero(is_infrequent)
            n_infrequent = sums(is_infrequent, offsets)
            positions = (
                infrequent_indices - np.repeat(offsets[:-1], n_infrequent)
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_known": np.diff(offsets) - n_infrequent,
                    "counts_score": sums(
                        np.log10(counts[word_indices] + SMOOTHING)[codes], offsets
                    ),
                    "labels": to_binary_array(word_labels[codes], offsets),
                    "position": to_list_array(
                        positions, lengths_to_offsets(n_infrequent)
                    ),
                    "word": to_list_array(
                        batch_vocabulary.take(codes[infrequent_indices]),
                        lengths_to_offsets(n_infrequent),
                    ),
                }
            )

    schema = "doc_id long, n_known long, counts_score double, labels binary, position array<int>, word array<string>"
    return texts.mapInArrow(label_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _join_infrequent_words(
    partially_labelled: DataFrame, vocabulary: DataFrame, label_column: str
) -> DataFrame:
    """Join infrequent words to the vocabulary, correct each text's counts, and collect the matched labels in `found`."""
    corrections = (
        partially_labelled.select("row", F.inline(F.arrays_zip("position", "word")))
        .join(vocabulary, "word")
        .groupBy("row")
        .agg(
            F.collect_list(F.struct("position", label_column)).alias("found"),
            F.sum(F.log10(F.col("n") / SMOOTHING + 1)).alias("gain"),
        )
    )
    return partially_labelled.join(corrections, "row", "left").select(
        "doc_id",
        (F.col("n_known") + F.zeroifnull(F.array_size("found"))).alias("n_known"),
        (F.col("counts_score") + F.zeroifnull("gain")).alias("counts_score"),
        "labels",
        "found",
    )


def _merge_word_labels(
    batch: pa.RecordBatch, label_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return every word's label, with the joined labels in `found` merged in, and the per-text offsets."""
    data, offsets = flat_bytes(batch["labels"])
    labels = data.view(label_dtype).copy()
    offsets = offsets // label_dtype.itemsize
    matches, match_offsets = flatten_lists(batch["found"])
    positions, matched_labels = (field.to_numpy() for field in matches.flatten())
    labels[offsets[offsets_to_sequence_ids(match_offsets)] + positions] = matched_labels
    return labels, offsets
