"""Mix sources to target weights using systematic sampling.

Each source is assigned a target word count, and all of its documents share one sampling rate (the expected
number of copies). The rates are accumulated per source from a random offset, and a document is emitted once
for every integer in its interval of the cumulative sum. Documents are ordered by size, so every size range
is sampled evenly and a source deviates from its target by less than the size of its largest document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.steps import (
    CheckpointStore,
    checkpoint_result,
    unique_column_name,
    text_or_empty,
)
from tallylake.llm.words import count_words

# Fixed-point scale for expected copy counts, so that sums are exact regardless of evaluation order.
_UNITS_PER_COPY = 2**40
_UNITS_TYPE = "decimal(28, 0)"
# Hash buckets per (source, size), to limit skew from cases such as a large group of duplicates.
_NUM_BUCKETS = 256

# Builds the weight expression for a DataFrame with one row per `source`.
Weights = Callable[[], Column]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weights:
    """Look up each source's weight by name, falling back to `default`."""

    def build_weight_expr() -> Column:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return F.coalesce(*cases, F.lit(default))

    return build_weight_expr


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def build_weight_expr() -> Column:
        source_index = (
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        )
        return F.lit([float(value) for value in weights])[source_index % len(weights)]

    return build_weight_expr


@dataclass(frozen=True)
class MixConfig:
    """Source weights, size limits and random seed for a data mix."""

    weights: Weights
    total_share: float = 1.0  # ratio of the mix size to the corpus size
    max_epochs: float = 2.0  # cap on each source's target, as a multiple of its size
    seed: int = 0

    def __post_init__(self) -> None:
        if self.total_share < 0 or self.max_epochs < 0:
            raise ValueError("total_share and max_epochs cannot be negative")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times each document appears in the mix.

    The word budget is split across sources by weight. Each target is capped at `max_epochs` times the source
    size, and the excess is redistributed. Returns one row per input row: `doc_id`, `source`, `size` in words,
    `source_size`, the source's `target`, and `copies`. The result is deterministic for a given seed,
    regardless of input order and partitioning; ties on size are broken by a hash of the document id.

    Null is treated as a regular source. Null or blank text has size 0, long text is not truncated, and a
    source with no words or no positive weight gets no copies. Duplicate rows are sampled individually, null
    ids are preserved, other columns are ignored, and empty input yields an empty result.
    """
    sizes_df = checkpoint_result(
        docs.select("doc_id", "source", count_words(text_or_empty()).alias("size"))
    )
    plan_df = _add_sampling_plan(sizes_df, F.col("size"), config, "draw")
    return plan_df.select(
        *sizes_df.columns, "draw.source_size", "draw.target", "draw.copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row by its `plan_mix` copy count, keeping all columns. The rows go through one shuffle."""
    plan_col = unique_column_name(docs, "draw")
    plan_df = _add_sampling_plan(docs, count_words(text_or_empty()), config, plan_col)
    return plan_df.withColumn(
        plan_col, F.explode(F.array_repeat(F.lit(0), F.col(plan_col)["copies"]))
    ).drop(plan_col)


def add_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` column to a checkpointed DataFrame with one `source_size` and `weight` per source.

    Uses water-filling: the words per unit of weight increase until no additional source reaches its cap.
    """
    cap = config.max_epochs * F.col("source_size")
    weight = F.greatest("weight", F.lit(0.0))
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = config.total_share * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _add_sampling_plan(
    df: DataFrame, size: Column, config: MixConfig, output_col: str
) -> DataFrame:
    """Add a struct column named `output_col` containing `source_size`, `target` and `copies`."""
    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    bucket_col = unique_column_name(df, f"{output_col}_lot")
    # Cast the bucket key to the exact type it has when read back, so the window reuses the join's partitioning.
    bucket_key = F.struct("source", size, F.pmod(doc_hash, F.lit(_NUM_BUCKETS)))
    bucketed_df = df.withColumn(
        bucket_col, bucket_key.cast("struct<source: string, size: long, part: long>")
    )
    offsets_df = _compute_bucket_offsets(
        bucketed_df.select(f"{bucket_col}.*"), config
    ).toDF(bucket_col, output_col)

    plan = F.col(output_col)
    row_num = F.row_number().over(Window.partitionBy(bucket_col).orderBy(doc_hash))
    cumulative_units = plan["start"] + plan["expected"] * row_num
    copies = _units_to_copies(cumulative_units) - _units_to_copies(
        cumulative_units - plan["expected"]
    )
    return (
        bucketed_df.join(offsets_df, bucket_col)
        .withColumn(output_col, plan.withField("copies", copies.cast("int")))
        .drop(bucket_col)
    )


def _compute_bucket_offsets(bucket_keys: DataFrame, config: MixConfig) -> DataFrame:
    """Return each bucket's source statistics and its start offset in the cumulative sum of expected copies.

    The sum is computed in two stages, across a source's sizes and then across each size's buckets, so no
    task processes more than one row per distinct size, even for the largest source.
    """

    def count_preceding(partition_cols: list[str], order_col: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("count")

    with CheckpointStore(bucket_keys.sparkSession) as checkpoints:
        bucket_counts = bucket_keys.groupBy("source", "size", "part").count()
        # Wrap the source in a struct to get a null-safe join key.
        buckets = checkpoints.save(
            bucket_counts.select("*", F.struct("source").alias("key"))
        ).rows
        size_counts = buckets.groupBy("key", "size").agg(F.sum("count").alias("count"))
        sources = buckets.groupBy("key", "source").agg(
            F.sum(F.col("size") * F.col("count")).alias("source_size")
        )
        sources = add_source_targets(
            checkpoints.save(sources.withColumn("weight", config.weights())).rows,
            config,
        )

        rate = F.zeroifnull(F.try_divide("target", "source_size"))
        expected = (rate * _UNITS_PER_COPY).cast(_UNITS_TYPE)
        random_offset = F.pmod(
            F.xxhash64(F.lit(config.seed), "source"), F.lit(_UNITS_PER_COPY)
        )
        start = random_offset + expected * (
            F.col("smaller") + count_preceding(["key", "size"], "part")
        )
        size_offsets = size_counts.select(
            "key", "size", count_preceding(["key"], "size").alias("smaller")
        )
        return checkpoint_result(
            buckets.join(
                size_offsets.join(sources.drop("source"), "key"), ["key", "size"]
            ).select(
                F.struct("source", "size", "part").alias("lot"),
                F.struct(
                    "source_size",
                    "target",
                    expected.alias("expected"),
                    start.alias("start"),
                ).alias("draw"),
            )
        )


def _units_to_copies(units: Column) -> Column:
    return F.call_function("div", units, F.lit(_UNITS_PER_COPY))
