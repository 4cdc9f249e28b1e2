"""Pipeline that turns raw documents into packed training sequences. Part of `tallylake.llm`.

Each stage consumes the full output of the previous one. All but the last preserve their input columns.
See each stage's operator for how it handles nulls, empty and very long texts, duplicate rows and extra
columns. Every stage accepts an empty table.

The command `corpus_pipeline.py --data FOLDER --output FOLDER` can be interrupted and resumed.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.mixing import mix_sources
from tallylake.llm.near_dedup import drop_near_duplicates
from tallylake.llm.packing import pack_documents
from tallylake.llm.pii import redact_pii
from tallylake.llm.quality import filter_by_quality
from tallylake.llm.queries import (
    END_TOKEN_ID,
    MIX_CONFIG,
    PACKING_TOKENIZER,
    read_documents,
)
from tallylake.llm.steps import CheckpointStore, freeing_shuffles
from tallylake.llm.tokenizer_files import resolve_tokenizer_path
from tallylake.session import build_session
from tallylake.storage import folders
from tallylake.storage.serving import publishing

# Marker file written with each stage's output to record the run's input directory.
INPUT_MARKER_FILE = "_INPUT"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality heuristics. Null, empty and very short texts are dropped."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Rows without words or an id are kept."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute `n_chars` if present. All rows are kept, and null text stays null."""
    redacted_df = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target, preserving ids. Null counts as its own source."""
    return mix_sources(docs, MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into sequences. Null text yields only the end token.

    Each chunk holds its token `ids`, which `assemble_sequences` reads, and their checksum `ids_crc32`.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_TOKEN_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to the shared directory."""
    checkpoint_store = CheckpointStore(spark)
    docs = read_documents(spark, sf_dir)
    previous_path = None
    for _, stage in STAGES:
        checkpoint = checkpoint_store.save(stage(spark, docs, sf_dir))
        if previous_path:
            folders.remove_temp_path(spark, previous_path)
        docs = checkpoint.rows
        previous_path = checkpoint.path
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> dict[str, DataFrame]:
    """Write each stage's result to `output/<stage>` and return the results keyed by stage name.

    A stage's directory is published only once complete, and a rerun skips completed stages. Existing results
    from a different input directory raise ValueError. Use a new `output` if the documents or settings change.
    """
    docs, results = read_documents(spark, sf_dir), {}
    for name, stage in STAGES:
        target_path = f"{output}/{name}"
        if not folders.exists(spark, f"{target_path}/{INPUT_MARKER_FILE}"):
            with publishing(spark, target_path) as staging_path:
                result_df = stage(spark, docs, sf_dir)
                with freeing_shuffles(spark):
                    result_df.write.parquet(staging_path)
                folders.write_text(spark, f"{staging_path}/{INPUT_MARKER_FILE}", sf_dir)
        elif folders.read_text(spark, f"{target_path}/{INPUT_MARKER_FILE}") != sf_dir:
            raise ValueError(f"{target_path} was not made from {sf_dir}")
        results[name] = docs = spark.read.parquet(target_path)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="gets one Parquet folder per stage",
    )
    options = parser.parse_args(argv)
    for name, df in run_pipeline(
        build_session("tallylake corpus"), options.data, options.output
    ).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
