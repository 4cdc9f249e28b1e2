"""Model training commands. Each run saves a new model version and keeps the earlier ones."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tallylake.cli.options import (
    Commands,
    show,
    parse_table_location,
    load_transactions,
    utc_time,
)
from tallylake.plans.learning.classifier import QUALITY_REPORT, train_and_score
from tallylake.plans.learning.segments import FEATURES, segment_accounts
from tallylake.storage.lake import Lake, read_source


def register(registry: Commands) -> None:
    """Register the model training commands."""
    parser = registry.add(train_classifier, "lake", "transactions", "flags")
    parser.add_argument("--training-end", required=True, type=utc_time, metavar="TIME")
    registry.add(segment, "lake", "transactions").add_argument(
        "--segments", type=int, default=5
    )


def train_classifier(spark: SparkSession, options: Namespace) -> None:
    """Train a fraud flag classifier, score transactions after the training period and show evaluation metrics."""
    lake = Lake(spark, options.lake)
    flags_df = read_source(spark, parse_table_location(options.flags), "flag_id")
    train_and_score(
        load_transactions(spark, options), flags_df, lake, options.training_end
    )
    show(lake.table(QUALITY_REPORT).read())


def segment(spark: SparkSession, options: Namespace) -> None:
    """Cluster accounts by behaviour and show each segment's centroid."""
    segmented_df = segment_accounts(
        load_transactions(spark, options), Lake(spark, options.lake), options.segments
    )
    show(segmented_df.groupBy("segment").avg(*FEATURES).orderBy("segment"))
