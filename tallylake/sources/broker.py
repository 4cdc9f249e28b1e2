"""Streaming sources for CDC messages from Kafka or from files containing the same records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import to_utc_ntz
from tallylake.schemas import MESSAGE_COLUMNS
from tallylake.sources.files import stream_parquet


@dataclass(frozen=True)
class KafkaMessageSource:
    """Reads Kafka topics from the earliest offset. Requires Spark's Kafka connector.

    By default the stream skips offsets that the broker no longer retains; the offset gap audit
    reports them afterwards.
    """

    servers: str
    topics: Sequence[str]
    fail_on_data_loss: bool = False
    max_messages_per_batch: int | None = None

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": "earliest",
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the messages, splitting offset ranges so that a hot partition is read in parallel."""
        reader = spark.readStream.format("kafka").options(**self.options())
        records = reader.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        ).load()
        return from_kafka_records(records)


@dataclass(frozen=True)
class FileMessageSource:
    """Reads broker messages from Parquet files, such as a topic archive."""

    path: str

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the messages as a streaming DataFrame."""
        return stream_parquet(spark, self.path, MESSAGE_COLUMNS)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the lake's message schema."""
    return records.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        to_utc_ntz(F.col("timestamp")).alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )
