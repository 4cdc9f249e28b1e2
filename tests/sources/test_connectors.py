"""Tests for the Kafka and JDBC connectors that do not need a running server."""

from datetime import datetime
from types import SimpleNamespace

import pytest

from tallylake.schemas import MESSAGE_COLUMNS
from tallylake.sources.broker import KafkaMessageSource, from_kafka_records
from tallylake.sources.files import SchemaMismatchError, require_columns
from tallylake.sources.relational import RelationalTable, cast_to_lake_types
from tests.support.compare import to_sorted_tuples


def test_kafka_source_starts_from_earliest_offsets_and_tolerates_data_loss():
    assert KafkaMessageSource(
        "broker.example:9092", ["a", "b"], max_messages_per_batch=10
    ).options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "10",
    }


def test_converts_kafka_records_to_message_schema(spark):
    records = spark.sql(
        "SELECT binary('é') AS key, binary(NULL) AS value, 'a' AS topic, 2 AS partition, 7L AS offset,"
        " TIMESTAMP '2025-03-09 02:30:00Z' AS timestamp"
    )
    messages = from_kafka_records(records)
    assert dict(messages.dtypes) == MESSAGE_COLUMNS
    assert to_sorted_tuples(messages) == [
        ("a", 2, 7, datetime(2025, 3, 9, 2, 30), "é", None)
    ]


def test_casts_database_types_to_lake_types(spark):
    df = cast_to_lake_types(
        spark.sql("SELECT 1 AS id, TIMESTAMP '2025-03-09 03:30:00+01:00' AS at")
    )
    assert df.dtypes == [("id", "bigint"), ("at", "timestamp_ntz")]
    assert to_sorted_tuples(df) == [(1, datetime(2025, 3, 9, 2, 30))]


@pytest.mark.parametrize(
    ("extremes", "bounds"),
    [("-5, 9000000000", (-5, 9_000_000_000)), ("NULL, NULL", (0, 0))],
)
def test_jdbc_read_is_partitioned_between_min_and_max_key(spark, extremes, bounds):
    jdbc_calls = []

    def fake_jdbc(url, table, *partitioning, properties):
        jdbc_calls.append((table, *partitioning))
        return spark.sql("SELECT 1 AS id" if partitioning else f"SELECT {extremes}")

    fake_spark = SimpleNamespace(read=SimpleNamespace(jdbc=fake_jdbc))
    df = RelationalTable("jdbc:none", "accounts", connections=4).read(fake_spark, "id")
    assert df.dtypes == [("id", "bigint")]
    assert jdbc_calls == [
        ("(SELECT MIN(id) AS low, MAX(id) AS high FROM accounts) bounds",),
        ("accounts", "id", *bounds, 4),
    ]


def test_relational_table_repr_hides_password():
    # The password is a dummy value.
    assert "made-up" not in repr(
        RelationalTable("jdbc:none", "profiles", {"password": "made-up"})
    )


def test_require_columns_reports_all_schema_mismatches(spark):
    with pytest.raises(
        SchemaMismatchError, match="id is bigint, expected int; name is missing"
    ):
        require_columns(spark.range(1), {"id": "int", "name": "string"}, "the export")
