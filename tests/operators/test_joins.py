import pytest
from pyspark.sql import functions as F

from tallylake.operators.joins import (
    BROADCAST_BYTES_SETTING,
    SALT_BUCKET_ROWS_SETTING,
    KeySet,
    top_n_per_key,
    salted_join,
)
from tallylake.sources.extracts import Extracts
from tests.support.compare import to_sorted_tuples
from tests.support.probes import get_physical_plan
from tests.support.rows import frame

COLUMNS = {"id": "bigint", "label": "string"}
ROWS = [(1, "a"), (1, "a"), (1, None), (2, "a"), (9, "a"), (None, "a")]
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.mark.parametrize("limit", [0, 10**6])
def test_key_set_is_null_safe_and_does_not_duplicate_rows(configured, limit):
    session = configured({BROADCAST_BYTES_SETTING: limit, **NO_AUTOMATIC_BROADCAST})
    df = frame(session, COLUMNS, ROWS)
    keys = KeySet(frame(session, COLUMNS, [(1, "a"), (1, "a"), (3, "a"), (None, "a")]))

    assert to_sorted_tuples(keys.keep(df)) == [(1, "a"), (1, "a"), (None, "a")]
    assert to_sorted_tuples(keys.drop(df)) == [(1, None), (2, "a"), (9, "a")]
    assert (
        set(to_sorted_tuples(keys.keep(df)))
        <= set(to_sorted_tuples(keys.narrow(df)))
        <= set(ROWS) - {(9, "a")}
    )


def test_empty_key_set_matches_no_rows(spark):
    df = frame(spark, COLUMNS, ROWS)
    keys = KeySet(frame(spark, COLUMNS, []))
    assert keys.is_empty()
    assert (to_sorted_tuples(keys.keep(df)), to_sorted_tuples(keys.drop(df))) == (
        [],
        ROWS,
    )


@pytest.mark.parametrize(("length", "is_broadcast"), [(5, True), (5000, False)])
def test_keys_are_broadcast_only_when_measured_size_is_below_threshold(
    configured, length, is_broadcast
):
    session = configured({BROADCAST_BYTES_SETTING: 1000, **NO_AUTOMATIC_BROADCAST})
    matched_df = KeySet(frame(session, COLUMNS, [(1, "a" * length)])).keep(
        frame(session, COLUMNS, ROWS)
    )
    assert ("Broadcast" in get_physical_plan(matched_df)) == is_broadcast


def test_key_range_filter_is_pushed_down_to_scan(spark, small_dir):
    keys = KeySet(frame(spark, {"account_id": "bigint"}, [(1010,), (1020,)]))
    plan = get_physical_plan(keys.keep(Extracts(spark, small_dir).accounts()))
    assert (
        "GreaterThanOrEqual(account_id,1010), LessThanOrEqual(account_id,1020)" in plan
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("lot_rows", [1, 100])
def test_salted_join_matches_unsalted_join(configured, how, lot_rows):
    session = configured(
        {SALT_BUCKET_ROWS_SETTING: lot_rows, "spark.sql.shuffle.partitions": 3}
    )
    df = frame(
        session,
        COLUMNS,
        ROWS + [(key, str(n)) for key in (1, 2, 8, 9, None) for n in range(9)],
    )
    lookup_df = frame(
        session,
        {"id": "bigint", "name": "string"},
        [(1, "x"), (1, "y"), (2, None), (3, "z"), (None, "n")],
    )
    salted_df = salted_join(df, lookup_df, "id", how)
    expected_df = df.join(lookup_df, "id", how)
    assert salted_df.dtypes == expected_df.dtypes
    assert sorted(salted_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


@pytest.mark.parametrize("busy", ["7", "NULL"])
def test_salted_join_distributes_skewed_key_without_aqe(configured, busy):
    settings = {
        SALT_BUCKET_ROWS_SETTING: 100,
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.adaptive.enabled": False,
    }
    session = configured(settings | NO_AUTOMATIC_BROADCAST)
    df = session.range(9_000).selectExpr(
        "id AS number", f"IF(id % 3 = 0, {busy}, id) AS id"
    )
    partition_counts = (
        salted_join(df, session.range(9_000), "id", "left")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] < 1_000


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).selectExpr(
        "IF(id < 99, 1, NULL) AS key", "id"
    )
    top_df = top_n_per_key(df, "key", [F.desc("id")], 2)
    assert "Partial" in get_physical_plan(top_df)
    assert sorted(row.id for row in top_df.collect()) == [97, 98, 99]


def test_keys_above_threshold_are_not_broadcast_regardless_of_file_size(
    configured, tmp_path
):
    session = configured({BROADCAST_BYTES_SETTING: 10})
    frame(session, COLUMNS, ROWS).write.parquet(str(tmp_path / "keys"))
    keys = KeySet(session.read.parquet(str(tmp_path / "keys")))
    df = frame(session, COLUMNS, ROWS)
    assert "Broadcast" not in get_physical_plan(keys.keep(df)) + get_physical_plan(
        keys.drop(df)
    )
