"""Compare sketch estimates with exact results on inputs that exceed sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallylake.plans.sketches import estimates, queries
from tests.support.compare import to_sorted_tuples
from tests.support.probes import records, read_valid_records
from tests.support.rows import millis


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def count_distinct(rows, column):
    return len({row[column] for row in rows} - {None})


def assert_quantiles(quantiles, values):
    sorted_values = sorted(values)
    for estimate, probability in zip(
        quantiles, estimates.QUANTILES.values(), strict=True
    ):
        assert estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate) / len(sorted_values)
            <= probability + 0.005
        )
        assert (
            bisect_right(sorted_values, estimate) / len(sorted_values)
            >= probability - 0.005
        )


def test_daily_distinct_counts(spark, data_dir):
    rows_by_day = group_by_key(
        (row["created_at"].date(), row)
        for row in read_valid_records(data_dir)
        if row["created_at"]
    )
    actual = to_sorted_tuples(queries.approx_daily_reach(spark, data_dir))
    assert [day for day, *_ in actual] == sorted(rows_by_day)
    for day, count, *distinct_counts in actual:
        week_rows = [
            row
            for days_ago in range(7)
            for row in rows_by_day.get(day - timedelta(days_ago), [])
        ]
        exact_counts = [
            count_distinct(rows_by_day[day], name)
            for name in ("account_id", "merchant", "ip_address")
        ]
        assert count == len(rows_by_day[day])
        assert distinct_counts == pytest.approx(
            [*exact_counts, count_distinct(week_rows, "account_id")], rel=0.05
        )


def test_high_cardinality_estimates_are_accurate_and_unaffected_by_duplicates(spark):
    def estimate_counts(copies, num_partitions):
        df = spark.range(0, 200_000 * copies, numPartitions=num_partitions).selectExpr(
            "id AS transaction_id",
            "id % 200000 AS account_id",
            "1.00 AS amount",
            "string(id % 50000) AS merchant",
            "'' AS ip_address",
            "TIMESTAMP_NTZ '2025-03-05 12:00:00' AS created_at",
        )
        return to_sorted_tuples(
            estimates.estimate_daily_distinct_counts(df).drop("txn_date", "txn_count")
        )[0]

    assert estimate_counts(copies=1, num_partitions=2) == estimate_counts(
        copies=3, num_partitions=7
    )
    assert estimate_counts(copies=1, num_partitions=1) == pytest.approx(
        (200_000, 50_000, 1, 200_000), rel=0.05
    )


def test_amount_quantiles(spark, data_dir):
    def get_group_key(row):
        return row["txn_type"], (
            "uncategorized" if row["category"] is None else row["category"].lower()
        )

    amounts = group_by_key(
        (get_group_key(row), row["amount"]) for row in read_valid_records(data_dir)
    )
    actual = to_sorted_tuples(queries.approx_amount_quantiles(spark, data_dir))
    for txn_type, category, count, large_count, *quantiles in actual:
        values = amounts.pop((txn_type, category))
        assert (count, large_count) == (
            len(values),
            sum(value >= 5000 for value in values),
        )
        assert_quantiles(quantiles, values)
    assert not amounts


def test_ingest_lag(spark, data_dir):
    def get_hour_and_lag(row):
        ingested_at = row["ingested_at"]
        return (
            ingested_at.replace(minute=0, second=0, microsecond=0),
            millis(ingested_at) - row["__source_ts_ms"],
        )

    changes = [
        row
        for row in records(data_dir, "txn_changes")
        if row["__source_ts_ms"] is not None
    ]
    lags = group_by_key(map(get_hour_and_lag, changes))
    for hour, count, max_lag, *quantiles in to_sorted_tuples(
        queries.approx_ingest_lag(spark, data_dir)
    ):
        values = lags.pop(hour)
        assert (count, max_lag) == (len(values), max(values))
        assert_quantiles(quantiles, values)
    assert not lags


def test_heavy_hitters(spark, data_dir):
    changes = records(data_dir, "txn_changes")
    actual = to_sorted_tuples(queries.approx_heavy_hitters(spark, data_dir))
    for dimension in ("account_id", "merchant", "ip_address"):
        exact_counts = Counter(
            str(row[dimension]) for row in changes if row[dimension] is not None
        )
        reported = [fields for name, *fields in actual if name == dimension]
        frequent_items = {
            item
            for item, count in exact_counts.items()
            if count >= 0.01 * exact_counts.total()
        }
        assert frequent_items <= {item for item, _, _ in reported}
        for item, estimate, total in reported:
            assert total == exact_counts.total()
            assert (
                abs(estimate - exact_counts[item])
                <= 0.005 * total
                <= exact_counts[item]
            )


def test_detects_heavy_hitter_among_many_rare_values(spark):
    value_expr = "CASE WHEN id % 1000 < 10 THEN -1 WHEN id % 1000 < 14 THEN -2 ELSE id END AS value"
    actual = estimates.estimate_heavy_hitters(
        spark.range(300_000).selectExpr(value_expr), ["value"]
    )
    assert to_sorted_tuples(actual, "item", "estimated_count") == [
        ("-1", pytest.approx(3000, abs=1500))
    ]
