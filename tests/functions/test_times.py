"""The test session uses the Los Angeles time zone, which has a DST gap from 02:00 to 03:00 on 2025-03-09."""

from datetime import UTC, datetime, timedelta, timezone

import pytest

from tallylake.functions import times
from tests.support.probes import evaluate_column_function

DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 45, 120000)
PRE_EPOCH_TIME = datetime(1969, 12, 31, 23, 59, 59, 999500)


def test_parse_instant_normalizes_to_utc(spark):
    expected = {
        "2025-03-09T02:30:45.12Z": DST_GAP_TIME,
        "2025-03-09T08:00:45.120000+05:30": DST_GAP_TIME,
        "2025-03-08T23:30:00-01:00": datetime(2025, 3, 9, 0, 30),
        "2024-02-29T00:00:00Z": datetime(2024, 2, 29),
    }
    assert evaluate_column_function(
        spark, times.parse_instant, "string", expected
    ) == list(expected.values())


def test_parse_instant_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        None,
        "",
        "2025-03-05",
        "2025-03-05T12:00:00",
        "2025-03-05 12:00:00Z",
        "2025-03-05T12:00Z",
        "2025-02-29T12:00:00Z",
        "2025-03-05T24:00:00Z",
        "2025-03-05T12:00:60Z",
        "2025-03-05T12:00:00.1234567Z",
        "2025-03-05T12:00:00+25:00",
        " 2025-03-05T12:00:00Z",
        "2025-03-05T12:00:00Z\n",
    ]
    assert evaluate_column_function(
        spark, times.parse_instant, "string", invalid_inputs
    ) == [None] * len(invalid_inputs)


def test_format_instant_uses_microsecond_precision(spark):
    formatted = evaluate_column_function(
        spark,
        times.format_instant,
        "timestamp_ntz",
        [DST_GAP_TIME, datetime(2025, 3, 5), None],
    )
    assert formatted == [
        "2025-03-09T02:30:45.120000Z",
        "2025-03-05T00:00:00.000000Z",
        None,
    ]


@pytest.mark.parametrize(
    ("length", "expected"),
    [
        (times.MINUTE, [datetime(2025, 3, 9, 2, 30), datetime(1969, 12, 31, 23, 59)]),
        (times.HOUR, [datetime(2025, 3, 9, 2), datetime(1969, 12, 31, 23)]),
        (times.DAY, [datetime(2025, 3, 9), datetime(1969, 12, 31)]),
    ],
)
def test_floor_time_rounds_down_to_interval_start(spark, length, expected):
    values = [DST_GAP_TIME, PRE_EPOCH_TIME]
    assert (
        evaluate_column_function(
            spark, lambda ts: times.floor_time(ts, length), "timestamp_ntz", values
        )
        == expected
    )


def test_epoch_milliseconds_round_down(spark):
    values = [DST_GAP_TIME + timedelta(microseconds=999), PRE_EPOCH_TIME]
    assert evaluate_column_function(
        spark, times.epoch_millis, "timestamp_ntz", values
    ) == [1_741_487_445_120, -1]


def test_from_epoch_millis_clamps_out_of_range_values(spark):
    timestamps = evaluate_column_function(
        spark,
        times.from_epoch_millis,
        "bigint",
        [1_741_487_445_120, 2**63 - 1, -(2**63)],
    )
    assert timestamps == [
        DST_GAP_TIME,
        datetime(9999, 12, 31, 23, 59, 59, 999000),
        datetime(1, 1, 1),
    ]


def test_literal_and_current_timestamps_are_in_utc(spark):
    aware_datetime = datetime(2025, 3, 9, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    literal, current = (
        spark.range(1)
        .select(times.timestamp_literal(aware_datetime), times.now())
        .first()
    )
    assert literal == datetime(2025, 3, 9, 2, 30)
    assert abs(current.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


@pytest.mark.parametrize("seconds", [0, -1, 1.5])
def test_to_whole_seconds_rejects_non_positive_or_fractional_durations(seconds):
    with pytest.raises(ValueError, match="whole number of seconds"):
        times.to_whole_seconds(timedelta(seconds=seconds))
