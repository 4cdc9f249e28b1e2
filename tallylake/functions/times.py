"""Time arithmetic on `timestamp_ntz` values that represent UTC.

Spark's `date_trunc`, `date_format` and `timestamp_diff` convert such values through the session time
zone, which shifts them in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# This origin keeps bucket indices non-negative, so integer division rounds down.
_TIME_BUCKET_ORIGIN = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"
# The start of year 1 and the end of year 9999, in epoch milliseconds.
_FIRST_MILLIS = -62_135_596_800_000
_LAST_MILLIS = 253_402_300_799_999
# ISO 8601 with seconds, up to six fractional digits and an explicit offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def timestamp_literal(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal. A naive datetime is treated as UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC `timestamp_ntz`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH))


def now() -> Column:
    """Return the start time of the current query in UTC."""
    return to_utc_ntz(F.current_timestamp())


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string. Return null if it has no offset, is malformed or is not a valid time."""
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), to_utc_ntz(text.try_cast("timestamp"))
    )


def format_instant(time: Column) -> Column:
    """Format a timestamp as ISO 8601 with six fractional digits, as used in CDC messages."""
    text = F.replace(time.cast("string"), F.lit(" "), F.lit("T"))
    return F.concat(
        F.rpad(F.rpad(text, F.greatest(F.length(text), F.lit(20)), "."), 26, "0"),
        F.lit("Z"),
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp. Corrupt values are clamped to years 1 to 9999 instead of failing."""
    return F.timestamp_add(
        "MILLISECOND", _clamp(millis, _FIRST_MILLIS, _LAST_MILLIS), F.expr(_EPOCH)
    )


def to_watermark_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to the time-zone-aware timestamp that watermarks require.

    The result is clamped to after the epoch, because a stream's initial watermark is the epoch itself.
    """
    return F.timestamp_millis(_clamp(millis, 1, _LAST_MILLIS))


def epoch_millis(time: Column) -> Column:
    """Return milliseconds since the epoch, rounded down."""
    return F.floor(decimal_seconds_between(F.expr(_EPOCH), time) * 1000).cast("bigint")


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the epoch."""
    return (decimal_seconds_between(F.expr(_EPOCH), time) * MICROS_PER_SECOND).cast(
        "bigint"
    )


def decimal_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from `start` to `end` as a double."""
    return decimal_seconds_between(start, end).cast("double")


def time_bucket_index(time: Column, interval: timedelta) -> Column:
    """Return the index of the clock-aligned bucket containing `time`. `interval` must be whole seconds."""
    elapsed_seconds = (time - F.expr(_TIME_BUCKET_ORIGIN)).cast("bigint")
    return F.call_function("div", elapsed_seconds, F.lit(to_whole_seconds(interval)))


def time_bucket_start(bucket_index: Column, interval: timedelta) -> Column:
    """Return the start time of the bucket with the given index."""
    return F.timestamp_add(
        "SECOND", bucket_index * to_whole_seconds(interval), F.expr(_TIME_BUCKET_ORIGIN)
    )


def floor_time(time: Column, interval: timedelta) -> Column:
    """Truncate a timestamp to the minute, hour, day or other fixed interval."""
    return time_bucket_start(time_bucket_index(time, interval), interval)


def to_whole_seconds(interval: timedelta) -> int:
    """Convert an interval to seconds. Raise `ValueError` unless the result is a positive whole number."""
    seconds, remainder = divmod(interval, timedelta(seconds=1))
    if remainder or seconds < 1:
        raise ValueError(
            f"a period must be a positive whole number of seconds, not {interval}"
        )
    return seconds


def _clamp(value: Column, low: int, high: int) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)
