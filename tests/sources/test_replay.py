from datetime import timedelta

from tallylake.sources.replay import replay, replay_in_order, split_by_arrival_time
from tallylake.streaming.jobs import DEFAULT_INTERVAL, foreach_batch_job
from tests.support.compare import to_sorted_tuples
from tests.support.rows import frame, later


def make_log(spark, minutes):
    return frame(
        spark,
        {"minute": "int", "at": "timestamp_ntz"},
        [(n, later(minutes=n)) for n in minutes],
    )


def collect_minutes(df):
    return [minute for (minute,) in to_sorted_tuples(df, "minute")]


def collect_batches(streams, lake):
    batches = []
    for stream in streams:
        job = foreach_batch_job(
            "reader",
            lake,
            stream,
            lambda df: batches.append(collect_minutes(df)),
            DEFAULT_INTERVAL,
        )
        job.catch_up()
    return batches


def test_each_cutoff_starts_a_new_split(spark):
    splits = split_by_arrival_time(
        make_log(spark, range(4)), "at", [later(minutes=3), later(minutes=1)]
    )
    assert [collect_minutes(split) for split in splits] == [[0], [1, 2], [3]]


def test_replay_delivers_each_row_exactly_once_across_restarts(lake):
    streams = replay(
        make_log(lake.spark, [5, 1, 3]), "at", [later(minutes=0), later(minutes=3)]
    )
    assert collect_batches(streams, lake) == [[1], [3, 5]]


def test_ordered_replay_batches_by_time_interval_regardless_of_row_count(lake):
    streams = replay_in_order(
        make_log(lake.spark, [45, *[3] * 50, 10, 9]), "at", timedelta(minutes=10)
    )
    assert collect_batches(streams, lake) == [[*[3] * 50, 9], [10], [45]]
