from pathlib import Path

import pyarrow.parquet as pq

from tallylake.schemas import POSITION_COLUMNS
from tallylake.storage.log import OFFSETS_FOLDER, LogSpec
from tests.support.compare import to_sorted_tuples
from tests.support.probes import list_data_files
from tests.support.rows import make_arrow_table, frame

MESSAGES = LogSpec("messages", {"topic": "string", **POSITION_COLUMNS})


def append_positions(log, *positions):
    log.append_new(frame(log.spark, MESSAGES.columns, positions))


def test_log_is_empty_before_first_write(lake):
    df = lake.log(MESSAGES).read()
    assert (df.columns, df.count()) == (list(MESSAGES.columns), 0)


def test_append_deduplicates_by_position_and_fills_offset_gaps(lake):
    log = lake.log(MESSAGES)
    append_positions(log, ("a", 0, 1), ("a", 0, 3))
    append_positions(log, ("a", 0, 4), ("a", 1, 1))
    append_positions(log, ("a", 0, 2), ("a", 0, 4), ("b", 0, 1))
    append_positions(lake.log(MESSAGES), ("a", 0, 1), ("a", 1, 1), ("b", 0, 1))
    assert to_sorted_tuples(log.read()) == [
        *[("a", 0, offset) for offset in (1, 2, 3, 4)],
        ("a", 1, 1),
        ("b", 0, 1),
    ]


def test_appending_higher_offsets_does_not_scan_log_even_after_restart(
    lake, monkeypatch
):
    append_positions(lake.log(MESSAGES), ("a", 0, 1), ("a", 0, 2))
    log = lake.log(MESSAGES)
    monkeypatch.setattr(log, "read", None)
    append_positions(log, ("a", 0, 3), ("a", 1, 0))
    assert lake.log(MESSAGES).read().count() == 4


def test_truncated_offsets_file_does_not_cause_duplicates(lake):
    append_positions(lake.log(MESSAGES), ("a", 0, 1))
    Path(lake.path(MESSAGES.name), OFFSETS_FOLDER, "2").write_text('[["a", ')
    append_positions(lake.log(MESSAGES), ("a", 0, 1), ("a", 0, 2))
    assert to_sorted_tuples(lake.log(MESSAGES).read()) == [("a", 0, 1), ("a", 0, 2)]


def test_staged_files_from_crashed_write_are_not_committed(lake):
    log = lake.log(MESSAGES)
    staging_dir = Path(log.path, "_temporary", "0", "task_202503050000_0001_m_000000")
    staging_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(MESSAGES.columns, [("a", 0, 1)]),
        staging_dir / "part-crashed.parquet",
    )
    append_positions(log, ("a", 0, 1))
    assert to_sorted_tuples(log.read()) == [("a", 0, 1)]


def test_writes_large_partition_in_parallel_and_small_partitions_as_single_files(lake):
    log = lake.log(LogSpec("dated", {**POSITION_COLUMNS, "day": "date"}, ("day",)))
    day_expr = "CASE WHEN id % 300 > 1 THEN DATE '2025-03-05' WHEN id % 300 = 1 THEN DATE '2025-03-06' END AS day"
    offsets_df = lake.spark.range(0, 120_000, numPartitions=4)
    log.append_new(
        offsets_df.selectExpr("0 AS msg_partition", "id AS msg_offset", day_expr)
    )
    assert (
        sorted(pq.read_metadata(path).num_rows for path in list_data_files(log.path))
        == [400] * 2 + [29_800] * 4
    )


def test_transform_is_applied_only_to_rows_at_new_positions(lake):
    log, transformed_offsets = lake.log(MESSAGES), []

    def record_offsets(df):
        transformed_offsets.append(to_sorted_tuples(df, "msg_offset"))
        return df

    append_positions(log, ("a", 0, 1), ("a", 0, 3))
    log.append_new(
        frame(
            lake.spark,
            MESSAGES.columns,
            [("a", 0, offset) for offset in (1, 2, 3, 4, None)],
        ),
        record_offsets,
    )
    assert transformed_offsets == [[(2,), (4,), (None,)]]
    assert to_sorted_tuples(log.read(), "msg_offset") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (None,),
    ]
