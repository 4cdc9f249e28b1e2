import pyarrow.parquet as pq

from tallylake.schemas import OPERATIONS
from tallylake.sources.extracts import Extracts
from tallylake.sources.files import BATCH_BYTES_SETTING
from tallylake.streaming import jobs, queries, watermarks, windows
from tests.support.compare import to_sorted_tuples
from tests.support.probes import list_data_files, records
from tests.support.rows import NOON, append_extract_file, inserted, later


def make_on_time_insert(minutes, transaction_id):
    return inserted(transaction_id, later(minutes=minutes), later(minutes=minutes))


def test_deduplication_evicts_expired_state_without_emitting_duplicates(bank, lake):
    job = watermarks.deduplication_job(bank.stream("txn_changes"), lake)
    append_extract_file(
        bank.folder,
        "txn_changes",
        [
            make_on_time_insert(0, 1),
            make_on_time_insert(0, 1),
            make_on_time_insert(60, 2),
        ],
    )
    job.catch_up()
    append_extract_file(
        bank.folder,
        "txn_changes",
        [
            make_on_time_insert(0, 1),
            make_on_time_insert(60, 2),
            make_on_time_insert(51, 3),
            make_on_time_insert(49, 4),
        ],
    )
    query = job.catch_up()

    assert to_sorted_tuples(
        lake.log(watermarks.DEDUPLICATED_LOG).read(), "transaction_id"
    ) == [(1,), (2,), (3,)]
    assert jobs.report_late_rows(query) == 2
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_log_replay_keeps_all_changes_within_watermark(spark, data_dir):
    def get_dedup_key(row):
        return row["transaction_id"], row["__source_ts_ms"]

    changes = records(data_dir, "txn_changes")
    valid_changes = [
        row
        for row in changes
        if None not in get_dedup_key(row) and row["__op"] in OPERATIONS
    ]
    max_event_time_ms, on_time_keys = 0, set()
    for row in sorted(
        valid_changes, key=lambda row: (row["ingested_at"], -row["__source_ts_ms"])
    ):
        max_event_time_ms = max(max_event_time_ms, row["__source_ts_ms"])
        if max_event_time_ms - row["__source_ts_ms"] < 600_000:
            on_time_keys.add(get_dedup_key(row))

    output_keys = to_sorted_tuples(queries.watermark_dedup_stream(spark, data_dir))
    assert len(output_keys) == len(set(output_keys))
    assert on_time_keys <= set(output_keys) <= set(map(get_dedup_key, valid_changes))


def test_closed_window_is_written_once_and_late_rows_are_stored_separately(bank, lake):
    job = windows.minute_window_job(bank.stream("txn_changes"), lake)
    closed_windows = lake.table(windows.CLOSED_WINDOWS)
    append_extract_file(
        bank.folder,
        "txn_changes",
        [
            make_on_time_insert(0, 1),
            inserted(2, NOON, later(minutes=10)),
            make_on_time_insert(20, 3),
        ],
    )
    job.catch_up()
    assert to_sorted_tuples(closed_windows.read(), "window_start", "txn_count") == [
        (NOON, 2)
    ]

    files_before = list_data_files(closed_windows.path)
    append_extract_file(
        bank.folder,
        "txn_changes",
        [inserted(key, NOON, later(minutes=21)) for key in (1, 4)],
    )
    job.catch_up()
    assert list_data_files(closed_windows.path) == files_before
    assert to_sorted_tuples(
        lake.table(windows.LATE_INSERTS.spec).read(), "transaction_id"
    ) == [(4,)]
    window_counts = to_sorted_tuples(
        windows.minute_windows(lake), "window_start", "txn_count", "late_count"
    )
    assert window_counts == [(NOON, 2, 1), (later(minutes=20), 1, 0)]


def test_out_of_order_files_produce_one_stored_row_per_window(configured, bank, lake):
    append_extract_file(
        bank.folder,
        "txn_changes",
        [make_on_time_insert(0, 1), make_on_time_insert(30, 2)],
    )
    append_extract_file(bank.folder, "txn_changes", [make_on_time_insert(0, 3)])
    file_per_batch_stream = Extracts(
        configured({BATCH_BYTES_SETTING: 1}), bank.folder
    ).stream("txn_changes")
    windows.minute_window_job(file_per_batch_stream, lake).catch_up()

    files = list_data_files(lake.path(windows.CLOSED_WINDOWS.name))
    written_rows = [
        row for path in files for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert [(row["window_start"], row["txn_count"]) for row in written_rows] == [
        (NOON, 2)
    ]


def test_each_insert_in_late_backlog_is_counted_once(spark, bank):
    hours_later = later(hours=5)
    changes = [
        inserted(1, NOON, hours_later),
        inserted(2, NOON, later(minutes=10)),
        inserted(3, hours_later, NOON),
    ]
    append_extract_file(
        bank.folder,
        "txn_changes",
        [*changes, inserted(2, NOON, hours_later, amount=99.0)],
    )
    assert to_sorted_tuples(queries.gold_windowed_stream(spark, bank.folder)) == [
        (NOON, "payment", 1, 10, 1, 10),
        (hours_later, "payment", 1, 10, 0, 0),
    ]
