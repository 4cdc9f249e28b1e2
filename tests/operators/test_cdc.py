"""All messages in this module, including the malformed ones, are synthetic test data."""

import json
from datetime import datetime
from decimal import Decimal

from tallylake.crosscheck import build_sql
from tallylake.operators import cdc
from tallylake.plans.bronze.queries import cdc_unwrap
from tallylake.schemas import (
    ACCOUNTS,
    CAPTURED_TABLES,
    TRANSACTIONS,
    EVOLVED_TRANSACTIONS,
)
from tests.support.compare import run_sql, to_sorted_tuples
from tests.support.rows import envelope, flat, frame, message, wrapped

ROW = {"transaction_id": 2**40, "amount": 12.5, "merchant": 'Café "Ñ"'}


def collect_by_offset(df, *columns):
    return [tuple(row) for row in df.orderBy("msg_offset").select(*columns).collect()]


def classify_messages(spark, values):
    return cdc.classify(
        frame(spark, "change_messages", map(message, values)), CAPTURED_TABLES
    )


def decode_images(spark, images, table=TRANSACTIONS):
    return cdc.decode(
        classify_messages(
            spark, [flat({"transaction_id": 1, **image}) for image in images]
        ),
        table,
    )


def test_all_message_formats_normalize_to_same_change(spark):
    payloads = [flat(ROW, "u", 7), envelope(ROW, "u", 7)]
    messages = frame(
        spark, "change_messages", map(message, [*payloads, *map(wrapped, payloads)])
    )
    changes = (
        cdc.normalize_changes(messages, CAPTURED_TABLES).orderBy("msg_offset").collect()
    )

    formats = [(change.form, change.is_wrapped) for change in changes]
    assert formats == [
        ("flat", False),
        ("envelope", False),
        ("flat", True),
        ("envelope", True),
    ]
    for change in changes:
        assert (change.op, change.source_ts_ms, change.source_db, change.row_key) == (
            "u",
            7,
            "bank",
            2**40,
        )
        assert json.loads(change.row_json) == ROW


def test_unwrapped_changes_match_sql_after_json_parsing(spark, data_dir):
    def parse_rows(rows):
        return [
            (*metadata, json.loads(row_json))
            for *metadata, row_json in to_sorted_tuples(rows)
        ]

    assert parse_rows(cdc_unwrap(spark, data_dir)) == parse_rows(
        run_sql(data_dir, build_sql("unwrapped_changes"))
    )


def test_delete_envelope_uses_before_image(spark):
    changes = cdc.decode(classify_messages(spark, [envelope(ROW, "d")]), TRANSACTIONS)
    assert collect_by_offset(changes, "__op", "transaction_id", "amount") == [
        ("d", 2**40, 12.5)
    ]


def test_invalid_messages_keep_raw_value_and_report_first_failure_reason(spark):
    valid_json = json.dumps(flat(ROW))
    reasons = {
        "": "not_json_object",
        "null": "not_json_object",
        valid_json[:-1]: "not_json_object",
        f"{valid_json} x": "not_json_object",
        f"{valid_json},{valid_json}": "not_json_object",
        f"[{valid_json}]": "not_json_object",
        "[" * 5000: "not_json_object",
        "{}": "bad_operation",
        json.dumps(flat({}, "C", None)): "bad_operation",
        json.dumps(flat({}, "c", "1")): "no_source_time",
        json.dumps(flat(ROW, "c", 1.0)): "no_source_time",
        json.dumps(flat({"transaction_id": 2**63})): "no_key",
        json.dumps(flat({"Transaction_ID": 1})): "no_key",
        json.dumps(envelope(None)): "no_key",
    }
    assert collect_by_offset(
        classify_messages(spark, reasons), "msg_value", "reason"
    ) == list(reasons.items())


def test_each_message_is_routed_to_one_destination(spark):
    messages = [
        message(flat(ROW)),
        message(None),
        message("?"),
        message(None, topic="heartbeat.bank"),
        message(flat({"account_id": 1}), topic=ACCOUNTS.topic),
    ]
    routed_df = cdc.classify(frame(spark, "change_messages", messages), [TRANSACTIONS])
    destinations = [
        destination for (destination,) in collect_by_offset(routed_df, "destination")
    ]
    assert destinations == ["bronze", "tombstone", "quarantine", "ignored", "ignored"]


def test_mismatched_json_types_decode_to_null(spark):
    images = [
        {"account_id": 5, "amount": 7, "status": "7", "is_international": True},
        {"account_id": "5", "amount": "7.5", "status": 7, "is_international": "true"},
        {
            "account_id": 5.0,
            "amount": True,
            "status": {"is": "odd"},
            "is_international": 1,
        },
    ]
    assert collect_by_offset(decode_images(spark, images), *images[0]) == [
        (5, 7.0, "7", True),
        (None,) * 4,
        (None,) * 4,
    ]


def test_extra_fields_contains_only_undeclared_fields(spark):
    undeclared = {"Amount": 1, "geo": {"lat": 1.5}, "note": None}
    (no_extra_fields,), (extra_fields,) = collect_by_offset(
        decode_images(spark, [{"amount": 1}, undeclared]), "extra_fields"
    )
    assert no_extra_fields is None
    assert json.loads(extra_fields) == undeclared


def test_added_column_uses_default_only_when_absent(spark):
    images = [{}, {"txn_channel": "web"}, {"txn_channel": None}, {"txn_channel": 3}]
    channels = collect_by_offset(
        decode_images(spark, images, EVOLVED_TRANSACTIONS), "txn_channel"
    )
    assert channels == [("app",), ("web",), (None,), (None,)]


def test_source_types_are_restored(spark):
    images = [
        {"amount": 1.005, "created_at": "2025-03-05T12:00:00+01:00"},
        {"amount": 1e20, "created_at": "?"},
    ]
    typed_df = cdc.in_source_types(decode_images(spark, images), TRANSACTIONS)
    assert collect_by_offset(typed_df, *images[0]) == [
        (Decimal("1.01"), datetime(2025, 3, 5, 11)),
        (None, None),
    ]
