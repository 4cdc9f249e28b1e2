"""Factories for test input rows. All names, addresses and amounts are synthetic."""

import json
import os
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallylake.schemas import TRANSACTIONS, to_ddl
from tallylake.sources.extracts import EXTRACT_SCHEMAS

NOON = datetime(2025, 3, 5, 12)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(4,3)": pa.decimal128(4, 3),
}

_offsets = count()


def make_arrow_table(schema, rows):
    """Build an Arrow table with the given schema from dictionaries or tuples. Missing fields are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    decimal_columns = [
        name for name, sql_type in schema.items() if sql_type.startswith("decimal")
    ]
    records = [
        record
        | {
            name: Decimal(record[name])
            for name in decimal_columns
            if record.get(name) is not None
        }
        for record in records
    ]
    return pa.Table.from_pylist(
        records, pa.schema([(name, _ARROW_TYPES[schema[name]]) for name in schema])
    )


def frame(spark, schema, rows):
    """Create a DataFrame from rows. `schema` is a column-to-type mapping or the name of an extract."""
    schema = EXTRACT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def append_extract_file(data_dir, table, rows):
    """Append a Parquet file to an extract, with a later modification time than its existing files."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index}.parquet"
    pq.write_table(make_arrow_table(EXTRACT_SCHEMAS[table], rows), path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


def write_extracts(data_dir, **tables):
    """Write all six extracts and return their directory. Omitted tables are written empty."""
    for table in EXTRACT_SCHEMAS:
        append_extract_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def account(account_id, **fields):
    return {
        "account_id": account_id,
        "user_id": account_id,
        "full_name": f"Holder {account_id}",
        "email": f"holder{account_id}@mail.example",
        "account_type": "checking",
        "balance": "100.00",
        "status": "active",
    } | fields


def transaction(transaction_id, **fields):
    return {
        "transaction_id": transaction_id,
        "account_id": 1,
        "txn_type": "payment",
        "amount": "10.00",
        "merchant": "Shop",
        "status": "completed",
        "risk_score": "0.100",
        "is_international": False,
        "created_at": NOON,
    } | fields


def payment(payment_id, from_account, to_account, **fields):
    return {
        "payment_id": payment_id,
        "from_account": from_account,
        "to_account": to_account,
        "amount": "10.00",
        "payment_method": "wire",
        "status": "completed",
        "created_at": NOON,
    } | fields


def change(transaction_id, op, source_ts_ms, **fields):
    """Build a bronze CDC row at the next offset. For a delete, the row image contains only the key."""
    image = {
        "account_id": 1,
        "txn_type": "payment",
        "amount": 10.0,
        "status": "completed",
        "risk_score": 0.1,
        "created_at": "2025-03-05T12:00:00Z",
    }
    return {
        "transaction_id": transaction_id,
        **({} if op == "d" else image),
        "__op": op,
        "__source_ts_ms": source_ts_ms,
        "msg_partition": 0,
        "msg_offset": next(_offsets),
        "ingested_at": NOON,
    } | fields


def message(value, **fields):
    """Build a broker message at the next offset. A dictionary value is serialized as JSON."""
    return {
        "topic": TRANSACTIONS.topic,
        "msg_partition": 0,
        "msg_offset": next(_offsets),
        "msg_time": NOON,
        "msg_value": json.dumps(value) if isinstance(value, dict) else value,
    } | fields


def flat(image, op="c", source_ts_ms=1):
    return {
        **image,
        "__op": op,
        "__source_ts_ms": source_ts_ms,
        "__table": "t",
        "__db": "bank",
    }


def envelope(image, op="c", source_ts_ms=1):
    before, after = (image, None) if op == "d" else (None, image)
    source = {"ts_ms": source_ts_ms, "table": "t", "db": "bank"}
    return {"before": before, "after": after, "source": source, "op": op}


def wrapped(body):
    return {"schema": {"type": "struct"}, "payload": body}


def later(**duration):
    """Return `NOON` plus the given duration."""
    return NOON + timedelta(**duration)


def millis(timestamp):
    """Convert a naive UTC datetime to epoch milliseconds."""
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def inserted(transaction_id, event_time, ingestion_time, **fields):
    """Build a CDC insert for a transaction with the given event and ingestion times."""
    timestamps = {
        "created_at": f"{event_time.isoformat()}Z",
        "ingested_at": ingestion_time,
    }
    return change(transaction_id, "c", millis(event_time), **timestamps, **fields)
