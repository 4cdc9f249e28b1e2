"""Generate small random extracts covering the edge cases the schemas allow.

Values fall on and around every threshold, timestamps tie and land on window boundaries, and any nullable
column can be null. Keys are skewed: one account ID and one transaction ID each cover about a third of the
rows. Each table is shuffled and split into three files. All data, including malformed messages, is synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tallylake.schemas import ACCOUNTS, PAYMENTS, TRANSACTIONS
from tests.support import rows

TICK = timedelta(microseconds=1)
BASE_TIMESTAMPS = [
    datetime(2025, 3, 3),
    datetime(2025, 3, 5, 6),
    datetime(2025, 3, 7, 23),
    datetime(2025, 3, 9, 2),
    datetime(2025, 3, 10),
    datetime(2025, 3, 12, 18),
    datetime(2025, 3, 13),
    datetime(2025, 3, 14, 17),
    datetime(2025, 3, 14, 17, 55),
    datetime(2025, 3, 14, 17, 59),
]
TIME_OFFSETS = [
    timedelta(seconds=seconds) for seconds in (0, 0, 0, 30, 60, 300, 600, 1800, 3600)
]
ACCOUNT_IDS = [*range(1, 15), 2**40]
AMOUNTS = [
    "-5.00",
    "0.00",
    "0.01",
    "3000.00",
    "3000.01",
    "4999.99",
    "5000.00",
    "999999.99",
    "1000000.00",
]
SCORES = "-1.000 0.000 0.001 0.399 0.400 0.599 0.600 0.699 0.700 0.849 0.850 0.899 0.900 1.000 1.500".split()
EDGE_CASE_NUMBERS = [0.004, 0.005, 0.3995, 0.8995, 1.005, 9.9996, 4999.995, 1e13, 1e300]
EDGE_CASE_TIMESTAMPS = [
    "",
    "n/a",
    "2025-02-30T10:15:00Z",
    "2025-03-05 12:00:00",
    "2025-03-05T12:00:00",
    "2025-03-05",
]
EDGE_CASE_TIMESTAMPS += [
    "2025-03-05T24:00:00Z",
    "2025-03-05T12:00:00.1234567Z",
    "2025-03-05T12:00:00Z\n",
]
EDGE_CASE_VALUES = [None, "7", 7, 7.5, True, [1], {"amount": 1}, 2**63, "AQI="]
EDGE_CASE_FIELDS = [
    {"Amount": 1},
    {"geo": {"op": "d"}},
    {"a.b c": None},
    {"payload": "x"},
]


def write_edge_case_extracts(data_dir, seed=5):
    """Write all six extracts and return their directory."""
    generator = _BankDataGenerator(seed)
    changes = [generator.change(offset) for offset in generator.sample(range(330), 300)]
    transactions = [generator.transaction() for _ in range(600)]
    tables = {
        "bank_accounts": [
            generator.account(account_id)
            for account_id in ACCOUNT_IDS
            if account_id != 3
        ],
        "bank_transactions": transactions + generator.sample(transactions, 40),
        "bank_payments": [generator.payment(payment_id) for payment_id in range(250)],
        "fraud_flags": [
            generator.flag(flag_id, generator.choice(transactions))
            for flag_id in range(120)
        ],
        "txn_changes": changes + generator.sample(changes, 30),
        "change_messages": [
            generator.message(offset)
            for offset in generator.sample(range(250, 700), 400)
        ],
    }
    for table, records in tables.items():
        generator.shuffle(records)
        for part in range(3):
            rows.append_extract_file(data_dir, table, records[part::3])
    return str(data_dir)


class _BankDataGenerator(random.Random):
    def mostly(self, default, alternatives, probability=0.3):
        return self.choice(alternatives) if self.random() < probability else default

    def with_nulls(self, fields):
        return {
            name: self.mostly(value, [None], 0.05) for name, value in fields.items()
        }

    def time(self, start=None):
        return (
            (start or self.choice(BASE_TIMESTAMPS))
            + self.choice(TIME_OFFSETS)
            + self.mostly(0, [-1, 1]) * TICK
        )

    def millis(self, timestamp):
        return int(timestamp.replace(tzinfo=UTC).timestamp() * 1000)

    def account_id(self):
        return self.mostly(1, ACCOUNT_IDS, 0.7)

    def transaction_id(self, ids):
        return self.mostly(2**33, range(ids), 0.7)

    def address(self, account_id):
        return self.mostly(
            f"10.0.{account_id // 5}.{account_id + self.randrange(2)}", ["", "gw"]
        )

    def account(self, account_id):
        optional = {
            "credit_limit": "500.00",
            "status": self.choice(
                ["active", "active", "active", "frozen", "closed", "Frozen"]
            ),
            "created_at": BASE_TIMESTAMPS[0],
            "updated_at": self.time(),
        }
        required = {
            "account_type": self.choice(["checking", "Savings"]),
            "email": f"{self.randrange(9)}@x.example",
        }
        return rows.account(account_id, **required, **self.with_nulls(optional))

    def transaction(self, ids=400):
        account_id = self.account_id()
        return self.with_nulls(
            {
                "transaction_id": self.transaction_id(ids),
                "account_id": account_id,
                "txn_type": self.mostly("payment", ["deposit", "Payment", ""]),
                "amount": self.mostly("10.00", AMOUNTS, 0.4),
                "merchant": self.mostly("Shop", ["", 'Café "Ñ"', "shop"]),
                "merchant_category": "fuel",
                "category": self.choice(["café", "CAFÉ", " café", "Uncategorized"]),
                "status": self.choice(
                    ["completed", "pending", "failed", "flagged", "Flagged", "flagged "]
                ),
                "risk_score": self.choice(SCORES),
                "ip_address": self.address(account_id),
                "device_type": self.choice(["web", "unknown"]),
                "location_city": "Town",
                "location_country": self.choice(["USA", "DEU", "usa"]),
                "is_international": self.random() < 0.3,
                "created_at": self.time(),
                "device_fingerprint": self.mostly(None, ["", "kept"]),
                "txn_channel": "web",
            }
        )

    def payment(self, payment_id):
        created_at = self.time(
            self.choice(BASE_TIMESTAMPS[:2]) + timedelta(days=self.mostly(0, [1]))
        )
        optional = {
            "payment_method": self.choice(["wire", "ACH", "ach"]),
            "status": self.mostly("completed", ["Completed", "failed", "initiated"]),
            "fee": "0.25",
            "reference_id": f"P{self.randrange(500)}",
            "created_at": created_at,
            "completed_at": self.time(created_at),
        }
        amount = self.mostly("10.00", AMOUNTS)
        return rows.payment(
            payment_id,
            self.account_id(),
            self.account_id(),
            amount=amount,
            **self.with_nulls(optional),
        )

    def flag(self, flag_id, flagged_txn):
        optional = {
            "transaction_id": self.mostly(flagged_txn["transaction_id"], [-1], 0.1),
            "account_id": self.mostly(flagged_txn["account_id"], ACCOUNT_IDS, 0.1),
            "risk_score": self.choice(SCORES),
            "flagged_by": "system",
            "reviewed": self.random() < 0.4,
            "created_at": self.time(flagged_txn["created_at"]),
        }
        return {"flag_id": flag_id, "flag_reason": "odd", **self.with_nulls(optional)}

    def captured(self, row, table):
        """Convert a row to the connector's CDC row image: decimals as doubles, timestamps as strings."""
        image = {}
        for name, value in row.items():
            if isinstance(value, datetime):
                offset_timestamp = (value + timedelta(hours=5.5)).isoformat() + "+05:30"
                value = self.mostly(
                    self.mostly(value.isoformat() + "Z", [offset_timestamp]),
                    EDGE_CASE_TIMESTAMPS,
                    0.1,
                )
            elif value is not None and table.columns.get(name, "").startswith(
                "decimal"
            ):
                value = self.mostly(float(value), EDGE_CASE_NUMBERS, 0.15)
            image[name] = value
        return image

    def operation(self):
        return self.mostly(self.choice("cccuuurd"), [None, "C", "t"], 0.06)

    def change(self, offset):
        source_row = self.transaction(ids=70)
        committed_at = self.mostly(
            source_row["created_at"] or BASE_TIMESTAMPS[0], BASE_TIMESTAMPS
        )
        image = self.captured(source_row, TRANSACTIONS)
        return image | {
            "amount": self.mostly(image["amount"], [float("nan"), float("-inf")], 0.03),
            "__op": self.operation(),
            "__source_ts_ms": self.mostly(self.millis(committed_at), [None], 0.03),
            "msg_partition": self.mostly(0, [1], 0.2),
            "msg_offset": offset,
            "ingested_at": self.time(self.mostly(committed_at, BASE_TIMESTAMPS)),
        }

    def message(self, offset):
        table, row = self.choice(
            [
                (TRANSACTIONS, self.transaction(ids=90)),
                (TRANSACTIONS, self.transaction(ids=90)),
                (ACCOUNTS, self.account(self.randrange(1, 18))),
                (PAYMENTS, self.payment(self.randrange(230, 270))),
            ]
        )
        image = {
            name: self.mostly(value, EDGE_CASE_VALUES, 0.04)
            for name, value in self.captured(row, table).items()
            if self.random() > (0.5 if name == "txn_channel" else 0.02)
        }
        image |= self.mostly({}, EDGE_CASE_FIELDS, 0.2)
        source_ts_ms = self.mostly(
            self.millis(self.time(self.choice(BASE_TIMESTAMPS[4:]))),
            EDGE_CASE_VALUES,
            0.05,
        )
        body = self.choice([rows.flat, rows.envelope])(
            image, self.operation(), source_ts_ms
        )
        payload = json.dumps(self.mostly(body, [rows.wrapped(body)]))
        edge_case_payloads = [None, "", "[]", "null", "<error>"]
        edge_case_payloads += [
            payload[:-1],
            f"{payload} x",
            payload * 2,
            f"[{payload}]",
            f" {payload}\n",
        ]
        return rows.message(
            self.mostly(payload, edge_case_payloads, 0.15),
            topic=self.mostly(
                table.topic, ["heartbeat.bank", table.topic.upper()], 0.05
            ),
            msg_partition=self.mostly(0, [1], 0.2),
            msg_offset=offset,
            msg_time=self.time(),
        )
