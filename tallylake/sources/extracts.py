"""Reader for Parquet extracts of the bank's four tables, the existing bronze log and raw broker messages."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallylake import schemas
from tallylake.schemas import Columns, to_ddl
from tallylake.sources.files import stream_parquet

EXTRACT_SCHEMAS: Mapping[str, Columns] = {
    "bank_accounts": schemas.ACCOUNT_COLUMNS,
    "bank_transactions": schemas.EVOLVED_TRANSACTIONS.columns,
    "bank_payments": schemas.PAYMENT_COLUMNS,
    "fraud_flags": schemas.FLAG_COLUMNS,
    "txn_changes": schemas.TRANSACTIONS.change_columns,
    "change_messages": schemas.MESSAGE_COLUMNS,
}


@dataclass(frozen=True)
class Extracts:
    """Reads `<folder>/<table>.parquet`, which may be a single file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of the table's extract."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(to_ddl(EXTRACT_SCHEMAS[table])).parquet(
            self.path(table)
        )

    def read_all(self, *tables: str) -> dict[str, DataFrame]:
        """Read the given tables into a dict keyed by table name."""
        return {table: self.read(table) for table in tables}

    def stream(self, table: str) -> DataFrame:
        """Read the table's files as a stream."""
        return stream_parquet(self.spark, self.path(table), EXTRACT_SCHEMAS[table])

    def accounts(self) -> DataFrame:
        """Read the accounts extract, with one row per account."""
        return self.read("bank_accounts")

    def transactions(self) -> DataFrame:
        """Read the transactions extract. It has no constraints, so IDs may be duplicated or null."""
        return self.read("bank_transactions")

    def payments(self) -> DataFrame:
        """Read the payments extract, with one row per payment between two accounts."""
        return self.read("bank_payments")

    def flags(self) -> DataFrame:
        """Read the fraud flags extract, with one row per flag raised by a rule or an analyst."""
        return self.read("fraud_flags")

    def changes(self) -> DataFrame:
        """Read the bronze log of decoded transaction change events."""
        return self.read("txn_changes")

    def messages(self) -> DataFrame:
        """Read the raw broker messages for all topics."""
        return self.read("change_messages")
