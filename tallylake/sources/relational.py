"""JDBC table access. The database's JDBC driver must be on Spark's classpath."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import to_utc_ntz


@dataclass(frozen=True)
class RelationalTable:
    """A JDBC table, with its connection details and concurrent connection limit."""

    url: str
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(self, spark: SparkSession, key: str) -> DataFrame:
        """Read the table in parallel, range-partitioned on a numeric key, and cast to the lake's types."""
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        bounds_query = (
            f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {self.name}) bounds"
        )
        min_key, max_key = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        df = spark.read.jdbc(
            self.url,
            self.name,
            key,
            min_key or 0,
            max_key or 0,
            self.connections,
            properties=properties,
        )
        return cast_to_lake_types(df)

    def load(self, df: DataFrame) -> None:
        """Append rows from the executors, creating the table if it does not exist."""
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, self.name, "append", dict(self.properties))

    def execute(self, spark: SparkSession, statements: Sequence[str]) -> None:
        """Execute SQL statements against the table's database in a single transaction."""
        java = spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


# A JDBC table or the path of a file-based table.
Location = RelationalTable | str


def cast_to_lake_types(df: DataFrame) -> DataFrame:
    """Cast `int` columns to `bigint` and `timestamp` columns to `timestamp_ntz` in UTC."""
    int_casts = {
        name: F.col(name).cast("bigint")
        for name, sql_type in df.dtypes
        if sql_type == "int"
    }
    timestamp_casts = {
        name: to_utc_ntz(F.col(name))
        for name, sql_type in df.dtypes
        if sql_type == "timestamp"
    }
    return df.withColumns(int_casts | timestamp_casts)
