import duckdb
import pytest

from tallylake.sources.relational import RelationalTable
from tallylake.storage.serving import publish, read_published, build_sync_statements
from tallylake.storage.table import TableSpec
from tests.support.compare import to_sorted_tuples
from tests.support.probes import failing
from tests.support.rows import frame

SERVING_TABLE = TableSpec("served", {"id": "bigint", "score": "double"}, keys=("id",))
ROWS_BEFORE = [(1, 0.1), (2, 0.2), (3, None), (4, 0.4)]
ROWS_AFTER = [(1, 0.1), (2, None), (3, 1 / 3), (5, 0.5)]


def test_failed_publish_to_folder_preserves_data_and_can_be_retried(spark, tmp_path):
    target = str(tmp_path / "served")
    updated_df = frame(spark, SERVING_TABLE.columns, ROWS_AFTER)
    publish(frame(spark, SERVING_TABLE.columns, ROWS_BEFORE), SERVING_TABLE, target)
    with pytest.raises(Exception, match="made to fail"):
        publish(failing(updated_df), SERVING_TABLE, target)
    assert to_sorted_tuples(read_published(spark, SERVING_TABLE, target)) == ROWS_BEFORE

    publish(updated_df, SERVING_TABLE, target)
    assert to_sorted_tuples(read_published(spark, SERVING_TABLE, target)) == ROWS_AFTER
    assert (
        duckdb.sql(f"FROM '{target}/**/*.parquet' ORDER BY id").fetchall() == ROWS_AFTER
    )


def test_publish_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="something other than an earlier publication"):
        publish(
            frame(spark, SERVING_TABLE.columns, ROWS_AFTER),
            SERVING_TABLE,
            str(tmp_path),
        )


def test_sync_statements_update_target_despite_duplicate_staged_rows():
    with duckdb.connect() as connection:
        for name, rows in (("profiles", ROWS_BEFORE), ("incoming", ROWS_AFTER * 2)):
            connection.execute(f"CREATE TABLE {name} (id BIGINT, score DOUBLE)")
            connection.executemany(f"INSERT INTO {name} VALUES (?, ?)", rows)
        for statement in build_sync_statements(
            "profiles", "incoming", SERVING_TABLE.keys, list(SERVING_TABLE.columns)
        ):
            connection.execute(statement)
        assert (
            connection.sql("SELECT * FROM profiles ORDER BY id").fetchall()
            == ROWS_AFTER
        )


def test_failed_load_drops_staging_table_and_leaves_target_unchanged(
    spark, monkeypatch
):
    loaded_tables, executed_sql = [], []

    def fake_load(table, df):
        loaded_tables.append(table.name)
        df.collect()

    monkeypatch.setattr(RelationalTable, "load", fake_load)
    monkeypatch.setattr(
        RelationalTable,
        "execute",
        lambda _, __, statements: executed_sql.extend(statements),
    )
    failing_df = failing(frame(spark, SERVING_TABLE.columns, ROWS_AFTER))
    with pytest.raises(Exception, match="made to fail"):
        publish(failing_df, SERVING_TABLE, RelationalTable("jdbc:none", "profiles"))

    target_table, staging_table = loaded_tables
    assert target_table == "profiles" != staging_table
    assert executed_sql == [f"DROP TABLE IF EXISTS {staging_table}"]
