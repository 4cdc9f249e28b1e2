import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallylake.crosscheck import build_sql
from tallylake.llm import __main__ as command
from tallylake.llm import queries
from tests.llm.corpora import collect_sorted_rows
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("name", ["nearest_vectors", "repeated_passage_removal"])
def test_cli_output_matches_reference_sql(
    spark, medium_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(command, "build_session", lambda _: spark)
    command.main([name, "--data", medium_dir, "--output", str(tmp_path / "result")])
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            pq.read_table(tmp_path / "result"),
            connection.sql(build_sql(name)).to_arrow_table(),
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.language_model_scores,
        queries.document_token_counts,
        queries.packed_pieces,
    ],
)
def test_invalid_utf8_is_decoded_as_replacement_character(spark, tmp_path, query):
    def run_query(dir_name, text_bytes):
        (tmp_path / dir_name).mkdir()
        table = pa.table(
            {"doc_id": [2], "text": pa.array([text_bytes]).view(pa.string())}
        )
        pq.write_table(table, tmp_path / dir_name / "documents.parquet")
        return collect_sorted_rows(query(spark, str(tmp_path / dir_name)), "*")

    # Synthetic test text, deliberately corrupted.
    assert run_query("broken", b"cut \xff off") == run_query(
        "mended", "cut \N{REPLACEMENT CHARACTER} off".encode()
    )
