import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallylake.llm.packing import assemble_sequences
from tallylake.llm.queries import END_TOKEN_ID, PACKING_TOKENIZER
from tallylake.llm.tokenizer_files import broadcast_tokenizer, resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    split_words,
)
from tests.support.probes import list_data_files, failing

# The email address and the corrupted text are synthetic test data.
INJECTED_DOCS = [
    (100, generate_text(0, 200), "a"),
    (101, replace_random_words(generate_text(1, 200), 1, 1), "b"),
    (102, " | ".join(split_words(generate_text(102, 200))), "a"),
    (103, f"{generate_text(103, 200)} Write to someone@mail.example today.", "a"),
]
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 200), "ab"[doc_id % 2]) for doc_id in range(30)
]


def test_each_stage_transforms_input_and_run_applies_all_stages(spark, tmp_path):
    path = str(tmp_path / "documents.parquet")
    documents(spark, CLEAN_DOCS + INJECTED_DOCS).withColumn(
        "n_chars", F.length("text").cast("long")
    ).write.parquet(path)
    docs = input_df = spark.read.parquet(path)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        outputs[name] = docs = spark.read.parquet(str(tmp_path / name))
    id_counts = {
        name: Counter(doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id"))
        for name, result in outputs.items()
    }

    assert all(
        result.dtypes == input_df.dtypes for result in list(outputs.values())[:-1]
    )
    assert sorted(id_counts["quality_rules"]) == [*range(30), 100, 101, 103]
    assert (
        sorted(id_counts["near_dedup"]) == sorted(id_counts["pii"]) == [*range(30), 103]
    )
    redacted_rows = outputs["pii"].exceptAll(outputs["near_dedup"]).collect()
    assert [(row.text[-17:], row.n_chars - len(row.text)) for row in redacted_rows] == [
        ("to [EMAIL] today.", 0)
    ]
    assert id_counts["mixing"][0] == 2 and id_counts["mixing"][1] <= 1
    copy_counts_df = docs.groupBy("doc_id").agg(
        F.expr("sum(length) DIV max(doc_tokens) AS copies")
    )
    assert (
        dict(collect_sorted_rows(copy_counts_df, "doc_id", "copies"))
        == id_counts["mixing"]
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), *docs.columns
    ) == collect_sorted_rows(docs, *docs.columns)


@pytest.mark.parametrize(
    "name, distinct_ids",
    [
        ("quality_rules", 4),
        ("near_dedup", 11),
        ("pii", 11),
        ("mixing", 11),
        ("packing", 11),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, name, distinct_ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        len(
            {
                row.doc_id
                for row in stage(
                    spark, documents(spark, make_edge_case_rows()), ""
                ).collect()
            }
        )
        == distinct_ids
    )
    assert stage(spark, documents(spark, []), "").collect() == []


def test_training_sequences_are_reconstructed_from_stored_pieces(spark, tmp_path):
    corpus_pipeline.pack(spark, documents(spark, CLEAN_DOCS), "").write.parquet(
        str(tmp_path / "pieces")
    )
    pieces = spark.read.parquet(str(tmp_path / "pieces"))
    sequences = dict(
        collect_sorted_rows(assemble_sequences(pieces), "sequence_id", "ids")
    )
    tokens_by_doc = {}
    for piece in pieces.orderBy("start").collect():
        token_ids = np.frombuffer(sequences[piece.sequence_id], "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        assert zlib.crc32(token_ids.tobytes()) == piece.ids_crc32
        tokens_by_doc.setdefault(piece.doc_id, []).extend(token_ids.tolist())
    tokenizer = Tokenizer.from_str(
        broadcast_tokenizer(spark, resolve_tokenizer_path(PACKING_TOKENIZER)).value
    )
    assert tokens_by_doc == {
        row[0]: [*tokenizer.encode(row[1], add_special_tokens=False).ids, END_TOKEN_ID]
        for row in CLEAN_DOCS
    }


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    input_dir, other_input_dir, output_dir = (
        str(tmp_path / name) for name in ("data", "other", "output")
    )
    documents(spark, CLEAN_DOCS + INJECTED_DOCS).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        failing_stage = ("pii", lambda spark, docs, data_dir: failing(docs))
        patch.setattr(
            corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:2], failing_stage]
        )
        corpus_pipeline.run_pipeline(spark, input_dir, output_dir)
    completed_files = list_data_files(output_dir)
    assert {path.parent.name for path in completed_files} == {
        "quality_rules",
        "near_dedup",
    }

    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _: spark)
    corpus_pipeline.main(["--data", input_dir, "--output", output_dir])
    assert "near_dedup: 31 rows\npii: 31 rows\nmixing" in capsys.readouterr().out
    assert completed_files.items() < list_data_files(output_dir).items()

    documents(spark, CLEAN_DOCS).write.parquet(f"{other_input_dir}/documents.parquet")
    with pytest.raises(ValueError, match="not made from"):
        corpus_pipeline.run_pipeline(spark, other_input_dir, output_dir)
