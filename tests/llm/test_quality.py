import re
from collections import Counter

import numpy as np
import pytest

from tallylake.llm.quality import (
    RULES,
    LabelModel,
    estimate_accuracies,
    score_quality,
    filter_by_quality,
    train_label_model,
)
from tallylake.llm.queries import quality_verdicts
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_brute_force(spark, small_dir):
    rows = (
        read_sample_rows(small_dir)
        + make_edge_case_rows()
        + [(20, "a\n \n \na\na \n\na b a b a")]
    )
    assert collect_sorted_rows(
        score_quality(documents(spark, rows)), *BASE_COLUMNS
    ) == sort_rows(expected_base_metrics(*row) for row in rows)


def test_estimates_accuracies_from_unlabeled_votes():
    rng = np.random.default_rng(0)
    accuracies = np.array([[0.98, 0.95, 0.9, 0.8, 0.6], [0.5, 0.9, 0.7, 0.85, 0.55]])
    is_bad = rng.random((100_000, 1)) < 0.3
    is_correct = rng.random((len(is_bad), 5)) < np.where(
        is_bad, accuracies[1], accuracies[0]
    )
    votes = np.where(is_correct != is_bad, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    good_prior, estimated = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert good_prior == pytest.approx(0.7, abs=0.02)
    assert estimated == pytest.approx(accuracies, abs=0.02)


def test_verdicts_match_held_out_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scored_df = (
        quality_verdicts(spark, medium_dir)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    counts = Counter(collect_sorted_rows(scored_df, "quality", "kept"))
    assert counts[1, True] >= 0.99 * (counts[1, True] + counts[1, False])
    assert counts[0, False] >= 0.95 * (counts[0, True] + counts[0, False]) > 0


def test_rejection_requires_multiple_negative_votes(spark):
    repeated_lines_text = (
        generate_text(100, 200).replace("\n", " ") + "\nAgain.\nAgain.\nAgain."
    )
    # Synthetic test text, deliberately corrupted.
    corrupted_text = " ".join(
        f"{word}###" for word in split_words(generate_text(101, 200))
    )
    rows = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(40)] + [
        (100, repeated_lines_text),
        (101, corrupted_text),
    ]
    scored_by_id = {
        row["doc_id"]: row for row in score_quality(documents(spark, rows)).collect()
    }

    assert [
        rule.name for rule, vote in zip(RULES, scored_by_id[100]["votes"]) if vote < 0
    ] == ["repeated_lines"]
    assert [doc_id for doc_id, row in scored_by_id.items() if not row["kept"]] == [101]
    assert not scored_by_id[101]["base_failed"]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_filter_matches_scoring_and_preserves_columns(spark, rows):
    docs = documents(spark, rows)
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        score_quality(docs).filter("kept"), "doc_id"
    )


def test_streaming_filter_with_deserialized_model_matches_batch(
    spark, small_dir, tmp_path
):
    docs = documents(spark, read_sample_rows(small_dir))
    source = str(tmp_path / "in")
    target = str(tmp_path / "out")
    docs.write.parquet(source)
    trained_model = train_label_model(docs)
    model = LabelModel.from_json(trained_model.to_json())
    assert model == trained_model

    stream_df = (
        spark.readStream.schema(docs.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(source)
    )
    writer = filter_by_quality(stream_df, model=model).writeStream.trigger(
        availableNow=True
    )
    assert writer.start(
        target, "parquet", checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination(120)
    assert collect_sorted_rows(
        spark.read.parquet(target), "doc_id"
    ) == collect_sorted_rows(filter_by_quality(docs), "doc_id")
