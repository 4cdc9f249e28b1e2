import random
from itertools import combinations

import numpy as np
import pytest

from tallylake.llm import near_dedup
from tallylake.llm.arrays import lengths_to_offsets
from tallylake.llm.minhash import super_minhash
from tallylake.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from tallylake.llm.steps import CheckpointStore
from tallylake.llm.union_find import find_roots
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
)


def get_shingles(text):
    words = split_lowercase_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def check_near_dedup(spark, rows):
    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 175 * len(x & y) >= 75 * (len(x) + len(y))
    ]
    roots = find_connected_components([doc_id for doc_id, _ in rows], edges)
    expected = sort_rows(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    )
    result_df = group_near_duplicates(documents(spark, rows))
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )
    return roots


def test_sample_and_edge_case_documents_match_brute_force(spark, small_dir):
    sample_rows = [(100 + doc_id, text) for doc_id, text in read_sample_rows(small_dir)]
    check_near_dedup(
        spark,
        sample_rows
        + make_edge_case_rows()
        + [
            (20, "ONE"),
            (21, "É"),
            (22, "é"),
            (23, generate_text(71, 60)),
            (24, generate_text(8, 70)),
        ],
    )


def test_empty_input_produces_no_groups(spark):
    check_near_dedup(spark, [])


def test_similarity_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(start, end):
        return " ".join(f"w{i}" for i in range(start, end))

    rows = [
        (1, make_text(0, 104)),
        (2, make_text(0, 79)),
        (3, make_text(200, 304)),
        (4, make_text(200, 278)),
    ]
    roots = check_near_dedup(
        spark,
        rows
        + [
            (50 - step, make_text(500 + 10 * step, 604 + 10 * step))
            for step in range(30)
        ],
    )
    assert (roots[2], roots[4], roots[50]) == (1, 4, 21)


def test_finds_duplicate_pairs_between_non_leader_documents(spark):
    rng = random.Random(5)
    base_text = generate_text("base", 150)
    rows = [
        (doc_id, replace_random_words(base_text, doc_id, rng.randint(2, 6)))
        for doc_id in range(150)
    ]
    check_near_dedup(
        spark,
        rows
        + [
            (500 + doc_id, replace_random_words(text, 500 + doc_id, 2))
            for doc_id, text in rows[::3]
        ],
    )


def test_batched_verification_of_skewed_leader_matches_brute_force(
    configured, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_PAIRS_PER_LOT", 3)
    spark = configured(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 4}
    )
    check_near_dedup(
        spark,
        [
            (i, replace_random_words(generate_text("base", 150), i, i % 7))
            for i in range(60)
        ],
    )


def test_large_groups_and_shared_boilerplate_require_few_verifications(
    spark, monkeypatch
):
    verified_counts = []
    original_verify = near_dedup._CandidateLinker._verify

    def verify_spy(linker, pairs_df):
        verified_df = original_verify(linker, pairs_df)
        verified_counts.append(verified_df.count())
        return verified_df

    monkeypatch.setattr(near_dedup._CandidateLinker, "_verify", verify_spy)
    near_duplicates = [
        (i, replace_random_words(generate_text("base", 300), i, 2)) for i in range(400)
    ]
    check_near_dedup(
        spark,
        near_duplicates
        + [
            (400 + i, f"{generate_text('notice', 100)} {generate_text(i, 40)}")
            for i in range(400)
        ],
    )
    assert sum(verified_counts) < 20 * 800


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, make_edge_case_rows() + [(20, "ONE")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == sort_rows(
        zip([1, 2, 3, 4, 5, 6, 7, None, None, -9, 10, 2**62])
    )


def test_super_minhash_early_exit_matches_minimum_of_element_signatures():
    elements = np.random.default_rng(6).integers(0, 2**64, 300, np.uint64)
    element_signatures = super_minhash(elements, np.arange(301), 32)
    assert (np.sort(element_signatures >> 48) == np.arange(32)).all()
    assert (
        super_minhash(elements, lengths_to_offsets([0, 300]), 32)[1]
        == element_signatures.min(axis=0)
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    elements = np.random.default_rng(7).integers(0, 2**64, (2_000, 40), np.uint64)
    offsets = np.arange(2_001) * 30
    signatures_a, signatures_b = (
        super_minhash(subset.ravel(), offsets, 64)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (signatures_a == signatures_b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 64


def test_union_find_merges_components_across_partitions(configured):
    spark = configured(
        {
            "spark.sql.shuffle.partitions": 5,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng = random.Random(8)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(rng.randrange(200, 700), rng.randrange(200, 700)) for _ in range(300)],
    ]
    expected = [
        (node, root)
        for node, root in find_connected_components(range(700), edges).items()
        if node != root
    ]
    with CheckpointStore(spark) as checkpoints:
        roots_df = find_roots(
            spark.createDataFrame(edges, "a long, b long").repartition(5), checkpoints
        )
        assert collect_sorted_rows(roots_df, "node", "root") == sort_rows(expected)
