import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tallylake.llm.mixing import MixConfig, mix_sources, plan_mix, weights_by_name
from tallylake.llm.queries import MIX_CONFIG, read_documents
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    read_sample_rows,
    split_words,
)
from tests.support.probes import get_physical_plan


def compute_expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: [3, 1, 2][i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, Fraction(3, 2) * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in weights
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


@pytest.fixture(scope="module")
def rows(medium_dir):
    sources = [None, "", "Z", "é", "\uffff", "😀"]
    edge_case_rows = [
        (*row, sources[i % 6]) for i, row in enumerate(make_edge_case_rows())
    ]
    skewed_rows = [
        (10_000 + i, "the same five short words", "hot") for i in range(3_000)
    ]
    return (
        read_sample_rows(medium_dir, "source")
        + edge_case_rows
        + skewed_rows
        + [(-1, None, "wordless")]
    )


def test_each_source_is_within_one_document_of_target_size(spark, rows):
    plan_df = plan_mix(documents(spark, rows), MIX_CONFIG)
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    assert collect_sorted_rows(plan_df, "doc_id", "size") == sort_rows(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
        source_sizes[row.source] += row.size

    for source, target in compute_expected_targets(source_sizes).items():
        source_rows, sampling_rate = rows_by_source[source], target / (
            source_sizes[source] or 1
        )
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark, rows):
    docs_df = documents(spark, rows[::-1], partitions=5)
    expected_counts = Counter()
    for row in plan_mix(documents(spark, rows), MIX_CONFIG).collect():
        expected_counts[row.doc_id, row.source, "extra", "extra"] += row.copies
    mixed_df = mix_sources(docs_df, MIX_CONFIG)
    assert mixed_df.dtypes == docs_df.dtypes
    assert (
        Counter(collect_sorted_rows(mixed_df, "doc_id", "source", "draw", "size"))
        == expected_counts
    )


def test_sample_varies_by_seed_and_excludes_unlisted_sources(spark):
    docs_df = documents(spark, [(i, "two words", "ab"[i % 2]) for i in range(400)])
    configs = [
        MixConfig(weights_by_name({"a": 1}), total_share=0.25, seed=seed)
        for seed in (1, 2)
    ]
    first, second = (
        collect_sorted_rows(mix_sources(docs_df, config), "source", "doc_id")
        for config in configs
    )
    assert (
        [source for source, _ in first]
        == [source for source, _ in second]
        == ["a"] * 100
    )
    assert first != second


def test_rows_are_shuffled_once(configured, small_dir):
    docs_df = read_documents(
        configured({"spark.sql.autoBroadcastJoinThreshold": -1}), small_dir
    )
    assert (
        len(
            re.findall(
                r"Exchange\nInput.*text#",
                get_physical_plan(mix_sources(docs_df, MIX_CONFIG)),
            )
        )
        == 1
    )


def test_empty_input_produces_empty_mix(spark):
    assert (
        plan_mix(documents(spark, []), MIX_CONFIG).count()
        == mix_sources(documents(spark, []), MIX_CONFIG).count()
        == 0
    )
