import random
import tracemalloc
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash

from tallylake.llm.language_model import (
    NUM_SUFFIX_BUCKETS,
    ClassModel,
    score_texts,
    train_class_model,
)
from tallylake.llm.queries import language_model_scores
from tallylake.llm.word_classes import Clustering, _Tally, exchange_word_classes
from tests.llm.corpora import (
    documents,
    split_lowercase_words,
    make_edge_case_rows,
    collect_sorted_rows,
    read_sample_rows,
)

END_TOKEN = None


def tokenize(text):
    return [*split_lowercase_words(text), END_TOKEN]


def expected_unigram_stats(text, token_counts):
    tokens = tokenize(text)
    smoothed_total = token_counts.total() + 0.5 * (len(token_counts) + 1)
    score = sum(log10((token_counts[token] + 0.5) / smoothed_total) for token in tokens)
    return (
        len(tokens),
        sum(token in token_counts for token in tokens),
        pytest.approx(score),
    )


def make_class_lookup(model):
    word_to_class = dict(collect_sorted_rows(model.vocabulary, "word", "class"))

    def get_class(token):
        if token is END_TOKEN:
            return 0
        return word_to_class.get(
            token,
            model.pool_classes[
                xxhash.xxh3_64_intdigest(token[-3:].encode()) % NUM_SUFFIX_BUCKETS
            ],
        )

    return get_class


def test_query_counts_are_exact_and_model_beats_unigram_baseline_on_holdout(
    spark, medium_dir
):
    texts = dict(read_sample_rows(medium_dir))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    token_counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    scored_rows = language_model_scores(spark, medium_dir).collect()

    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        assert (row.n_tokens, row.n_known, row.base_score) == expected_unigram_stats(
            texts[row.doc_id], token_counts
        )
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            token_counts.total(),
        )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_edge_case_scores_match_class_formula_with_partial_vocabulary_broadcast(spark):
    rows, n_classes = make_edge_case_rows(), 6
    model = train_class_model(documents(spark, rows[3:]), n_classes, broadcast_words=30)
    get_class = make_class_lookup(model)
    token_counts = Counter(token for _, text in rows[3:] for token in tokenize(text))
    class_sequences = [[0, *map(get_class, tokenize(text))] for _, text in rows[3:]]
    transition_counts = Counter(
        pair for seq in class_sequences for pair in zip(seq, seq[1:])
    )
    class_counts = Counter(class_id for seq in class_sequences for class_id in seq[1:])
    class_vocab_sizes = Counter(map(get_class, token_counts.keys() - {END_TOKEN}))

    def expected_log_probability(text):
        log_prob, prev_class = 0, 0
        for token in tokenize(text):
            class_id = get_class(token)
            log_prob += log10(
                (transition_counts[prev_class, class_id] + 0.5)
                / (class_counts[prev_class] + 0.5 * n_classes)
            )
            log_prob += log10(
                (token_counts[token] + 0.5)
                / (class_counts[class_id] + 0.5 * (class_vocab_sizes[class_id] + 1))
            )
            prev_class = class_id
        return pytest.approx(log_prob)

    rows.append((30, "Words NEVER seen"))
    scored_rows = collect_sorted_rows(
        score_texts(documents(spark, rows), model),
        "doc_id",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    for doc_id, text in rows:
        scored_rows.remove(
            (
                doc_id,
                *expected_unigram_stats(text, token_counts),
                expected_log_probability(text),
            )
        )
    assert not scored_rows


def test_exchange_clustering_separates_parts_of_speech(spark):
    parts_of_speech = [
        ["the", "a"],
        ["cat", "dog", "owl", "fox"],
        ["sees", "bites", "hears"],
    ]
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choice(words) for words in parts_of_speech * 4))
        for doc_id in range(200)
    ]
    get_class = make_class_lookup(
        train_class_model(documents(spark, rows), n_classes=5)
    )
    assert sorted(
        sorted({get_class(word) for word in words}) for words in parts_of_speech
    ) == [[1, 2], [3], [4]]


def test_words_with_five_occurrences_are_clustered_by_context(spark):
    # The words span multiple shards and share a suffix, so only context distinguishes nouns from verbs.
    nouns, verbs = ([f"{prefix}{i}ing" for i in range(5_000)] for prefix in "nv")
    texts = [f"the {noun} ends" for noun in nouns] + [
        f"keep {verb} now" for verb in verbs
    ]
    model = train_class_model(
        documents(spark, list(enumerate(texts * 5))), 10, broadcast_words=10
    )
    assert model.n_clustered == 10_004
    get_class = make_class_lookup(model)
    assert set(map(get_class, nouns)).isdisjoint(map(get_class, verbs))

    class_sequence = [
        0,
        *(get_class(token) for text in texts * 5 for token in tokenize(text)),
    ]
    assert {pair: n for pair, n in np.ndenumerate(model.transitions) if n} == Counter(
        zip(class_sequence, class_sequence[1:])
    )
    eval_df = documents(spark, [(1, "the n7ing ends"), (2, "the v7ing ends")])
    scores = dict(collect_sorted_rows(score_texts(eval_df, model), "doc_id", "score"))
    assert scores[1] > scores[2] + 3


def test_exchange_assigns_word_to_best_fitting_class():
    rng = np.random.default_rng(4)
    token_ids = np.concatenate([[0], rng.integers(0, 9, 300), [0]])
    bigrams = np.zeros((9, 9))
    np.add.at(bigrams, (token_ids[:-1], token_ids[1:]), 1)
    classes = np.append(0, rng.integers(1, 4, 8))

    def build_clustering(word, class_id):
        membership = np.eye(4)[np.where(np.arange(9) == word, class_id, classes)]
        return Clustering(classes, membership.T @ bigrams @ membership)

    for word in range(1, 9):
        other_membership = np.eye(4)[classes] * (np.arange(9) != word)[:, None]
        contexts = np.array(
            [[bigrams[word] @ other_membership, bigrams[:, word] @ other_membership]]
        )
        transition_counts = build_clustering(word, classes[word]).transitions
        [assigned_class] = exchange_word_classes(
            contexts, bigrams[[word], word], classes[[word]], transition_counts
        )
        assert assigned_class == max(
            range(1, 4), key=lambda class_id: build_clustering(word, class_id).fit()
        )


def test_model_trained_on_empty_input_treats_all_tokens_as_unknown(spark):
    model = train_class_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).count() == 0
    [row] = score_texts(documents(spark, [(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert row.score < 0


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_save_and_load_preserves_scores(spark, tmp_path, rows):
    model = train_class_model(
        documents(spark, rows), 6, max_passes=1, broadcast_words=30
    )
    model.save(str(tmp_path / "model"))
    loaded_model = ClassModel.load(spark, str(tmp_path / "model"))
    docs_df = documents(spark, make_edge_case_rows()[:6])
    expected = [
        pytest.approx(row)
        for row in collect_sorted_rows(score_texts(docs_df, model), "*")
    ]
    assert collect_sorted_rows(score_texts(docs_df, loaded_model), "*") == expected


@pytest.mark.parametrize(
    "keys", [[], [5, 0, 5], [2**59, 3, 2**59], [2**60, 3, 2**60], [2**63 - 1, 0, 0]]
)
def test_sums_counts_per_key_regardless_of_key_magnitude(keys):
    key_counts = _Tally.of(np.array(keys, np.int64), np.full(len(keys), 7))
    assert list(zip(*key_counts)) == sorted(Counter(keys * 7).items())


def test_batched_exchange_bounds_memory_and_matches_unbatched_result(monkeypatch):
    rng = np.random.default_rng(5)
    contexts = rng.poisson(0.1, (8_000, 2, 64)).astype(float)
    self_loops = rng.poisson(0.1, 8_000)
    shard = (
        contexts,
        self_loops,
        rng.integers(1, 64, 8_000),
        rng.integers(1_000, 9_000, (64, 64)),
    )
    tracemalloc.start()
    assigned_classes = exchange_word_classes(*shard)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * 2**20

    monkeypatch.setattr("tallylake.llm.word_classes._BLOCKS_AT_ONCE", 8_000)
    assert assigned_classes.tolist() == exchange_word_classes(*shard).tolist()
