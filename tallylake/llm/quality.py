"""Quality filtering by weak supervision.

Rules vote for or against a document, or abstain. No labels are needed: expectation-maximisation
estimates each rule's accuracy from the agreement between rules (Dawid and Skene, 1979; Ratner et al., "Data
Programming", 2016). A document is then scored by its posterior probability of being good, so one incorrect
rule can be outvoted, whereas a filter that requires all rules to pass would drop the document.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.batches import flatten_lists
from tallylake.llm.signals import compute_text_signals
from tallylake.llm.steps import (
    checkpoint_result,
    unique_column_name,
    use_small_batches,
    text_or_empty,
)

# Limits the vote combinations whose counts are collected to the driver to 3 ** MAX_RULES.
MAX_RULES = 12

# Prior accuracy of a rule on good and on bad documents, and the prior's strength as a pseudo-count
# of votes. Each rule checks for a single defect, so it misses many bad documents.
PRIOR_ACCURACY = np.array([[0.95], [0.5]])
PRIOR_VOTES = 20
# Accuracies are clipped so that any rule can be outvoted.
ACCURACY_LIMITS = (0.01, 0.99)


class QualityRule(NamedTuple):
    """A labelling function on the ratio of two signals: votes good within `good` and bad outside `tolerated`."""

    name: str
    count: str
    per: str
    good: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self, signals: Column) -> Column:
        """Return 1 for good, -1 for bad or 0 to abstain. Abstains when the ratio is undefined."""
        ratio = F.try_divide(signals[self.count], signals[self.per])
        return (
            F.when(ratio.between(*self.good), 1)
            .when(~ratio.between(*self.tolerated), -1)
            .otherwise(0)
        )


class RuleAccuracy(NamedTuple):
    """A rule's accuracy on good and on bad documents, excluding abstentions."""

    on_good: float
    on_bad: float

    def evidence(self, vote: Column) -> Column:
        """Return the vote's contribution to the log odds that a document is good."""
        weights = [
            log((1 - self.on_good) / self.on_bad),
            0.0,
            log(self.on_good / (1 - self.on_bad)),
        ]
        return F.lit(weights)[vote + 1]


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", good=(0, 0.02), tolerated=(0, 0.1)),
    QualityRule(
        "plain_words", "n_plain_words", "n_words", good=(0.88, 1), tolerated=(0.7, 1)
    ),
    QualityRule(
        "function_words",
        "n_short_words",
        "n_words",
        good=(0.15, 0.65),
        tolerated=(0.08, 0.85),
    ),
    QualityRule(
        "sentences",
        "n_sentence_ends",
        "n_words",
        good=(0.03, 0.25),
        tolerated=(0.01, 0.5),
    ),
    QualityRule(
        "finished_lines",
        "n_finished_lines",
        "n_lines",
        good=(0.95, 1),
        tolerated=(0.3, 1),
    ),
    QualityRule(
        "word_length", "word_chars", "n_words", good=(3.5, 7), tolerated=(3, 10)
    ),
    QualityRule(
        "letters", "n_letter_words", "n_words", good=(0.9, 1), tolerated=(0.8, 1)
    ),
    QualityRule(
        "capitals", "n_capital_words", "n_words", good=(0, 0.1), tolerated=(0, 0.4)
    ),
    QualityRule(
        "top_word", "n_top_word", "n_words", good=(0, 0.15), tolerated=(0, 0.25)
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines", "n_lines", good=(0, 0.1), tolerated=(0, 0.3)
    ),
    QualityRule(
        "repeated_words", "n_repeat_words", "n_words", good=(0, 0.1), tolerated=(0, 0.3)
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and the accuracy of each rule. Abstentions contribute no evidence."""

    good_share: float
    accuracies: Mapping[QualityRule, RuleAccuracy]

    def probability(self, signals: Column) -> Column:
        """Return the posterior probability that a document with these signals is good."""
        evidence = [
            accuracy.evidence(rule.vote(signals))
            for rule, accuracy in self.accuracies.items()
        ]
        return 1 / (1 + F.exp(-sum(evidence, F.lit(_log_odds(self.good_share)))))

    def to_json(self) -> str:
        """Serialise the rules and fitted parameters to human-readable JSON that `from_json` can load."""
        rules = [
            rule._asdict() | accuracy._asdict()
            for rule, accuracy in self.accuracies.items()
        ]
        return json.dumps({"good_share": self.good_share, "rules": rules}, indent=2)

    @classmethod
    def from_json(cls, text: str) -> "LabelModel":
        """Load a model serialised by `to_json`."""
        payload, accuracies = json.loads(text), {}
        for entry in payload["rules"]:
            rule = QualityRule(
                entry["name"],
                entry["count"],
                entry["per"],
                tuple(entry["good"]),
                tuple(entry["tolerated"]),
            )
            accuracies[rule] = RuleAccuracy(entry["on_good"], entry["on_bad"])
        return cls(payload["good_share"], accuracies)


@dataclass(frozen=True)
class QualityCriteria:
    """The rules and thresholds that decide whether a document is kept."""

    rules: Sequence[QualityRule] = RULES
    min_probability: float = 0.5
    min_words: int = 50
    max_repeated_percent: int = 50

    def base_failed(self, signals: Column) -> Column:
        """Return whether a text is too short or too repetitive, regardless of the rules' votes."""
        n_words = signals["n_words"]
        n_repeated = signals["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeated_percent * n_words
        )

    def keeps(self, signals: Column, model: LabelModel) -> Column:
        """Return whether a text passes the base check and meets `min_probability`."""
        return ~self.base_failed(signals) & (
            model.probability(signals) >= self.min_probability
        )


def score_quality(
    docs: DataFrame, criteria: QualityCriteria = QualityCriteria()
) -> DataFrame:
    """Fit the label model on all documents and score each one.

    Returns one row per input row: `doc_id`, the signals, `base_failed`, `kept`,
    `quality_probability` and the `votes` in rule order.

    A null or blank text has no words, so every rule abstains and it fails the base check. Long texts are
    not truncated. Duplicate rows each count towards the fit and get the same score. The probability
    threshold is inclusive. Null ids are passed through, other columns are ignored, and empty input gives
    an empty result.
    """
    use_small_batches(docs.sparkSession)
    signals_df = checkpoint_result(
        docs.select("doc_id", compute_text_signals(text_or_empty()).alias("signals"))
    )
    signals = F.col("signals")
    model = fit_label_model(signals_df, criteria.rules)
    return signals_df.select(
        "doc_id",
        "signals.*",
        criteria.base_failed(signals).alias("base_failed"),
        criteria.keeps(signals, model).alias("kept"),
        model.probability(signals).alias("quality_probability"),
        _compute_votes(signals, criteria.rules),
    )


def filter_by_quality(
    docs: DataFrame,
    criteria: QualityCriteria = QualityCriteria(),
    model: LabelModel | None = None,
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, with all their columns.

    Scans the input twice and shuffles no text. If a `model` from `train_label_model` is given, its rules
    are applied without refitting. The input is then scanned once and may be a stream, and a small or
    skewed batch is scored with the parameters learned from the whole corpus.
    """
    use_small_batches(docs.sparkSession)
    model = model or train_label_model(docs, criteria.rules)
    signals_col = unique_column_name(docs, "signals")
    return (
        docs.withColumn(signals_col, compute_text_signals(text_or_empty()))
        .filter(criteria.keeps(F.col(signals_col), model))
        .drop(signals_col)
    )


def train_label_model(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Fit the label model to the votes on all documents. Empty input gives a model with the priors."""
    use_small_batches(docs.sparkSession)
    return fit_label_model(
        docs.select(compute_text_signals(text_or_empty()).alias("signals")), rules
    )


def fit_label_model(
    signals_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Fit the label model to the `signals` column, using Spark to count documents per vote combination."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    vote_counts = (
        signals_df.groupBy(_compute_votes(F.col("signals"), rules)).count().toArrow()
    )
    votes = (
        flatten_lists(vote_counts["votes"].combine_chunks())[0]
        .to_numpy()
        .reshape(-1, len(rules))
    )
    order = np.lexsort(votes.T)
    good_share, accuracies = estimate_accuracies(
        votes[order], vote_counts["count"].to_numpy()[order]
    )
    return LabelModel(
        good_share, dict(zip(rules, map(RuleAccuracy._make, accuracies.T.tolist())))
    )


def estimate_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    max_iterations: int = 500,
    tolerance: float = 1e-9,
) -> tuple[float, np.ndarray]:
    """Run expectation-maximisation over rows of votes, weighted by their document `counts`.

    Returns the fraction of good documents and a two-row array of rule accuracies on good and on bad documents.
    """
    positive_votes = (votes > 0).astype(float)
    negative_votes = (votes < 0).astype(float)
    good_share = 0.5
    accuracies = np.tile(PRIOR_ACCURACY, votes.shape[1])
    for _ in range(max_iterations):
        on_good, on_bad = previous = accuracies
        evidence = positive_votes @ np.log(
            on_good / (1 - on_bad)
        ) + negative_votes @ np.log((1 - on_good) / on_bad)
        good_counts = counts / (1 + np.exp(-_log_odds(good_share) - evidence))
        bad_counts = counts - good_counts

        good_share = float((good_counts.sum() + 1) / (counts.sum() + 2))
        n_correct = np.array(
            [good_counts @ positive_votes, bad_counts @ negative_votes]
        )
        n_votes = np.array([good_counts, bad_counts]) @ (
            positive_votes + negative_votes
        )
        accuracies = np.clip(
            (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (n_votes + PRIOR_VOTES),
            *ACCURACY_LIMITS,
        )
        # A rule may be uninformative, but never worse than chance, which would invert its votes.
        accuracies[1] = np.maximum(accuracies[1], 1 - accuracies[0])
        if np.abs(accuracies - previous).max() < tolerance:
            break
    return good_share, accuracies


def _compute_votes(signals: Column, rules: Sequence[QualityRule]) -> Column:
    return F.array(*[rule.vote(signals) for rule in rules]).alias("votes")


def _log_odds(probability: float) -> float:
    return log(probability / (1 - probability))
