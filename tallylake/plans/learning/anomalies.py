"""Unsupervised anomaly scoring of transactions against their account history and peer group.

Each signal is a surprisal (negative log-likelihood) in nats, so the signals sum to a single score
and the largest one identifies the main reason for it.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.risk import is_after_hours, is_fraud_suspect
from tallylake.operators.frames import alias_columns
from tallylake.operators.joins import salted_join, join_null_safe
from tallylake.storage.scratch import Scratch, truncate_lineage

PEER_GROUP_COLUMNS = ("account_type", "txn_type", "category")
BEHAVIOR_FLAGS = ("abroad", "after_hours", "unknown_device")

# Pseudo-count of the prior: an account's own history gets equal weight at this many other transactions.
PRIOR_WEIGHT = 10
# Variance floor for log amounts, to avoid infinite surprisal when a group's amounts are all equal.
MIN_VARIANCE = 0.05

_FEATURE_NAMES = ("log_amount", "log_amount_squared", *BEHAVIOR_FLAGS)


def compute_anomaly_scores(staged_txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each staged transaction with its `anomaly_score`, component signals and `main_reason`.

    `is_fraud_suspect` holds the result of the static rules, so high scores they miss can be identified.
    Account statistics are leave-one-out; otherwise a transaction would lower its own score.
    """
    features = staged_txns.withColumns(_feature_columns())
    peer_stats, account_stats = _build_profiles(features, accounts)
    signals = {
        "amount_for_peers": _amount_surprisal(
            F.col("peer_log_amount"), F.col("peer_log_amount_squared")
        ),
        "amount_for_account": _amount_surprisal(
            _smoothed_account_mean("log_amount"),
            _smoothed_account_mean("log_amount_squared"),
        ),
        "rare_category": F.col("category_rarity"),
        **{
            name: F.when(
                F.col(name) == 1, -F.ln(_smoothed_account_mean(name))
            ).otherwise(0.0)
            for name in BEHAVIOR_FLAGS
        },
    }
    surprisals = {name: F.col(f"{name}_surprise") for name in signals}
    top_signal = F.greatest(
        *[
            F.struct(*alias_columns(nats=surprisal, name=F.lit(name)))
            for name, surprisal in surprisals.items()
        ]
    )
    return (
        join_null_safe(
            salted_join(features, account_stats, "account_id"),
            peer_stats,
            PEER_GROUP_COLUMNS,
            "inner",
        )
        .withColumns({f"{name}_surprise": signal for name, signal in signals.items()})
        .select(
            "transaction_id",
            "account_id",
            "txn_timestamp",
            "amount",
            *alias_columns(
                anomaly_score=reduce(add, surprisals.values()),
                main_reason=F.when(top_signal["nats"] > 0, top_signal["name"]),
                is_fraud_suspect=is_fraud_suspect(),
            ),
            *surprisals.values(),
        )
    )


def _feature_columns() -> dict[str, Column]:
    conditions = (
        F.col("is_international"),
        is_after_hours(F.col("txn_hour")),
        F.col("device_type") == "unknown",
    )
    flags = {
        name: cond.eqNullSafe(True).cast("int")
        for name, cond in zip(BEHAVIOR_FLAGS, conditions, strict=True)
    }
    return {
        **flags,
        "log_amount": F.ln("amount"),
        "log_amount_squared": F.ln("amount") ** 2,
    }


def _build_profiles(
    features: DataFrame, accounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute feature means per peer group and feature sums per account from a shared pre-aggregation."""
    partial_sums = (
        features.groupBy("account_id", "txn_type", "category")
        .agg(
            F.count("*").alias("count"),
            *[F.sum(name).alias(name) for name in _FEATURE_NAMES],
        )
        .join(accounts.select("account_id", "account_type"), "account_id", "left")
    )
    with Scratch(features.sparkSession) as scratch:
        partial_sums = scratch.save(partial_sums).rows
        peer_sums = scratch.save(
            partial_sums.groupBy(*PEER_GROUP_COLUMNS).agg(*_feature_sums())
        ).rows
        account_sums = partial_sums.groupBy("account_id", "account_type").agg(
            *_feature_sums("own_")
        )
        return truncate_lineage(_build_peer_profiles(peer_sums)), truncate_lineage(
            account_sums
        )


def _build_peer_profiles(peer_sums: DataFrame) -> DataFrame:
    """Compute each peer group's feature means, account-type priors and category rarity.

    Rarity is the category's surprisal in excess of the average for that account type and transaction type.
    """
    count = F.col("count")
    keys = ("account_type", "txn_type")
    priors = peer_sums.groupBy("account_type").agg(
        *[
            (F.sum(name) / F.sum(count)).alias(f"prior_{name}")
            for name in _FEATURE_NAMES
        ]
    )
    baselines = peer_sums.groupBy(*keys).agg(
        (F.sum(count * F.ln(count)) / F.sum(count)).alias("usual_log_count")
    )
    means = peer_sums.withColumns(
        {f"peer_{name}": F.col(name) / count for name in _FEATURE_NAMES}
    ).drop(*_FEATURE_NAMES)
    profiles = join_null_safe(
        join_null_safe(means, baselines, keys, "inner"), priors, keys[:1], "inner"
    )
    rarity = F.greatest(F.col("usual_log_count") - F.ln(count), F.lit(0.0))
    return profiles.withColumn("category_rarity", rarity)


def _feature_sums(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("count", *_FEATURE_NAMES)]


def _smoothed_account_mean(name: str) -> Column:
    """Return the account's leave-one-out mean, shrunk toward the account-type prior when history is sparse."""
    leave_one_out_sum = F.col(f"own_{name}") - F.col(name)
    return (leave_one_out_sum + PRIOR_WEIGHT * F.col(f"prior_{name}")) / (
        F.col("own_count") - 1 + PRIOR_WEIGHT
    )


def _amount_surprisal(mean: Column, mean_square: Column) -> Column:
    """Return the amount's upper-tail surprisal, assuming log amounts follow a logistic distribution."""
    scale = F.sqrt(3 * F.greatest(mean_square - mean**2, F.lit(MIN_VARIANCE))) / F.pi()
    return F.log1p(F.exp((F.col("log_amount") - mean) / scale))
