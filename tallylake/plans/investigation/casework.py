"""Investigation reports for analysts: flag review queue, structuring detection and account rings."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.numbers import sum_amounts, coalesce_to_zero
from tallylake.functions.risk import is_large
from tallylake.operators.frames import alias_columns
from tallylake.operators.graphs import connected_components
from tallylake.operators.joins import KeySet, join_aggregated
from tallylake.plans.models.staging import (
    FIRST_VERSION,
    filter_timestamped_transactions,
)
from tallylake.schemas import MONEY_TOTAL
from tallylake.settings import THRESHOLDS, Thresholds

GATEWAY_ACCOUNT_THRESHOLD = 10
# Minimum fraction of a limit at which an amount counts as just under that limit.
NEAR_LIMIT_RATIO = Decimal("0.8")


def build_review_queue(
    flags: DataFrame, transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate unreviewed flags per account. `exposure` sums the flagged amounts, once per transaction."""
    open_flags = flags.filter("reviewed IS NOT TRUE")
    flag_aggs = alias_columns(
        max_risk_score=F.max("max_risk_score"), oldest_flag_at=F.min("oldest_flag_at")
    )
    per_transaction = (
        open_flags.withColumnsRenamed(
            {"risk_score": "max_risk_score", "created_at": "oldest_flag_at"}
        )
        .groupBy("account_id", "transaction_id")
        .agg(F.count("*").alias("open_flags"), *flag_aggs)
    )
    amounts = (
        KeySet(open_flags.select("transaction_id").dropna())
        .keep(transactions.filter("amount > 0"))
        .groupBy("transaction_id")
        .agg(F.max("amount").alias("amount"))
    )
    queue = (
        join_aggregated(per_transaction, amounts, "transaction_id")
        .groupBy("account_id")
        .agg(
            *alias_columns(
                open_flags=F.sum("open_flags"),
                flagged_transactions=F.count("transaction_id"),
            ),
            *flag_aggs,
            coalesce_to_zero(F.sum("amount"), MONEY_TOTAL).alias("exposure"),
        )
    )
    return queue.join(
        accounts.selectExpr("account_id", "status AS account_status"),
        "account_id",
        "left",
    )


def detect_structuring(
    transactions: DataFrame, limits: Thresholds = THRESHOLDS
) -> DataFrame:
    """Find days on which an account made multiple same-type transactions just under the large-amount limit.

    Splitting a large amount this way evades rules that evaluate each transaction individually.
    """
    dedup_policy = replace(FIRST_VERSION, order=(*FIRST_VERSION.order, "txn_type"))
    amount = F.col("amount")
    created_at = F.col("created_at")
    return (
        dedup_policy.winners(filter_timestamped_transactions(transactions, limits))
        .filter(
            (amount >= NEAR_LIMIT_RATIO * limits.large_amount)
            & ~is_large(amount, limits)
        )
        .groupBy("account_id", created_at.cast("date").alias("txn_date"), "txn_type")
        .agg(
            *alias_columns(
                txn_count=F.count("*"),
                total_amount=sum_amounts(amount),
                first_at=F.min(created_at),
                last_at=F.max(created_at),
            )
        )
        .filter("txn_count > 1")
    )


def find_address_rings(
    transactions: DataFrame, gateway_accounts: int = GATEWAY_ACCOUNT_THRESHOLD
) -> DataFrame:
    """Find connected components of accounts linked by shared IP addresses.

    An address used by more than `gateway_accounts` accounts is treated as a carrier gateway and ignored,
    since it implies no link between its users. For other addresses, each account is linked to the minimum
    account ID, which yields the same components as pairwise links with far fewer edges.
    """
    txns_with_ip = transactions.filter("account_id IS NOT NULL AND ip_address <> ''")
    account_ips = txns_with_ip.select("ip_address", "account_id").distinct()
    shared_ips = (
        account_ips.groupBy("ip_address")
        .agg(*alias_columns(target=F.min("account_id"), users=F.count("*")))
        .filter(F.col("users").between(2, gateway_accounts))
    )
    edges = join_aggregated(account_ips, shared_ips, "ip_address", "inner").selectExpr(
        "account_id AS source", "target"
    )
    members = connected_components(edges).selectExpr(
        "node AS account_id", "component AS ring_id"
    )
    flagged_counts = (
        transactions.filter("status = 'flagged'").groupBy("account_id").count()
    )
    rings = (
        members.join(flagged_counts, "account_id", "left")
        .groupBy("ring_id")
        .agg(
            *alias_columns(
                ring_size=F.count("*"), ring_flagged_count=F.zeroifnull(F.sum("count"))
            )
        )
    )
    return join_aggregated(members, rings, "ring_id", "inner").select(
        "account_id", *rings.columns
    )
