"""Detection of temporal patterns in transactions. `streaming.patterns` keeps the results up to date."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.numbers import sum_amounts
from tallylake.functions.times import (
    HOUR,
    MINUTE,
    seconds_between,
    time_bucket_index,
    to_whole_seconds,
)
from tallylake.operators.frames import alias_columns, union_by_name
from tallylake.operators.sequences import (
    first_after,
    last_before,
    add_window_aggregates,
)

BURST_WINDOW = 10 * MINUTE
BURST_SLIDE = 5 * MINUTE
BURST_COUNT = 5
SESSION_GAP = 30 * MINUTE
HOP_WINDOW = HOUR
REPEAT_WINDOW = MINUTE
FLAG_WINDOW = HOUR

DUPLICATE_CHARGE_KEY = ("account_id", "merchant", "amount")


def bursts(transactions: DataFrame, min_count: int = BURST_COUNT) -> DataFrame:
    """Find sliding windows in which an account made at least `min_count` transactions, as in card testing."""
    duration, slide = (
        f"{to_whole_seconds(interval)} seconds"
        for interval in (BURST_WINDOW, BURST_SLIDE)
    )
    return (
        transactions.withColumn("window", F.window("created_at", duration, slide))
        .groupBy(
            "account_id",
            *alias_columns(
                window_start=F.col("window.start"), window_end=F.col("window.end")
            ),
        )
        .agg(
            *alias_columns(
                txn_count=F.count("*"),
                total_amount=sum_amounts("amount"),
                max_amount=F.max("amount"),
            )
        )
        .filter(F.col("txn_count") >= min_count)
    )


def session_fragments(
    transactions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate account activity into time buckets of length `gap`. A bucket never spans two sessions."""
    return (
        transactions.groupBy(
            "account_id", time_bucket_index(F.col("created_at"), gap).alias("period")
        )
        .agg(
            *alias_columns(
                first_at=F.min("created_at"),
                last_at=F.max("created_at"),
                txn_count=F.count("*"),
                total_amount=sum_amounts("amount"),
            )
        )
        .drop("period")
    )


def sessions(fragments: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge fragments that are at most `gap` apart into sessions.

    Each window partition has at most one row per time bucket, so it stays small even for high-volume accounts.
    """
    account_window = Window.partitionBy("account_id").orderBy("first_at")
    is_new_session = F.col("first_at") > F.lag("last_at").over(account_window) + F.lit(
        gap
    )
    return (
        fragments.withColumn("follows_pause", is_new_session)
        .withColumn("session", F.count_if("follows_pause").over(account_window))
        .groupBy("account_id", "session")
        .agg(
            *alias_columns(
                first_at=F.min("first_at"),
                last_at=F.max("last_at"),
                txn_count=F.sum("txn_count"),
                total_amount=sum_amounts("total_amount"),
            )
        )
        .drop("session")
    )


def country_hops(transactions: DataFrame, within: timedelta = HOP_WINDOW) -> DataFrame:
    """Find transactions made at most `within` after the account's previous one, in a different `country`."""
    previous = last_before(F.struct("transaction_id", "country", "created_at"))
    created_at = F.col("created_at")
    previous_at = F.col("previous.created_at")
    return (
        add_window_aggregates(
            transactions,
            ["account_id"],
            ["created_at", "transaction_id"],
            previous=previous,
        )
        .filter(
            (F.col("country") != F.col("previous.country"))
            & (created_at <= previous_at + F.lit(within))
        )
        .select(
            "transaction_id",
            "account_id",
            "created_at",
            "country",
            *alias_columns(
                previous_transaction_id=F.col("previous.transaction_id"),
                previous_country=F.col("previous.country"),
                gap_seconds=seconds_between(previous_at, created_at),
            ),
        )
    )


def double_charges(charges: DataFrame, within: timedelta = REPEAT_WINDOW) -> DataFrame:
    """Find distinct charges that repeat another transaction's account, merchant and amount at most `within` later.

    `original_transaction_id` is the earliest matching charge in the lookback window. A self-join would be
    quadratic, so each charge instead emits a probe row at the start of its lookback window, which looks up
    the next charge in time. If that is a version of the same transaction, the probe falls back to
    `handover`: the first subsequent charge with a different transaction ID.
    """
    created_at = F.col("created_at")
    lookback = F.lit(within)
    charge = F.struct("created_at", "transaction_id")
    candidates = add_window_aggregates(
        charges,
        DUPLICATE_CHARGE_KEY,
        ["created_at", "transaction_id"],
        previous_at=last_before(created_at),
        next=first_after(charge),
    ).filter(
        (F.col("previous_at") >= created_at - lookback)
        | (F.col("next.created_at") <= created_at + lookback)
    )

    next_distinct_charge = F.when(
        F.col("next.transaction_id") != F.col("transaction_id"), F.col("next")
    )
    probe_and_charge = F.array(
        F.struct(*alias_columns(at=created_at - lookback, is_charge=F.lit(False))),
        F.struct(*alias_columns(at=created_at, is_charge=F.lit(True))),
    )
    is_charge = F.col("is_charge")
    probes = add_window_aggregates(
        candidates.select("*", F.inline(probe_and_charge)),
        DUPLICATE_CHARGE_KEY,
        ["at", "is_charge", "transaction_id"],
        sample_from=charges.select("*", F.inline(probe_and_charge)),
        earliest=first_after(F.when(is_charge, charge)),
        handover=first_after(F.when(is_charge, next_distinct_charge)),
    ).filter(~is_charge)

    original = F.expr(
        "IF(earliest.transaction_id <> transaction_id, earliest, handover)"
    )
    original_id = original["transaction_id"].alias("original_transaction_id")
    return probes.filter(original < charge).select(
        "transaction_id", *DUPLICATE_CHARGE_KEY, "created_at", original_id
    )


def flag_matches(
    transactions: DataFrame, flags: DataFrame, within: timedelta = FLAG_WINDOW
) -> DataFrame:
    """Left join each distinct transaction to the flags raised on it at most `within` later.

    The time bucket is part of the join key, so a heavily duplicated ID joins only to flags close in time.
    """
    txn_at = F.col("txn_at")
    flagged_at = F.col("flagged_at")
    flag_bucket = time_bucket_index(flagged_at, within)
    candidates = flags.selectExpr(
        "transaction_id", "flag_id", "flagged_by", "created_at AS flagged_at"
    )
    txns = transactions.selectExpr("transaction_id", "created_at AS txn_at")
    matched = (
        txns.withColumn("period", time_bucket_index(txn_at, within))
        .join(
            candidates.withColumn(
                "period", F.explode(F.array(flag_bucket, flag_bucket - 1))
            ),
            ["transaction_id", "period"],
        )
        .filter(flagged_at.between(txn_at, txn_at + F.lit(within)))
        .withColumn("delay_seconds", seconds_between(txn_at, flagged_at))
        .select(*txns.columns, "flag_id", "flagged_by", "delay_seconds")
    )
    # Use an inner join plus an anti join: in a left outer join, Spark handles skew only on the left side.
    return union_by_name(
        [
            matched,
            txns.join(
                matched.select(*txns.columns).distinct(), txns.columns, "left_anti"
            ),
        ]
    )
