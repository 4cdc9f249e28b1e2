"""Graph analysis of completed payments: reachability, risk propagation and cycle detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.numbers import safe_divide
from tallylake.functions.times import DAY, epoch_micros
from tallylake.operators import graphs
from tallylake.operators.joins import join_aggregated
from tallylake.operators.timelines import Timeline
from tallylake.storage.scratch import Scratch, truncate_lineage


def select_transfers(payments: DataFrame) -> DataFrame:
    """Return completed, positive payments between different accounts as edges from `source` to `target`."""
    transfers = payments.filter(
        "status = 'completed' AND amount > 0 AND from_account <> to_account"
    )
    return transfers.selectExpr(
        "payment_id",
        "from_account AS source",
        "to_account AS target",
        "amount",
        "created_at",
    )


def compute_hops_from_frozen(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return every account reachable from a frozen account, with its minimum hop count."""
    frozen = accounts.filter("status = 'frozen'").selectExpr("account_id AS node")
    reachable = graphs.multi_source_bfs(select_transfers(payments), frozen)
    return reachable.selectExpr(
        "node AS account_id", "hops", "origin AS nearest_frozen_account"
    )


def propagated_risk(
    payments: DataFrame, flags: DataFrame, damping: float = 0.85, iterations: int = 10
) -> DataFrame:
    """Propagate risk along payments using personalized PageRank seeded by fraud flags. Scores sum to 1."""
    with Scratch(payments.sparkSession) as scratch:
        edge_totals = (
            select_transfers(payments)
            .groupBy("source", "target")
            .agg(F.sum("amount").alias("paid"))
        )
        outflows = edge_totals.groupBy("source").agg(F.sum("paid").alias("spent"))
        share = safe_divide(F.col("paid"), F.col("spent")).alias("share")
        edges = scratch.save(
            join_aggregated(edge_totals, outflows, "source", "inner").select(
                "source", "target", share
            )
        ).rows

        flag_counts = flags.groupBy(F.col("account_id").alias("node")).agg(
            F.count("*").alias("flag_count")
        )
        nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
        accounts = scratch.save(
            nodes.join(flag_counts, "node", "left").fillna(0), flags=F.sum("flag_count")
        )
        total_flags = accounts.measures["flags"]
        seed = (
            F.col("flag_count") / total_flags
            if total_flags
            else F.lit(1 / max(accounts.row_count, 1))
        )
        ranked = graphs.personalized_pagerank(
            edges, accounts.rows.withColumn("seed", seed), damping, iterations
        )
    return ranked.selectExpr(
        "node AS account_id", "flag_count", "score AS propagated_risk"
    )


def find_round_trips(payments: DataFrame, within: timedelta = DAY) -> DataFrame:
    """Find time-ordered payment cycles (A -> B -> C -> A) that span at most `within`.

    A naive self-join would pair every incoming payment of a high-volume account with every outgoing one.
    Instead, find directed triangles in the account graph, then try each payment on a triangle's
    lowest-count edge as the first, second and third leg. The latest possible closing payment bounds the
    time range for the next leg, so every intermediate pair of payments contributes to a result.
    """
    edge_keys = ["source", "target"]
    window_micros = within // timedelta(microseconds=1)
    event = F.struct(
        epoch_micros(F.col("created_at")).alias("at"),
        "payment_id",
        "source",
        "amount",
        "created_at",
    )
    events = (
        select_transfers(payments)
        .filter("created_at IS NOT NULL")
        .select(*edge_keys, event.alias("event"))
    )

    def with_edge_keys(df: DataFrame, leg: str) -> DataFrame:
        return df.withColumns({key: F.col(leg)[key] for key in edge_keys})

    def select_bound(*bounds_by_position: str) -> Column:
        return F.array(*map(F.expr, bounds_by_position))[F.col("place")]

    with Scratch(payments.sparkSession) as scratch:
        edges = scratch.save(
            events.groupBy(edge_keys).agg(F.count("*").alias("weight"))
        ).rows
        min_leg_pos = "int(array_position(legs, array_min(legs)))"
        cycles = scratch.save(
            graphs.directed_triangles(edges).selectExpr(
                "array_min(legs) AS own",
                f"legs[{min_leg_pos} % 3] AS next",
                f"legs[({min_leg_pos} + 1) % 3] AS closing",
            )
        ).rows
        cycle_events = events.join(
            cycles.selectExpr("inline(array(own, next, closing))").distinct(),
            edge_keys,
            "left_semi",
        )
        timeline = Timeline(cycle_events, edge_keys, scratch)

        trips = with_edge_keys(cycles, "own").join(events, edge_keys)
        trips = trips.selectExpr(
            "next", "closing", "event AS p", "explode(array(0, 1, 2)) AS place"
        )
        closing_until = select_bound(f"p.at + {window_micros}", "p.at - 1", "p.at - 1")
        trips = timeline.latest(
            with_edge_keys(trips, "closing"), closing_until
        ).withColumnRenamed("event", "last")
        trips = timeline.between(
            with_edge_keys(trips, "next"),
            after=select_bound("p.at", "p.at", f"p.at - {window_micros} - 1"),
            until=select_bound(
                "last.at - 1", f"last.at + {window_micros}", "last.at - 1"
            ),
        ).withColumnRenamed("event", "q")
        closing_after = select_bound("q.at", f"q.at - {window_micros} - 1", "q.at")
        trips = timeline.between(
            with_edge_keys(trips, "closing"), closing_after, closing_until
        )
        trips = truncate_lineage(
            trips.selectExpr("sort_array(array(p, q, event)) AS trip")
        )
    return trips.selectExpr("trip[0] AS a", "trip[1] AS b", "trip[2] AS c").selectExpr(
        "a.payment_id AS first_payment_id",
        "b.payment_id AS second_payment_id",
        "c.payment_id AS third_payment_id",
        "a.source AS account_a",
        "b.source AS account_b",
        "c.source AS account_c",
        "a.created_at AS started_at",
        "c.created_at AS ended_at",
        "least(a.amount, b.amount, c.amount) AS returned_amount",
    )
