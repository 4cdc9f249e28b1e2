from itertools import product

import pytest
from pyspark.sql import functions as F

from tallylake.operators.precedence import DeduplicationPolicy
from tests.support.compare import to_sorted_tuples
from tests.support.rows import frame

COLUMNS = {"key": "bigint", "major": "bigint", "minor": "bigint"}
ROWS = [
    (1, 5, 1),
    (1, 5, 2),
    (1, 5, None),
    (1, 4, 9),
    (1, None, 0),
    (2, None, None),
    (2, None, None),
]


@pytest.mark.parametrize(
    ("keep", "winner"), [("greatest", (1, 5, 2)), ("least", (1, 4, 9))]
)
def test_deduplicates_by_key_with_nulls_last(spark, keep, winner):
    policy = DeduplicationPolicy(("key",), ("major", "minor"), keep)
    assert to_sorted_tuples(policy.winners(frame(spark, COLUMNS, ROWS))) == [
        winner,
        (2, None, None),
    ]


@pytest.mark.parametrize(
    ("keep", "best_first"), [("greatest", [2, 1, None]), ("least", [1, 2, None])]
)
def test_outranks_matches_deduplication_order(spark, keep, best_first):
    policy = DeduplicationPolicy(("key",), ("major", "minor"), keep)
    ranking = list(enumerate(product(best_first, repeat=2)))
    comparisons = [
        (rank < other_rank, *row, *other_row)
        for (rank, row), (other_rank, other_row) in product(ranking, repeat=2)
    ]
    columns = {
        "wins": "boolean",
        **dict.fromkeys(["own_major", "own_minor", "major", "minor"], "bigint"),
    }
    result = (
        frame(spark, columns, comparisons)
        .withColumn("rival", policy.rank())
        .withColumns({"major": F.col("own_major"), "minor": F.col("own_minor")})
        .select("wins", policy.outranks(F.col("rival")).alias("outranks"))
    )
    assert set(to_sorted_tuples(result)) == {(True, True), (False, False)}
