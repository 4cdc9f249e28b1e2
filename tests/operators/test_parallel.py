import pytest

from tallylake.operators.parallel import repartition_if_underutilized, run_concurrently


def test_results_are_returned_in_submission_order(spark):
    assert run_concurrently(spark, [spark.range(3).count, lambda: "at once"]) == [
        3,
        "at once",
    ]


def test_exception_is_raised_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]


def test_skips_repartition_when_input_has_enough_partitions(spark):
    df = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_if_underutilized(df, "id") is df
