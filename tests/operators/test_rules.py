from tallylake.operators import rules
from tests.support.compare import to_sorted_tuples
from tests.support.rows import frame

COLUMNS = {"id": "bigint", "size": "bigint", "colour": "string"}
RULES_BY_TABLE = {
    "things": (
        rules.not_null("id"),
        rules.unique("id"),
        rules.relationships("id", "parents", "parent_id"),
        rules.positive("size"),
        rules.in_range("size", high=5),
        rules.accepted_values("colour", ["red"]),
        rules.expression_is_true("size", "size >= id"),
    )
}


def run_rules_report(spark, rows):
    parents = frame(spark, {"parent_id": "bigint"}, [(2,), (2,), (None,)])
    return rules.run_rules(
        {"things": frame(spark, COLUMNS, rows), "parents": parents}, RULES_BY_TABLE
    )


def test_reports_failure_count_for_every_rule(spark):
    rows = [
        (1, 0, "red"),
        (1, 5, "Red"),
        (1, 6, "red "),
        (2, -1, ""),
        (None, None, None),
    ]
    assert to_sorted_tuples(
        run_rules_report(spark, rows), "rule", "failures", "total_rows", "passed"
    ) == [
        ("accepted_values", 3, 5, False),
        ("expression_is_true", 2, 5, False),
        ("in_range", 1, 5, False),
        ("not_null", 1, 5, False),
        ("positive", 2, 5, False),
        ("relationships", 3, 5, False),
        ("unique", 1, 5, False),
    ]


def test_nulls_fail_only_not_null_rule(spark):
    failed_df = run_rules_report(spark, [(None, None, None)] * 2).filter("NOT passed")
    assert to_sorted_tuples(failed_df, "rule", "failures") == [("not_null", 2)]
