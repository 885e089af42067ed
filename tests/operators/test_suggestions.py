"""Tests for suggesting validation rules from a table's data."""

from cupel.operators.suggestions import suggest_rules, evaluate_suggestions
from tests.support.rows import collect_by_key


def test_suggests_rules_matching_each_column_profile(spark):
    df = spark.range(2_000).selectExpr(
        "if(id = 5, 'N/A', lpad(id, 6, '0')) AS `order.id`",
        "CASE WHEN id = 6 THEN 'mens' WHEN id % 2 = 0 THEN 'Men\\'s' ELSE 'Kids' END AS shelf",
        "if(id % 4 = 0, NULL, int(id % 3)) AS size",
        "if(id < 10, double('NaN'), id / 4) AS price",
        "if(id % 2 = 0, repeat('x', int(id)), NULL) AS remark",
        "string(NULL) AS unused",
    )
    evaluated_df = evaluate_suggestions(suggest_rules(df, df.columns), df)
    suggestions = collect_by_key(
        evaluated_df, "rule_name", "fails_when", "failed_record_count"
    )
    assert 10 < suggestions.pop("price_in_range")[1] <= 16
    assert suggestions == {
        "order.id_present": ("`order.id` IS NULL", 0),
        "order.id_length": ("length(`order.id`) != 6", 1),
        "shelf_present": ("`shelf` IS NULL", 0),
        "shelf_known": ("`shelf` NOT IN ('Kids', 'Men\\'s')", 1),
        "size_known": ("`size` NOT IN (0, 1, 2)", 0),
        "price_present": ("`price` IS NULL", 0),
    }
