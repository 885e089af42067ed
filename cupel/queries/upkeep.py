"""Maintenance queries for an existing lake: rule-change backfills and customer data erasure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.rules import Rule
from cupel.operators.validation import union_layers
from cupel.plans.backfill import apply_rule_change
from cupel.plans.erasure import erase_customers, find_inactive_customers
from cupel.plans.lake import Lake
from cupel.plans.policy import Policy
from cupel.plans.run import run_stages
from cupel.queries import shop, sql
from cupel.transactions import AMOUNT_COL, LOAD_TS_COL, RATING_COL, RECORD, field_rules


def rule_change_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose validation result changes when zero amounts pass and ratings outside 1-5 fail."""
    return apply_rule_change(
        _create_populated_lake(spark, data_dir),
        shop.clock(spark),
        Policy(rules=_build_revised_rules),
    )


_REVISED_RULES = {
    "transaction_id_not_null": sql.INVALID_ID,
    "transaction_amount_not_negative": "coalesce(transaction_amount < 0, true)",
    "transaction_date_not_future": sql.INVALID_DATE,
    "star_rating_in_range": "star_rating NOT BETWEEN 1 AND 5",
}
VALIDATION_CHANGES_SQL = f"""
    SELECT * EXCLUDE (copies),
           CASE WHEN new_reason IS NULL THEN 'released' WHEN old_reason IS NULL THEN 'quarantined'
                ELSE 'reason_changed' END AS movement,
           CASE WHEN new_reason IS NULL THEN 1 ELSE copies END AS stored_rows
    FROM (
        SELECT *, {sql.failure_reason_expr(sql.FIELD_RULES)} AS old_reason,
               {sql.failure_reason_expr(_REVISED_RULES)} AS new_reason
        FROM (SELECT *, count(*) AS copies FROM bronze_transactions GROUP BY ALL)
    )
    WHERE old_reason IS DISTINCT FROM new_reason
"""


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers with no activity this year and return bronze, silver and quarantine."""
    lake = _create_populated_lake(spark, data_dir)
    erase_customers(
        lake, find_inactive_customers(lake.bronze.read(), since=shop.YEAR_START)
    )
    layer_dfs = {
        name: lake.layers()[name].read() for name in ("bronze", "silver", "quarantine")
    }
    return union_layers(**layer_dfs).select("layer", *RECORD, LOAD_TS_COL)


ERASED_LAYERS_SQL = f"""
    WITH lapsed AS (
        SELECT customer_id, true AS is_lapsed FROM bronze_transactions
        GROUP BY 1 HAVING max(_bronze_insert_ts) < TIMESTAMP '2025-01-01'
    ),
    stored AS (
        SELECT 'bronze' AS layer, * FROM bronze_transactions
        UNION ALL SELECT 'silver', * FROM {sql.SILVER}
        UNION ALL SELECT 'quarantine', * FROM bronze_transactions WHERE NOT {sql.IS_VALID}
    )
    SELECT stored.* REPLACE (
        CASE WHEN is_lapsed IS NULL THEN stored.customer_id END AS customer_id,
        CASE WHEN is_lapsed IS NULL THEN customer_review END AS customer_review
    )
    FROM stored LEFT JOIN lapsed ON stored.customer_id = lapsed.customer_id
"""


def _build_revised_rules(today: date) -> list[Rule]:
    id_rule, _, date_rule = field_rules(today)
    return [
        id_rule,
        Rule(
            "transaction_amount_not_negative",
            F.col(AMOUNT_COL) < 0,
            [AMOUNT_COL],
            null_fails=True,
        ),
        date_rule,
        Rule(
            "star_rating_in_range",
            ~F.col(RATING_COL).between(1, 5),
            [RATING_COL],
            null_fails=False,
        ),
    ]


def _create_populated_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = shop.create_scratch_lake(spark)
    run_stages(lake, [shop.bronze(spark, data_dir)], shop.clock(spark))
    return lake
