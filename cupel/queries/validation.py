"""Read-only queries for validation, duplicate detection and key checks."""

from __future__ import annotations

from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.duplicates import find_duplicate_rows
from cupel.operators.foreign_keys import check_referential_integrity
from cupel.operators.identity import (
    find_conflicting_ids,
    cluster_duplicate_ids,
    build_version_history,
)
from cupel.operators.rules import forbidden_combination, not_future, not_null, positive
from cupel.operators.validation import (
    FAILURE_REASON_COL,
    fails_any_rule,
    split,
    union_layers,
)
from cupel.queries import shop, sql
from cupel.transactions import RECORD, transaction_rules

# The last day of the order book that the line items belong to.
LAST_ORDER_DATE = date(2001, 8, 1)


def validate_prelabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate transactions using their existing sentiment labels; return clean and quarantined rows."""
    split_result = split(shop.labelled(spark, data_dir), transaction_rules(shop.TODAY))
    return union_layers(**split_result._asdict())


PRELABELLED_SPLIT_SQL = sql.union_valid_and_invalid(
    "labelled_transactions", "*", sql.ALL_RULES
)


def custom_rules_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order line items against custom rules and return the clean and quarantined rows."""
    rules = [
        not_null("supplier_not_null", "l_suppkey"),
        positive("quantity_positive", "l_quantity"),
        not_future("ship_date_not_future", "l_shipdate", LAST_ORDER_DATE),
        forbidden_combination(
            "returned_line_open", {"l_returnflag": "R", "l_linestatus": "O"}
        ),
        not_null("comment_not_null", "l_comment").as_optional(),
    ]
    split_result = split(shop.order_book(spark, data_dir, "lineitem"), rules)
    return union_layers(**split_result._asdict()).select(
        "layer", "l_orderkey", "l_linenumber", FAILURE_REASON_COL
    )


_LINE_ITEM_RULES = {
    "supplier_not_null": "l_suppkey IS NULL",
    "quantity_positive": "l_quantity IS NULL OR isnan(l_quantity) OR l_quantity <= 0",
    "ship_date_not_future": "l_shipdate::DATE > DATE '2001-08-01'",
    "returned_line_open": "l_returnflag = 'R' AND l_linestatus = 'O'",
}
LINE_ITEM_SPLIT_SQL = f"""
    SELECT layer, l_orderkey, l_linenumber, dq_failure_reason
    FROM ({sql.union_valid_and_invalid("lineitem", "*", _LINE_ITEM_RULES)})
"""


# The order book's foreign keys, as (child table, foreign key, parent table, parent key).
FOREIGN_KEYS = (
    ("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ("lineitem", "l_partkey", "part", "p_partkey"),
    ("lineitem", "l_suppkey", "supplier", "s_suppkey"),
    ("orders", "o_custkey", "customer", "c_custkey"),
)


def foreign_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a join on each order book foreign key would drop or duplicate."""
    read_table = cache(partial(shop.order_book, spark, data_dir))
    checks = {
        foreign_key: check_referential_integrity(
            read_table(child), foreign_key, read_table(parent), parent_key
        )
        for child, foreign_key, parent, parent_key in FOREIGN_KEYS
    }
    return union_layers(**checks).withColumnRenamed("layer", "foreign_key")


KEY_MATCHES_SQL = " UNION ALL ".join(f"""
    SELECT '{foreign_key}' AS foreign_key, count(*) AS row_count, count(*) - count({foreign_key}) AS null_key_rows,
           count({foreign_key}) FILTER (n IS NULL) AS orphan_rows,
           count(DISTINCT {foreign_key}) FILTER (n IS NULL) AS orphan_keys,
           count(*) FILTER (n > 1) AS ambiguous_rows,
           (SELECT count(DISTINCT {parent_key}) FROM {parent} ANTI JOIN {child} inside
            ON {parent_key} = inside.{foreign_key}) AS unused_parent_keys
    FROM {child}
    LEFT JOIN (SELECT {parent_key}, count(*) AS n FROM {parent} GROUP BY 1) ON {foreign_key} = {parent_key}
    """ for child, foreign_key, parent, parent_key in FOREIGN_KEYS)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated bronze row with its occurrence count and the number silver drops."""
    bronze_df = shop.bronze(spark, data_dir)
    return find_duplicate_rows(
        bronze_df, is_quarantined=fails_any_rule(bronze_df, shop.rules())
    )


DUPLICATE_ROWS_SQL = f"""
    SELECT {sql.BRONZE_COLUMNS}, count(*) AS copy_count,
           CASE WHEN {sql.IS_VALID} THEN count(*) - 1 ELSE 0 END AS dropped_count
    FROM bronze_transactions GROUP BY {sql.BRONZE_COLUMNS} HAVING count(*) > 1
"""


def conflicting_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that reach silver with conflicting values and are therefore overcounted in revenue."""
    return find_conflicting_ids(shop.read_valid_rows(spark, data_dir))


_DIFFERING_COLUMNS_SQL = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in RECORD
)
CONFLICTING_IDS_SQL = f"""
    SELECT transaction_id, count(*) AS version_count,
           concat_ws(',', {_DIFFERING_COLUMNS_SQL}) AS differing_columns,
           min(transaction_amount) AS min_amount, max(transaction_amount) AS max_amount
    FROM (SELECT DISTINCT {sql.RECORD_COLUMNS} FROM bronze_transactions WHERE {sql.IS_VALID})
    GROUP BY 1 HAVING count(*) > 1
"""


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's version history (SCD Type 2) for point-in-time lookups."""
    return build_version_history(shop.read_valid_rows(spark, data_dir))


VERSION_HISTORY_SQL = f"""
    WITH per_load AS (
        SELECT * FROM bronze_transactions WHERE {sql.IS_VALID}
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id, _bronze_insert_ts ORDER BY {sql.RECORD_ORDER_DESC}
        ) = 1
    ),
    changes AS (
        SELECT * FROM per_load
        QUALIFY struct_pack({sql.RECORD_COLUMNS}) IS DISTINCT FROM lag(struct_pack({sql.RECORD_COLUMNS}))
                OVER (PARTITION BY transaction_id ORDER BY _bronze_insert_ts)
    )
    SELECT {sql.RECORD_COLUMNS}, (row_number() OVER w)::INTEGER AS version_no,
           _bronze_insert_ts AS valid_from, lead(_bronze_insert_ts) OVER w AS valid_until
    FROM changes WINDOW w AS (PARTITION BY transaction_id ORDER BY _bronze_insert_ts)
"""


def duplicate_id_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IDs for the same purchase, linked transitively by duplicate submissions and amendments."""
    return cluster_duplicate_ids(shop.read_valid_rows(spark, data_dir))


ID_CLUSTERS_SQL = f"""
    WITH RECURSIVE claims AS (
        SELECT DISTINCT transaction_id AS id, min(transaction_id) OVER (
            PARTITION BY customer_id, product_category, transaction_amount, transaction_date,
                         customer_review
        ) AS hub
        FROM bronze_transactions
        WHERE {sql.IS_VALID} AND trim(transaction_id, ' ') <> '' AND transaction_id <> 'N/A'
          AND customer_id IS NOT NULL AND product_category IS NOT NULL
          AND transaction_date IS NOT NULL
    ),
    edges(a, b) AS (
        SELECT id, hub FROM claims WHERE id <> hub UNION SELECT hub, id FROM claims WHERE id <> hub
    ),
    reached(id, other) AS (
        SELECT a, a FROM edges
        UNION SELECT b, other FROM reached JOIN edges ON a = id WHERE other < b
    )
    SELECT id AS transaction_id, min(other) AS cluster_id,
           count(*) OVER (PARTITION BY min(other)) AS cluster_size
    FROM reached GROUP BY id
"""
