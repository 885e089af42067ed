"""Load-level queries for quality gating, lineage and rollback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.operators import loads
from cupel.plans.gate import build_quality_gate_report
from cupel.plans.policy import Policy
from cupel.plans.repair import roll_back_replayed_loads
from cupel.plans.silver import promote
from cupel.queries import shop, sql


def load_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only loads with at most 30% invalid rows and return each load's status."""
    lake = shop.create_scratch_lake(spark)
    promote(
        lake,
        shop.clock(spark),
        Policy(max_invalid_share=0.3),
        shop.bronze(spark, data_dir),
    )
    return build_quality_gate_report(lake)


LOAD_STATUS_SQL = f"""
    SELECT _bronze_insert_ts, count(*) AS row_count,
           count(*) FILTER (NOT {sql.IS_VALID}) AS invalid_rows,
           CASE WHEN invalid_rows * 10 > row_count * 3 THEN 'held' ELSE 'published' END AS status,
           CASE WHEN status = 'held' THEN 0
                ELSE count(DISTINCT ({sql.RECORD_COLUMNS})) FILTER ({sql.IS_VALID}) END AS published_rows
    FROM bronze_transactions GROUP BY 1
"""


def replayed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's previously ingested records and identify the load it most likely replays."""
    return loads.replayed_loads(shop.bronze(spark, data_dir))


LOAD_ORIGINS_SQL = f"""
    WITH sightings AS (
        SELECT _bronze_insert_ts, min(_bronze_insert_ts) OVER (PARTITION BY {sql.RECORD_COLUMNS}) AS origin
        FROM (SELECT DISTINCT * FROM bronze_transactions)
    ),
    origins AS (
        SELECT *, origin < _bronze_insert_ts AS is_old, count(*) AS n FROM sightings GROUP BY ALL
    )
    SELECT _bronze_insert_ts, sum(n)::BIGINT AS distinct_records,
           coalesce(sum(n) FILTER (is_old), 0)::BIGINT AS seen_before,
           seen_before = distinct_records AS is_full_replay,
           first(origin ORDER BY n DESC, origin) FILTER (is_old) AS main_origin_ts
    FROM origins GROUP BY 1
"""


def rollback_replayed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue after rolling back replayed loads in a scratch copy of bronze."""
    lake = shop.create_scratch_lake(spark)
    lake.bronze.append(shop.bronze(spark, data_dir))
    return roll_back_replayed_loads(lake, shop.clock(spark)).daily_revenue


REVENUE_WITHOUT_REPLAYS_SQL = sql.daily_revenue(f"""(
        SELECT * FROM {sql.SILVER} JOIN ({LOAD_ORIGINS_SQL}) USING (_bronze_insert_ts)
        WHERE NOT is_full_replay
    )""")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's rows and amounts against silver, quarantine and dropped duplicates."""
    bronze_df = shop.bronze(spark, data_dir)
    outputs = promote(
        shop.create_scratch_lake(spark), shop.clock(spark), bronze=bronze_df
    )
    return loads.reconcile_loads(
        bronze_df, outputs.silver, outputs.quarantine, shop.rules()
    )


_LAYERS = ("bronze", "silver", "quarantine", "dropped")
_ROW_SUMS = ", ".join(f"sum({layer})::BIGINT AS {layer}_rows" for layer in _LAYERS)
_AMOUNT_SUMS = ", ".join(
    f"coalesce(sum({layer} * transaction_amount), 0)::DECIMAL(20, 2) AS {layer}_amount"
    for layer in _LAYERS
)
RECONCILIATION_SQL = f"""
    SELECT _bronze_insert_ts, {_ROW_SUMS}, {_AMOUNT_SUMS}
    FROM (
        SELECT *, count(*) AS bronze, {sql.IS_VALID}::INTEGER AS silver,
               bronze * (1 - silver) AS quarantine, (bronze - 1) * silver AS dropped
        FROM bronze_transactions GROUP BY {sql.BRONZE_COLUMNS}
    )
    GROUP BY 1
"""


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival lag per load month, to estimate when a day's revenue is final."""
    return loads.arrival_lag(shop.bronze(spark, data_dir))


ARRIVAL_LAG_SQL = f"""
    SELECT * EXCLUDE (lags), lags[(len(lags) * 90 + 99) // 100] AS p90_lag_days,
           lags[(len(lags) * 99 + 99) // 100] AS p99_lag_days, lags[-1] AS max_lag_days
    FROM (
        SELECT {sql.LOAD_MONTH} AS load_month, count(*) FILTER (lag IS NULL) AS undated_rows,
               count(*) FILTER (lag < 0) AS early_rows, count(*) FILTER (lag = 0) AS same_day_rows,
               count(*) FILTER (lag > 0) AS late_rows,
               list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
        FROM (
            SELECT *, ({sql.LOAD_DAY} - transaction_date)::INTEGER AS lag FROM bronze_transactions
        )
        GROUP BY 1
    )
"""


def load_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily loads and rows, flagging outages, low volume and spikes (backlogs or reruns)."""
    return loads.detect_volume_anomalies(shop.bronze(spark, data_dir))


VOLUME_ALERTS_SQL = f"""
    WITH loaded AS (
        SELECT {sql.LOAD_DAY} AS load_day, count(DISTINCT _bronze_insert_ts) AS loads, count(*) AS n
        FROM bronze_transactions GROUP BY 1
    ),
    calendar AS (
        SELECT unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE
               AS load_day
        FROM loaded
    )
    SELECT load_day, coalesce(loads, 0) AS load_count, coalesce(n, 0) AS row_count,
           median(n) OVER (
               ORDER BY load_day
               RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
           ) AS usual_rows,
           CASE WHEN n IS NULL THEN 'missing' WHEN n * 2 < usual_rows THEN 'low'
                WHEN n > usual_rows * 2 THEN 'high' ELSE 'usual' END AS status
    FROM calendar LEFT JOIN loaded USING (load_day)
"""
