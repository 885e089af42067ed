"""Helpers for building small transaction DataFrames and collecting results. All data is synthetic."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from cupel.transactions import LOAD_TS_COL, RECORD, RECORD_SCHEMA, SENTIMENT_COL

TODAY = date(2025, 12, 31)

CORE_SCHEMA = RECORD_SCHEMA[:6]
BRONZE_SCHEMA = StructType(
    [*RECORD_SCHEMA, StructField(LOAD_TS_COL, TimestampNTZType())]
)
LABELLED_SCHEMA = StructType([*RECORD_SCHEMA, StructField(SENTIMENT_COL, StringType())])

CSV_HEADER = ",".join(RECORD)


def make_transaction(
    key="T1",
    customer="C1",
    category="Toys",
    amount="10.00",
    day="2025-03-01",
    payment="Debit",
    review="Came in a box.",
    stars=3,
    label=None,
    loaded="2025-03-01 23:00",
) -> dict:
    """Build a transaction record. The default values pass validation."""
    amount = amount and Decimal(amount)
    day = day and date.fromisoformat(day)
    record = dict(
        zip(RECORD, (key, customer, category, amount, day, payment, review, stars))
    )
    return record | {SENTIMENT_COL: label, LOAD_TS_COL: datetime.fromisoformat(loaded)}


def create_arrow_table(rows: list, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples in column order or dicts. Keys not in ``schema`` are ignored."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: list, schema: StructType | str = BRONZE_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def bag(rows: DataFrame, *names: str) -> Counter:
    """Count the occurrences of each row as a tuple of the given columns (all by default)."""
    return Counter(map(tuple, (rows.select(*names) if names else rows).collect()))


def values(rows: DataFrame, col_name: str) -> list:
    """Collect one column as a sorted list, with nulls first."""
    return [value for (value,) in rows.select(col_name).orderBy(col_name).collect()]


def collect_by_key(rows: DataFrame, key: str, *names: str) -> dict:
    """Map each ``key`` value to one column's value, or a tuple of several. Keys must be unique."""
    collected = rows.select(key, *names).collect()
    result = {
        row[0]: row[1] if len(names) == 1 else tuple(row[1:]) for row in collected
    }
    assert len(result) == len(collected), f"{key} is not unique"
    return result


def make_csv_line(
    key="T1", amount="10.00", day="2025-03-01", review="fine", stars="3"
) -> str:
    return f"{key},C1,Toys,{amount},{day},Debit,{review},{stars}"


def write_csv(path: Path, *lines: str, header: str = CSV_HEADER) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (header, *lines)), "utf-8")
    return str(path)
