"""Queries that ingest CSV deliveries into bronze and export transactions to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.bronze import read_bronze_or_empty, ingest_all, salvage
from cupel.queries import shop, sql
from cupel.sources.csv_files import export, read_exported
from cupel.sources.csv_lines import LITERAL_LINE_RULES, audit_files, write_files
from cupel.sources.scratch import new_scratch_path
from cupel.transactions import RECORD, RECORD_SCHEMA


def write_delivery_folders(spark: SparkSession, data_dir: str) -> list[str]:
    """Write the landing lines to CSV files and return the folder of each delivery."""
    lines_df = shop.landing_lines(spark, data_dir)
    return write_files(lines_df, new_scratch_path(spark, "deliveries"), RECORD_SCHEMA)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after a strict ingest, which rejects any delivery with a malformed line."""
    lake = shop.create_scratch_lake(spark)
    ingest_all(lake, write_delivery_folders(spark, data_dir))
    return read_bronze_or_empty(lake)


LOADED_RECORDS_SQL = (
    f"SELECT {sql.RECORD_COLUMNS} FROM {sql.select_well_formed_lines('folder')}"
)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file for malformed lines that would abort a load and for header mismatches."""
    return audit_files(shop.landing_lines(spark, data_dir), RECORD_SCHEMA)


FILE_AUDIT_SQL = f"""
    SELECT folder, file_name, count(parsed.line_no) AS data_lines,
           count(reject_reason) AS malformed_lines,
           min(parsed.line_no) FILTER (reject_reason IS NOT NULL) AS first_malformed_line,
           bool_or(landing_lines.line_no = 1 AND line_text = '{",".join(RECORD)}') AS header_matches
    FROM landing_lines LEFT JOIN {sql.DEFAULT_PARSED_LINES} parsed USING (folder, file_name, line_no)
    GROUP BY 1, 2
"""


def csv_ingest_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest well-formed lines, reject the rest, and return one row per line with its outcome."""
    return salvage(
        shop.create_scratch_lake(spark),
        shop.landing_lines(spark, data_dir),
        LITERAL_LINE_RULES,
    )


LINE_OUTCOMES_SQL = f"""
    SELECT * FROM {sql.LITERAL_PARSED_LINES} WHERE reject_reason IS NULL
    UNION ALL BY NAME
    SELECT folder, file_name, line_no, reject_reason
    FROM {sql.LITERAL_PARSED_LINES} WHERE reject_reason IS NOT NULL
"""


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bronze records to CSV and read them back with strict parsing."""
    export_dir = new_scratch_path(spark, "export")
    export(shop.bronze(spark, data_dir).select(*RECORD), export_dir)
    return read_exported(spark, export_dir, RECORD_SCHEMA)


EXPORTED_RECORDS_SQL = rf"""
    SELECT {sql.RECORD_COLUMNS} FROM (
        SELECT transaction_amount, transaction_date, star_rating, nullif(
            regexp_replace(COLUMNS('_(id|category|method|review)$'), '[\r\n]', ' ', 'g'), ''
        )
        FROM bronze_transactions
    )
"""
