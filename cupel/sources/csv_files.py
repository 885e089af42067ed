"""Strict, typed CSV reading, and an export format that it reads back without loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from cupel.functions.columns import column
from cupel.functions.text import replace_line_breaks
from cupel.sources.csv_values import (
    EXPORT_TYPE_PATTERNS,
    TYPE_PATTERNS,
    TypePatterns,
    to_raw_schema,
    parse_value,
)

# All other options use Spark's default dialect: commas, double quotes, backslash escapes.
CSV_OPTIONS = {"dateFormat": "yyyy-MM-dd"}

# The error condition that Spark reports for a malformed line.
MALFORMED_ERROR_CONDITION = "MALFORMED_RECORD_IN_PARSING"


class MalformedCsvError(ValueError):
    """Raised when a strict load finds a line that doesn't match the declared schema."""


def read_strict(
    spark: SparkSession,
    path: str,
    schema: StructType,
    type_patterns: TypePatterns = TYPE_PATTERNS,
    **options: object,
) -> DataFrame:
    """Read a CSV file, or all files under a directory, mapping fields to ``schema`` by position.

    Each file's header is skipped without validation, as are lines with no visible characters. A
    wrong field count or a value invalid for its type fails the action that parses it. ``options``
    are passed to Spark's reader: ``enforceSchema=False`` validates the header, ``multiLine=True``
    allows quoted line breaks, ``escape='"'`` doubled quotes, and ``dateFormat`` other date formats.
    """
    if "dateformat" in map(str.lower, options):
        type_patterns = {
            type_cls: pattern
            for type_cls, pattern in type_patterns.items()
            if type_cls is not DateType
        }

    def parse_or_raise(field: StructField) -> Column:
        raw_value = column(field.name)
        error_expr = raise_malformed_error(
            F.concat(F.lit(f"{field.name} cannot be "), raw_value.cast("string"))
        )
        value = F.coalesce(
            parse_value(raw_value, field.dataType, type_patterns),
            F.when(raw_value.isNotNull(), error_expr),
        )
        return value.alias(field.name)

    default_options = {
        **CSV_OPTIONS,
        "header": True,
        "mode": "FAILFAST",
        "recursiveFileLookup": True,
    }
    reader = spark.read.schema(to_raw_schema(schema, type_patterns)).options(
        **default_options | options
    )
    return reader.csv(str(path)).select(*map(parse_or_raise, schema))


def read_exported(spark: SparkSession, directory: str, schema: StructType) -> DataFrame:
    """Read the output of ``export`` using ``read_strict``."""
    return read_strict(spark, directory, schema, EXPORT_TYPE_PATTERNS)


def raise_malformed_error(message: Column) -> Column:
    """Return an expression that raises an error recognized by ``naming_malformed_lines``."""
    return F.raise_error(F.concat(F.lit(f"[{MALFORMED_ERROR_CONDITION}] "), message))


@contextmanager
def naming_malformed_lines(path: str) -> Iterator[None]:
    """Wrap an action on a strict read, re-raising malformed-record errors as ``MalformedCsvError``."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        for line in str(error).splitlines():
            if message := line.partition(MALFORMED_ERROR_CONDITION)[2].partition("] ")[
                2
            ]:
                raise MalformedCsvError(f"{path}: {message}") from error
        raise


def export(df: DataFrame, directory: str) -> None:
    """Write ``df`` to a new directory of UTF-8 CSV files with headers, one record per line.

    Line breaks in strings become spaces and empty strings read back as null. All other values
    round-trip unchanged.
    """
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    df.withColumns(
        {name: replace_line_breaks(column(name)) for name in string_cols}
    ).write.csv(
        str(directory),
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_OPTIONS,
    )
