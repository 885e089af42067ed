"""Conversion of CSV fields to typed values, shared by all CSV readers.

Spark's parser is too lenient for monetary values: it reads ``12,50`` as 1250. Numbers and dates are
therefore read as strings and cast only if they match the expected pattern.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

TypePatterns = Mapping[type[DataType], str]

TYPE_PATTERNS: TypePatterns = {
    DecimalType: r"[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d{1,2})?",
    IntegralType: r"[-+]?\d+",
    DateType: r"\d{4}-\d\d-\d\d",
}

# Exports must round-trip every date, including years with a sign or more than four digits.
EXPORT_TYPE_PATTERNS: TypePatterns = {
    **TYPE_PATTERNS,
    DateType: r"[-+]?\d{4,7}-\d\d-\d\d",
}


def to_raw_schema(
    schema: StructType, type_patterns: TypePatterns = TYPE_PATTERNS
) -> StructType:
    """Return ``schema`` with every type that has a validation pattern replaced by ``StringType``."""
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if _get_type_pattern(field.dataType, type_patterns)
                else field
            )
            for field in schema
        ]
    )


def parse_value(
    raw_value: Column, data_type: DataType, type_patterns: TypePatterns = TYPE_PATTERNS
) -> Column:
    """Cast a field read with ``to_raw_schema`` to ``data_type``, returning null if it is invalid."""
    if pattern := _get_type_pattern(data_type, type_patterns):
        return F.when(raw_value.rlike(rf"\A{pattern}\z"), raw_value.try_cast(data_type))
    return raw_value


def _get_type_pattern(data_type: DataType, type_patterns: TypePatterns) -> str | None:
    return next(
        (
            pattern
            for type_cls, pattern in type_patterns.items()
            if isinstance(data_type, type_cls)
        ),
        None,
    )
