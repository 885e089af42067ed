"""CSV deliveries as tables of numbered lines, used to quarantine lines that fail a strict load.

A line table has the columns ``folder``, ``file_name``, ``line_no`` and ``line_text``. Lines are
parsed in place by the same Spark parser as whole files, so a file is never collected on one node.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cupel.functions.columns import column
from cupel.sources.csv_files import CSV_OPTIONS, raise_malformed_error
from cupel.sources.csv_values import to_raw_schema, parse_value
from cupel.sources.files import HadoopFileSystem
from cupel.sources.scratch import Workspace, materialize

FILE = ("folder", "file_name")
LINE_KEY_COLUMNS = (*FILE, "line_no")
SPLIT_KEY_COLUMNS = ["file_path", "file_block_start"]
REJECT_REASON_COL = "reject_reason"
CORRUPT_RECORD_COL = "_malformed_line"
PERMISSIVE_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COL,
}

MIN_LINES_PER_PART = 10_000
MAX_LINES_PER_PART = 1_000_000

# Matches the path of a part written by ``write_files``, capturing the folder and the file name.
PART_PATH_PATTERN = r"/folder=([^/]*)/part=\d+-([^/]*)/[^/]*$"


class LineParsingRules(NamedTuple):
    """Rules for two edge cases that CSV parsers handle differently."""

    skips_control_characters: bool
    refuses_final_opening_quote: bool

    def is_data(self) -> Column:
        """Return a predicate that is true when ``line_text`` is not blank."""
        return F.col("line_text").rlike(
            r"[^\x00- ]" if self.skips_control_characters else "[^ ]"
        )

    def parse(self, lines: DataFrame, schema: StructType) -> DataFrame:
        """Parse ``line_text`` into typed columns. Malformed lines get nulls and a ``reject_reason``.

        The reason is ``field_count``, or the first column whose value is invalid for its type.
        """
        schema_ddl = to_raw_schema(schema).add(CORRUPT_RECORD_COL, StringType()).toDDL()
        raw_values = {name: F.col("_fields")[name] for name in schema.names}
        if not self.refuses_final_opening_quote:
            # Spark's parser treats a trailing opening quote as the content of the last field.
            last_value = raw_values[schema.names[-1]]
            has_unclosed_quote = (last_value == '"') & F.col("line_text").endswith(',"')
            raw_values[schema.names[-1]] = F.when(~has_unclosed_quote, last_value)
        parsed_values = [
            parse_value(raw_values[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
        reject_reason = F.when(
            F.col("_fields")[CORRUPT_RECORD_COL].isNotNull(), "field_count"
        )
        for name, raw_value in raw_values.items():
            reject_reason = reject_reason.when(
                raw_value.isNotNull() & column(name).isNull(), name
            )
        return (
            lines.withColumn(
                "_fields", F.from_csv("line_text", schema_ddl, PERMISSIVE_CSV_OPTIONS)
            )
            .select("*", *parsed_values)
            .withColumn(REJECT_REASON_COL, reject_reason)
            .withColumns(
                {
                    name: F.when(F.isnull(REJECT_REASON_COL), column(name))
                    for name in raw_values
                }
            )
            .drop("_fields")
        )


# Matches Spark's file reader. This is the default for every load and for the audit.
DEFAULT_LINE_RULES = LineParsingRules(
    skips_control_characters=True, refuses_final_opening_quote=True
)

# Literal parsing: a tab-only line is malformed, and a trailing unclosed quote is an empty field.
LITERAL_LINE_RULES = LineParsingRules(
    skips_control_characters=False, refuses_final_opening_quote=False
)


def parse_file_path(path: Column) -> list[Column]:
    """Extract ``folder`` and ``file_name`` from a URL-encoded file path.

    These are the last two path segments, or the original names for a part from ``write_files``.
    """
    decoded_path = _url_decode(path)

    def extract_segment(group_index: int) -> Column:
        part_segment = _decode_partition_value(
            F.regexp_extract(decoded_path, PART_PATH_PATTERN, group_index)
        )
        file_segment = F.regexp_extract(decoded_path, "([^/]*)/([^/]*)$", group_index)
        return F.when(decoded_path.rlike(PART_PATH_PATTERN), part_segment).otherwise(
            file_segment
        )

    return [extract_segment(1).alias("folder"), extract_segment(2).alias("file_name")]


def normalize_part_path(path: Column) -> Column:
    """Map all parts of a file split by ``write_files`` to the same path."""
    return F.regexp_replace(path, PART_PATH_PATTERN, "/$1/$2")


def with_line_positions(text_df: DataFrame) -> DataFrame:
    """Return text source lines with ``SPLIT_KEY_COLUMNS`` and a ``position`` increasing within each split."""
    position = F.monotonically_increasing_id().alias("position")
    return text_df.select(
        *(f"_metadata.{name}" for name in SPLIT_KEY_COLUMNS),
        position,
        text_df.value.alias("line_text"),
    )


def read_lines(
    spark: SparkSession, path: str, workspace: Workspace | None = None
) -> DataFrame:
    """Read a file, or all files under a directory, into a line table.

    Lines are numbered within each split, then offset by the line counts of the file's earlier
    splits. They are materialized in scratch space, or in ``workspace`` if one is given.
    """
    materialize_fn = (
        workspace.store if workspace else partial(materialize, purpose="lines")
    )
    lines = materialize_fn(
        with_line_positions(spark.read.text(str(path), recursiveFileLookup=True))
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = (
        lines.groupBy(*SPLIT_KEY_COLUMNS)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last"))
        .select(
            *SPLIT_KEY_COLUMNS,
            *parse_file_path(F.col("file_path")),
            (cumulative_lines - F.col("last")).alias("offset"),
        )
    )
    line_no = (F.col("position") + F.col("offset")).alias("line_no")
    return lines.join(materialize_fn(offsets_df), SPLIT_KEY_COLUMNS).select(
        *FILE, line_no, "line_text"
    )


def write_files(
    lines: DataFrame,
    output_dir: str,
    schema: StructType,
    lines_per_part: int | None = None,
) -> list[str]:
    """Write a line table back to CSV files and return the path of each ``folder`` partition.

    A large file is split into parts, each with a header, so that no single task writes all of it.
    The default part size targets two parts per core. Later parts get a header built from ``schema``.
    """
    spark = lines.sparkSession
    partition_cols = ["folder", "part"]
    if lines_per_part is None:
        target_part_size = lines.count() // (2 * spark.sparkContext.defaultParallelism)
        lines_per_part = min(
            max(target_part_size, MIN_LINES_PER_PART), MAX_LINES_PER_PART
        )
    part_number = F.abs(F.expr(f"line_no div {lines_per_part}"))
    line_text = F.col("line_text")
    is_header = F.col("line_no") == 1
    is_first_in_part = (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy("place")) == 1
    )
    header = ",".join(schema.names)
    # Spark treats the first non-blank line as the header, so a blank header must be replaced.
    content = (
        F.when(is_header & ~line_text.rlike(r"[^\x00- ]"), header)
        .when(is_first_in_part & ~is_header, F.concat(F.lit(f"{header}\n"), line_text))
        .otherwise(line_text)
    )
    (
        lines.withColumn("part", F.concat_ws("-", part_number, "file_name"))
        .withColumn("place", F.when(~is_header, F.col("line_no")))
        .withColumn("content", content)
        .sortWithinPartitions(*partition_cols, "place")
        .select(*partition_cols, "content")
        .write.partitionBy(*partition_cols)
        .text(output_dir)
    )
    entry_names = HadoopFileSystem(spark, output_dir).names(output_dir)
    return [
        f"{output_dir}/{name}" for name in entry_names if name.startswith("folder=")
    ]


def parse_lines(
    lines: DataFrame, schema: StructType, rules: LineParsingRules = DEFAULT_LINE_RULES
) -> DataFrame:
    """Return each data line's key, with its parsed values or its raw text and ``reject_reason``."""
    parsed_df = rules.parse(lines.filter(_is_data_line(rules)), schema)
    rejected_text = F.when(F.isnotnull(REJECT_REASON_COL), F.col("line_text")).alias(
        "line_text"
    )
    return parsed_df.select(
        *LINE_KEY_COLUMNS, rejected_text, *schema.names, REJECT_REASON_COL
    )


def parse_lines_strict(
    lines: DataFrame, schema: StructType, rules: LineParsingRules
) -> DataFrame:
    """Parse a line table under ``rules``, failing on malformed lines as ``read_strict`` does."""
    message = F.format_string(
        "line %d of %s has a wrong %s", "line_no", "file_name", REJECT_REASON_COL
    )
    first_col, *other_cols = schema.names
    value_or_error = F.when(F.isnull(REJECT_REASON_COL), column(first_col)).otherwise(
        raise_malformed_error(message)
    )
    return parse_lines(lines, schema, rules).select(
        value_or_error.alias(first_col), *other_cols
    )


def audit_files(
    lines: DataFrame, schema: StructType, rules: LineParsingRules = DEFAULT_LINE_RULES
) -> DataFrame:
    """Report each file's data and malformed line counts, first malformed line and header validity."""
    is_malformed = _is_data_line(rules) & F.isnotnull(REJECT_REASON_COL)
    is_valid_header = (F.col("line_no") == 1) & (
        F.col("line_text") == ",".join(schema.names)
    )
    return (
        rules.parse(lines, schema)
        .select(
            *FILE,
            _is_data_line(rules).alias("is_data"),
            F.when(is_malformed, F.col("line_no")).alias("malformed_line"),
            is_valid_header.alias("is_right_header"),
        )
        .groupBy(*FILE)
        .agg(
            F.count_if("is_data").alias("data_lines"),
            F.count("malformed_line").alias("malformed_lines"),
            F.min("malformed_line").alias("first_malformed_line"),
            F.bool_or("is_right_header").alias("header_matches"),
        )
    )


def _is_data_line(rules: LineParsingRules) -> Column:
    return (F.col("line_no") != 1) & rules.is_data()


def _url_decode(encoded: Column) -> Column:
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _decode_partition_value(encoded: Column) -> Column:
    """Unescape a partition value, mapping Spark's default partition name to an empty string."""
    return F.when(encoded == "__HIVE_DEFAULT_PARTITION__", "").otherwise(
        _url_decode(encoded)
    )
