"""Command-line interface with one subcommand per job and one for the full pipeline."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cupel.cli.arguments import build_parser
from cupel.operators.rules import MissingColumnError
from cupel.plans.appends import TableOwnershipError
from cupel.plans.incremental import LateLoadError
from cupel.plans.policy import PolicyChangedError
from cupel.plans.run import AlreadyLoadedError
from cupel.plans.silver import UnfinishedRunError
from cupel.settings import session_builder
from cupel.sources.csv_files import MalformedCsvError
from cupel.sources.table import MissingTableError, SchemaConflictError

# Errors caused by the input or the state of the lake, where a traceback would not help.
USER_ERRORS = (
    AlreadyLoadedError,
    AnalysisException,
    FileExistsError,
    TableOwnershipError,
    LateLoadError,
    MalformedCsvError,
    MissingColumnError,
    MissingTableError,
    PolicyChangedError,
    SchemaConflictError,
    UnfinishedRunError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Reuses the active Spark session if there is one."""
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = (
            session_builder().config("spark.log.level", options.log_level).getOrCreate()
        )
    try:
        options.command(spark, options)
    except USER_ERRORS as error:
        print(f"cupel: {error}", file=sys.stderr)
        return 1
    return 0
