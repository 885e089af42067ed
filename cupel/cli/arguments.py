"""The options of each command. A command's help text is the docstring of its function."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date

from cupel.cli import commands
from cupel.plans.monitoring import REPORTS


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cupel", description="Load, validate and report on transactions."
    )
    parser.add_argument(
        "--log-level", default="ERROR", help="how much Spark logs, such as INFO"
    )
    choices = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *shared: ArgumentParser) -> ArgumentParser:
        about = {"help": command.__doc__, "description": command.__doc__}
        options = choices.add_parser(command.__name__, parents=shared, **about)
        options.set_defaults(command=command)
        return options

    lake = _build_lake_parser()
    deliveries = _build_input_parser()
    day = _build_date_parser()
    policy = _build_policy_parser()
    gate = _build_quality_gate_parser()

    generate = add(commands.generate, day)
    generate.add_argument("folder", help="a folder that does not exist yet")
    generate.add_argument(
        "--rows", type=int, default=1_900, help="distinct transactions to make"
    )
    generate.add_argument("--seed", type=int, default=42)

    audit = add(commands.audit)
    audit.add_argument("path", help="a CSV file or folder")
    audit.add_argument(
        "--output", help="a new folder for the verdicts (default: scratch space)"
    )

    bronze = add(commands.bronze, lake, deliveries).add_mutually_exclusive_group()
    bronze.add_argument(
        "--salvage", action="store_true", help="set malformed lines aside"
    )
    bronze.add_argument(
        "--csv-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option for Spark's CSV reader, such as: multiLine true",
    )

    add(commands.silver, lake, day, policy, gate)
    add(commands.gold, lake)

    run = add(
        commands.run, lake, deliveries, day, policy, gate
    ).add_mutually_exclusive_group()
    run.set_defaults(if_loaded="refuse")
    for choice, about in {
        "append": "add to bronze",
        "reset": "empty all layers first",
    }.items():
        run.add_argument(
            f"--{choice}",
            dest="if_loaded",
            action="store_const",
            const=choice,
            help=about,
        )

    add(commands.resume, lake, day, policy, gate)
    add(commands.rollback, lake, day, policy, gate)
    add(commands.merge, lake, day, policy)
    add(commands.release, lake, day, policy)
    add(commands.backfill, lake, day, policy)
    add(commands.erase, lake).add_argument(
        "customers", help="a Parquet table of customer_id"
    )
    add(commands.increment, lake, deliveries, day, policy).add_argument(
        "--name",
        required=True,
        help="what tells this run from the last, such as the day",
    )

    stream = add(commands.stream, lake, day, policy)
    stream.add_argument("inbox", help="the folder in which CSV files land")
    stream.add_argument(
        "checkpoint", help="a shared folder; use the same one on every start"
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch as often as '1 minute'"
    )

    add(commands.monitor, lake, day, policy).add_argument(
        "--only",
        nargs="+",
        default=[],
        choices=REPORTS,
        metavar="NAME",
        help=", ".join(REPORTS),
    )

    add(commands.suggest, lake)

    train = add(commands.train)
    train.add_argument("labelled", help="Parquet files with reviews and human labels")
    train.add_argument("folder", help="a folder that does not exist yet")

    show = add(commands.show, lake)
    show.add_argument("table", help="such as silver or gold/daily_revenue")
    show.add_argument("--rows", type=int, default=20)
    return parser


def _build_lake_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument("root", help="the folder that holds all layers")
    options.add_argument(
        "--format",
        choices=["parquet", "orc"],
        default="parquet",
        help="for tables that are new",
    )
    return options


def _build_input_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "deliveries",
        nargs="*",
        help="CSV files or folders, one per load (default: ROOT/input)",
    )
    return options


def _build_date_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--today", type=date.fromisoformat, help="later dates count as future"
    )
    return options


def _build_policy_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument("--rules", metavar="FILE", help="a JSON list of further rules")
    scorer = options.add_argument_group("review labels (default: none)")
    one_of = scorer.add_mutually_exclusive_group()
    one_of.add_argument(
        "--english-words", action="store_true", help="by the built-in word list"
    )
    one_of.add_argument(
        "--words", metavar="PATH", help="by a Parquet table of word and kind"
    )
    one_of.add_argument(
        "--model", metavar="FOLDER", help="by a model that train has stored"
    )
    one_of.add_argument(
        "--sql-function", metavar="NAME", help="by a function of the session"
    )
    scorer.add_argument(
        "--by-join", action="store_true", help="for a very long list of --words"
    )
    scorer.add_argument(
        "--concurrency", type=int, help="tasks that call --sql-function at once"
    )
    return options


def _build_quality_gate_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--max-invalid-share",
        type=float,
        help="hold back loads with more invalid rows, as in 0.3",
    )
    return options
