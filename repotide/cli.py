"""Command-line interface. Each command is a function whose docstring and parameters define its help and options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from types import ModuleType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from repotide import commands
from repotide.analytics import queries as analytics
from repotide.dashboard import cards, lists
from repotide.dashboard import queries as dashboard
from repotide.graph import queries as graph
from repotide.ingestion import queries as ingestion
from repotide.jobs.export import load_repos
from repotide.learning import queries as learning
from repotide.plans import queries as plans
from repotide.session import create_session
from repotide.sources.files import write_parquet

QUERY_MODULES = (ingestion, plans, dashboard, analytics, graph, learning)
VIEWS = (
    lists.category_breakdown,
    lists.category_repos,
    lists.leaderboard,
    lists.rising_stars,
    lists.momentum_scatter,
    lists.search_by_name,
    cards.lookup_by_name,
    cards.compare_repos,
    cards.rewrite_readme_links,
)

# Lookup names and search terms are always required, even if the function defaults to example values.
_REQUIRED_OPTIONS = ("names", "terms")

_OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "*"},
    Sequence[int]: {"nargs": "*", "type": int},
}


def public_functions(module: ModuleType) -> list[Callable]:
    """Return the public functions defined in a module, in definition order."""
    functions = (
        member for member in vars(module).values() if inspect.isfunction(member)
    )
    return [
        func
        for func in functions
        if func.__module__ == module.__name__ and not func.__name__.startswith("_")
    ]


def _option_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return all parameters except the first, which is the SparkSession or input DataFrame."""
    return list(inspect.signature(function, eval_str=True).parameters.values())[1:]


def _add_command(subparsers: Any, function: Callable) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(function)
    parser = subparsers.add_parser(
        function.__name__, help=docstring.splitlines()[0], description=docstring
    )
    parser.set_defaults(function=function)
    for option in _option_parameters(function):
        annotation = option.annotation
        type_kwargs = (
            {"choices": get_args(annotation)}
            if get_origin(annotation) is Literal
            else _OPTION_TYPES[annotation]
        )
        if option.name == "as_of":
            default_kwargs = {
                "default": datetime.now(timezone.utc),
                "help": "ISO time, UTC if it has no offset; default: now",
            }
        elif option.default is option.empty or option.name in _REQUIRED_OPTIONS:
            default_kwargs = {"required": True}
        else:
            default_kwargs = {"default": option.default, "help": "default: %(default)s"}
        parser.add_argument(
            f"--{option.name.replace('_', '-')}", **type_kwargs, **default_kwargs
        )
    return parser


def _add_report(subparsers: Any, function: Callable) -> argparse.ArgumentParser:
    parser = _add_command(subparsers, function)
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show otherwise; default: %(default)s",
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and the reports nested under ``query`` and ``view``."""
    parser = argparse.ArgumentParser(
        prog="repotide",
        description="Track, score and explore source-code repositories.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for job in public_functions(commands):
        _add_command(subparsers, job)

    queries = subparsers.add_parser(
        "query", help="Run an analysis over the landed tables."
    )
    queries = queries.add_subparsers(metavar="NAME", required=True)
    for module in QUERY_MODULES:
        for query in public_functions(module):
            _add_report(queries, query)

    views = subparsers.add_parser(
        "view",
        help="Show a dashboard view of the stored scored table, else of its export.",
    )
    views = views.add_subparsers(metavar="NAME", required=True)
    for view in VIEWS:
        report_parser = _add_report(views, view)
        report_parser.add_argument("--store-dir")
        report_parser.add_argument("--export-dir")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Execute a parsed command and print its result."""
    source = (
        load_repos(spark, args.store_dir, args.export_dir)[1]
        if args.command == "view"
        else spark
    )
    result = args.function(
        source,
        **{
            option.name: getattr(args, option.name)
            for option in _option_parameters(args.function)
        },
    )
    if not isinstance(result, DataFrame):
        print(json.dumps(result))
    elif args.output:
        print(
            json.dumps(
                {
                    "path": args.output,
                    "rows_written": write_parquet(result, args.output),
                }
            )
        )
    else:
        (result.orderBy("position") if "position" in result.columns else result).show(
            args.rows, truncate=40
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, start Spark and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("repotide").setLevel(logging.INFO)
    run(create_session(), args)
