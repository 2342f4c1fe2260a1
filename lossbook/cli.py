"""Command-line interface with one subcommand per job."""

import argparse
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from lossbook import commands
from lossbook.catalog import get_all_queries
from lossbook.functions.parsing import ISO_DATE
from lossbook.plans.classifier.client import CallPolicy
from lossbook.session import build_session
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.jobs import STREAM_JOBS

Command = Callable[[argparse.Namespace, Warehouse], commands.Results]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of each result DataFrame."""
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    warehouse = Warehouse(
        spark, options.output, options.namespace, options.table_format
    )
    for title, df in options.command(options, warehouse).items():
        print(title)
        df.show(options.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="lossbook", description="Operational-risk incident jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _add_common_options(subparser)
        return subparser

    _add_register_jobs(add_command)
    _add_layer_jobs(add_command)
    _add_classifier_jobs(add_command)
    _add_data_folder_jobs(add_command)
    return parser


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("common options")
    group.add_argument("--output", required=True, help="the warehouse folder")
    group.add_argument(
        "--namespace", default="risk", help="the catalog namespace of its tables"
    )
    group.add_argument(
        "--table-format", default="parquet", help="such as parquet or orc"
    )
    group.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    group.add_argument(
        "--show", type=int, default=25, metavar="ROWS", help="rows to print"
    )


def _add_register_jobs(
    add_command: Callable[[str, Command], argparse.ArgumentParser],
) -> None:
    parser = add_command("register", commands.register)
    parser.add_argument(
        "--input", required=True, help="the export's path or table name"
    )
    parser.add_argument(
        "--input-format", choices=["csv", "parquet", "table"], default="csv"
    )
    _add_date_formats(parser)
    parser.add_argument(
        "--quarantine",
        action="store_true",
        help="store the dropped rows, and set broken CSV records aside instead of failing",
    )
    _add_as_of(parser)

    parser = add_command("merge-files", commands.merge_files)
    parser.add_argument(
        "--input", required=True, help="a folder of delivered CSV files"
    )
    _add_date_formats(parser)
    _add_as_of(parser)

    parser = add_command("monthly-cycle", commands.monthly_cycle)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    _add_as_of(parser)

    add_command("reports", commands.reports)

    parser = add_command("sql", commands.sql)
    parser.add_argument("statements", nargs="+", metavar="QUERY")

    parser = add_command("dashboard", commands.dashboard)
    parser.add_argument("--input", help="the clean CSV; by default the register job's")
    parser.add_argument("--regions", nargs="+", default=())
    parser.add_argument("--statuses", nargs="+", default=())
    parser.add_argument("--months", nargs="+", default=(), metavar="YYYY-MM")


def _add_layer_jobs(
    add_command: Callable[[str, Command], argparse.ArgumentParser],
) -> None:
    parser = add_command("medallion", commands.medallion)
    parser.add_argument("--input", required=True, help="landed incidents as Parquet")

    parser = add_command("medallion-load", commands.medallion_load)
    parser.add_argument("--input", required=True, help="the new load as Parquet")
    parser.add_argument(
        "--load-id", required=True, help="a name that no other load has"
    )

    parser = add_command("apply-updates", commands.apply_updates)
    parser.add_argument(
        "--input", required=True, help="any part of the change feed as Parquet"
    )
    parser.add_argument(
        "--landed", help="landed incidents from which to load the table first"
    )


def _add_classifier_jobs(
    add_command: Callable[[str, Command], argparse.ArgumentParser],
) -> None:
    parser = add_command("classify-files", commands.classify_files)
    parser.add_argument(
        "--input", required=True, help="a folder of JSON arrays of texts"
    )
    parser.add_argument(
        "--mode", choices=["mock", "live"], default="mock", help="rules or model"
    )
    _add_model_options(parser)

    parser = add_command("classify-reports", commands.classify_reports)
    parser.add_argument("--input", required=True, help="incident reports as Parquet")
    parser.add_argument("--replies", help="recorded model replies as Parquet")
    parser.add_argument(
        "--register", action="store_true", help="open incidents for new reports"
    )
    _add_as_of(parser)
    _add_model_options(parser)


def _add_data_folder_jobs(
    add_command: Callable[[str, Command], argparse.ArgumentParser],
) -> None:
    parser = add_command("learn", commands.learn)
    parser.add_argument(
        "model", choices=["category", "severity", "impact", "slow-resolution"]
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--held-out-from", required=True, type=date.fromisoformat, metavar="DATE"
    )
    _add_as_of(parser)

    parser = add_command("stream", commands.stream)
    parser.add_argument("job", choices=STREAM_JOBS)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )

    parser = add_command("query", commands.query)
    queries = get_all_queries()
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")


def _add_date_formats(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--date-formats",
        nargs="+",
        default=[ISO_DATE],
        metavar="FORMAT",
        help="tried in turn, such as dd.MM.yyyy or 'yyyy-MM-dd HH:mm:ss'",
    )


def _add_as_of(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        metavar="DATE",
        help="the day to which open incidents are aged; today by default",
    )


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("language model")
    group.add_argument("--client", type=pkgutil.resolve_name, metavar="MODULE:FACTORY")
    group.add_argument(
        "--chat", nargs=2, metavar=("URL", "MODEL"), help="a chat-completions host"
    )
    group.add_argument(
        "--key-variable", help="the environment variable that holds its key"
    )
    group.add_argument(
        "--request-options",
        type=json.loads,
        default={},
        metavar="JSON",
        help="further fields of each chat request, such as a bound on the reply's length",
    )
    group.add_argument(
        "--flush-every",
        type=int,
        default=CallPolicy.flush_every,
        metavar="REPLIES",
        help="how many replies a task stores at a time, and so may lose in a stop",
    )
    group.add_argument(
        "--tasks", type=int, default=CallPolicy.tasks, help="tasks that call it"
    )
    group.add_argument(
        "--threads", type=int, default=CallPolicy.threads, help="calls per task"
    )
    group.add_argument(
        "--retry-failed", action="store_true", help="repeat earlier failed calls"
    )
