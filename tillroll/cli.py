"""Command-line interface. Run with `python -m tillroll <command> ...` or through spark-submit."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from tillroll import commands
from tillroll.catalogue import get_named_queries
from tillroll.quality.star_checks import KeyConstraintError
from tillroll.schemas import SchemaMismatch
from tillroll.session import build_session

_ARGUMENT_HELP = {
    "exports": "folder of CSV and .xlsx exports",
    "staging": "location of the staging table",
    "star": "location of the star schema",
    "marts": "location of the marts",
    "feed": "Parquet files of delivered records",
    "source": "location of staging; for monthly-segments, of the star schema",
    "inbox": "folder in which new files land",
    "output": "location at which the results are published",
    "location": "location at which a job has published tables",
    "data": "data folder, or location of staging or the star schema",
    "statement": "one Spark SQL statement",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Retail transaction analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--rows", type=int, default=40, help="rows of a result to show (default: 40)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arguments: str, name_choices: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=handler)
        if name_choices:
            subparser.add_argument(
                "name",
                choices=name_choices,
                metavar="name",
                help=", ".join(name_choices),
            )
        for argument in arguments:
            subparser.add_argument(argument, help=_ARGUMENT_HELP[argument])
        return subparser

    create_parser = add_command("create", commands.run_create, "output")
    create_parser.add_argument("--history", help="the star schema to start from")
    add_command("load", commands.run_load, "exports", "staging")
    add_command("profile", commands.run_profile, "staging", "output")
    add_command("migrate", commands.run_migrate, "staging", "star")
    marts_parser = add_command("marts", commands.run_marts, "star", "output")
    refresh_parser = add_command("refresh", commands.run_refresh, "exports", "output")
    for subparser in (marts_parser, refresh_parser):
        subparser.add_argument(
            "--database", help="also keep the marts as views in this catalog database"
        )
    add_command("audit", commands.run_audit, "star")
    add_command("reconcile", commands.run_reconcile, "staging", "star")
    add_command(
        "extract",
        commands.run_extract,
        "source",
        "output",
        name_choices=list(commands.EXTRACTS),
    )
    add_command("predict", commands.run_predict, "star", "output")

    merge_parser = add_command("merge", commands.run_merge, "feed", "star")
    merge_parser.add_argument("--marts", help="location of marts to bring up to date")
    add_command("status", commands.run_status, "star", "marts")
    add_command("restate", commands.run_restate, "feed", "star", "output")
    stream_parser = add_command(
        "stream",
        commands.run_stream,
        "inbox",
        "output",
        name_choices=["exports", *commands.STREAMS],
    )
    stream_parser.add_argument(
        "--every", help='keep running, with a batch this often, such as "1 minute"'
    )
    stream_parser.add_argument(
        "--history", help="for measures: the star schema to start from"
    )

    queries_parser = add_command("queries", _describe_queries)
    queries_parser.add_argument(
        "name", nargs="?", choices=list(get_named_queries()), metavar="name"
    )
    query_parser = add_command(
        "query", commands.run_query, "data", name_choices=list(get_named_queries())
    )
    query_parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    add_command("sql", commands.run_sql, "location", "statement")
    add_command("tables", commands.run_tables, "location")
    add_command("compact", commands.run_compact, "location")
    return parser


def _describe_queries(name: str | None) -> None:
    """List the named queries, or show the full description of one."""
    descriptions = {
        query_name: inspect.getdoc(query)
        for query_name, query in get_named_queries().items()
    }
    if name:
        print(descriptions[name])
        return
    for query_name, description in descriptions.items():
        print(f"{query_name}: {description.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with status 1 on a schema mismatch or key constraint violation."""
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("run")
    master = options.pop("master")
    max_rows = options.pop("rows")
    if handler is _describe_queries:
        _describe_queries(**options)
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        result = handler(build_session(master), **options)
    except (SchemaMismatch, KeyConstraintError) as error:
        sys.exit(f"{type(error).__name__}: {error}")
    if result is not None:
        result.show(max_rows, truncate=60, vertical=handler is commands.run_profile)
