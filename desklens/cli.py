"""The command line: its arguments, and how a command's outcome becomes an exit status."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException

from desklens import commands
from desklens.session import get_session
from desklens.sources.schemas import SchemaError
from desklens.sources.warehouse import LAYERS, Warehouse
from desklens.streaming.runner import Pace

_log = logging.getLogger("desklens")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    spark = get_session(f"desklens {args.command}")
    try:
        warehouse = Warehouse(spark, args.warehouse, dict(args.schema))
    except ValueError as problem:
        parser.error(str(problem))
    try:
        return args.run(args, warehouse) or 0
    except (FileNotFoundError, SchemaError, AnalysisException) as problem:
        _log.error("%s", problem)
        return commands.BAD_INPUT


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="desklens", description="Help-desk analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    output = _build_option_parser(
        "--warehouse", required=True, help="folder that holds the stored tables"
    )
    schemas = _build_option_parser(
        "--schema",
        action="append",
        default=[],
        type=_layer_and_schema,
        metavar="LAYER=NAME",
        help="give a layer another schema name; may be repeated",
    )
    landing = _build_option_parser(
        "--input", required=True, help="folder of the landed Parquet tables"
    )
    landing_or_stored = _build_option_parser(
        "--input", help="read landed tables instead of the stored ones"
    )
    models = _build_option_parser(
        "--models", help="folder of the saved models (default: WAREHOUSE/models)"
    )
    restart = _build_option_parser(
        "--reload", action="store_true", help="start again from the full export"
    )
    as_of = _build_option_parser(
        "--as-of",
        type=date.fromisoformat,
        help="day up to which open periods and customer ages count (default: today in UTC)",
    )

    def command(
        run: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        about = inspect.getdoc(run)
        name = run.__name__.replace("_", "-")
        added = subparsers.add_parser(
            name,
            help=about.splitlines()[0],
            description=about,
            parents=[output, *options, schemas],
        )
        added.set_defaults(run=run)
        return added

    command(commands.refresh, landing, models, as_of)
    command(commands.load, landing)
    command(commands.build, landing_or_stored, as_of).add_argument(
        "--strict",
        action="store_true",
        help="skip whatever is downstream of a failed check",
    )
    command(commands.corrected_health, landing, as_of)
    command(commands.check, landing_or_stored)
    command(commands.sla_report, landing_or_stored)
    command(commands.agent_report, landing_or_stored)
    command(commands.train, landing_or_stored, models).add_argument(
        "--models-only", action="store_true", help="save the models and change no table"
    )
    command(commands.score, landing_or_stored, models)
    command(commands.publish_scores, landing)
    outside = command(commands.score_mart).add_mutually_exclusive_group()
    outside.add_argument(
        "--scores", help="Parquet location of the scores (default: stored ones)"
    )
    outside.add_argument(
        "--scores-table", metavar="NAME", help="catalog table of the scores"
    )
    command(commands.apply_feeds, landing, as_of)
    command(commands.merge_tickets, landing, restart)
    command(commands.merge_teams, landing, restart)
    stream = command(commands.stream, landing, models)
    stream.add_argument(
        "table", choices=commands.STREAMS, help="the live table to keep"
    )
    stream.add_argument(
        "--every", help='keep running and look for files at, say, "1 minute"'
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=Pace.batch_bytes,
        help="input size of one micro-batch",
    )
    compact = command(commands.compact)
    compact.add_argument("layer", choices=LAYERS)
    compact.add_argument("table")
    command(commands.query, landing).add_argument(
        "name", choices=commands.QUERIES, metavar="NAME"
    )
    sql = command(commands.sql)
    sql.add_argument("statement")
    sql.add_argument(
        "--save", metavar="TABLE", help="store the result in the reports layer"
    )
    return parser


def _build_option_parser(flag: str, **settings: object) -> argparse.ArgumentParser:
    holder = argparse.ArgumentParser(add_help=False)
    holder.add_argument(flag, **settings)
    return holder


def _layer_and_schema(text: str) -> tuple[str, str]:
    layer, _, schema = text.partition("=")
    return layer, schema
