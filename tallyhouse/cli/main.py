"""Parse command-line arguments, start Spark and print the job's report."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence
from dataclasses import asdict, is_dataclass

from tallyhouse.cli.commands import COMMANDS
from tallyhouse.cli.options import add_options, call_with_options
from tallyhouse.errors import TallyhouseError
from tallyhouse.session import build_session

# Tables must persist across processes, so commands use the Hive metastore instead of Spark's in-memory catalog.
_HIVE_CATALOG_CONFIG = {"spark.sql.catalogImplementation": "hive"}


def build_parser() -> ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = ArgumentParser(
        prog="tallyhouse",
        description="Ingest, clean, check and maintain tables with Spark.",
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        summary = doc.splitlines()[0]
        command = commands.add_parser(
            name,
            help=summary,
            description=doc,
            formatter_class=RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        add_options(command, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report as a line of JSON. Exit with status 1 on ``TallyhouseError``."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options["conf"])
    spark = build_session(options["master"], _HIVE_CATALOG_CONFIG | spark_conf)
    try:
        report = call_with_options(options["job"], spark, options)
    except TallyhouseError as error:
        sys.exit(f"tallyhouse: {error}")
    if report is not None:
        print(
            json.dumps(
                report,
                default=lambda value: (
                    asdict(value) if is_dataclass(value) else str(value)
                ),
            )
        )
