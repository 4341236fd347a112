"""CLI for the corpus operators: ``python -m tallyhouse.llm COMMAND --data FOLDER --output FOLDER``."""

import inspect
import json
from argparse import ArgumentParser
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.session import build_session
from tallyhouse.storage.scratch import write_with_metrics

COMMANDS = {
    "find-personal-data": queries.personal_data_report,
    "find-secrets": queries.secret_report,
    "count-tokens": queries.document_token_counts,
    "judge-quality": queries.quality_verdicts,
    "find-near-duplicates": queries.near_duplicate_report,
    "drop-boilerplate": queries.texts_without_boilerplate,
    "cut-repeats": queries.texts_without_repeats,
    "find-contamination": queries.contamination_report,
    "plan-mix": queries.language_mix_rates,
    "plan-shards": queries.shard_manifest,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator, write its result as Parquet and print the row count as a line of JSON."""
    parser = ArgumentParser(
        prog="python -m tallyhouse.llm",
        description="Prepare a text corpus for training.",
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
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).splitlines()[0].replace("``", "")
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="a folder with documents, labels and benchmark as Parquet",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="a folder for the result, which must not exist yet",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    print(json.dumps(write_with_metrics(args.query(spark, args.data), args.output)))


if __name__ == "__main__":
    main()
