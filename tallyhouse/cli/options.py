"""Generate command-line options from a job's signature. Type annotations determine how values are parsed."""

import inspect
import os
from argparse import ArgumentParser
from collections.abc import Callable, Mapping
from datetime import date
from types import NoneType, UnionType
from typing import Any, NamedTuple, get_args

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.ledger.book import Ledger
from tallyhouse.ledger.transfers import POLICIES, TransferPolicy
from tallyhouse.plans.end_of_day import DayFeeds
from tallyhouse.plans.warehouse import WarehouseSources
from tallyhouse.sources.csv_files import NAMED_FORMATS, CsvFormat
from tallyhouse.sources.database import Database
from tallyhouse.sources.exports import Export
from tallyhouse.sources.staging import StagingArea
from tallyhouse.streaming.runner import Inbox, StreamRun
from tallyhouse.tables.catalog import Namespace, Table

# Read secrets from environment variables, since command-line arguments are visible to other users on the host.
PASSWORD_ENV_VAR = "TALLYHOUSE_DB_PASSWORD"
TOKEN_ENV_VAR = "TALLYHOUSE_API_TOKEN"


def _open_table(spark: SparkSession, name: str) -> Table:
    namespace, _, table_name = name.rpartition(".")
    if not namespace:
        raise TallyhouseError(f"write the table {name} as NAMESPACE.TABLE")
    return Namespace(spark, namespace).table(table_name)


def _open_database(
    spark: SparkSession, url: str, user: str | None = None, max_connections: int = 8
) -> Database:
    credentials = {"user": user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return Database(
        spark,
        url,
        {key: value for key, value in credentials.items() if value},
        max_connections,
    )


class _ResourceOption(NamedTuple):
    placeholder: str
    meaning: str
    open: Callable[[SparkSession, str], object]


# Resource types opened from a single string argument.
_RESOURCE_OPTIONS = {
    Table: _ResourceOption("NAMESPACE.TABLE", "a table in the catalog", _open_table),
    Namespace: _ResourceOption("NAMESPACE", "a namespace in the catalog", Namespace),
    Ledger: _ResourceOption(
        "NAMESPACE",
        "the ledger's namespace",
        lambda spark, name: Ledger(Namespace(spark, name)),
    ),
    DataFrame: _ResourceOption(
        "PATH", "Parquet files", lambda spark, path: spark.read.parquet(path)
    ),
    Export: _ResourceOption("FOLDER", "a folder with one subfolder per run", Export),
}

# Types selected from a fixed set of named choices.
_CHOICE_OPTIONS = {CsvFormat: NAMED_FORMATS, TransferPolicy: POLICIES}

# Types built from multiple options, one per parameter of the mapped factory.
_OPTION_GROUPS = {Database: _open_database} | {
    cls: cls for cls in (DayFeeds, Inbox, StagingArea, StreamRun, WarehouseSources)
}

_SCALAR_OPTIONS = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    list[str]: {"nargs": "+"},
}


def add_options(parser: ArgumentParser, job: Callable[..., object]) -> None:
    """Add an option for each parameter of ``job``. Options are required unless the parameter has a default."""
    for parameter in inspect.signature(job).parameters.values():
        param_type = _get_parameter_type(parameter)
        if param_type in _OPTION_GROUPS:
            add_options(parser, _OPTION_GROUPS[param_type])
        elif param_type is not SparkSession:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag,
                required=parameter.default is parameter.empty,
                **_get_argparse_kwargs(param_type),
            )


def call_with_options(
    job: Callable[..., object], spark: SparkSession, options: Mapping[str, Any]
) -> object:
    """Call ``job`` with the parsed options. Omitted options fall back to the job's defaults."""
    kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        param_type = _get_parameter_type(parameter)
        if param_type is SparkSession:
            kwargs[name] = spark
        elif param_type in _OPTION_GROUPS:
            kwargs[name] = call_with_options(_OPTION_GROUPS[param_type], spark, options)
        elif options[name] is not None:
            kwargs[name] = _resolve_option(param_type, spark, options[name])
    return job(**kwargs)


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    if isinstance(parameter.annotation, UnionType):
        return next(
            member_type
            for member_type in get_args(parameter.annotation)
            if member_type is not NoneType
        )
    return parameter.annotation


def _get_argparse_kwargs(param_type: type) -> dict[str, Any]:
    if param_type in _RESOURCE_OPTIONS:
        return {
            "metavar": _RESOURCE_OPTIONS[param_type].placeholder,
            "help": _RESOURCE_OPTIONS[param_type].meaning,
        }
    return (
        {"choices": list(_CHOICE_OPTIONS[param_type])}
        if param_type in _CHOICE_OPTIONS
        else _SCALAR_OPTIONS[param_type]
    )


def _resolve_option(param_type: type, spark: SparkSession, value: Any) -> object:
    if param_type in _RESOURCE_OPTIONS:
        return _RESOURCE_OPTIONS[param_type].open(spark, value)
    return (
        _CHOICE_OPTIONS[param_type][value] if param_type in _CHOICE_OPTIONS else value
    )
