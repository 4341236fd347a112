"""Schema and constraint changes for populated tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DependencyError, ConstraintViolationError, SchemaError
from tallyhouse.operators.quality import Check, find_orphans, find_duplicate_keys
from tallyhouse.tables.catalog import Table
from tallyhouse.tables.spec import (
    Rule,
    TableSpec,
    Unique,
    find_referencing_foreign_keys,
)


def add_rules(table: Table, rules: Sequence[Rule]) -> None:
    """Add constraints atomically. None are added if an existing row violates any of them."""
    spec = table.state().spec
    new_spec = replace(spec, rules=(*spec.rules, *rules))
    _validate_rules(table, table.read(), rules)
    table.amend(new_spec)


def drop_rule(table: Table, name: str) -> None:
    """Drop a constraint by name."""
    spec = table.state().spec
    if name not in spec.rule_names:
        raise SchemaError(f"{table.name} has no rule {name}")
    table.amend(
        replace(spec, rules=tuple(rule for rule in spec.rules if rule.name != name))
    )


def add_column(table: Table, name: str, dtype: str, rules: Sequence[Rule] = ()) -> None:
    """Add a column that is null for existing rows, without rewriting any data files."""
    spec = table.state().spec
    if name.lower() in map(str.lower, spec.columns):
        raise SchemaError(f"{table.name} has a column {name} already")
    df = table.read().withColumn(name, F.lit(None).cast(dtype))
    new_spec = replace(spec, columns=dict(df.dtypes), rules=(*spec.rules, *rules))
    _validate_rules(table, df, rules)
    table.amend(new_spec)


def drop_column(table: Table, name: str, cascade: bool = False) -> list[str]:
    """Drop a column and, with ``cascade``, dependent constraints on any table. Return the dropped constraint names.

    The data is rewritten so that adding a column with the same name later doesn't restore the old values.
    """
    spec = table.state().spec
    if name not in spec.columns:
        raise SchemaError(f"{table.name} has no column {name}")
    referencing_fks = [
        (child, fk)
        for child, fk in find_referencing_foreign_keys(
            table.name, table.namespace.specs()
        )
        if fk.parent_column == name
    ]
    dependents = [rule.name for rule in spec.rules if name in rule.columns] + [
        fk.name for _, fk in referencing_fks
    ]
    if dependents and not cascade:
        raise DependencyError(f"column {name} is used by {', '.join(dependents)}")
    for child, fk in referencing_fks:
        drop_rule(table.namespace.table(child), fk.name)
    new_spec = TableSpec(
        columns={
            column: dtype for column, dtype in spec.columns.items() if column != name
        },
        rules=tuple(
            rule for rule in table.state().spec.rules if name not in rule.columns
        ),
        defaults={
            column: value for column, value in spec.defaults.items() if column != name
        },
        serial=None if spec.serial == name else spec.serial,
        buckets=None if spec.buckets and spec.buckets.column == name else spec.buckets,
        ranges=None if spec.ranges and spec.ranges.column == name else spec.ranges,
    )
    table.replace(table.read().drop(name), new_spec)
    return dependents


def _validate_rules(table: Table, df: DataFrame, rules: Sequence[Rule]) -> None:
    for rule in rules:
        if isinstance(rule, Check):
            violations = df.filter(rule.is_broken())
        elif isinstance(rule, Unique):
            violations = find_duplicate_keys(df, rule.columns)
        else:
            parent_df = table.namespace.table(rule.parent).read()
            violations = find_orphans(df, rule.column, parent_df, rule.parent_column)
        if not violations.isEmpty():
            raise ConstraintViolationError(
                f"rows of {table.name} break the rule {rule.name}"
            )
