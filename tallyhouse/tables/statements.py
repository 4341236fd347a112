"""Bulk updates, deletes and truncation on tables with constraints.

Conditions and assigned values are Spark SQL expressions. Rows whose condition evaluates to null do not match.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import named, require_columns
from tallyhouse.errors import DependencyError, ConstraintViolationError
from tallyhouse.operators.quality import find_orphans, find_duplicate_keys
from tallyhouse.storage.scratch import Scratch
from tallyhouse.tables.catalog import Namespace, Table
from tallyhouse.tables.inserts import cast_for_assignment
from tallyhouse.tables.spec import find_referencing_foreign_keys

_MATCHED_COLUMN = "_matched"
_CAST_FAILED_COLUMN = "_unfit"

# Each chained update multiplies the size of the preceding expressions, so longer chains are materialized periodically.
_MAX_CHAINED_STATEMENTS = 5


@dataclass(frozen=True)
class Update:
    """An UPDATE statement. The condition and all assignments are evaluated against the original row."""

    assignments: Mapping[str, str]
    where: str = "true"

    def marked(self, df: DataFrame) -> DataFrame:
        """Apply the update and add flag columns for matched rows and failed casts."""
        require_columns(df, self.assignments)
        matched = F.expr(f"({self.where}) IS TRUE")
        new_values = {name: F.expr(value) for name, value in self.assignments.items()}
        source_types = dict(df.withColumns(new_values).dtypes)
        target_types = dict(df.dtypes)
        column_exprs = {_MATCHED_COLUMN: matched, _CAST_FAILED_COLUMN: F.lit(False)}
        for name, value in new_values.items():
            cast_value = cast_for_assignment(
                value, source_types[name], target_types[name]
            )
            column_exprs[name] = F.when(matched, cast_value).otherwise(named(name))
            column_exprs[_CAST_FAILED_COLUMN] |= (
                matched & value.isNotNull() & cast_value.isNull()
            )
        return df.withColumns(column_exprs)

    def applied(self, df: DataFrame) -> DataFrame:
        """Return all rows with the update applied."""
        return self.marked(df).drop(_MATCHED_COLUMN, _CAST_FAILED_COLUMN)

    def returning(self, df: DataFrame) -> DataFrame:
        """Return the matched rows with their new values, including rows whose values did not change."""
        return self.applied(df.filter(self.where))


@dataclass(frozen=True)
class Delete:
    """A DELETE statement that removes the matching rows."""

    where: str = "true"

    def applied(self, df: DataFrame) -> DataFrame:
        """Return the rows that remain after the delete."""
        return df.filter(f"({self.where}) IS NOT TRUE")

    def returning(self, df: DataFrame) -> DataFrame:
        """Return the rows that the statement deletes."""
        return df.filter(self.where)


Statement = Update | Delete


@dataclass(frozen=True)
class StatementReport:
    """A statement's matched row count and any constraint violations that caused it to be rejected."""

    statement: Statement
    matched: int
    broken_rules: tuple[str, ...] = ()

    @property
    def refused(self) -> bool:
        """Whether the statement was rejected."""
        return bool(self.broken_rules)


def run_script(
    namespace: Namespace, script: Sequence[tuple[str, Statement]]
) -> list[StatementReport]:
    """Run (table name, statement) pairs in order, skipping statements that would violate a constraint.

    Statements are chained into one plan per table, and each is validated by scanning only the columns it needs.
    Each table is therefore committed once regardless of script length, or not at all if no rows matched.
    """
    with Scratch(namespace.spark) as scratch:
        staged = _StagedNamespace(namespace, scratch)
        reports = [
            staged.try_statement(table_name, statement)
            for table_name, statement in script
        ]
        staged.publish()
    return reports


def execute(table: Table, statement: Statement) -> int:
    """Run one statement and return the matched row count. Raise if it would violate a constraint."""
    (report,) = run_script(table.namespace, [(table.name, statement)])
    if report.refused:
        raise ConstraintViolationError(
            f"{statement} would break {', '.join(report.broken_rules)}"
        )
    return report.matched


def execute_returning(table: Table, statement: Statement) -> DataFrame:
    """Like :func:`execute`, but return the matched rows."""
    before_df = table.read()
    execute(table, statement)
    return statement.returning(before_df)


def delete_unreferenced(table: Table, where: str = "true") -> DataFrame:
    """Delete only the matching rows that are not referenced by a foreign key.

    Returns all original rows with added ``referencing_rows`` and ``deleted`` columns.
    """
    df = table.read()
    counted_df = df.withColumn("referencing_rows", F.lit(0).cast("bigint"))
    for child, key in find_referencing_foreign_keys(
        table.name, table.namespace.specs()
    ):
        ref_counts_df = (
            table.namespace.table(child)
            .read()
            .groupBy(key.column)
            .count()
            .toDF("_used", "_uses")
        )
        counted_df = (
            counted_df.join(
                ref_counts_df, named(key.parent_column) == F.col("_used"), "left"
            )
            .withColumn(
                "referencing_rows", F.col("referencing_rows") + F.zeroifnull("_uses")
            )
            .drop("_used", "_uses")
        )
    should_delete = F.expr(f"({where}) IS TRUE AND referencing_rows = 0")
    report_df = Scratch(table.spark).save(
        counted_df.withColumn("deleted", should_delete)
    )
    table.replace(report_df.filter("NOT deleted").select(*map(named, df.columns)))
    return report_df


def truncate(table: Table, cascade: bool = False) -> list[str]:
    """Truncate a table and, with ``cascade``, its direct and transitive dependents. Return the truncated table names.

    Child tables are truncated first, so an interrupted run leaves no orphaned rows.
    """
    specs = table.namespace.specs()
    children: dict[str, set[str]] = {}
    pending = {table.name}
    while pending:
        name = pending.pop()
        children[name] = {
            child for child, _ in find_referencing_foreign_keys(name, specs)
        } - {name}
        pending |= children[name] - children.keys()
    if children[table.name] and not cascade:
        raise DependencyError(
            f"{table.name} is referred to by {', '.join(sorted(children[table.name]))}"
        )
    truncate_order = list(TopologicalSorter(children).static_order())
    for name in truncate_order:
        table.namespace.table(name).clear()
    return truncate_order


class _StagedNamespace:
    """The uncommitted state of a namespace's tables after the statements accepted so far."""

    def __init__(self, namespace: Namespace, scratch: Scratch) -> None:
        self.namespace = namespace
        self.scratch = scratch
        self.specs = namespace.specs()
        self.changed: dict[str, DataFrame] = {}
        self.chained: Counter[str] = Counter()

    def rows(self, name: str) -> DataFrame:
        return (
            self.changed[name]
            if name in self.changed
            else self.namespace.table(name).read()
        )

    def try_statement(self, name: str, statement: Statement) -> StatementReport:
        if self.chained[name] == _MAX_CHAINED_STATEMENTS:
            self.changed[name], self.chained[name] = (
                self.scratch.save(self.changed[name]),
                0,
            )
        before_df = self.rows(name)
        after_df = statement.applied(before_df)
        matched_count, violations = self._test_matched_rows(name, statement, before_df)
        if matched_count and not violations:
            violations = self._broken_keys(name, statement, after_df)
        if matched_count and not violations:
            self.changed[name] = after_df
            self.chained[name] += 1
        return StatementReport(statement, matched_count, tuple(violations))

    def publish(self) -> None:
        for name, df in self.changed.items():
            self.namespace.table(name).replace(df)

    def _test_matched_rows(
        self, name: str, statement: Statement, before_df: DataFrame
    ) -> tuple[int, list[str]]:
        matched_df = before_df.filter(statement.where)
        if isinstance(statement, Delete):
            return matched_df.count(), []
        violations = {"column_type": F.col(_CAST_FAILED_COLUMN)}
        violations |= {
            check.name: check.is_broken() for check in self.specs[name].checks
        }
        count, *flags = (
            statement.marked(matched_df)
            .agg(F.count("*"), *map(F.bool_or, violations.values()))
            .first()
        )
        return count, [
            constraint
            for constraint, is_violated in zip(violations, flags, strict=True)
            if is_violated
        ]

    def _broken_keys(
        self, name: str, statement: Statement, after_df: DataFrame
    ) -> list[str]:
        """Validate only the key constraints the statement can affect, since each check requires a shuffle."""
        spec = self.specs[name]
        is_delete = isinstance(statement, Delete)
        updated_cols = set() if is_delete else set(statement.assignments)
        violations = {
            key.name: find_duplicate_keys(after_df, key.columns)
            for key in spec.unique_keys
            if updated_cols & set(key.columns)
        }
        for key in spec.foreign_keys:
            if key.column in updated_cols:
                violations[key.name] = find_orphans(
                    after_df, key.column, self.rows(key.parent), key.parent_column
                )
        for child, key in find_referencing_foreign_keys(name, self.specs):
            if is_delete or key.parent_column in updated_cols:
                child_df = after_df if child == name else self.rows(child)
                violations[f"{child}.{key.name}"] = find_orphans(
                    child_df, key.column, after_df, key.parent_column
                )
        return [constraint for constraint, df in violations.items() if not df.isEmpty()]
