"""Column and schema helpers. A schema is declared as an ordered mapping from column name to Spark SQL type."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import SchemaError

Columns = Mapping[str, str]

FLOATING_TYPES = ("float", "double")


def quote(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, without treating dots as struct field access."""
    return F.col(quote(name))


def to_ddl(schema: Columns) -> str:
    """Convert a schema to a DDL string accepted by readers and ``CREATE TABLE``."""
    return ", ".join(f"{quote(name)} {dtype}" for name, dtype in schema.items())


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``SchemaError`` if ``df`` is missing any of the named columns."""
    missing_columns = [name for name in names if name not in df.columns]
    if missing_columns:
        raise SchemaError(f"absent columns: {', '.join(missing_columns)}")


def enforce_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Align ``df`` with the schema's column order and casing; raise ``SchemaError`` if columns or types differ."""
    actual = {(name.lower(), dtype) for name, dtype in df.dtypes}
    expected = {(name.lower(), dtype) for name, dtype in schema.items()}
    if actual != expected:
        raise SchemaError(
            f"expected {sorted(expected - actual)} but found {sorted(actual - expected)}"
        )
    if df.columns == list(schema):
        return df
    return df.selectExpr(*(f"{quote(name)} AS {quote(name)}" for name in schema))


def with_columns_evaluated_once(
    df: DataFrame, exprs: Mapping[str, Column]
) -> DataFrame:
    """Add or replace columns, evaluating each once per row regardless of how many downstream filters use it.

    Predicate pushdown inlines a projected expression into each filter, which repeats JSON or regex parsing
    several times. Wrapping the expressions in a generator blocks the pushdown.
    """
    generator = F.explode(
        F.array(F.struct(*(expr.alias(name) for name, expr in exprs.items())))
    )
    output_columns = {name: F.col("_computed")[name] for name in exprs}
    return (
        df.withColumn("_computed", generator)
        .withColumns(output_columns)
        .drop("_computed")
    )


def bind_sql_variables(bindings: Mapping[str, str], body: str) -> str:
    """Return SQL for ``body`` with ``bindings`` in scope. Each is evaluated once and may reference earlier ones.

    Each variable is bound to the result of ``aggregate`` over an empty array. With ``transform`` and an index,
    the cost of Spark's type resolution, which runs for every row, would double with each variable.
    """
    for name, expr in reversed(list(bindings.items())):
        body = f"aggregate(array(), {expr}, (_value, _none) -> _value, {quote(name)} -> {body})"
    return body
