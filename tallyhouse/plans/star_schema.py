"""Star schema for invoice lines: product and customer dimensions with stable surrogate keys, and a sales fact table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.datasets.retail import line_value
from tallyhouse.errors import ConstraintViolationError
from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.operators.changes import DELETED, latest_per_key
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import Scratch
from tallyhouse.tables.catalog import Namespace, Table
from tallyhouse.tables.spec import ForeignKey, Ranges, TableSpec, primary_key
from tallyhouse.tables.upserts import write_changes

_DAYS_PER_RANGE = 30


@dataclass(frozen=True)
class _Dimension:
    """SCD Type 1 dimension: one row per ``natural_key``, with ``attribute`` set from its latest line's ``source``."""

    table: str
    key: str
    natural_key: str
    source: str
    attribute: str


_DIMENSIONS = (
    _Dimension(
        "dim_product", "product_key", "productid", "description", "product_name"
    ),
    _Dimension(
        "dim_customer", "customer_key", "customerid", "country", "customer_country"
    ),
)


def load_sales(lines: DataFrame, namespace: Namespace) -> dict[str, int]:
    """Load a batch of cleaned invoice lines into ``dim_product``, ``dim_customer`` and ``fact_sales``.

    Returns the number of rows inserted per table. Existing facts are skipped and dimensions are written first,
    so the load is idempotent, can be retried after an interruption and never leaves orphaned facts.
    """
    inserted_counts = {}
    with Scratch(namespace.spark) as scratch:
        facts_df = lines = scratch.save(lines.distinct())
        for dimension in _DIMENSIONS:
            table = namespace.table(dimension.table)
            inserted_counts[table.name] = _upsert_dimension(
                table, dimension, lines, scratch
            )
            keys_df = table.read().select(dimension.natural_key, dimension.key)
            facts_df = lookup_join(
                facts_df, keys_df, dimension.natural_key, "left", keys_from=lines
            ).drop(dimension.natural_key)
        has_missing_key = F.expr(
            " OR ".join(f"{dimension.key} IS NULL" for dimension in _DIMENSIONS)
        )
        facts_df = facts_df.withColumn("line_value", line_value().cast(MONEY_TYPE))
        facts_df, metrics = scratch.save_measured(
            facts_df, unkeyed=F.count_if(has_missing_key)
        )
        if metrics["unkeyed"]:
            raise ConstraintViolationError(
                f"{metrics['unkeyed']} lines match no product or no customer"
            )

        foreign_keys = tuple(
            ForeignKey(f"known_{d.key}", d.key, d.table, d.key) for d in _DIMENSIONS
        )
        spec = TableSpec(
            dict(facts_df.dtypes),
            foreign_keys,
            ranges=Ranges("orderdate", _DAYS_PER_RANGE),
        )
        fact_table = namespace.table("fact_sales").create(spec, if_absent=True)
        inserted_counts[fact_table.name] = fact_table.append(
            facts_df.join(
                fact_table.read(fact_table.ranges_of(facts_df)),
                facts_df.columns,
                "left_anti",
            )
        )
    return inserted_counts


def read_sales_with_dimensions(namespace: Namespace) -> DataFrame:
    """Return sales facts joined to the current product and customer attributes."""
    joined_df = sales_df = namespace.table("fact_sales").read()
    dimension_columns = []
    for dimension in _DIMENSIONS:
        dimension_df = namespace.table(dimension.table).read().drop("last_order")
        joined_df = lookup_join(
            joined_df, dimension_df, dimension.key, keys_from=sales_df
        )
        dimension_columns += dimension_df.columns
    return joined_df.select(
        "orderid", "orderdate", *dimension_columns, "quantity", "line_value"
    )


def _upsert_dimension(
    table: Table, dimension: _Dimension, lines: DataFrame, scratch: Scratch
) -> int:
    """Upsert each member's latest attribute, assigning surrogate keys to new members in natural key order."""
    natural_key = dimension.natural_key
    surrogate_key = dimension.key
    incoming_df = lines.filter(F.col(natural_key).isNotNull()).selectExpr(
        f"bigint(NULL) AS {surrogate_key}",
        natural_key,
        f"{dimension.source} AS {dimension.attribute}",
        "orderdate AS last_order",
    )
    table.create(
        TableSpec(
            dict(incoming_df.dtypes), primary_key(surrogate_key), serial=surrogate_key
        ),
        if_absent=True,
    )
    order_columns = ["last_order", dimension.attribute]
    incoming_df = latest_per_key(incoming_df, [natural_key], order_columns)
    existing_df = table.read().join(incoming_df, natural_key, "left_semi")
    latest_df = latest_per_key(
        incoming_df.unionByName(existing_df), [natural_key], order_columns
    ).drop(surrogate_key)
    members_df, metrics = scratch.save_measured(
        latest_df.join(
            existing_df.select(natural_key, surrogate_key), natural_key, "left"
        ),
        known=F.count(surrogate_key),
    )
    inserts_df = number_rows(
        members_df.filter(F.col(surrogate_key).isNull()),
        [natural_key],
        surrogate_key,
        table.state().last_id + 1,
        scratch,
    )
    changes_df = (
        members_df.filter(F.col(surrogate_key).isNotNull())
        .unionByName(inserts_df)
        .withColumn(DELETED, F.lit(False))
    )
    write_changes(table, changes_df, [surrogate_key])
    return metrics["rows"] - metrics["known"]
