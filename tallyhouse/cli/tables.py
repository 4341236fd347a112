"""Commands that operate on any catalog table."""

from tallyhouse.tables import clustering, statements
from tallyhouse.tables.catalog import Table
from tallyhouse.tables.views import MaterializedView


def update(table: Table, column: str, value: str, where: str) -> dict[str, int]:
    """Set a column to a SQL expression on matching rows, unless that would violate a constraint."""
    return {
        "updated": statements.execute(table, statements.Update({column: value}, where))
    }


def delete(table: Table, where: str) -> dict[str, int]:
    """Delete rows matching a SQL predicate, unless other rows reference them."""
    return {"deleted": statements.execute(table, statements.Delete(where))}


def materialize(view: Table, query: str | None = None) -> dict[str, int]:
    """Define a materialized view from a Spark SQL query, or refresh the existing view if no query is given."""
    materialized_view = MaterializedView(view.namespace, view.name)
    if query:
        materialized_view.define(query)
    else:
        materialized_view.refresh()
    return {"rows": view.state().rows}


def cluster(table: Table, key: list[str]) -> None:
    """Rewrite a table as sorted files range-partitioned by a key, which also compacts small files."""
    clustering.cluster_table(table, key)


def list_unused_folders(table: Table) -> list[str]:
    """List a table's old versions and orphaned staging directories, which a retention job may expire."""
    return table.unused_folders()
