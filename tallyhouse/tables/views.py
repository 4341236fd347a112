"""Logical views, evaluated on every read, and materialized views, refreshed on demand."""

from typing import Self

from pyspark.sql import DataFrame

from tallyhouse.tables.catalog import Namespace
from tallyhouse.tables.spec import TableSpec


class View:
    """A named query in the catalog. Each read reflects the current state of its source tables."""

    def __init__(self, namespace: Namespace, name: str) -> None:
        self.namespace = namespace
        self.sql_name = namespace.sql_name(name)

    def define(self, query: str) -> Self:
        """Create or replace the view from a Spark SQL query."""
        self.namespace.create().spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name} AS {query}"
        )
        return self

    def read(self) -> DataFrame:
        """Return the query result over the current source tables."""
        return self.namespace.spark.table(self.sql_name)

    def drop(self) -> None:
        """Drop the view if it exists. Source tables are not affected."""
        self.namespace.spark.sql(f"DROP VIEW IF EXISTS {self.sql_name}")


class MaterializedView:
    """A query result stored as a table along with its defining query."""

    def __init__(self, namespace: Namespace, name: str) -> None:
        self.table = namespace.table(name)

    def define(self, query: str) -> Self:
        """Run a Spark SQL query and store its result, replacing any earlier definition."""
        df = self.table.spark.sql(query)
        self.table.replace(df, TableSpec.of(df), notes={"definition": query})
        return self

    def refresh(self) -> None:
        """Rerun the stored query. The previous result is preserved on failure."""
        self.define(self.table.state().notes["definition"])

    def read(self) -> DataFrame:
        """Return the result as of the last refresh."""
        return self.table.read()

    def drop(self) -> None:
        """Drop the view from the catalog if it exists."""
        self.table.drop()
