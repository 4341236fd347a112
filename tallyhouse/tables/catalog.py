"""Catalog tables with atomic writes through staging and publishing.

A table is an ordinary external Parquet table, so any Spark SQL user can read it by name. Every write goes to a
run-specific staging directory first and is then published atomically::

    <namespace>/<table>/version-<stamp>/    the table location; an overwrite points the catalog at a new one
        load-000000/                        the initial load
        load-000001/                        an append, renamed into place

Each load includes a small ``_state.json``, so constraints, the last assigned id and writer checkpoints are
committed together with the data. This requires storage with atomic directory renames, and a single writer per
table at a time. Previous versions are retained, so a DataFrame keeps reading the snapshot it was created from.

In a range-partitioned table, each load has one directory per range, and a later load may supersede some of them.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.columns import to_ddl, quote, enforce_schema
from tallyhouse.errors import DependencyError, TableExistsError, TallyhouseError
from tallyhouse.storage import files
from tallyhouse.storage.files import RunFolder
from tallyhouse.storage.scratch import observe_metrics, get_checkpoint_dir
from tallyhouse.tables import divided
from tallyhouse.tables.spec import TableSpec

logger = logging.getLogger(__name__)

_STATE_FILE = "_state.json"
_RANGE_COLUMN = "_range"

# While a table is being re-registered, a view with this suffix records its previous version for recovery.
_OUTGOING = "_outgoing"

# Dropping a schema deletes its directory, so the schema location is an empty directory next to the tables.
_CATALOG_FOLDER = "/_catalog"

# A batch number, an ISO date, or a list of these.
Position = int | str | list[int | str]


@dataclass(frozen=True)
class WriterCheckpoint:
    """The progress of a ``writer``, as a monotonically increasing ``position``.

    A write is skipped if the table has already committed its checkpoint, which makes job restarts idempotent.
    """

    writer: str
    position: Position


@dataclass(frozen=True)
class TableState:
    """Metadata committed together with a table's data. ``notes`` holds arbitrary job metadata.

    ``parts`` lists the (load, range) pairs that hold the current rows of a range-partitioned table.
    """

    spec: TableSpec
    rows: int = 0
    last_id: int = 0
    progress: Mapping[str, Position] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    parts: Sequence[Sequence[int]] = field(default_factory=list)
    location: str = ""
    loads: int = 0

    @property
    def version(self) -> str:
        """A version identifier that changes with every write."""
        return f"{self.location}@{self.loads}"

    def folders(self, range_ids: Container[int] | None = None) -> list[str]:
        """Return the active partition paths for the given ranges, or for all ranges by default."""
        selected_parts = [
            (load, range_id)
            for load, range_id in self.parts
            if range_ids is None or range_id in range_ids
        ]
        return [
            f"{_get_load_path(self.location, load)}/{_RANGE_COLUMN}={range_id}"
            for load, range_id in selected_parts
        ]

    def includes(self, step: WriterCheckpoint | None) -> bool:
        """Return whether ``step``, or a later checkpoint from the same writer, has been committed."""
        return (
            step is not None
            and step.writer in self.progress
            and self.progress[step.writer] >= step.position
        )


class Namespace:
    """A catalog schema and the root directory of its tables."""

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        self._wanted_location = location
        self._folder = ""

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Return a new namespace under the checkpoint directory, for trial runs and ad hoc results."""
        name = _generate_unique_name("trial")
        return cls(spark, name, f"{get_checkpoint_dir(spark)}/{name}")

    @property
    def folder(self) -> str:
        """The root directory of the tables. The first access creates the namespace if it does not exist."""
        return self._folder or self.create()._folder

    def create(self) -> Self:
        """Create the namespace if it does not exist. An existing namespace keeps its location."""
        if self.exists():
            self._folder = self._catalog_location().removesuffix(_CATALOG_FOLDER)
        else:
            default_location = (
                f"{self.spark.conf.get('spark.sql.warehouse.dir')}/{self.name}.db"
            )
            self._folder = files.qualify_path(
                self.spark, self._wanted_location or default_location
            )
            statement = f"CREATE SCHEMA IF NOT EXISTS {quote(self.name)} LOCATION ?"
            self.spark.sql(statement, [self._folder + _CATALOG_FOLDER])
        return self

    def exists(self) -> bool:
        """Return whether the namespace exists in the catalog."""
        return self.spark.catalog.databaseExists(quote(self.name))

    def table(self, name: str) -> "Table":
        """Return a handle to a table, which need not exist yet."""
        return Table(self, name)

    def tables(self) -> list["Table"]:
        """List the tables in the namespace that this library maintains."""
        catalog_rows = self.spark.sql(f"SHOW TABLES IN {quote(self.name)}").collect()
        names = {
            row.tableName.removesuffix(_OUTGOING)
            for row in catalog_rows
            if not row.isTemporary
        }
        tables = map(self.table, sorted(names))
        return [
            table
            for table in tables
            if files.glob_exists(self.spark, f"{table.folder}/version-*")
        ]

    def specs(self) -> dict[str, TableSpec]:
        """Return the specs of the :meth:`tables`, keyed by table name."""
        return {table.name: table.state().spec for table in self.tables()}

    def sql_name(self, name: str) -> str:
        """Return the qualified and quoted name of a table or view in this namespace."""
        return f"{quote(self.name)}.{quote(name)}"

    def drop(self) -> None:
        """Drop the namespace, its tables and its views from the catalog without deleting any data files."""
        if not self.exists():
            return
        has_managed_tables = any(
            entry.tableType == "MANAGED"
            for entry in self.spark.catalog.listTables(quote(self.name))
        )
        if has_managed_tables or not self._catalog_location().endswith(_CATALOG_FOLDER):
            raise DependencyError(
                f"dropping {self.name} would delete files that belong to someone else"
            )
        self._wanted_location = self._wanted_location or self.folder
        self.spark.sql(f"DROP SCHEMA {quote(self.name)} CASCADE")
        self._folder = ""

    def _catalog_location(self) -> str:
        return dict(self.spark.sql(f"DESCRIBE SCHEMA {quote(self.name)}").collect())[
            "Location"
        ]


class Table:
    """A versioned table. Writes here enforce the schema; ``inserts`` and ``statements`` enforce constraints."""

    def __init__(self, namespace: Namespace, name: str) -> None:
        self.namespace = namespace
        self.spark = namespace.spark
        self.name = name.lower()
        self.sql_name = namespace.sql_name(self.name)
        self._outgoing = namespace.sql_name(self.name + _OUTGOING)

    @property
    def folder(self) -> str:
        """The parent directory of the table's version and staging directories."""
        return f"{self.namespace.folder}/{self.name}"

    def beside(self, suffix: str) -> "Table":
        """Return a companion table, such as ``trades_rejects`` for ``trades``."""
        return self.namespace.table(f"{self.name}_{suffix}")

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.sql_name) or self._recover()

    def state(self) -> TableState:
        """Return the latest committed state, including the spec, row count and writer checkpoints."""
        try:
            table_info = json.loads(
                self.spark.sql(
                    f"DESCRIBE TABLE EXTENDED {self.sql_name} AS JSON"
                ).collect()[0][0]
            )
        except AnalysisException:
            if not self._recover():
                raise
            return self.state()
        view_version = divided.parse_view_version(table_info.get("view_text", ""))
        state = self._state_at(
            f"{self.folder}/{view_version.partition('@')[0]}"
            if view_version
            else table_info.get("location")
        )
        if view_version and not state.version.endswith(view_version):
            # A writer was interrupted after publishing its load but before updating the catalog.
            self._register(state)
        return state

    def includes(self, step: WriterCheckpoint | None) -> bool:
        """Return whether the table exists and has committed ``step`` or a later checkpoint from its writer."""
        return step is not None and self.exists() and self.state().includes(step)

    def ranges_of(self, rows: DataFrame) -> set[int] | None:
        """Return the range ids of ``rows``, for :meth:`read` and :meth:`rewrite`. None means the whole table."""
        range_spec = self.state().spec.ranges
        if range_spec is None:
            return set() if rows.isEmpty() else None
        return {
            range_id
            for (range_id,) in rows.select(range_spec.number(rows)).distinct().collect()
        }

    def read(self, range_ids: Container[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to ``range_ids``. Later writes don't affect the result."""
        state = self.state()
        if state.spec.buckets and range_ids is None:
            # Bucketing metadata is only available through the catalog, whose cached file listing may be stale.
            self.spark.catalog.refreshTable(self.sql_name)
            return self.spark.table(self.sql_name)
        paths = (
            [state.location]
            if range_ids is None and not state.spec.ranges
            else state.folders(range_ids)
        )
        if not paths:
            return self.spark.table(self.sql_name).filter("false")
        return self.spark.read.schema(to_ddl(state.spec.columns)).parquet(
            *paths, recursiveFileLookup=True
        )

    def create(self, spec: TableSpec, if_absent: bool = False) -> Self:
        """Create an empty table."""
        if not self.exists():
            self._publish_version(None, TableState(spec), None)
        elif not if_absent:
            raise TableExistsError(f"table {self.sql_name} exists already")
        return self

    def replace(
        self,
        rows: DataFrame,
        spec: TableSpec | None = None,
        step: WriterCheckpoint | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> int:
        """Overwrite the table with ``rows``, creating it if needed, and return the row count.

        The rows may be derived from the table itself. If ``spec`` is omitted, the current spec is kept.
        """
        old_state = self.state() if self.exists() else None
        if old_state and old_state.includes(step):
            return old_state.rows
        base_state = old_state or TableState(TableSpec.of(rows))
        new_state = _advance_state(
            replace(base_state, spec=spec or base_state.spec), step, notes
        )
        return self._publish_version(rows, new_state, old_state).rows

    def append(self, rows: DataFrame, step: WriterCheckpoint | None = None) -> int:
        """Append rows without rewriting existing data, creating the table if needed. Return the number appended."""
        if not self.exists():
            return self.replace(rows, step=step)
        old_state = self.state()
        if old_state.includes(step):
            return 0
        return (
            self._publish_load(rows, _advance_state(old_state, step, None)).rows
            - old_state.rows
        )

    def rewrite(
        self,
        range_ids: Container[int] | None,
        rows: DataFrame,
        step: WriterCheckpoint | None = None,
    ) -> None:
        """Overwrite the partitions in ``range_ids`` with ``rows``, leaving the files of all others untouched."""
        if range_ids is None:
            self.replace(rows, step=step)
        elif not (old_state := self.state()).includes(step):
            retained_parts = [
                part for part in old_state.parts if part[1] not in range_ids
            ]
            removed_count = (
                self.read(range_ids).count()
                if len(retained_parts) < len(old_state.parts)
                else 0
            )
            self._publish_load(
                rows,
                _advance_state(
                    replace(
                        old_state,
                        rows=old_state.rows - removed_count,
                        parts=retained_parts,
                    ),
                    step,
                    None,
                ),
            )

    def amend(
        self,
        spec: TableSpec | None = None,
        last_id: int = 0,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Update constraints or notes, add nullable columns or reserve ids up to ``last_id``. No data is rewritten."""
        old_state = self.state()
        new_state = _advance_state(
            replace(
                old_state,
                spec=spec or old_state.spec,
                last_id=max(old_state.last_id, last_id),
            ),
            None,
            notes,
        )
        existing_columns = self.spark.table(self.sql_name).columns
        added_columns = {
            name: dtype
            for name, dtype in new_state.spec.columns.items()
            if name not in existing_columns
        }
        if added_columns and not new_state.spec.ranges:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} ADD COLUMNS ({to_ddl(added_columns)})"
            )
        self._drop_outdated_partitions(old_state, self._publish_load(None, new_state))

    def clear(self, spec: TableSpec | None = None) -> None:
        """Truncate the table, keeping its checkpoints, last assigned id and, unless ``spec`` is given, its spec."""
        old_state = self.state()
        self._publish_version(
            None, replace(old_state, spec=spec or old_state.spec), old_state
        )

    def drop(self) -> None:
        """Drop the table from the catalog if it exists, without deleting its files."""
        if self.exists():
            old_state = self.state()
            self._recover()
            self._unregister(old_state)
            self._drop_outdated_partitions(old_state, None)

    def unused_folders(self) -> list[str]:
        """List old versions, superseded partitions and failed runs' staging paths for a retention job to expire."""
        state = self.state()
        names = files.list_names(self.spark, self.folder)
        unused_paths = [
            f"{self.folder}/{name}"
            for name in names
            if not state.location.endswith(name)
        ]
        loads = range(state.loads if state.spec.ranges else 0)
        written_parts = [
            (load, range_id)
            for load in loads
            for range_id in self._ranges_in(_get_load_path(state.location, load))
        ]
        return unused_paths + sorted(
            set(replace(state, parts=written_parts).folders()) - set(state.folders())
        )

    def _state_at(self, location: str | None) -> TableState:
        load_count = _count_loads(self.spark, location) if location else 0
        if not load_count:
            raise TallyhouseError(f"{self.sql_name} was not made by this library")
        state_dict = json.loads(
            files.read_text(
                self.spark, f"{_get_load_path(location, load_count - 1)}/{_STATE_FILE}"
            )
        )
        return TableState(
            TableSpec.from_dict(state_dict.pop("spec")),
            **state_dict,
            location=location,
            loads=load_count,
        )

    def _publish_version(
        self,
        rows: DataFrame | None,
        new_state: TableState,
        old_state: TableState | None,
    ) -> TableState:
        location = f"{self.folder}/{files.generate_run_name('version')}"
        new_state = self._publish_load(
            rows, replace(new_state, rows=0, parts=[], location=location, loads=0)
        )
        if old_state is None or (old_state.spec.ranges and new_state.spec.ranges):
            self._register(new_state)
        elif not (
            old_state.spec.ranges or new_state.spec.ranges
        ) and _build_table_definition(old_state.spec) == _build_table_definition(
            new_state.spec
        ):
            self.spark.sql(f"ALTER TABLE {self.sql_name} SET LOCATION ?", [location])
        else:
            # Spark can't alter the columns or the layout of a Parquet table, so drop and re-register it.
            old_version = old_state.location.rpartition("/")[2]
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._outgoing} AS SELECT '{old_version}' AS version"
            )
            try:
                self._unregister(old_state)
                self._register(new_state)
            finally:
                self._recover()
        self._drop_outdated_partitions(old_state, new_state)
        return new_state

    def _recover(self) -> bool:
        """Resolve any pending re-registration, rolling back to the old version unless the new one was registered."""
        if not self.spark.catalog.tableExists(self._outgoing):
            return False
        if not self.spark.catalog.tableExists(self.sql_name):
            self._register(
                self._state_at(
                    f"{self.folder}/{self.spark.table(self._outgoing).first().version}"
                )
            )
        self.spark.sql(f"DROP VIEW {self._outgoing}")
        return True

    def _publish_load(self, rows: DataFrame | None, state: TableState) -> TableState:
        staging_dir = RunFolder(self.spark, self.folder, "stage")
        if rows is not None:
            metrics = self._write(rows, state.spec, staging_dir.path)
            logger.info(
                "staged %d rows for %s in %s",
                metrics["rows"],
                self.sql_name,
                staging_dir.path,
            )
            last_id = max(state.last_id, metrics["top_id"] or 0)
            new_parts = (
                [
                    [state.loads, range_id]
                    for range_id in self._ranges_in(staging_dir.path)
                ]
                if state.spec.ranges
                else []
            )
            state = replace(
                state,
                rows=state.rows + metrics["rows"],
                last_id=last_id,
                parts=[*state.parts, *new_parts],
            )
        state_dict = {
            name: getattr(state, name)
            for name in ("rows", "last_id", "progress", "notes", "parts")
        }
        state_json = json.dumps({"spec": state.spec.to_dict(), **state_dict})
        files.write_text(self.spark, f"{staging_dir.path}/{_STATE_FILE}", state_json)
        staging_dir.publish_as(_get_load_path(state.location, state.loads))
        published_state = replace(state, loads=state.loads + 1)
        if state.loads and state.spec.ranges:
            self._register(published_state)
        elif state.loads:
            self.spark.catalog.refreshTable(self.sql_name)
        return published_state

    def _write(self, rows: DataFrame, spec: TableSpec, path: str) -> dict[str, Any]:
        rows = spec.aligned(enforce_schema(rows, spec.columns))
        if spec.ranges:
            # Rebalance to write few files per range while splitting any range that is too large for one task.
            rows = rows.withColumn(_RANGE_COLUMN, spec.ranges.number(rows)).hint(
                "rebalance", _RANGE_COLUMN
            )
        rows, observation = observe_metrics(rows, top_id=F.max(spec.serial or F.lit(0)))
        if spec.buckets:
            # Bucketed writes require a named table. It is external, so dropping it leaves the files in place.
            staging_table = self.namespace.sql_name(_generate_unique_name("stage"))
            bucket_column = spec.buckets.column
            rows.write.bucketBy(spec.buckets.count, bucket_column).sortBy(
                bucket_column
            ).saveAsTable(staging_table, "parquet", path=path)
            self.spark.sql(f"DROP TABLE {staging_table}")
        else:
            rows.write.parquet(path, partitionBy=_RANGE_COLUMN if spec.ranges else None)
        return observation.get

    def _ranges_in(self, load_path: str) -> list[int]:
        names = files.list_names(self.spark, load_path)
        return [
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{_RANGE_COLUMN}=")
        ]

    def _register(self, state: TableState) -> None:
        if backing_table := self._partitioned_name(state):
            columns = state.spec.columns
            divided.publish_partitions(
                self.spark,
                self.sql_name,
                backing_table,
                columns,
                state.version,
                state.folders(),
            )
        else:
            self.spark.sql(
                f"CREATE TABLE {self.sql_name} {_build_table_definition(state.spec)} LOCATION ?",
                [state.location],
            )

    def _unregister(self, state: TableState) -> None:
        self.spark.sql(
            f"DROP {'VIEW' if state.spec.ranges else 'TABLE'} {self.sql_name}"
        )

    def _partitioned_name(self, state: TableState | None) -> str | None:
        if not (state and state.spec.ranges):
            return None
        return self.namespace.sql_name(
            divided.get_partitioned_table_name(self.name, state.spec.columns)
        )

    def _drop_outdated_partitions(
        self, old_state: TableState | None, new_state: TableState | None
    ) -> None:
        if self._partitioned_name(old_state) not in (
            None,
            self._partitioned_name(new_state),
        ):
            self.spark.sql(f"DROP TABLE {self._partitioned_name(old_state)}")


def _generate_unique_name(prefix: str) -> str:
    return files.generate_run_name(prefix).replace("-", "_").lower()


def _build_table_definition(spec: TableSpec) -> str:
    definition = (
        f"({to_ddl(spec.columns)}) USING parquet OPTIONS (recursiveFileLookup 'true')"
    )
    if spec.buckets:
        bucket_column = quote(spec.buckets.column)
        definition += f" CLUSTERED BY ({bucket_column}) SORTED BY ({bucket_column}) INTO {spec.buckets.count} BUCKETS"
    return definition


def _get_load_path(location: str, load_number: int) -> str:
    return f"{location}/load-{load_number:06d}"


def _count_loads(spark: SparkSession, location: str) -> int:
    """Count loads by exponential search. Numbering has no gaps, so a few probes suffice however many a stream adds."""

    def is_load_missing(load_number: int) -> bool:
        return not files.exists(spark, _get_load_path(location, load_number))

    upper_bound = 1
    while not is_load_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(upper_bound), True, key=is_load_missing)


def _advance_state(
    state: TableState, step: WriterCheckpoint | None, notes: Mapping[str, Any] | None
) -> TableState:
    progress = (
        {**state.progress, step.writer: step.position} if step else state.progress
    )
    return replace(state, progress=progress, notes={**state.notes, **(notes or {})})
