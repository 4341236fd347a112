"""Versioned output folders, where each run supersedes the previous one without deleting it."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse.columns import Columns, to_ddl
from tallyhouse.storage import files
from tallyhouse.storage.files import RunFolder


class Export:
    """An output folder with one subfolder per completed run. The latest run is the current output."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a path to write to, and publish it as the current output if the block exits without an error."""
        draft = RunFolder(self.spark, self.folder, "draft")
        try:
            yield draft.path
        except Exception:
            draft.remove()
            raise
        draft.publish_as(f"{self.folder}/{files.generate_run_name('run')}")

    def runs(self) -> list[str]:
        """Return the paths of all completed runs, oldest first."""
        names = (
            files.list_names(self.spark, self.folder)
            if files.exists(self.spark, self.folder)
            else []
        )
        return [f"{self.folder}/{name}" for name in names if name.startswith("run-")]

    def current(self) -> str:
        """Return the path of the latest completed run."""
        runs = self.runs()
        if not runs:
            raise FileNotFoundError(f"no run has finished in {self.folder}")
        return runs[-1]

    def show_as(
        self, sql_name: str, columns: Columns, file_format: str, **options: object
    ) -> None:
        """Point an external catalog table at the current run, so readers have a stable table name across runs."""
        location = files.qualify_path(self.spark, self.current())
        if self.spark.catalog.tableExists(sql_name):
            self.spark.sql(f"ALTER TABLE {sql_name} SET LOCATION ?", [location])
        else:
            str_options = {name: str(value) for name, value in options.items()}
            self.spark.catalog.createTable(
                sql_name,
                location,
                file_format,
                StructType.fromDDL(to_ddl(columns)),
                **str_options,
            )
