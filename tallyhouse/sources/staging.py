"""Staging areas: directories of CSV files pending load.

A staged file is named ``<load id>~<file name>``, with the file name percent-encoded. Files with the same load ID are
loaded together. Files without a load ID are grouped as load 0.

Each area stores its state in subdirectories that file readers ignore, so any process can resume another's work::

    _exports/<table>-<time>/    the files of one export
    _current/                   pointer to the current export, if any
    _purged/                    tombstones for purged files

A run deletes only the files it wrote. Other superseded or purged files are excluded from listings and loads, and
remain until the storage retention job removes them.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.columns import FLOATING_TYPES, to_ddl, named
from tallyhouse.functions.numbers import null_if_nan, plain_digits
from tallyhouse.operators.relational import union_distinct
from tallyhouse.sources.csv_files import TEXT_CSV, CsvFormat, write_csv
from tallyhouse.sources.exports import Export
from tallyhouse.storage import files as file_system
from tallyhouse.storage.files import RunFolder, generate_run_name
from tallyhouse.storage.scratch import Scratch

_STAGED_NAME_PATTERN = r"\A(-?[0-9]+)~(.*)\z"
_RECEIPT_SCHEMA = "staged_name string"
_EXPORTS = "_exports"
_CURRENT = "_current"
_PURGED = "_purged"

# Uniquely identifies a delivery, even when a file name is reused.
DELIVERY_KEY = ["staged_name", "staged_at"]

BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def read_staged_files(
    spark: SparkSession, folder: str, csv_format: CsvFormat = TEXT_CSV
) -> DataFrame:
    """Read the files currently in a staging directory. Files that arrive later are picked up by the next call."""
    return StagingArea(spark, folder, csv_format).files()


def as_staged_files(
    binary_files: DataFrame, folder: str, csv_format: CsvFormat
) -> DataFrame:
    """Convert ``binaryFile`` rows to ``staged_name``, ``staged_at``, ``load_id``, ``file_name`` and ``csv_text``.

    ``staged_name`` is the file's path relative to ``folder``.
    """
    root = file_system.qualify_path(binary_files.sparkSession, folder)
    staged_name = F.substr("path", F.lit(len(root) + 2))
    load_id, encoded_name = (
        F.regexp_extract(staged_name, _STAGED_NAME_PATTERN, group) for group in (1, 2)
    )
    file_name = F.try_url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    # decode() would fail the job on a single file with invalid UTF-8. Casting defers this to record validation.
    is_utf8 = csv_format.encoding.upper() == "UTF-8"
    text = (
        F.col("content").cast("string")
        if is_utf8
        else F.decode("content", csv_format.encoding)
    )
    return binary_files.select(
        staged_name.alias("staged_name"),
        F.col("modificationTime").alias("staged_at"),
        F.zeroifnull(load_id.try_cast("bigint")).alias("load_id"),
        F.coalesce(F.when(load_id != "", file_name), staged_name).alias("file_name"),
        text.alias("csv_text"),
    )


class StagingArea:
    """A per-run handle to the staging area at ``folder``, which need not exist yet."""

    def __init__(
        self, spark: SparkSession, folder: str, csv_format: CsvFormat = TEXT_CSV
    ) -> None:
        self.spark = spark
        self.csv_format = csv_format
        self.path = file_system.qualify_path(spark, folder)
        self._current = Export(spark, f"{self.path}/{_CURRENT}")
        self._purged = Export(spark, f"{self.path}/{_PURGED}")
        self._scratch = Scratch(spark)
        self._own_export: RunFolder | None = None
        self._own_files: list[DataFrame] = []

    def export(self, df: DataFrame, table_name: str) -> str:
        """Stage ``df`` as CSV in a timestamped directory named after the target table, and return its path.

        Numbers are written without scientific notation, which the loader rejects. Once complete, the export
        supersedes the previous one, regardless of which run created it.
        """
        float_columns = {
            name: plain_digits(null_if_nan(named(name)))
            for name, dtype in df.dtypes
            if dtype in FLOATING_TYPES
        }
        folder = RunFolder(
            self.spark, f"{self.path}/{_EXPORTS}", quote(table_name, safe="")
        )
        write_csv(df.withColumns(float_columns), folder.path, self.csv_format)
        self._own_files.append(
            self._scratch.save(self._files_in([folder.path]).select("staged_name"))
        )
        self._make_current(folder)
        return folder.path

    def current_export(self) -> str | None:
        """Return the path of the current export, or None if there is none."""
        pointer_dirs = self._current.runs()
        name = (
            file_system.read_text(self.spark, f"{pointer_dirs[-1]}/export")
            if pointer_dirs
            else ""
        )
        return f"{self.path}/{_EXPORTS}/{name}" if name else None

    def put(self, files: DataFrame) -> None:
        """Stage one file per row of ``load_id``, ``file_name`` and ``csv_text``, writing from the executors."""
        write_partition = partial(_write_files, self.path, self.csv_format.encoding)
        written_files = files.select("load_id", "file_name", "csv_text").mapInArrow(
            write_partition, _RECEIPT_SCHEMA
        )
        self._own_files.append(self._scratch.save(written_files))

    def files(self) -> DataFrame:
        """Return delivered files and the current export's files, excluding purged ones; see :func:`as_staged_files`."""
        staged = self._files_in([self.path, self.current_export()])
        tombstone_dirs = self._purged.runs()
        return (
            staged.join(
                self.spark.read.parquet(*tombstone_dirs), DELIVERY_KEY, "left_anti"
            )
            if tombstone_dirs
            else staged
        )

    def purge(self, loaded_files: DataFrame) -> int:
        """Purge a subset of :meth:`files` from the staging area and return the file count."""
        count = loaded_files.count()
        if count:
            with self._purged.replacing() as path:
                loaded_files.select(DELIVERY_KEY).write.parquet(path)
        if count and self._own_files:
            owned_files = union_distinct(self._own_files).join(
                loaded_files, "staged_name", "left_semi"
            )
            owned_files.mapInArrow(
                partial(_remove_files, self.path), _RECEIPT_SCHEMA
            ).count()
        return count

    def purge_export(self) -> int:
        """Purge the current export from the staging area and return its file count."""
        count = self._files_in([self.current_export()]).count()
        self._make_current(None)
        return count

    def expired_files(self) -> DataFrame:
        """Return the ``staged_name`` of every superseded or purged file still in storage, for a retention job."""
        stored_files = self._files_in([self.path])
        if file_system.glob_exists(
            self.spark, exports_glob := f"{self.path}/{_EXPORTS}/*"
        ):
            stored_files = stored_files.union(
                as_staged_files(
                    self.spark.read.load(exports_glob, "binaryFile"),
                    self.path,
                    self.csv_format,
                )
            )
        return stored_files.join(self.files(), DELIVERY_KEY, "left_anti").select(
            "staged_name"
        )

    def _files_in(self, folders: list[str | None]) -> DataFrame:
        existing_folders = [
            folder
            for folder in folders
            if folder and file_system.exists(self.spark, folder)
        ]
        if existing_folders:
            binary_files = self.spark.read.load(
                existing_folders, "binaryFile", recursiveFileLookup=True
            )
        else:
            binary_files = self.spark.createDataFrame([], to_ddl(BINARY_FILE_SCHEMA))
        return as_staged_files(binary_files, self.path, self.csv_format)

    def _make_current(self, export: RunFolder | None) -> None:
        with self._current.replacing() as path:
            file_system.write_text(
                self.spark,
                f"{path}/export",
                export.path.rpartition("/")[2] if export else "",
            )
        previous_export, self._own_export = self._own_export, export
        if previous_export:
            previous_export.remove()


def _resolve_filesystem(address: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(
        quote(address.replace("s3a://", "s3://"), safe=":/@")
    )


def _write_files(
    address: str, encoding: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(address)
    fs.create_dir(folder)
    for batch in batches:
        staged_names = []
        for file in batch.to_pylist():
            staged_names.append(
                f"{file['load_id']}~{quote(file['file_name'], safe='')}"
            )
            # Readers ignore the hidden temp file, so a failed task never exposes a partial file to a load.
            temp_path = f"{folder}/{generate_run_name('.draft')}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                # Spark doesn't list zero-byte files, so an empty file is staged as one blank line.
                stream.write((file["csv_text"] or "\n").encode(encoding))
            fs.move(temp_path, f"{folder}/{staged_names[-1]}")
        yield pa.record_batch({"staged_name": pa.array(staged_names, pa.string())})


def _remove_files(
    address: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(address)
    for batch in batches:
        paths = [f"{folder}/{name}" for name in batch["staged_name"].to_pylist()]
        for file_info in fs.get_file_info(paths):
            # On a task retry, some files may already have been deleted.
            if file_info.is_file:
                fs.delete_file(file_info.path)
        yield batch
