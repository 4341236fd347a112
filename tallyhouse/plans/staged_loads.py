"""Load staged CSV files by column position. One bad record rejects every file in the same batch."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.columns import Columns
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.csv_files import TEXT_CSV, CsvFormat
from tallyhouse.sources.csv_records import parse_csv_records
from tallyhouse.sources.staging import StagingArea, read_staged_files
from tallyhouse.storage import files as file_system
from tallyhouse.storage.scratch import Scratch
from tallyhouse.tables.catalog import WriterCheckpoint, Table
from tallyhouse.tables.receipts import ReceiptLog
from tallyhouse.tables.spec import TableSpec

# Schema of the trade files submitted by trading desks, in field order.
TRADE_FILE_FIELDS = {
    "ticker_symbol": "string",
    "trade_type": "string",
    "price": "double",
    "quantity": "bigint",
    "description": "string",
}

# Lineage columns in the target table. These do not map to CSV fields.
ORIGIN_COLUMNS = {"load_id": "bigint", "file_name": "string"}

STAGED_TRADES = TableSpec({**ORIGIN_COLUMNS, **TRADE_FILE_FIELDS})

_FILE_IDENTITY = ["staged_name", "checksum"]


@dataclass(frozen=True)
class StagedLoadReport:
    """Counts of rows appended, loads rejected and files purged in one run."""

    rows_loaded: int = 0
    failed_loads: int = 0
    files_purged: int = 0


def load_files(
    files_df: DataFrame,
    target: Table,
    csv_format: CsvFormat = TEXT_CSV,
    batch_column: str = "load_id",
    checkpoint: WriterCheckpoint | None = None,
) -> StagedLoadReport:
    """Append the records in ``files_df`` to ``target``, using its schema for field order and types.

    Files with the same ``batch_column`` value are loaded atomically. Each failed batch appends one row to
    ``<target>_failures``, identifying its first bad record.
    """
    with Scratch(target.spark) as scratch:
        records_df, failures_df, failure_count = _parse_and_validate(
            files_df, target, csv_format, batch_column, scratch
        )
        target.beside("failures").append(failures_df, checkpoint)
        return StagedLoadReport(target.append(records_df, checkpoint), failure_count)


def load_new_files(
    staging_dir: str, target: Table, csv_format: CsvFormat = TEXT_CSV
) -> StagedLoadReport:
    """Incrementally load staged files into ``target``, identifying new files by name and checksum.

    Source files are retained. ``<target>_failures`` is overwritten with the loads that still fail.
    """
    if not file_system.exists(target.spark, staging_dir):
        return StagedLoadReport()
    with Scratch(target.spark) as scratch:
        pending_df = scratch.save(
            _filter_unloaded_files(
                _read_files_with_checksums(target.spark, staging_dir, csv_format),
                target,
            )
        )
        return _load_with_receipts(pending_df, target, csv_format, scratch)


def load_and_purge(area: StagingArea, target: Table) -> StagedLoadReport:
    """Load a staging area, then purge all loaded files, including those left by an interrupted run."""
    if not file_system.exists(target.spark, area.path):
        return StagedLoadReport()
    with Scratch(target.spark) as scratch:
        staged_df = scratch.save(
            _read_files_with_checksums(target.spark, area.path, area.csv_format)
        )
        report = _load_with_receipts(
            _filter_unloaded_files(staged_df, target), target, area.csv_format, scratch
        )
        loaded_df = loaded_files(target).confirmed()
        if loaded_df is None:
            return report
        return replace(
            report,
            files_purged=area.purge(
                staged_df.join(loaded_df, _FILE_IDENTITY, "left_semi")
            ),
        )


def loaded_files(target: Table) -> ReceiptLog:
    """Return the ``<target>_files`` log, which tracks every file loaded from a staging directory."""
    return ReceiptLog(target.beside("files"), target)


def file_fields(target: Table) -> Columns:
    """Return the expected input file schema for ``target``, in field order."""
    return {
        name: dtype
        for name, dtype in target.state().spec.columns.items()
        if name not in ORIGIN_COLUMNS
    }


def _read_files_with_checksums(
    spark: SparkSession, staging_dir: str, csv_format: CsvFormat
) -> DataFrame:
    staged_df = read_staged_files(spark, staging_dir, csv_format)
    return staged_df.withColumn("checksum", F.xxhash64("csv_text")).hint("rebalance")


def _filter_unloaded_files(files_df: DataFrame, target: Table) -> DataFrame:
    loaded_df = loaded_files(target).confirmed()
    return (
        files_df
        if loaded_df is None
        else files_df.join(loaded_df, _FILE_IDENTITY, "left_anti")
    )


def _load_with_receipts(
    files_df: DataFrame, target: Table, csv_format: CsvFormat, scratch: Scratch
) -> StagedLoadReport:
    records_df, failures_df, failure_count = _parse_and_validate(
        files_df, target, csv_format, "load_id", scratch
    )
    target.beside("failures").replace(failures_df)
    valid_files_df = lookup_join(
        files_df.select(*_FILE_IDENTITY, *ORIGIN_COLUMNS),
        failures_df,
        "load_id",
        "left_anti",
    )
    if valid_files_df.isEmpty():
        return StagedLoadReport(failed_loads=failure_count)
    return StagedLoadReport(
        target.append(records_df, loaded_files(target).issue(valid_files_df)),
        failure_count,
    )


def _parse_and_validate(
    files_df: DataFrame,
    target: Table,
    csv_format: CsvFormat,
    batch_column: str,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame, int]:
    """Parse the files once and return the records from valid batches, the failed batches and the failure count."""
    lineage_columns = [name for name in ORIGIN_COLUMNS if name in files_df.columns]
    records_df = scratch.save(
        parse_csv_records(
            files_df.select(*lineage_columns, "csv_text"),
            file_fields(target),
            csv_format,
        )
    )
    failures_df, metrics = scratch.save_measured(
        records_df.filter("reason IS NOT NULL")
        .groupBy(batch_column)
        .agg(
            F.count("*").alias("bad_records"),
            F.min(F.struct("file_name", "record_no", "reason")).alias(
                "first_bad_record"
            ),
        )
    )
    valid_df = lookup_join(records_df, failures_df, batch_column, "left_anti")
    return valid_df.select(*target.state().spec.columns), failures_df, metrics["rows"]
