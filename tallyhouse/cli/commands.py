"""CLI command registry. Most commands are library functions; the rest wrap one to open a source or trim a report."""

import os
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli import streams, tables
from tallyhouse.cli.options import TOKEN_ENV_VAR
from tallyhouse.datasets import artists, customers, fares
from tallyhouse.errors import TallyhouseError
from tallyhouse.ledger import book, feed, lots, maintenance, replay, transfers
from tallyhouse.ledger.book import Ledger
from tallyhouse.ledger.totals import TickerTotals
from tallyhouse.operators import profiling
from tallyhouse.plans import (
    database_loads,
    end_of_day,
    loads,
    scheduled_append,
    staged_loads,
    trip_files,
    warehouse,
)
from tallyhouse.plans.report_tables import refresh_reports
from tallyhouse.plans.staged_refresh import stage_load_purge
from tallyhouse.plans.star_schema import load_sales
from tallyhouse.sources.csv_files import TEXT_CSV, CsvFormat, read_csv_inferred
from tallyhouse.sources.csv_records import find_bad_records
from tallyhouse.sources.database import Database
from tallyhouse.sources.exports import Export
from tallyhouse.sources.paged_api import HttpFetcher, PagedApi
from tallyhouse.sources.staging import StagingArea, read_staged_files
from tallyhouse.storage.scratch import Scratch
from tallyhouse.tables import clustering, statements
from tallyhouse.tables.catalog import Namespace, WriterCheckpoint, Table
from tallyhouse.tables.inserts import InsertReport
from tallyhouse.tables.spec import TableSpec

Report = dict[str, Any]


def fetch_artists(
    url: str, terms: list[str], target: Table, max_calls: int = 8
) -> loads.LoadReport:
    """Load artists matching the search terms from a live search API.

    ``url`` is a template with the placeholders {search_term}, {page_offset} and {page_size}.
    """
    token = os.environ.get(TOKEN_ENV_VAR)
    fetcher = HttpFetcher(url, {"Authorization": f"Bearer {token}"} if token else {})
    search_terms_df = target.spark.createDataFrame(
        [(term,) for term in terms], "search_term string"
    )
    pages_df = PagedApi(
        fetcher, artists.ITEMS_PATH, max_concurrent_calls=max_calls
    ).read(search_terms_df)
    return loads.load_artists(
        pages_df.filter("status <> 'absent'"), target, strict=True
    )


def refresh_warehouse(
    sources: warehouse.WarehouseSources,
    namespace: Namespace,
    run_id: str,
    only: list[str] | None = None,
    retry_pause_seconds: float = warehouse.RETRY_PAUSE_SECONDS,
) -> list[Report]:
    """Run all four warehouse loads, or a selected subset, skipping those already completed for the run id."""
    failed_loads = warehouse.refresh_warehouse(
        sources, namespace, run_id, only or warehouse.LOADS, retry_pause_seconds
    )
    if failed_loads:
        raise TallyhouseError(f"these loads failed: {', '.join(failed_loads)}")
    return _collect_as_dicts(warehouse.refresh_counts(namespace, run_id))


def import_csv(source: str, target: Table, csv_format: CsvFormat = TEXT_CSV) -> Report:
    """Overwrite a table from CSV files, inferring the schema from all values."""
    return _write_table(read_csv_inferred(target.spark, source, csv_format), target)


def import_query(
    database: Database, query: str, split_by: str, target: Table
) -> Report:
    """Overwrite a table with a database query result, range-partitioning the read on an integer column."""
    return _write_table(database.read_query(query, split_by), target)


def publish_table(source: Table, database: Database, table: str) -> Report:
    """Copy a table to a new database table; an existing database table is left unchanged."""
    return {"rows": database.create_table(source.read(), table)}


def stage_table(source: Table, area: StagingArea) -> Report:
    """Export a table to a staging area as CSV files, replacing the previous export."""
    return {
        "export": area.export(source.read(), source.name),
        "staging_area": area.path,
        "files": area.files().count(),
    }


def load_staged(
    area: StagingArea, target: Table, purge: bool = False
) -> staged_loads.StagedLoadReport:
    """Append staged CSV files that have not been loaded yet. A missing target is created with the trade schema.

    With ``purge``, all loaded files are then purged from the staging area.
    """
    target.create(staged_loads.STAGED_TRADES, if_absent=True)
    if purge:
        return staged_loads.load_and_purge(area, target)
    return staged_loads.load_new_files(area.path, target, area.csv_format)


def list_expired_files(area: StagingArea, target: Table) -> Report:
    """Write the names of a staging area's replaced and purged files to a table for a retention job to expire."""
    return _write_table(area.expired_files(), target)


def validate_staged(
    folder: str, target: Table, csv_format: CsvFormat = TEXT_CSV
) -> Report:
    """Write every staged record that would fail its load to ``<target>_bad_records``."""
    fields = (
        staged_loads.file_fields(target)
        if target.exists()
        else staged_loads.TRADE_FILE_FIELDS
    )
    files = read_staged_files(target.spark, folder, csv_format)
    return _write_table(
        find_bad_records(files, fields, csv_format), target.beside("bad_records")
    )


def profile(spark: SparkSession, source: str) -> list[Report]:
    """Profile Parquet files, reporting each column's type and its non-null, missing and distinct counts."""
    df = spark.read.parquet(source)
    distinct_counts = profiling.profile_distinct_counts(df).drop("non_null_count")
    return _collect_as_dicts(
        profiling.profile_columns(df)
        .join(distinct_counts, "column_name")
        .orderBy("column_no")
    )


def reload_month(trips: DataFrame, namespace: Namespace, month: str) -> Report:
    """Overwrite one month (e.g. 2024-01) of ``trips_by_month`` with that month's cleaned trips."""
    return {
        "rows": trip_files.reload_month(
            trip_files.monthly_trips(namespace), month, trips
        )
    }


def train_fare_model(trips: DataFrame, cutoff: date, models: Export) -> Report:
    """Train the fare model on trips before the cutoff date, save it and report its error on the remaining trips."""
    report = fares.train_fare_model(trips, cutoff, models)
    return {
        "model_error": report.model_error,
        "mean_fare_error": report.mean_fare_error,
    }


def screen_fares(
    trips: DataFrame, models: Export, target: Table, tolerance: float = fares.TOLERANCE
) -> Report:
    """Write trips whose fare deviates from the latest saved model's prediction by more than the tolerance."""
    return _write_table(
        fares.find_implausible_fares(fares.load_fare_model(models), trips, tolerance),
        target,
    )


def build_ledger(
    namespace: Namespace, instruments: DataFrame, pending: DataFrame
) -> Report:
    """Recreate the ledger tables and populate them from instruments and pending trades."""
    book.build_ledger(namespace, instruments, pending)
    return {table.name: table.state().rows for table in namespace.tables()}


def insert_trades(ledger: Ledger, pending: DataFrame, batch_no: int) -> InsertReport:
    """Insert valid pending trades with sequential ids and quarantine the rest.

    ``batch_no`` must increase with each batch, which makes reruns idempotent.
    """
    return ledger.insert_trades(pending, WriterCheckpoint("inserts", batch_no))


def maintain_ledger(ledger: Ledger) -> list[statements.StatementReport]:
    """Run the predefined bulk corrections, skipping any statement that would violate a constraint."""
    return maintenance.run_maintenance(ledger)


def refresh_totals(ledger: Ledger, changes: DataFrame, merge: bool = False) -> None:
    """Refresh totals per ticker and side from a change feed. With ``merge``, also merge the feed into the trades."""
    TickerTotals(ledger).refresh(changes, merge)


def match_lots(ledger: Ledger, target: Table) -> Report:
    """Match each ticker's sells to its buy lots in FIFO order and write the result to a table."""
    with Scratch(ledger.spark) as scratch:
        return _write_table(lots.match_lots(ledger.trades.read(), scratch), target)


def transfer(
    ledger: Ledger, requests: DataFrame, policy: transfers.TransferPolicy, batch_no: int
) -> Report:
    """Apply one batch of transfers, deferring requests that touch the same trade as an earlier request.

    ``batch_no`` must increase with each batch, which makes reruns idempotent.
    """
    outcomes = transfers.run_transfers(
        ledger,
        requests,
        policy,
        WriterCheckpoint(f"{policy.asset} transfers", batch_no),
    )
    return dict(outcomes.groupBy("outcome").count().collect())


def close_day(ledger: Ledger, day: date, feeds: end_of_day.DayFeeds) -> Report:
    """Ingest a day's trades, changes and transfers and refresh the views. Rerun to resume."""
    return dict(
        end_of_day.close_day(ledger, day, feeds).select("job", "figures").collect()
    )


def _write_table(df: DataFrame, target: Table) -> Report:
    return {"rows": target.replace(df, TableSpec.of(df)), "columns": dict(df.dtypes)}


def _collect_as_dicts(summary_df: DataFrame) -> list[Report]:
    return [row.asDict() for row in summary_df.collect()]


COMMANDS = {
    "load-trips": loads.load_trips,
    "load-customers": loads.load_customers,
    "load-retail": loads.load_retail,
    "load-artists": loads.load_artists,
    "fetch-artists": fetch_artists,
    "refresh-warehouse": refresh_warehouse,
    "refresh-reports": refresh_reports,
    "merge-customers": customers.merge_customers,
    "merge-artists": artists.merge_artists,
    "reload-month": reload_month,
    "load-sales": load_sales,
    "trips-to-database": database_loads.append_trip_csv,
    "csv-to-database": database_loads.insert_csv_by_name,
    "publish-table": publish_table,
    "import-query": import_query,
    "import-csv": import_csv,
    "convert-trips": trip_files.convert_trips,
    "sample": trip_files.export_sample,
    "profile": profile,
    "stage-table": stage_table,
    "validate-staged": validate_staged,
    "load-staged": load_staged,
    "stage-load-purge": stage_load_purge,
    "list-expired-files": list_expired_files,
    "train-fare-model": train_fare_model,
    "screen-fares": screen_fares,
    "build-ledger": build_ledger,
    "insert-trades": insert_trades,
    "maintain-ledger": maintain_ledger,
    "merge-changes": feed.merge_changes,
    "refresh-totals": refresh_totals,
    "match-lots": match_lots,
    "write-history": feed.write_history,
    "transfer": transfer,
    "replay-transfers": replay.replay_transfers,
    "close-day": close_day,
    "catch-up": scheduled_append.catch_up,
    "update": tables.update,
    "delete": tables.delete,
    "truncate": statements.truncate,
    "materialize": tables.materialize,
    "cluster": tables.cluster,
    "bucket": clustering.bucket,
    "divide": clustering.divide,
    "list-unused-folders": tables.list_unused_folders,
    "stream-land": streams.land,
    "stream-flatten": streams.flatten,
    "stream-route": streams.route,
    "stream-deduplicate": streams.deduplicate,
    "stream-count": streams.count,
    "stream-sessions": streams.sessions,
    "stream-files": streams.staged_files,
    "stream-buys": streams.buys,
    "stream-changes": streams.changes,
    "stream-transfers": streams.transfers,
    "stream-deliveries": streams.deliveries,
}
