"""Load and export queries that use the datasets as their sources."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintViolationError
from tallyhouse.functions.text import DECIMAL_PATTERN
from tallyhouse.ledger.schema import PENDING_TRADE_COLUMNS
from tallyhouse.operators.cleaning import nullify_missing_markers, nullify_nans
from tallyhouse.operators.reconciliation import reconcile
from tallyhouse.operators.relational import union_all, union_labelled
from tallyhouse.plans import loads, staged_loads, trip_files
from tallyhouse.plans.staged_refresh import stage_load_purge
from tallyhouse.queries.shared_sql import (
    CLEAN_TRIPS,
    DECIMAL,
    FLAT_ARTISTS,
    NULL_MARKERS,
    TRIPS_THROUGH_CSV,
)
from tallyhouse.sources.csv_files import LF_CSV, read_csv, read_csv_text
from tallyhouse.sources.csv_records import find_bad_records
from tallyhouse.sources.exports import Export
from tallyhouse.sources.parquet import dataset_path, read_dataset
from tallyhouse.sources.staging import StagingArea
from tallyhouse.storage.scratch import Scratch
from tallyhouse.tables.catalog import Namespace, Table
from tallyhouse.tables.spec import TableSpec


def loaded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse trips table after a full refresh."""
    target = Namespace.temporary(spark).table("trips")
    loads.load_trips(dataset_path(data_dir, "taxi_trips"), target)
    return target.read()


LOADED_TRIPS_SQL = f"SELECT * FROM {CLEAN_TRIPS}"


def loaded_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse artists table after a full refresh from recorded API pages."""
    target = Namespace.temporary(spark).table("artists")
    loads.load_artists(read_dataset(spark, data_dir, "artist_pages"), target)
    return target.read()


LOADED_ARTISTS_SQL = f"SELECT DISTINCT * FROM {FLAT_ARTISTS} WHERE COLUMNS(*)::VARCHAR NOT IN {NULL_MARKERS}"


def _create_exports(spark: SparkSession) -> tuple[Export, Export]:
    scratch = Scratch(spark)
    return Export(spark, scratch.new_path("parquet")), Export(
        spark, scratch.new_path("csv")
    )


def _converted(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    namespace = Namespace.temporary(spark)
    trip_files.convert_trips(
        dataset_path(data_dir, "taxi_trips"), *_create_exports(spark), namespace
    )
    return {
        name: spark.table(namespace.sql_name(f"trips_{name}"))
        for name in ("parquet", "csv")
    }


def converted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published Parquet and CSV copies of the trips after a CSV round trip."""
    return union_labelled(_converted(spark, data_dir), "file_format")


CONVERTED_TRIPS_SQL = (
    f"SELECT unnest(['parquet', 'csv']) AS file_format, * FROM {TRIPS_THROUGH_CSV}"
)


def reconciled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the converted trips with their source by day. Only NaN and missing-value markers may become null."""
    source_df = nullify_missing_markers(
        nullify_nans(read_dataset(spark, data_dir, "taxi_trips"))
    )
    pickup_date = F.col("tpep_pickup_datetime").cast("date").alias("pickup_date")
    return reconcile(source_df, _converted(spark, data_dir)["parquet"], pickup_date)


RECONCILED_TRIPS_SQL = """
    SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS source_rows, count(*) AS copy_rows, true AS same_rows
    FROM taxi_trips GROUP BY ALL
"""


def sampled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reproducible 1% sample of trips that is published for test loads."""
    parquet_export, csv_export = _create_exports(spark)
    trip_files.export_sample(
        spark, dataset_path(data_dir, "taxi_trips"), parquet_export, csv_export
    )
    return spark.read.parquet(parquet_export.current())


def staged_pending_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contents of a staging area after two runs have each exported the pending trades to it."""
    pending_df = read_dataset(spark, data_dir, "trade_inserts")
    staging_dir = Scratch(spark).new_path("stage")
    for _ in range(2):
        StagingArea(spark, staging_dir).export(pending_df, "trade_inserts")
    return read_csv(
        spark,
        StagingArea(spark, staging_dir).current_export(),
        dict(pending_df.dtypes),
        LF_CSV,
    )


STAGED_PENDING_TRADES_SQL = """
    SELECT row_no, run_date, nullif(ticker_symbol, '') AS ticker_symbol, nullif(trade_type, '') AS trade_type,
           nullif(price, '') AS price, quantity, nullif(trading_platform, '') AS trading_platform,
           nullif(description, '') AS description
    FROM trade_inserts
"""


def refreshed_through_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed table's rows after each of three staged refreshes, with the record count left in staging.

    Run 1 stages the valid pending trades before November 2024. Run 2 stages all rows and fails if a price
    cannot be parsed. Run 3 stages all valid rows.
    """
    pending_df = read_dataset(spark, data_dir, "trade_inserts")
    valid_df = pending_df.filter(
        F.coalesce(
            F.col("price").rlike(DECIMAL_PATTERN) | (F.col("price") == ""), F.lit(True)
        )
    )
    staging_dir = Scratch(spark).new_path("stage")
    target = (
        Namespace.temporary(spark)
        .table("pending")
        .create(TableSpec(PENDING_TRADE_COLUMNS | {"price": "double"}))
    )
    snapshots = []
    for run_no, df in enumerate(
        (valid_df.filter("run_date < DATE '2024-11-01'"), pending_df, valid_df), start=1
    ):
        staging_area = StagingArea(spark, staging_dir, LF_CSV)
        with suppress(ConstraintViolationError):
            stage_load_purge(df, staging_area, target, f"run {run_no}")
        staged_count = (
            read_csv_text(spark, export, LF_CSV).count()
            if (export := staging_area.current_export())
            else 0
        )
        snapshots.append(
            target.read().selectExpr(
                f"{run_no} AS run_no", "*", f"{staged_count}L AS records_left"
            )
        )
    return union_all(snapshots)


REFRESHED_THROUGH_STAGE_SQL = f"""
    WITH sound AS (
        SELECT * REPLACE (try_cast(price AS DOUBLE) AS price) FROM ({STAGED_PENDING_TRADES_SQL}) AS staged
        WHERE regexp_full_match(staged.price, {DECIMAL}) IS NOT FALSE
    ),
    failed AS (SELECT if(count(*) > (SELECT count(*) FROM sound), count(*), 0) AS records FROM trade_inserts)
    SELECT 1 AS run_no, *, 0::BIGINT AS records_left FROM sound WHERE run_date < DATE '2024-11-01'
    UNION ALL SELECT 2, *, (FROM failed) FROM sound WHERE run_date < DATE '2024-11-01' OR (FROM failed) = 0
    UNION ALL SELECT 3, *, 0 FROM sound
"""


def _load_trade_files(spark: SparkSession, data_dir: str) -> Table:
    target = (
        Namespace.temporary(spark)
        .table("staged_trades")
        .create(staged_loads.STAGED_TRADES)
    )
    staged_loads.load_files(read_dataset(spark, data_dir, "staged_files"), target)
    return target


def loaded_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged trade file records from loads that contain no bad records."""
    return _load_trade_files(spark, data_dir).read()


def failed_trade_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected load of staged trade files with its bad record count and first bad record."""
    failures_df = _load_trade_files(spark, data_dir).beside("failures").read()
    return failures_df.select("load_id", "bad_records", "first_bad_record.*")


def bad_trade_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in the staged trade files that would cause its load to fail."""
    bad_records_df = find_bad_records(
        read_dataset(spark, data_dir, "staged_files"), staged_loads.TRADE_FILE_FIELDS
    )
    return bad_records_df.select(
        "file_name", "record_no", "load_id", "field_count", "reason"
    )
