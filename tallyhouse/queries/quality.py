"""Data quality checks and profiling queries to run before a load."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.datasets import customers, retail, web_logs
from tallyhouse.ledger import screening
from tallyhouse.ledger.schema import REQUIRED_COLUMNS
from tallyhouse.operators import profiling, quality
from tallyhouse.operators.cleaning import audit_dropped_rows
from tallyhouse.operators.conversion import conversion_report
from tallyhouse.operators.ordering import find_gaps
from tallyhouse.operators.relational import union_all, union_labelled
from tallyhouse.queries.shared_sql import (
    CUSTOMER_LENGTHS,
    LOG_EVENTS,
    NULL_MARKERS,
    PRICED_INSERTS,
    RETAIL_VALUES,
    TRIP_TYPES,
    TRIPS_WITHOUT_NAN,
)
from tallyhouse.sources.parquet import read_dataset
from tallyhouse.storage.scratch import Scratch

# Each entry is (child table, row ID column, foreign key column, parent table, parent key).
_FOREIGN_KEYS = (
    ("trade_inserts", "row_no", "ticker_symbol", "instruments", "ticker_symbol"),
    ("transfer_requests", "request_id", "from_id", "trades", "transaction_id"),
    ("transfer_requests", "request_id", "to_id", "trades", "transaction_id"),
)

_SERIAL_COLUMNS = {"trades": "transaction_id", "trade_changes": "change_id"}


def missing_trade_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing values in the required columns of pending trades."""
    return quality.find_missing_values(
        read_dataset(spark, data_dir, "trade_inserts"), REQUIRED_COLUMNS, ["row_no"]
    )


MISSING_TRADE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT row_no, '{name}' AS column_name FROM trade_inserts WHERE {name} IS NULL"
    for name in ("ticker_symbol", "trade_type", "price", "quantity")
)


def repeated_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer values that would violate the primary key or the unique constraints on ID and email."""
    customers_df = read_dataset(spark, data_dir, "customer_details")
    return quality.find_key_violations(
        customers_df,
        unique=["customer_id", "email_of_customer"],
        primary="customer_key",
    )


DUPLICATE_CUSTOMER_KEYS_SQL = """
    SELECT 'customer_key' AS column_name, customer_key::VARCHAR AS key_value, count(*) AS row_count
    FROM customer_details GROUP BY customer_key HAVING count(*) > 1 OR customer_key IS NULL
    UNION ALL SELECT 'customer_id', customer_id::VARCHAR, count(*)
    FROM customer_details GROUP BY customer_id HAVING count(customer_id) > 1
    UNION ALL SELECT 'email_of_customer', email_of_customer, count(*)
    FROM customer_details GROUP BY email_of_customer HAVING count(email_of_customer) > 1
"""


def broken_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find value rule violations in pending trades."""
    return screening.find_value_violations(
        read_dataset(spark, data_dir, "trade_inserts")
    )


VALUE_RULE_VIOLATIONS_SQL = f"""
    WITH priced AS {PRICED_INSERTS}
    SELECT row_no, 'price_positive' AS rule_name FROM priced WHERE price <= 0
    UNION ALL SELECT row_no, 'quantity_positive' FROM priced WHERE quantity <= 0
    UNION ALL SELECT row_no, 'price_above_quantity' FROM priced WHERE price::DOUBLE <= quantity
    UNION ALL SELECT row_no, 'description_not_empty' FROM priced WHERE description = ''
"""


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending trades and transfer requests that reference a nonexistent instrument or trade."""
    orphan_dfs = []
    for table, row_id, column, parent, parent_key in _FOREIGN_KEYS:
        child_df = read_dataset(spark, data_dir, table)
        parent_df = read_dataset(spark, data_dir, parent)
        orphan_dfs.append(
            quality.find_orphans(
                child_df.select(row_id, column), column, parent_df, parent_key
            ).selectExpr(
                f"'{table}' AS table_name",
                f"'{column}' AS column_name",
                f"{row_id} AS row_id",
                f"string({column}) AS orphan_value",
            )
        )
    return union_all(orphan_dfs)


ORPHAN_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {row_id} AS row_id, {column}::VARCHAR AS orphan_value "
    f"FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_key} FROM {parent})"
    for table, row_id, column, parent, parent_key in _FOREIGN_KEYS
)


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the ID sequences of the ledger and its change feed, which indicate deleted or lost records."""
    gap_dfs = {
        name: find_gaps(read_dataset(spark, data_dir, name), column)
        for name, column in _SERIAL_COLUMNS.items()
    }
    return union_labelled(gap_dfs, "table_name")


SEQUENCE_GAPS_SQL = " UNION ALL ".join(
    f"(SELECT '{name}' AS table_name, {column} + 1 AS first_missing, "
    f"lead({column}) OVER (ORDER BY {column}) - 1 AS last_missing FROM {name} QUALIFY first_missing <= last_missing)"
    for name, column in _SERIAL_COLUMNS.items()
)


def overlong_customer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer values that exceed the length limits of their warehouse columns."""
    customers_df = read_dataset(spark, data_dir, "customer_details")
    return quality.find_overlong_values(
        customers_df, customers.LENGTH_LIMITS, ["customer_key", "customer_id"]
    )


OVERLONG_CUSTOMER_VALUES_SQL = " UNION ALL ".join(
    f"SELECT customer_key, customer_id, '{name}' AS column_name, length({name})::INTEGER AS actual_length, "
    f"{limit} AS max_length FROM customer_details WHERE length({name}) > {limit}"
    for name, limit in CUSTOMER_LENGTHS.items()
)


def retail_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable numbers and dates in the invoice lines, and flag columns that block a load."""
    return conversion_report(
        read_dataset(spark, data_dir, "retail_lines"),
        retail.READERS,
        required=["quantity"],
    )


RETAIL_CONVERSION_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) FILTER (missing) AS missing_count, count(value) AS readable_count,
           count(*) FILTER (NOT missing AND value IS NULL) AS unreadable_count,
           min({name}) FILTER (NOT missing AND value IS NULL) AS first_unreadable,
           unreadable_count > 0 OR ('{name}' = 'quantity' AND missing_count > 0) AS stops_load
    FROM (SELECT {name}, {name} IS NULL OR {name} IN {NULL_MARKERS} AS missing, {value} AS value FROM retail_lines)
    """ for name, value in RETAIL_VALUES.items())


def trade_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's pending trades by violation type."""
    pending = read_dataset(spark, data_dir, "trade_inserts")
    instruments = read_dataset(spark, data_dir, "instruments")
    return screening.summarize_quality_by_run(pending, instruments)


TRADE_QUALITY_REPORT_SQL = f"""
    SELECT run_date, count(*) AS row_count, count(*) FILTER (missing) AS missing_rows,
           count(*) FILTER (unreadable) AS unreadable_rows, count(*) FILTER (too_long) AS too_long_rows,
           count(*) FILTER (unlisted) AS unknown_ticker_rows, count(*) FILTER (bad_value) AS bad_value_rows,
           count(*) FILTER (missing OR unreadable OR too_long OR unlisted OR bad_value) AS rejected_rows,
           rejected_rows = 0 AS passed
    FROM (
        SELECT run_date,
               ticker_symbol IS NULL OR trade_type IS NULL OR price_text IS NULL OR quantity IS NULL AS missing,
               price_text IS NOT NULL AND price IS NULL AS unreadable,
               length(ticker_symbol) > 5 OR length(trade_type) > 4 OR length(trading_platform) > 3 AS too_long,
               ticker_symbol IS NOT NULL AND ticker_symbol NOT IN (SELECT ticker_symbol FROM instruments) AS unlisted,
               price <= 0 OR quantity <= 0 OR price::DOUBLE <= quantity AS bad_value
        FROM {PRICED_INSERTS}
    ) GROUP BY run_date
"""


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and missing count of each trip column."""
    return profiling.profile_columns(read_dataset(spark, data_dir, "taxi_trips"))


TRIP_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {position} AS column_no, '{dtype}' AS data_type, count({name}) AS non_null_count, "
    f"count(*) - count({name}) AS missing_count FROM {TRIPS_WITHOUT_NAN}"
    for position, (name, dtype) in enumerate(TRIP_TYPES.items(), start=1)
)


def trip_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips dropped during cleaning, grouped by missing-value pattern."""
    return audit_dropped_rows(read_dataset(spark, data_dir, "taxi_trips"))


_MISSING_COLUMN_NAMES = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in TRIP_TYPES
)

TRIP_DROP_AUDIT_SQL = f"""
    SELECT missing_columns, count(*) AS input_rows, count(*) - count(DISTINCT trip) AS repeats_dropped,
           count(DISTINCT trip) FILTER (missing_columns <> '') AS incomplete_dropped,
           count(DISTINCT trip) FILTER (missing_columns = '') AS rows_kept
    FROM (SELECT trip, concat_ws(',', {_MISSING_COLUMN_NAMES}) AS missing_columns FROM {TRIPS_WITHOUT_NAN} AS trip)
    GROUP BY missing_columns
"""


def web_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and types in the web log payloads, and when each was first seen."""
    return web_logs.profile_payload_fields(
        read_dataset(spark, data_dir, "web_logs"), Scratch(spark)
    )


WEB_LOG_FIELDS_SQL = f"""
    WITH RECURSIVE fields AS (
        SELECT DISTINCT sequence_no, arrived_at, NULL::VARCHAR AS field_path, event::JSON AS value
        FROM {LOG_EVENTS} WHERE event IS NOT NULL
        UNION ALL
        SELECT sequence_no, arrived_at, concat_ws('.', field_path, member.key), coalesce(member.value, 'null'::JSON)
        FROM (
            SELECT *, unnest(map_entries(try_cast(value AS MAP(VARCHAR, JSON)))) AS member
            FROM fields WHERE json_type(value) = 'OBJECT'
        )
    )
    SELECT field_path,
           CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
                WHEN json_type(value) IN ('BOOLEAN', 'ARRAY', 'NULL') THEN lower(json_type(value))
                ELSE 'number' END AS json_type,
           count(DISTINCT sequence_no) AS records, min(arrived_at) AS first_seen
    FROM fields WHERE json_type(value) <> 'OBJECT' GROUP BY 1, 2
"""


def trip_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each trip column."""
    return profiling.profile_distinct_counts(
        read_dataset(spark, data_dir, "taxi_trips")
    )


def trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate quartiles and 1st and 99th percentiles of the numeric trip columns."""
    return profiling.profile_quantiles(
        read_dataset(spark, data_dir, "taxi_trips"), (1, 25, 50, 75, 99)
    )


def frequent_retail_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of at least 1% in any column of the raw invoice lines."""
    return profiling.find_frequent_values(read_dataset(spark, data_dir, "retail_lines"))
