"""Table maintenance queries: constraint changes, schema evolution, clustering, reloads and views."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.datasets.trips import with_pickup_month
from tallyhouse.errors import ConstraintViolationError
from tallyhouse.ledger.maintenance import DELETE_BLOCK_TRADES
from tallyhouse.ledger.reports import build_most_bought_sql, build_share_prices_sql
from tallyhouse.ledger.schema import (
    DESCRIPTION_NOT_EMPTY,
    PENDING_TRADE_COLUMNS,
    QUANTITY_POSITIVE,
)
from tallyhouse.operators.quality import Check, any_check_fails
from tallyhouse.operators.relational import union_all, union_labelled
from tallyhouse.plans.trip_files import monthly_trips, reload_month
from tallyhouse.queries.ledger_changes import copy_stored_trades
from tallyhouse.queries.ledger_reports import SHARE_PRICE
from tallyhouse.queries.shared_sql import CLEAN_TRIPS
from tallyhouse.sources.parquet import read_dataset
from tallyhouse.tables import alter, clustering
from tallyhouse.tables.catalog import Namespace, Table
from tallyhouse.tables.inserts import insert
from tallyhouse.tables.spec import TableSpec
from tallyhouse.tables.statements import Delete, execute
from tallyhouse.tables.views import MaterializedView, View

_TICKER_LENGTH = Check("ticker_length", "length(ticker_symbol) = 3", ("ticker_symbol",))
_SIDE = Check("side", "trade_type IN ('BUY', 'SELL')", ("trade_type",))
_STRICTER_RULES = (_TICKER_LENGTH, _SIDE)


def tightened_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try two stricter constraints on the trades, add them after cleanup, then drop one. Return one row per step."""
    trades = copy_stored_trades(spark, data_dir).trades
    pending_df = read_dataset(spark, data_dir, "trade_inserts")
    with suppress(ConstraintViolationError):
        alter.add_rules(trades, _STRICTER_RULES)
    after_attempt_df = _rule_status(1, trades, pending_df)

    if _SIDE.name not in trades.state().spec.rule_names:
        execute(
            trades, Delete(f"NOT ({_TICKER_LENGTH.condition} AND {_SIDE.condition})")
        )
        alter.add_rules(trades, _STRICTER_RULES)
    after_add_df = _rule_status(2, trades, pending_df)

    alter.drop_rule(trades, _SIDE.name)
    return union_all(
        [after_attempt_df, after_add_df, _rule_status(3, trades, pending_df)]
    )


def _rule_status(step: int, trades: Table, pending_df: DataFrame) -> DataFrame:
    enforced = [rule for rule in trades.state().spec.checks if rule in _STRICTER_RULES]
    counts = trades.read().agg(
        F.lit(step).alias("step"),
        F.count("*").alias("table_rows"),
        F.count_if(any_check_fails(_STRICTER_RULES)).alias("breaking_rows"),
    )
    flags = {f"{rule.name}_on": F.lit(rule in enforced) for rule in _STRICTER_RULES}
    return counts.withColumns(
        flags
        | {
            "refused_inserts": pending_df.agg(
                F.count_if(any_check_fails(enforced))
            ).scalar()
        }
    )


TIGHTENED_RULES_SQL = """
    WITH stored AS (
        SELECT count(*) AS total,
               count(*) FILTER (length(ticker_symbol) <> 3 OR trade_type NOT IN ('BUY', 'SELL')) AS breaking,
               (SELECT count(*) FROM trade_inserts WHERE length(ticker_symbol) <> 3) AS by_length,
               (SELECT count(*) FROM trade_inserts
                WHERE length(ticker_symbol) <> 3 OR trade_type NOT IN ('BUY', 'SELL')) AS by_either
        FROM trades
    )
    SELECT 1 AS step, total AS table_rows, breaking AS breaking_rows, breaking = 0 AS ticker_length_on,
           breaking = 0 AS side_on, if(breaking = 0, by_either, 0) AS refused_inserts FROM stored
    UNION ALL SELECT 2, total - breaking, 0, true, true, by_either FROM stored
    UNION ALL SELECT 3, total - breaking, 0, true, false, by_length FROM stored
"""


def table_with_added_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pending trades table with a description column and its check constraint added on 1 November 2024."""
    pending_df = read_dataset(spark, data_dir, "trade_inserts")
    is_before_cutoff = F.expr("(run_date < DATE '2024-11-01') IS TRUE")
    table = Namespace.temporary(spark).table("desk_log")
    table.replace(
        pending_df.filter(is_before_cutoff).select(
            "row_no", "run_date", "ticker_symbol", "quantity"
        )
    )
    alter.add_column(table, "description", "string", [DESCRIPTION_NOT_EMPTY])
    insert(table, pending_df.filter(~is_before_cutoff), rejects=table.beside("rejects"))
    return table.read()


TABLE_WITH_ADDED_COLUMN_SQL = """
    SELECT row_no, run_date, ticker_symbol, quantity, if(run_date < DATE '2024-11-01', NULL, description) AS description
    FROM trade_inserts WHERE run_date < DATE '2024-11-01' OR trade_inserts.description IS DISTINCT FROM ''
"""


def table_with_dropped_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pending trades table after dropping its description column and retrying the quarantined rows."""
    table = Namespace.temporary(spark).table("desk_log")
    table.create(
        TableSpec(PENDING_TRADE_COLUMNS, (DESCRIPTION_NOT_EMPTY, QUANTITY_POSITIVE))
    )
    quarantine_table = table.beside("held_back")
    insert_result = insert(
        table, read_dataset(spark, data_dir, "trade_inserts"), rejects=quarantine_table
    )
    alter.drop_column(table, "description", cascade=True)
    if insert_result.rejected:
        insert(
            table,
            quarantine_table.read().drop("description", "reason"),
            rejects=table.beside("rejects"),
        )
    return table.read()


TABLE_WITH_DROPPED_COLUMN_SQL = """
    SELECT * EXCLUDE (description) FROM trade_inserts WHERE quantity IS NULL OR quantity > 0
"""


def clustered_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the trades that the change feed references by ID and ticker, in a copy clustered on those columns."""
    key_columns = ["transaction_id", "ticker_symbol"]
    table = Namespace.temporary(spark).table("trades")
    clustering.cluster_table(
        table, key_columns, read_dataset(spark, data_dir, "trades")
    )
    return clustering.lookup_by_keys(
        table, read_dataset(spark, data_dir, "trade_changes").select(*key_columns)
    )


CLUSTERED_LOOKUPS_SQL = (
    "SELECT * FROM trades SEMI JOIN trade_changes USING (transaction_id, ticker_symbol)"
)


def trips_after_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day in a raw trips table after reloading only the January 2024 partition with cleaned data."""
    table = monthly_trips(Namespace.temporary(spark))
    table.append(with_pickup_month(read_dataset(spark, data_dir, "taxi_trips")))
    reload_month(
        table,
        "2024-01",
        table.read().filter("pickup_month = '2024-01'").drop("pickup_month"),
    )
    pickup_date = F.col("tpep_pickup_datetime").cast("date").alias("pickup_date")
    return (
        table.read()
        .groupBy("pickup_month", pickup_date)
        .agg(F.count("*").alias("trips"))
    )


TRIPS_AFTER_MONTH_RELOAD_SQL = f"""
    SELECT coalesce(strftime(tpep_pickup_datetime, '%Y-%m'), 'unknown') AS pickup_month,
           tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips
    FROM (
        FROM taxi_trips WHERE strftime(tpep_pickup_datetime, '%Y-%m') IS DISTINCT FROM '2024-01'
        UNION ALL FROM {CLEAN_TRIPS} WHERE strftime(tpep_pickup_datetime, '%Y-%m') = '2024-01'
    ) GROUP BY ALL
"""


def live_share_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price-per-share view after deleting the block trades from its base table."""
    trades = copy_stored_trades(spark, data_dir).trades
    view = View(trades.namespace, "share_prices").define(
        build_share_prices_sql(trades.sql_name)
    )
    execute(trades, DELETE_BLOCK_TRADES)
    return view.read()


LIVE_SHARE_PRICES_SQL = f"""
    SELECT transaction_id, ticker_symbol, trade_type, price, quantity, {SHARE_PRICE} AS price_per_share
    FROM trades WHERE quantity <= 5000
"""


def _most_bought_sql(phase: str, predicate: str = "true") -> str:
    return f"""(
        SELECT '{phase}' AS phase, ticker_symbol, trade_type, sum(quantity)::BIGINT AS total_quantity
        FROM trades WHERE trade_type = 'BUY' AND {predicate} GROUP BY ticker_symbol, trade_type
        QUALIFY rank() OVER (ORDER BY sum(quantity) DESC) = 1
    )"""


def live_most_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a view of the most bought tickers before and after deleting the block trades."""
    trades = copy_stored_trades(spark, data_dir).trades
    view = View(trades.namespace, "most_bought").define(
        build_most_bought_sql(trades.sql_name)
    )
    before_df = view.read()
    execute(trades, DELETE_BLOCK_TRADES)
    return union_labelled({"before": before_df, "after": view.read()}, "phase")


LIVE_MOST_BOUGHT_SQL = f"{_most_bought_sql('before')} UNION ALL {_most_bought_sql('after', 'quantity <= 5000')}"


def materialized_most_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a materialized view of the most bought tickers on creation, after a delete and after a refresh."""
    trades = copy_stored_trades(spark, data_dir).trades
    view = MaterializedView(trades.namespace, "most_bought").define(
        build_most_bought_sql(trades.sql_name)
    )
    initial_df = view.read()
    execute(trades, DELETE_BLOCK_TRADES)
    stale_df = view.read()
    view.refresh()
    return union_labelled(
        {"created": initial_df, "stale": stale_df, "refreshed": view.read()}, "phase"
    )


MATERIALIZED_MOST_BOUGHT_SQL = " UNION ALL ".join(
    (
        _most_bought_sql("created"),
        _most_bought_sql("stale"),
        _most_bought_sql("refreshed", "quantity <= 5000"),
    )
)
