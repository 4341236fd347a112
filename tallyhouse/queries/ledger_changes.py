"""Queries that build and modify the ledger through inserts, bulk DML statements and the change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.ledger import feed
from tallyhouse.ledger.book import Ledger, build_ledger
from tallyhouse.ledger.maintenance import (
    DELETE_BLOCK_TRADES,
    RAISE_LOW_PRICES,
    run_maintenance,
)
from tallyhouse.ledger.replay import replay_transfers
from tallyhouse.ledger.totals import TickerTotals
from tallyhouse.operators.quality import Check
from tallyhouse.operators.relational import union_labelled
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.end_of_day import DayFeeds, close_day
from tallyhouse.plans.scheduled_append import catch_up
from tallyhouse.queries.shared_sql import (
    ACCEPTED_INSERTS,
    DECIMAL,
    MERGED_TRADES,
    VALID_CHANGES,
    TRADE_FIELDS,
)
from tallyhouse.sources.parquet import read_dataset
from tallyhouse.tables import alter, statements
from tallyhouse.tables.catalog import Namespace
from tallyhouse.tables.spec import Unique

_STRICTER_CHECKS = (
    Check("ticker_of_three", "length(ticker_symbol) = 3", ("ticker_symbol",)),
    Check("buy_or_sell", "trade_type IN ('BUY', 'SELL')", ("trade_type",)),
    Check("price_floor", "price >= 2000", ("price",)),
)


def copy_stored_trades(spark: SparkSession, data_dir: str, **layout: bool) -> Ledger:
    """Create a temporary ledger with trades only, optionally ``bucketed`` or partitioned (``divided``)."""
    return Ledger.restore(
        Namespace.temporary(spark), read_dataset(spark, data_dir, "trades"), **layout
    )


def copy_stored_ledger(spark: SparkSession, data_dir: str, **layout: bool) -> Ledger:
    """Create a temporary ledger with trades and instruments, optionally ``bucketed`` or partitioned (``divided``)."""
    trades_df = read_dataset(spark, data_dir, "trades")
    instruments_df = read_dataset(spark, data_dir, "instruments")
    return Ledger.restore(
        Namespace.temporary(spark), trades_df, instruments_df, **layout
    )


def built_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new ledger from the pending trades and return its trades."""
    instruments_df = read_dataset(spark, data_dir, "instruments")
    pending_df = read_dataset(spark, data_dir, "trade_inserts")
    return build_ledger(
        Namespace.temporary(spark), instruments_df, pending_df
    ).trades.read()


BUILT_LEDGER_SQL = f"""
    SELECT row_number() OVER (ORDER BY row_no) AS transaction_id,
           ticker_symbol, trade_type, price, quantity, trading_platform
    FROM {ACCEPTED_INSERTS}
"""


def caught_up_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade log after backfilling through October 2024, then loading the rest in a second run."""
    pending_df = read_dataset(spark, data_dir, "trade_inserts")
    trade_log = Namespace.temporary(spark).table("trade_log")
    catch_up(pending_df, trade_log, date(2024, 10, 31))
    catch_up(pending_df, trade_log)
    return trade_log.read()


CAUGHT_UP_TRADE_LOG_SQL = f"""
    SELECT row_number() OVER (ORDER BY run_date, row_no) AS id, ticker_symbol AS stock_id,
           trade_type AS stock_type, try_cast(price AS DOUBLE) AS price, quantity::DOUBLE AS quantity
    FROM trade_inserts
    WHERE run_date IS NOT NULL AND (length(ticker_symbol) > 5 OR length(trade_type) > 5) IS NOT TRUE
      AND regexp_full_match(trade_inserts.price, {DECIMAL}) IS NOT FALSE
"""


def maintained_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard maintenance script and return the trades with their company names."""
    ledger = copy_stored_ledger(spark, data_dir)
    run_maintenance(ledger)
    trades_df = ledger.trades.read()
    enriched_df = lookup_join(
        trades_df, ledger.instruments.read(), "ticker_symbol", "left"
    )
    return enriched_df.select(*trades_df.columns, "company_name")


def _update_sql(
    source: str, column: str, value: str, predicate: str, constraint: str
) -> str:
    updated_sql = f"SELECT * REPLACE (CASE WHEN {predicate} THEN {value} ELSE {column} END AS {column}) FROM {source}"
    has_violation_sql = (
        f"EXISTS (FROM ({updated_sql} WHERE {predicate}) WHERE NOT ({constraint}))"
    )
    return f"({updated_sql} WHERE NOT {has_violation_sql} UNION ALL FROM {source} WHERE {has_violation_sql})"


_VALUE_RULE = "price::DOUBLE > quantity AND quantity > 0"
_SUFFIXED = "company_name || ' (Fresher Data Engineer)'"

MAINTAINED_LEDGER_SQL = f"""
    WITH doubled AS {_update_sql("trades", "price", "(price::DOUBLE * 2)::FLOAT", "price < 10000", _VALUE_RULE)},
    renamed AS {_update_sql(
        "instruments", "company_name", _SUFFIXED, "ticker_symbol LIKE 'N%'", "length(company_name) <= 255"
    )},
    thinned AS (FROM doubled WHERE quantity <= 5000),
    raised AS {_update_sql("thinned", "price", "(price::DOUBLE * 1.1)::FLOAT", "price <= 20000", _VALUE_RULE)},
    resized AS {_update_sql("raised", "quantity", "500", "ticker_symbol = 'NZV' AND trade_type = 'BUY'", _VALUE_RULE)},
    turned AS {_update_sql(
        "resized", "trade_type", "'BUY'", "transaction_id = 7 AND ticker_symbol = 'QRX'", _VALUE_RULE
    )}
    SELECT turned.*, company_name FROM turned LEFT JOIN renamed USING (ticker_symbol)
"""


def raised_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increase prices of 20,000 or less by 10% and return the updated trades with their new prices."""
    updated_df = statements.execute_returning(
        copy_stored_trades(spark, data_dir).trades, RAISE_LOW_PRICES
    )
    return updated_df.selectExpr(
        "transaction_id", "ticker_symbol", "trade_type", "price AS new_price"
    )


RAISED_PRICES_SQL = """
    SELECT transaction_id, ticker_symbol, trade_type, (price::DOUBLE * 1.1)::FLOAT AS new_price
    FROM trades WHERE price <= 20000
"""


def pending_without_block_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pending trades to a table, delete those with more than 5,000 shares and return the rest."""
    table = Namespace.temporary(spark).table("trade_inserts")
    table.replace(read_dataset(spark, data_dir, "trade_inserts"))
    statements.execute(table, DELETE_BLOCK_TRADES)
    return table.read()


PENDING_WITHOUT_BLOCK_TRADES_SQL = (
    "SELECT * FROM trade_inserts WHERE quantity <= 5000 OR quantity IS NULL"
)


def pruned_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unreferenced instruments and report each instrument's deletion status and referencing trade count."""
    report_df = statements.delete_unreferenced(
        copy_stored_ledger(spark, data_dir).instruments
    )
    return report_df.withColumnRenamed("referencing_rows", "referencing_trades")


PRUNED_INSTRUMENTS_SQL = """
    SELECT ticker_symbol, company_name, count(transaction_id) AS referencing_trades,
           count(transaction_id) = 0 AS deleted
    FROM instruments LEFT JOIN trades USING (ticker_symbol) GROUP BY ticker_symbol, company_name
"""


def truncation_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for three tables before and after a cascading truncate of each ledger table."""
    ledger = Ledger.create(Namespace.temporary(spark))
    tables = {
        name: ledger.namespace.table(name)
        for name in ("instruments", "trades", "trade_inserts")
    }
    results, tables_to_load = {}, list(tables)
    for target_name in ("trades", "instruments"):
        for name in tables_to_load:
            tables[name].append(read_dataset(spark, data_dir, name))
        rows_before = {
            name: F.lit(table.state().rows).cast("bigint")
            for name, table in tables.items()
        }
        tables_to_load = statements.truncate(tables[target_name], cascade=True)
        counts = {
            name: table.read().agg(
                rows_before[name].alias("rows_before"), F.count("*").alias("rows_after")
            )
            for name, table in tables.items()
        }
        results[target_name] = union_labelled(counts, "table_name")
    return union_labelled(results, "truncated")


TRUNCATION_EFFECTS_SQL = " UNION ALL ".join(
    f"SELECT '{target_name}' AS truncated, '{name}' AS table_name, count(*) AS rows_before, "
    f"count(*) FILTER ({name not in truncated_tables}) AS rows_after FROM {name}"
    for target_name, truncated_tables in {
        "instruments": ("instruments", "trades"),
        "trades": ("trades",),
    }.items()
    for name in ("instruments", "trades", "trade_inserts")
)


def merged_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the ledger and return the resulting trades."""
    ledger = copy_stored_ledger(spark, data_dir, divided=True)
    feed.merge_changes(ledger, read_dataset(spark, data_dir, "trade_changes"))
    return ledger.trades.read()


MERGED_LEDGER_SQL = f"SELECT * FROM {MERGED_TRADES}"


def ledger_under_stricter_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades after adding four constraints, merging the change feed and replaying all transfers."""
    ledger = copy_stored_ledger(spark, data_dir, divided=True)
    statements.execute(
        ledger.trades,
        statements.Delete(
            " OR ".join(f"NOT ({c.condition})" for c in _STRICTER_CHECKS)
        ),
    )
    alter.add_rules(
        ledger.trades,
        [
            *_STRICTER_CHECKS,
            Unique("id_and_ticker", ("transaction_id", "ticker_symbol")),
        ],
    )
    feed.merge_changes(ledger, read_dataset(spark, data_dir, "trade_changes"))
    replay_transfers(ledger, read_dataset(spark, data_dir, "transfer_requests"))
    return ledger.trades.read()


def _read_feed_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_dataset(spark, data_dir, name)
        for name in ("trades", "trade_changes", "instruments")
    ]


def trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 trade history, with the change IDs that opened and closed each version."""
    history_table = Namespace.temporary(spark).table("trade_history")
    feed.write_history(history_table, *_read_feed_inputs(spark, data_dir))
    return history_table.read()


TRADE_HISTORY_SQL = f"""
    SELECT transaction_id,
           (row_number() OVER (PARTITION BY transaction_id ORDER BY change_id NULLS FIRST))::INTEGER AS version_no,
           ticker_symbol, trade_type, price, quantity, trading_platform, change_id AS from_change, to_change
    FROM (
        SELECT *, lead(change_id) OVER (PARTITION BY transaction_id ORDER BY change_id NULLS FIRST) AS to_change
        FROM (FROM trades UNION ALL BY NAME FROM {VALID_CHANGES})
    ) WHERE change_kind IS DISTINCT FROM 'delete'
"""


def mid_november_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot from the trade history just before the first change issued on or after 16 November 2024."""
    changes_df = read_dataset(spark, data_dir, "trade_changes")
    return feed.get_trades_as_of(
        trade_history(spark, data_dir),
        feed.get_last_change_id_before(changes_df, date(2024, 11, 16)),
    )


MID_NOVEMBER_LEDGER_SQL = f"""
    WITH earlier_changes AS (
        FROM trade_changes
        WHERE change_id < ALL (SELECT change_id FROM trade_changes WHERE issued_at >= DATE '2024-11-16')
    )
    SELECT * FROM {MERGED_TRADES.replace("trade_changes", "earlier_changes")}
"""


def rejected_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge and return each change it would reject, with the reason."""
    changes_df = read_dataset(spark, data_dir, "trade_changes")
    instruments_df = read_dataset(spark, data_dir, "instruments")
    return feed.get_rejected_changes(changes_df, instruments_df).select(
        "change_id", "transaction_id", "reason"
    )


_TRADE_RULE_VIOLATIONS = ", ".join(
    f"CASE WHEN {violation_sql} THEN '{name}' END"
    for name, violation_sql in {
        **{f"{name}_not_null": f"{name} IS NULL" for name in TRADE_FIELDS.split(", ")},
        "price_is_number": "isnan(price)",
        "ticker_symbol_max_length": "length(ticker_symbol) > 5",
        "trade_type_max_length": "length(trade_type) > 4",
        "trading_platform_max_length": "length(trading_platform) > 3",
        "price_positive": "price <= 0",
        "quantity_positive": "quantity <= 0",
        "price_above_quantity": "price::DOUBLE <= quantity",
        "known_ticker": "ticker_symbol IS NOT NULL AND ticker_symbol NOT IN (SELECT ticker_symbol FROM instruments)",
    }.items()
)

REJECTED_CHANGES_SQL = f"""
    SELECT DISTINCT change_id, transaction_id,
           CASE WHEN transaction_id IS NULL THEN 'transaction_id_not_null'
                WHEN change_kind IN ('insert', 'update') THEN concat_ws(',', {_TRADE_RULE_VIOLATIONS})
                ELSE 'known_change_kind' END AS reason
    FROM trade_changes ANTI JOIN {VALID_CHANGES} USING (change_id)
"""


def ledger_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades that the change feed inserts, deletes or updates."""
    return feed.compute_feed_diff(*_read_feed_inputs(spark, data_dir))


_CHANGED_COLUMN_NAMES = ", ".join(
    f"CASE WHEN earlier.{name} <> later.{name} THEN '{name}' END"
    for name in ("ticker_symbol", "trade_type", "price", "quantity", "trading_platform")
)

LEDGER_DIFFERENCES_SQL = f"""
    SELECT transaction_id,
           CASE WHEN earlier.price IS NULL THEN 'added' WHEN later.price IS NULL THEN 'removed'
                ELSE 'changed' END AS difference,
           nullif(concat_ws(',', {_CHANGED_COLUMN_NAMES}), '') AS changed_columns,
           earlier.quantity AS old_quantity, later.quantity AS new_quantity
    FROM trades AS earlier FULL JOIN {MERGED_TRADES} AS later USING (transaction_id)
    WHERE difference <> 'changed' OR changed_columns IS NOT NULL
"""


def refreshed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return materialized totals by ticker and side, refreshed incrementally from the changed trades."""
    totals = TickerTotals(copy_stored_ledger(spark, data_dir, divided=True))
    totals.rebuild()
    totals.refresh(read_dataset(spark, data_dir, "trade_changes"))
    return totals.table.read()


REFRESHED_TOTALS_SQL = f"""
    SELECT ticker_symbol, trade_type, count(*) AS trade_count, sum(quantity)::BIGINT AS total_quantity
    FROM {MERGED_TRADES} GROUP BY ALL
"""


def closed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades after end-of-day processing of the pending trades, change feed and transfers."""
    ledger = copy_stored_ledger(spark, data_dir, divided=True)
    feeds = (
        read_dataset(spark, data_dir, name)
        for name in ("trade_inserts", "trade_changes", "transfer_requests")
    )
    close_day(ledger, date.today(), DayFeeds(*feeds))
    return ledger.trades.read()
