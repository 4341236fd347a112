"""Reporting queries for the ledger. Sides and tickers are matched exactly, so ``buy`` does not match ``BUY``."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_ratio_sql
from tallyhouse.operators.ordering import add_running_aggregate
from tallyhouse.operators.relational import at_least_all
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import Scratch

# Upper bounds of the Low and Medium price bands, the placeholder that trading desks enter for an unknown price, and
# the bonus base for a trade with a null price.
LOW_BAND_LIMIT = 2000
MEDIUM_BAND_LIMIT = 50000
PLACEHOLDER_PRICE = 12933.6
FALLBACK_BONUS = 34548

_SHARE_PRICE_COLUMNS = (
    "transaction_id",
    "ticker_symbol",
    "trade_type",
    "price",
    "quantity",
    f"{money_ratio_sql('price', 'quantity')} AS price_per_share",
)


def filter_known_tickers(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Keep rows whose ticker exists in ``instruments``."""
    return trades.join(instruments, "ticker_symbol", "left_semi")


def with_company_names(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add ``company_name`` to each trade, dropping trades with an unknown ticker."""
    return lookup_join(trades, instruments, "ticker_symbol").select(
        *trades.columns, "company_name"
    )


def share_prices(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each trade with its price per share and company name."""
    return with_company_names(trades, instruments).selectExpr(
        *_SHARE_PRICE_COLUMNS, "company_name"
    )


def build_share_prices_sql(table_name: str) -> str:
    """Build a view query that computes the price per share of each trade in ``table_name``."""
    return f"SELECT {', '.join(_SHARE_PRICE_COLUMNS)} FROM {table_name}"


def compute_totals_by_side(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Sum quantity and price per side. Trades are pre-aggregated by ticker to avoid skew in the join."""
    ticker_totals_df = trades.groupBy("ticker_symbol", "trade_type").agg(
        F.sum("quantity").alias("quantity"), F.sum("price").alias("price")
    )
    return (
        filter_known_tickers(ticker_totals_df, instruments)
        .groupBy("trade_type")
        .agg(
            F.sum("quantity").alias("total_quantity"),
            F.sum("price").alias("total_price"),
        )
    )


def get_frequently_bought_tickers(
    trades: DataFrame, instruments: DataFrame, min_trades: int = 3, side: str = "BUY"
) -> DataFrame:
    """Return tickers with at least ``min_trades`` trades on ``side``, ordered by descending count."""
    grouped = trades.filter(F.col("trade_type") == side).groupBy(
        "ticker_symbol", "trade_type"
    )
    counts_df = grouped.agg(F.count("*").alias("buy_count")).filter(
        F.col("buy_count") >= min_trades
    )
    return filter_known_tickers(counts_df, instruments).orderBy(F.desc("buy_count"))


def most_bought(trades: DataFrame, side: str = "BUY") -> DataFrame:
    """Return the tickers with the largest total quantity on ``side``, including ties."""
    grouped = trades.filter(F.col("trade_type") == side).groupBy(
        "ticker_symbol", "trade_type"
    )
    totals_df = grouped.agg(F.sum("quantity").alias("total_quantity"))
    return totals_df.filter(
        at_least_all(F.col("total_quantity"), totals_df.select("total_quantity"))
    )


def build_most_bought_sql(table_name: str, side: Literal["BUY", "SELL"] = "BUY") -> str:
    """Build a view query for :func:`most_bought` over ``table_name``."""
    return f"""
        WITH totals AS (
            SELECT ticker_symbol, trade_type, sum(quantity) AS total_quantity
            FROM {table_name} WHERE trade_type = '{side}' GROUP BY ticker_symbol, trade_type
        )
        SELECT * FROM totals WHERE total_quantity = (SELECT max(total_quantity) FROM totals)
    """


def rank_tickers(
    trades: DataFrame, instruments: DataFrame, min_trades: int = 3
) -> DataFrame:
    """Rank each side's tickers by quantity and, if they have at least ``min_trades`` trades, by count. Ties share a rank.

    Trades are pre-aggregated, so each window partition sorts one row per instrument regardless of ledger size.
    """

    def rank_by(measure: str) -> Column:
        return (
            F.rank()
            .over(Window.partitionBy("trade_type").orderBy(F.desc(measure)))
            .cast("bigint")
        )

    totals_df = (
        trades.filter("trade_type IN ('BUY', 'SELL')")
        .groupBy("trade_type", "ticker_symbol")
        .agg(
            F.count("*").alias("trade_count"), F.sum("quantity").alias("total_quantity")
        )
    )
    return totals_df.join(instruments, "ticker_symbol").select(
        "trade_type",
        "ticker_symbol",
        "company_name",
        "trade_count",
        "total_quantity",
        F.when(F.col("trade_count") >= min_trades, rank_by("trade_count")).alias(
            "count_rank"
        ),
        rank_by("total_quantity").alias("quantity_rank"),
    )


def assign_price_bands(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each trade's price band, price (null for the placeholder) and bonus base."""
    price = F.col("price")
    band = (
        F.when(price < LOW_BAND_LIMIT, "Low")
        .when(price < MEDIUM_BAND_LIMIT, "Medium")
        .otherwise("High")
    )
    # Cast to float: as a double, the placeholder would never equal a stored price.
    placeholder = F.lit(PLACEHOLDER_PRICE).cast("float")
    return lookup_join(trades, instruments, "ticker_symbol", "left_semi").select(
        "transaction_id",
        "ticker_symbol",
        band.alias("price_category"),
        F.nullif(price, placeholder).alias("price_value"),
        F.coalesce(price, F.lit(FALLBACK_BONUS).cast("float")).alias("bonus_value"),
    )


def compute_running_positions(trades: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each buy and sell with its signed ``shares`` and the ticker's running ``position`` after the trade."""
    deltas_df = trades.filter("trade_type IN ('BUY', 'SELL')").selectExpr(
        "transaction_id",
        "ticker_symbol",
        "if(trade_type = 'BUY', 1L, -1L) * quantity AS shares",
    )
    return add_running_aggregate(
        deltas_df,
        "ticker_symbol",
        "transaction_id",
        F.sum,
        "shares",
        "position",
        scratch,
    )


def split_by_side(trades: DataFrame, sides: Sequence[str]) -> list[DataFrame]:
    """Return one DataFrame of trades for each side in ``sides``."""
    return [trades.filter(F.col("trade_type") == side) for side in sides]
