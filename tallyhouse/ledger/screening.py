"""Screening queries and data quality checks for pending trades before insertion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import read_float
from tallyhouse.ledger.schema import (
    DESCRIPTION_NOT_EMPTY,
    LENGTH_CHECKS,
    REQUIRED_COLUMNS,
    VALUE_CHECKS,
)
from tallyhouse.operators.quality import (
    any_check_fails,
    flag_orphans,
    not_null,
    find_violations,
)
from tallyhouse.operators.relational import at_least_all


def filter_small_trades(
    pending_trades: DataFrame, ticker_prefix: str, sides: Sequence[str], threshold: int
) -> DataFrame:
    """Keep trades matching ``ticker_prefix`` and ``sides`` whose quantity is null or below ``threshold``."""
    quantity = F.col("quantity")
    return pending_trades.filter(
        F.col("ticker_symbol").startswith(ticker_prefix)
        & F.col("trade_type").isin(*sides)
        & ((quantity < threshold) | quantity.isNull())
    )


def compare_with_buys(pending_trades: DataFrame) -> DataFrame:
    """Evaluate ``quantity >= ALL`` against the pending buys, both including and excluding null buy quantities."""
    buys_df = pending_trades.filter("trade_type = 'BUY'").select("quantity")
    return pending_trades.select(
        "row_no",
        "quantity",
        at_least_all(F.col("quantity"), buys_df).alias("ge_all_buys"),
        at_least_all(F.col("quantity"), buys_df.filter("quantity IS NOT NULL")).alias(
            "ge_all_known_buys"
        ),
    )


def find_value_violations(pending_trades: DataFrame) -> DataFrame:
    """Return one row per pending trade and failed value check. An unparseable price is not a violation."""
    parsed_df = pending_trades.withColumn("price", read_float(F.col("price")))
    return find_violations(
        parsed_df, [*VALUE_CHECKS, DESCRIPTION_NOT_EMPTY], ["row_no"]
    )


def summarize_quality_by_run(
    pending_trades: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Count each run's rows by violation type and flag whether the run could be inserted without rejects."""
    price = F.col("price")
    flagged_df = flag_orphans(
        pending_trades, "ticker_symbol", instruments, "ticker_symbol", "unknown_ticker"
    )
    flagged_df = flagged_df.withColumns(
        {
            "missing": any_check_fails([not_null(name) for name in REQUIRED_COLUMNS]),
            "unreadable": price.isNotNull() & read_float(price).isNull(),
            "too_long": any_check_fails(LENGTH_CHECKS),
            "price": read_float(price),
        }
    )
    violation_flags = (
        "missing",
        "unreadable",
        "too_long",
        "unknown_ticker",
        "bad_value",
    )
    return (
        flagged_df.withColumn("bad_value", any_check_fails(VALUE_CHECKS))
        .groupBy("run_date")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(flag).alias(f"{flag}_rows") for flag in violation_flags),
            F.count_if(F.greatest(*violation_flags)).alias("rejected_rows"),
        )
        .withColumn("passed", F.col("rejected_rows") == 0)
    )
