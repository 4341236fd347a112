"""First-in, first-out (FIFO) lot matching of sells to buys.

Each trade covers an interval of the cumulative quantity for its ticker and side. A lot is the overlap of a buy
interval and a sell interval, so it starts where one of the two starts. Both the intervals and the opposite-side trade
at each interval's start are computed as running aggregates, which distribute a skewed ticker across all tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import add_running_aggregates
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import Scratch


def match_lots(trades: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``shares``, ``cost`` and ``proceeds`` for each matched ``buy_id`` and ``sell_id``.

    The n-th share sold matches the n-th share bought, even if the buy came later. A trade's unmatched remainder
    has a null id for the opposite side.
    """
    buy_sell_df = trades.filter("trade_type IN ('BUY', 'SELL')").selectExpr(
        "ticker_symbol",
        "trade_type = 'BUY' AS is_buy",
        "transaction_id",
        "price",
        "quantity",
    )
    is_buy = F.col("is_buy")
    buy = F.col("buy")
    sell = F.col("sell")
    cumulative_df = add_running_aggregates(
        buy_sell_df,
        ["ticker_symbol", "is_buy"],
        "transaction_id",
        F.sum,
        {"end": "quantity"},
        scratch,
    )
    start = F.col("end") - F.col("quantity")
    interval = F.struct(
        start.alias("start"), "end", "transaction_id", "price", "quantity"
    )
    intervals_df = cumulative_df.select(
        "ticker_symbol",
        "is_buy",
        # When a buy and a sell start at the same offset, the sell sorts first, so only the buy row emits the match.
        (2 * start + is_buy.cast("int")).alias("turn"),
        F.when(is_buy, interval).alias("buy"),
        F.when(~is_buy, interval).alias("sell"),
    )
    forward_fill_columns = {"buy": "buy", "sell": "sell"}
    paired_df = add_running_aggregates(
        scratch.save(intervals_df),
        ["ticker_symbol"],
        "turn",
        F.max,
        forward_fill_columns,
        scratch,
    )
    totals_df = buy_sell_df.groupBy("ticker_symbol").agg(
        F.expr("sum(if(is_buy, quantity, 0)) AS bought"),
        F.expr("sum(if(is_buy, 0, quantity)) AS sold"),
    )

    current_interval = F.when(is_buy, buy).otherwise(sell)
    matched_lot = _build_lot_struct(
        buy,
        sell,
        F.least(F.zeroifnull(buy["end"]), F.zeroifnull(sell["end"]))
        - current_interval["start"],
    )
    unmatched_shares = current_interval["end"] - F.greatest(
        current_interval["start"], F.least("bought", "sold")
    )
    return (
        lookup_join(paired_df, totals_df, "ticker_symbol", keys_from=buy_sell_df)
        .select(
            "ticker_symbol",
            F.inline(
                F.array(
                    matched_lot,
                    _build_lot_struct(
                        F.when(is_buy, buy), F.when(~is_buy, sell), unmatched_shares
                    ),
                )
            ),
        )
        .filter("shares > 0")
    )


def _build_lot_struct(buy: Column, sell: Column, shares: Column) -> Column:
    def prorate_value(trade: Column) -> Column:
        return shares * trade["price"].cast("double") / trade["quantity"]

    return F.struct(
        buy["transaction_id"].alias("buy_id"),
        sell["transaction_id"].alias("sell_id"),
        shares.alias("shares"),
        prorate_value(buy).alias("cost"),
        prorate_value(sell).alias("proceeds"),
    )
