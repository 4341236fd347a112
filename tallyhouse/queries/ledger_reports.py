"""Read-only queries over the ledger and pending trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.ledger import lots, reports, screening
from tallyhouse.operators import relational
from tallyhouse.sources.parquet import read_dataset
from tallyhouse.storage.scratch import Scratch

_SIDES = ("BUY", "SELL", "B", "SELL")
_LOOKUP_TRADE_ID = 17

SHARE_PRICE = "((floor(price::DOUBLE * 200)::BIGINT + quantity) // (2 * quantity::BIGINT) * 0.01)::DECIMAL(20, 2)"


def trades_with_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized ledger, with each trade joined to its instrument."""
    return reports.with_company_names(
        read_dataset(spark, data_dir, "trades"),
        read_dataset(spark, data_dir, "instruments"),
    )


TRADES_WITH_COMPANIES_SQL = (
    "SELECT * FROM trades JOIN instruments USING (ticker_symbol)"
)


def price_per_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its company name and price per share."""
    return reports.share_prices(
        read_dataset(spark, data_dir, "trades"),
        read_dataset(spark, data_dir, "instruments"),
    )


PRICE_PER_SHARE_SQL = f"""
    SELECT transaction_id, ticker_symbol, trade_type, price, quantity, {SHARE_PRICE} AS price_per_share, company_name
    FROM trades JOIN instruments USING (ticker_symbol)
"""


def totals_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total quantity and value by trade side."""
    return reports.compute_totals_by_side(
        read_dataset(spark, data_dir, "trades"),
        read_dataset(spark, data_dir, "instruments"),
    )


TOTALS_BY_SIDE_SQL = """
    SELECT trade_type, sum(quantity)::BIGINT AS total_quantity, sum(price::DOUBLE) AS total_price
    FROM trades JOIN instruments USING (ticker_symbol) GROUP BY trade_type
"""


def frequently_bought_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers with at least three buys, ordered by descending buy count."""
    return reports.get_frequently_bought_tickers(
        read_dataset(spark, data_dir, "trades"),
        read_dataset(spark, data_dir, "instruments"),
    )


FREQUENTLY_BOUGHT_TICKERS_SQL = """
    SELECT ticker_symbol, trade_type, count(*) AS buy_count
    FROM trades JOIN instruments USING (ticker_symbol) WHERE trade_type = 'BUY'
    GROUP BY ALL HAVING count(*) >= 3 ORDER BY buy_count DESC
"""


def top_bought_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers with the highest total buy quantity, including ties."""
    return reports.most_bought(read_dataset(spark, data_dir, "trades"))


TOP_BOUGHT_TICKERS_SQL = """
    SELECT ticker_symbol, trade_type, sum(quantity)::BIGINT AS total_quantity
    FROM trades WHERE trade_type = 'BUY' GROUP BY ticker_symbol, trade_type
    HAVING sum(quantity) >= ALL (SELECT sum(quantity) FROM trades WHERE trade_type = 'BUY' GROUP BY ticker_symbol)
"""


def ticker_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by trade count and total quantity, separately for buys and sells."""
    return reports.rank_tickers(
        read_dataset(spark, data_dir, "trades"),
        read_dataset(spark, data_dir, "instruments"),
    )


TICKER_RANKINGS_SQL = """
    SELECT trade_type, ticker_symbol, company_name, count(*) AS trade_count, sum(quantity)::BIGINT AS total_quantity,
           if(count(*) >= 3, rank() OVER (PARTITION BY trade_type ORDER BY count(*) DESC), NULL) AS count_rank,
           rank() OVER (PARTITION BY trade_type ORDER BY sum(quantity) DESC) AS quantity_rank
    FROM trades JOIN instruments USING (ticker_symbol)
    WHERE trade_type IN ('BUY', 'SELL') GROUP BY trade_type, ticker_symbol, company_name
"""


def matched_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sells to buy lots per ticker in FIFO order, including unmatched shares in the result."""
    return lots.match_lots(read_dataset(spark, data_dir, "trades"), Scratch(spark))


MATCHED_LOTS_SQL = """
    WITH lined AS (
        SELECT *, sum(quantity) OVER (PARTITION BY ticker_symbol, trade_type ORDER BY transaction_id) AS reach
        FROM trades WHERE trade_type IN ('BUY', 'SELL')
    ),
    cuts AS (
        SELECT *, (reach - lag(reach, 1, 0) OVER (PARTITION BY ticker_symbol ORDER BY reach))::BIGINT AS shares
        FROM (SELECT DISTINCT ticker_symbol, reach FROM lined)
    )
    SELECT cuts.ticker_symbol, buy.transaction_id AS buy_id, sell.transaction_id AS sell_id, shares,
           shares * buy.price::DOUBLE / buy.quantity AS cost, shares * sell.price::DOUBLE / sell.quantity AS proceeds
    FROM cuts
    ASOF LEFT JOIN (FROM lined WHERE trade_type = 'BUY') AS buy
        ON buy.ticker_symbol = cuts.ticker_symbol AND cuts.reach <= buy.reach
    ASOF LEFT JOIN (FROM lined WHERE trade_type = 'SELL') AS sell
        ON sell.ticker_symbol = cuts.ticker_symbol AND cuts.reach <= sell.reach
"""


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trade a price band and replace the placeholder price with null."""
    return reports.assign_price_bands(
        read_dataset(spark, data_dir, "trades"),
        read_dataset(spark, data_dir, "instruments"),
    )


PRICE_BANDS_SQL = """
    SELECT transaction_id, ticker_symbol,
           CASE WHEN price < 2000 THEN 'Low' WHEN price < 50000 THEN 'Medium' ELSE 'High' END AS price_category,
           nullif(price, '12933.6'::FLOAT) AS price_value, coalesce(price, 34548) AS bonus_value
    FROM trades JOIN instruments USING (ticker_symbol)
"""


def ticker_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running position per ticker after each buy or sell. Negative values indicate a short position."""
    return reports.compute_running_positions(
        read_dataset(spark, data_dir, "trades"), Scratch(spark)
    )


TICKER_POSITIONS_SQL = """
    SELECT transaction_id, ticker_symbol, if(trade_type = 'BUY', quantity, -quantity)::BIGINT AS shares,
           (sum(shares) OVER (PARTITION BY ticker_symbol ORDER BY transaction_id))::BIGINT AS position
    FROM trades WHERE trade_type IN ('BUY', 'SELL')
"""


def sides_as_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union four subsets of trades filtered by side, one of them repeated, and remove duplicates."""
    return relational.union_distinct(
        reports.split_by_side(read_dataset(spark, data_dir, "trades"), _SIDES)
    )


SIDES_UNION_DISTINCT_SQL = " UNION ".join(
    f"SELECT * FROM trades WHERE trade_type = '{side}'" for side in _SIDES
)


def sides_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the same four subsets as ``sides_as_set``, keeping duplicates."""
    return relational.union_all(
        reports.split_by_side(read_dataset(spark, data_dir, "trades"), _SIDES)
    )


SIDES_UNION_ALL_SQL = " UNION ALL ".join(
    f"SELECT * FROM trades WHERE trade_type = '{side}'" for side in _SIDES
)


def combined_trade_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ledger with its insert and change feeds, tagging each row with its source."""
    sources = {
        name: read_dataset(spark, data_dir, name)
        for name in ("trades", "trade_inserts", "trade_changes")
    }
    common_schema = {
        "ticker_symbol": "string",
        "trade_type": "string",
        "quantity": "int",
        "trading_platform": "string",
    }
    return relational.union_tables(spark, sources, common_schema)


COMBINED_TRADE_FEEDS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS source, ticker_symbol, trade_type, quantity, trading_platform FROM {name}"
    for name in ("trades", "trade_inserts", "trade_changes")
)


def small_pending_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending buys and sells for tickers starting with N where the quantity is below 5,000 or null."""
    return screening.filter_small_trades(
        read_dataset(spark, data_dir, "trade_inserts"), "N", ("BUY", "SELL"), 5000
    )


SMALL_PENDING_TRADES_SQL = """
    SELECT * FROM trade_inserts
    WHERE ticker_symbol LIKE 'N%' AND trade_type IN ('BUY', 'SELL') AND (quantity < 5000 OR quantity IS NULL)
"""


def largest_pending_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each pending trade's quantity is at least that of every pending buy."""
    return screening.compare_with_buys(read_dataset(spark, data_dir, "trade_inserts"))


LARGEST_PENDING_TRADES_SQL = """
    WITH buys AS (SELECT quantity FROM trade_inserts WHERE trade_type = 'BUY')
    SELECT row_no, quantity, quantity >= ALL (FROM buys) AS ge_all_buys,
           quantity >= ALL (FROM buys WHERE quantity IS NOT NULL) AS ge_all_known_buys
    FROM trade_inserts
"""


def prices_against_one_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's price with that of trade 17. The reference price is null if that trade does not exist."""
    trades_df = read_dataset(spark, data_dir, "trades")
    reference_df = trades_df.filter(
        relational.key_equals({"transaction_id": _LOOKUP_TRADE_ID})
    ).select("price")
    comparison_df = trades_df.select(
        "transaction_id", "price", reference_df.scalar().alias("reference_price")
    )
    return comparison_df.withColumn(
        "is_below", F.col("price") < F.col("reference_price")
    )


PRICES_AGAINST_ONE_TRADE_SQL = """
    SELECT transaction_id, price, reference_price, price < reference_price AS is_below
    FROM (SELECT *, (SELECT price FROM trades WHERE transaction_id = 17) AS reference_price FROM trades)
"""


def first_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 trades by ID as a deterministic preview."""
    return relational.preview(
        read_dataset(spark, data_dir, "trades"), ["transaction_id"], 100
    )


FIRST_TRADES_SQL = "SELECT * FROM trades ORDER BY transaction_id LIMIT 100"


def trade_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up trade 17 by ID alone and by the composite key of ID and ticker."""
    trades_df = read_dataset(spark, data_dir, "trades")
    id_key = {"transaction_id": _LOOKUP_TRADE_ID}
    keys = {
        "id": id_key,
        "id_nzv": {**id_key, "ticker_symbol": "NZV"},
        "id_qrx": {**id_key, "ticker_symbol": "QRX"},
    }
    results = {
        name: trades_df.filter(relational.key_equals(key)) for name, key in keys.items()
    }
    return relational.union_labelled(results, "lookup")


TRADE_LOOKUPS_SQL = """
    SELECT 'id' AS lookup, * FROM trades WHERE transaction_id = 17
    UNION ALL SELECT 'id_nzv', * FROM trades WHERE transaction_id = 17 AND ticker_symbol = 'NZV'
    UNION ALL SELECT 'id_qrx', * FROM trades WHERE transaction_id = 17 AND ticker_symbol = 'QRX'
"""
