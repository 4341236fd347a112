"""Reports and models on the cleaned trips, invoice lines, customers, artists and web logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.datasets import (
    artists,
    customers,
    fares,
    retail,
    segments,
    trips,
    web_logs,
)
from tallyhouse.plans import star_schema
from tallyhouse.queries.shared_sql import ARTIST_ITEMS, CLEAN_LINES, CLEAN_TRIPS
from tallyhouse.sources.exports import Export
from tallyhouse.sources.parquet import read_dataset
from tallyhouse.storage.scratch import Scratch
from tallyhouse.tables.catalog import Namespace

_TRIP_MONTH = date(2024, 1, 1)
_FARE_CUTOFF = date(2024, 1, 25)


def _clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.clean_trips(read_dataset(spark, data_dir, "taxi_trips"))


def _clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.clean_lines(read_dataset(spark, data_dir, "retail_lines"))


def _write_and_read_back(df: DataFrame, table_name: str) -> DataFrame:
    table = Namespace.temporary(df.sparkSession).table(table_name)
    table.replace(df)
    return table.read()


def _cents_sql(amount: str) -> str:
    return f"coalesce(try_cast({amount}::VARCHAR AS DECIMAL(20, 2)), 0)"


def daily_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return trip counts, mileage and revenue by day and pickup zone."""
    return _write_and_read_back(
        trips.daily_zone_totals(_clean_trips(spark, data_dir)), "daily_zone_totals"
    )


DAILY_ZONE_TOTALS_SQL = f"""
    SELECT tpep_pickup_datetime::DATE AS pickup_date, pulocationid, count(*) AS trips, sum(trip_distance) AS miles,
           sum({_cents_sql("total_amount")})::DECIMAL(20, 2) AS takings,
           sum({_cents_sql("tip_amount")})::DECIMAL(20, 2) AS tips
    FROM {CLEAN_TRIPS} GROUP BY ALL
"""


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent destinations for each pickup zone."""
    return trips.top_routes(_clean_trips(spark, data_dir))


TOP_ROUTES_SQL = f"""
    SELECT pulocationid, dolocationid, count(*) AS trips,
           (sum(count(*)) OVER (PARTITION BY pulocationid))::BIGINT AS zone_trips
    FROM {CLEAN_TRIPS} GROUP BY pulocationid, dolocationid
    QUALIFY rank() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC) = 1
"""


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned trips that fail plausibility checks, by meter vendor and rule."""
    return trips.implausible_by_vendor(_clean_trips(spark, data_dir), _TRIP_MONTH)


IMPLAUSIBLE_TRIPS_SQL = f"""
    SELECT vendorid, rule_name, count(*) AS checked_rows, count(*) FILTER (broken) AS breaking_rows
    FROM (
        SELECT vendorid, tpep_dropoff_datetime <= tpep_pickup_datetime AS time_order,
               strftime(tpep_pickup_datetime, '%Y-%m') <> '2024-01' AS in_month,
               trip_distance <= 0 AS distance_positive,
               abs(total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
                                   + congestion_surcharge + airport_fee)) > 0.005 AS total_adds_up
        FROM {CLEAN_TRIPS}
    ) UNPIVOT (broken FOR rule_name IN (time_order, in_month, distance_positive, total_adds_up))
    GROUP BY ALL
"""


def predicted_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares for trips on or after 25 January 2024 using a model trained on earlier trips."""
    model_export = Export(spark, Scratch(spark).new_path("fare_model"))
    return fares.train_fare_model(
        read_dataset(spark, data_dir, "taxi_trips"), _FARE_CUTOFF, model_export
    ).predictions


def suspicious_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips on or after 25 January 2024 whose fare deviates from the saved model's prediction by over 25%."""
    trips_df = read_dataset(spark, data_dir, "taxi_trips")
    model_export = Export(spark, Scratch(spark).new_path("fare_model"))
    report = fares.train_fare_model(trips_df, _FARE_CUTOFF, model_export)
    if not model_export.runs():
        return report.predictions
    holdout_df = trips_df.filter(
        F.col("tpep_pickup_datetime").cast("date") >= _FARE_CUTOFF
    )
    return fares.find_implausible_fares(
        fares.load_fare_model(model_export), holdout_df
    ).select(report.predictions.columns)


def retail_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return order counts, customer counts, sales and returns by month and country."""
    return _write_and_read_back(
        retail.monthly_totals(_clean_lines(spark, data_dir)), "retail_monthly_totals"
    )


RETAIL_MONTHLY_TOTALS_SQL = f"""
    SELECT date_trunc('month', orderdate)::DATE AS order_month, country,
           count(DISTINCT orderid) AS order_count, count(DISTINCT customerid) AS customer_count,
           sum(greatest(quantity, 0) * {_cents_sql("unitprice")})::DECIMAL(20, 2) AS sold_value,
           sum(greatest(-quantity, 0) * {_cents_sql("unitprice")})::DECIMAL(20, 2) AS returned_value
    FROM {CLEAN_LINES} GROUP BY ALL
"""


def retail_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema in two batches, split at 1 July 2023, and return sales joined to their dimensions."""
    namespace = Namespace.temporary(spark)
    lines_df = _clean_lines(spark, data_dir)
    is_before_cutoff = F.expr("orderdate < TIMESTAMP_NTZ '2023-07-01'")
    for batch_df in (
        lines_df.filter(is_before_cutoff),
        lines_df.filter(~is_before_cutoff),
    ):
        star_schema.load_sales(batch_df, namespace)
    return star_schema.read_sales_with_dimensions(namespace)


def _dimension_sql(
    natural_key: str, surrogate_key: str, source_column: str, attribute: str
) -> str:
    return f"""(
        SELECT {natural_key}, last({source_column} ORDER BY orderdate, {source_column}) AS {attribute},
               row_number() OVER (ORDER BY min(orderdate) >= TIMESTAMP '2023-07-01', {natural_key}) AS {surrogate_key}
        FROM lines GROUP BY {natural_key}
    )"""


RETAIL_STAR_SQL = f"""
    WITH lines AS {CLEAN_LINES}
    SELECT orderid, orderdate, product_key, productid, product_name, customer_key, customerid, customer_country,
           quantity, (quantity * {_cents_sql("unitprice")})::DECIMAL(20, 2) AS line_value
    FROM lines
    JOIN {_dimension_sql("productid", "product_key", "description", "product_name")} USING (productid)
    JOIN {_dimension_sql("customerid", "customer_key", "country", "customer_country")} USING (customerid)
"""


def retail_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's best-selling products by net quantity."""
    return retail.top_products(_clean_lines(spark, data_dir))


RETAIL_TOP_PRODUCTS_SQL = f"""
    SELECT country, productid, sum(quantity)::BIGINT AS net_quantity FROM {CLEAN_LINES} GROUP BY country, productid
    QUALIFY sum(quantity) = max(sum(quantity)) OVER (PARTITION BY country)
"""


def retail_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group retail customers into four segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(_clean_lines(spark, data_dir), Scratch(spark))


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by grouping accounts transitively linked by shared email addresses or phone numbers."""
    return customers.identity_groups(
        read_dataset(spark, data_dir, "customer_details"), Scratch(spark)
    )


def genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist and follower counts for each genre with at least three artists."""
    return artists.genre_totals(read_dataset(spark, data_dir, "artist_pages"))


GENRE_TOTALS_SQL = f"""
    WITH latest AS (
        FROM {ARTIST_ITEMS} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, place DESC) = 1
    )
    SELECT genre, count(*) AS artist_count, sum(followers)::BIGINT AS total_followers, max(popularity) AS top_popularity
    FROM (SELECT *, unnest(list_distinct(genres)) AS genre FROM latest)
    WHERE genre IS NOT NULL GROUP BY genre HAVING count(*) >= 3
"""


def daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct web visitors."""
    return web_logs.estimate_daily_visitors(read_dataset(spark, data_dir, "web_logs"))
