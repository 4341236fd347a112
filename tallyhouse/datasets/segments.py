"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.datasets.retail import line_value
from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.storage.scratch import Scratch

_RFM_COLUMNS = ("recency_days", "order_count", "spend")


def compute_rfm_features(order_lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute days since last purchase, order count and total spend per customer, excluding returns."""
    customers_df = (
        order_lines.filter("quantity > 0 AND unitprice > 0")
        .groupBy("customerid")
        .agg(
            F.max(F.col("orderdate").cast("date")).alias("last_day"),
            F.count_distinct("orderid").alias("order_count"),
            F.zeroifnull(F.sum(line_value())).cast(MONEY_TYPE).alias("spend"),
        )
    )
    customers_df, metrics = scratch.save_measured(
        customers_df, last_day=F.max("last_day")
    )
    recency = F.datediff(F.lit(metrics["last_day"]).cast("date"), "last_day")
    return customers_df.withColumn("recency_days", recency).select(
        "customerid", *_RFM_COLUMNS
    )


def segment_customers(
    order_lines: DataFrame, scratch: Scratch, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return the output of :func:`compute_rfm_features` with a ``segment`` column assigned by k-means.

    RFM features are long-tailed, so they are log-transformed and scaled to unit variance before clustering.
    """
    rfm_df = compute_rfm_features(order_lines, scratch)
    log_features = {
        f"scaled_{name}": F.log1p(F.col(name).cast("double")) for name in _RFM_COLUMNS
    }
    stddevs = rfm_df.agg(
        *(F.stddev_pop(expr).alias(name) for name, expr in log_features.items())
    ).first()
    if not any(stddevs):
        return rfm_df.withColumn("segment", F.lit(0))

    scaled_df = rfm_df.withColumns(
        {name: expr / (stddevs[name] or 1.0) for name, expr in log_features.items()}
    )
    features_df = VectorAssembler(
        inputCols=list(log_features), outputCol="features"
    ).transform(scaled_df)
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).select(*rfm_df.columns, "segment")
