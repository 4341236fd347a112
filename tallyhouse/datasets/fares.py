"""Fare prediction model for detecting anomalous fares in later loads.

A metered fare is a base charge plus per-mile and per-minute rates, all of which vary by rate code. This is a linear
model that can be solved exactly in one distributed pass over the trips. No amount column is used as a feature.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.datasets.trips import clean_trips
from tallyhouse.functions.times import seconds_between
from tallyhouse.sources.exports import Export
from tallyhouse.storage.scratch import Scratch

# Non-standard rate codes. Any code not listed is priced at the standard rate.
SPECIAL_RATE_CODES = (2, 3, 4, 5, 6, 99)

# Maximum deviation of a plausible fare, as a fraction of the predicted fare.
TOLERANCE = 0.25

_TRIP_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "fare_amount",
)


@dataclass(frozen=True)
class FareModelReport:
    """Holdout trips with ``predicted_fare``, plus model and baseline MAE (None if the holdout set is empty)."""

    predictions: DataFrame
    model_error: float | None = None
    mean_fare_error: float | None = None


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Return cleaned trips whose fare, distance and duration are within valid meter ranges."""
    duration_seconds = seconds_between(
        F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    )
    return (
        clean_trips(trips)
        .filter(
            "fare_amount > 0 AND fare_amount <= 1000 AND trip_distance > 0 AND trip_distance <= 100"
        )
        .filter(duration_seconds.between(60, 10800))
        .select(*_TRIP_COLUMNS, "ratecodeid")
    )


def train_fare_model(
    trips: DataFrame, cutoff: date, model_store: Export
) -> FareModelReport:
    """Train on trips picked up before ``cutoff``, save the model and evaluate it on the remaining trips."""
    scratch = Scratch(trips.sparkSession)
    fare = F.col("fare_amount")
    is_train = F.col("tpep_pickup_datetime").cast("date") < cutoff
    valid_df, train_metrics = scratch.save_measured(
        filter_valid_trips(trips), mean_fare=F.avg(F.when(is_train, fare))
    )
    if train_metrics["mean_fare"] is None:
        return FareModelReport(
            valid_df.select(*_TRIP_COLUMNS, fare.alias("predicted_fare")).filter(
                "false"
            )
        )

    model = _build_fare_pipeline().fit(valid_df.filter(is_train))
    with model_store.replacing() as path:
        model.save(path)
    predictions_df, holdout_mae = scratch.save_measured(
        predict_fares(model, valid_df.filter(~is_train)).drop("ratecodeid"),
        model=_mean_absolute_error(F.col("predicted_fare")),
        mean_fare=_mean_absolute_error(F.lit(train_metrics["mean_fare"])),
    )
    return FareModelReport(
        predictions_df, holdout_mae["model"], holdout_mae["mean_fare"]
    )


def load_fare_model(model_store: Export) -> PipelineModel:
    """Load the most recently saved model."""
    return PipelineModel.load(model_store.current())


def predict_fares(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_fare`` to complete trip records."""
    return model.transform(trips).select(*trips.columns, "predicted_fare")


def is_implausible(tolerance: float = TOLERANCE) -> Column:
    """Return whether a fare's relative deviation from the predicted fare exceeds ``tolerance``."""
    return F.abs(F.col("fare_amount") - F.col("predicted_fare")) > tolerance * F.abs(
        "predicted_fare"
    )


def find_implausible_fares(
    model: PipelineModel, trips: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Score the valid trips in a new load and return those with implausible fares."""
    return predict_fares(model, filter_valid_trips(trips)).filter(
        is_implausible(tolerance)
    )


def _build_fare_pipeline() -> Pipeline:
    minutes_expr = (
        "double(CAST(tpep_dropoff_datetime - tpep_pickup_datetime AS BIGINT)) / 60"
    )
    base_features = {"miles": "trip_distance", "minutes": minutes_expr}
    features = base_features | {
        f"{name}_at_rate_{code}": f"if(ratecodeid = {code}, {expr}, 0D)"
        for code in SPECIAL_RATE_CODES
        for name, expr in {"base": "1D", **base_features}.items()
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in features.items())
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=list(features), outputCol="features"),
            # Light regularization keeps the fit stable when a rate code has only one or two trips.
            LinearRegression(
                labelCol="fare_amount",
                predictionCol="predicted_fare",
                solver="normal",
                regParam=1e-4,
            ),
        ]
    )


def _mean_absolute_error(prediction: Column) -> Column:
    return F.avg(F.abs(F.col("fare_amount") - prediction))
