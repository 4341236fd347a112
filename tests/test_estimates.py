"""Tests validating sketches, samples and models against exact results or held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tallyhouse.datasets import fares
from tallyhouse.operators import profiling
from tallyhouse.plans.trip_files import export_sample
from tallyhouse.queries import analytics, loads, quality
from tallyhouse.queries.shared_sql import CLEAN_LINES, CLEAN_TRIPS, LOG_EVENTS
from tallyhouse.sources.exports import Export
from tallyhouse.sources.parquet import dataset_path, read_dataset
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_dir,
    create_df,
    run_sql,
    collect_sorted_tuples,
    values,
)

ORDINARY_TRIPS = f"""(
    FROM {CLEAN_TRIPS} WHERE fare_amount > 0 AND fare_amount <= 1000 AND trip_distance > 0 AND trip_distance <= 100
    AND epoch(tpep_dropoff_datetime - tpep_pickup_datetime) BETWEEN 60 AND 10800
)"""


@pytest.fixture(params=["awkward", "large"])
def folder(request, data_dir):
    """Return the directory of the edge-case data, or of data large enough for sketches to be approximate."""
    return data_dir if request.param == "awkward" else get_data_dir("sf0.1")


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    trips_pdf = pd.read_parquet(dataset_path(folder, "taxi_trips"))
    estimates = collect_sorted_tuples(quality.trip_distinct_estimates(spark, folder))
    assert {
        name: non_null_count for name, non_null_count, _ in estimates
    } == trips_pdf.count().to_dict()
    assert all(
        is_close_count(estimate, trips_pdf[name].nunique())
        for name, _, estimate in estimates
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    trips_pdf = pd.read_parquet(dataset_path(folder, "taxi_trips"))
    estimates = collect_sorted_tuples(quality.trip_percentiles(spark, folder))
    assert len(estimates) == 12 * 5
    for name, percentile, count, estimate in estimates:
        min_rank = (trips_pdf[name] < estimate).sum() + 1
        max_rank = (trips_pdf[name] <= estimate).sum()
        tolerance = 0.001 * count + 1
        assert count == trips_pdf[name].count()
        assert min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_frequent_values_include_heavy_hitters_and_exclude_rare_values(spark, folder):
    lines_pdf = pd.read_parquet(dataset_path(folder, "retail_lines"))
    exact_counts = {
        (name, value): count
        for name in lines_pdf
        for value, count in lines_pdf[name].value_counts().items()
    }
    estimates = {
        (name, value): count
        for name, value, count in collect_sorted_tuples(
            quality.frequent_retail_values(spark, folder)
        )
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(lines_pdf)
    } <= estimates.keys()
    assert all(
        exact_counts[key] >= 0.005 * len(lines_pdf) >= abs(count - exact_counts[key])
        for key, count in estimates.items()
    )


def test_profiling_handles_empty_and_all_missing_columns(spark):
    df = create_df(spark, "fee double", [(None,), (np.nan,)])
    assert_rows_equal(
        profiling.profile_columns(df.where("false")), [("fee", 1, "double", 0, 0)]
    )
    assert_rows_equal(profiling.profile_distinct_counts(df), [("fee", 0, 0)])
    assert_rows_equal(profiling.profile_quantiles(df, [50]), [("fee", 50, 0, None)])


def test_daily_visitor_estimates_are_within_tolerance(spark, folder):
    sql = f"SELECT DISTINCT sequence_no, event_time::DATE AS day, visitor_id FROM {LOG_EVENTS}"
    visits_pdf = run_sql(sql, folder).to_pandas().dropna()
    daily_rows = collect_sorted_tuples(analytics.daily_visitors(spark, folder))
    assert {
        day: record_count for day, record_count, *_ in daily_rows
    } == visits_pdf.groupby("day").size().to_dict()
    for day, _, visitors, cumulative_visitors in daily_rows:
        assert is_close_count(
            visitors, visits_pdf[visits_pdf.day == day].visitor_id.nunique()
        )
        assert is_close_count(
            cumulative_visitors, visits_pdf[visits_pdf.day <= day].visitor_id.nunique()
        )


def test_sample_is_deterministic_and_proportional_by_day_and_zone(spark, folder):
    sample_df = loads.sampled_trips(spark, folder)
    assert_rows_equal(
        loads.sampled_trips(spark, folder), collect_sorted_tuples(sample_df)
    )
    assert sample_df.exceptAll(read_dataset(spark, folder, "taxi_trips")).isEmpty()
    trips_pdf = pd.read_parquet(dataset_path(folder, "taxi_trips"))
    sample_pdf = sample_df.toArrow().to_pandas()
    for get_group_key in (
        lambda pdf: pdf.pulocationid,
        lambda pdf: pdf.tpep_pickup_datetime.dt.date,
    ):
        expected = get_group_key(trips_pdf).value_counts() / 100
        actual = (
            get_group_key(sample_pdf)
            .value_counts()
            .reindex(expected.index, fill_value=0)
        )
        assert ((actual - expected).abs() <= 6 * np.sqrt(expected) + 3).all()


def test_fare_model_outperforms_mean_baseline_on_holdout(spark, folder):
    trips_pdf = run_sql(f"FROM {ORDINARY_TRIPS}", folder).to_pandas()
    is_holdout = trips_pdf.tpep_pickup_datetime >= "2024-01-25"
    predictions_pdf = analytics.predicted_fares(spark, folder).toArrow().to_pandas()
    assert sorted(predictions_pdf.fare_amount) == sorted(
        trips_pdf[is_holdout].fare_amount
    )
    baseline_mae = (
        (predictions_pdf.fare_amount - trips_pdf[~is_holdout].fare_amount.mean())
        .abs()
        .mean()
    )
    assert (predictions_pdf.fare_amount - predictions_pdf.predicted_fare).abs().mean(
        skipna=False
    ) <= 0.3 * baseline_mae


def test_inflated_holdout_fares_do_not_leak_and_are_flagged_by_saved_model(
    spark, data_dir, tmp_path
):
    trips_df = read_dataset(spark, data_dir, "taxi_trips")
    cutoff = date(2024, 1, 25)
    is_holdout = trips_df.tpep_pickup_datetime.cast("date") >= cutoff
    overcharged_df = trips_df.withColumn(
        "fare_amount", trips_df.fare_amount * (1 + is_holdout.cast("int"))
    )
    model_export = Export(spark, str(tmp_path))
    report = fares.train_fare_model(overcharged_df, cutoff, model_export)
    original_predictions_df = analytics.predicted_fares(spark, data_dir)
    assert values(report.predictions, "predicted_fare") == pytest.approx(
        values(original_predictions_df, "predicted_fare")
    )
    flagged_df = fares.find_implausible_fares(
        fares.load_fare_model(model_export), overcharged_df.where(is_holdout)
    )
    assert flagged_df.count() > 0.9 * original_predictions_df.count()
    assert (
        analytics.suspicious_fares(spark, data_dir).count()
        < 0.1 * original_predictions_df.count()
    )


def test_empty_training_set_yields_no_predictions(spark, data_dir, tmp_path):
    trips_df = read_dataset(spark, data_dir, "taxi_trips")
    assert fares.train_fare_model(
        trips_df, date(1990, 1, 1), Export(spark, str(tmp_path))
    ).predictions.isEmpty()


def test_segments_are_compact_clusters_of_exact_rfm_features(spark, folder):
    segments_df = analytics.retail_segments(spark, folder)
    rfm_sql = f"""
        SELECT customerid, (max(max(orderdate::DATE)) OVER () - max(orderdate::DATE))::INTEGER AS recency_days,
               count(DISTINCT orderid) AS order_count,
               sum(quantity * unitprice::VARCHAR::DECIMAL(18, 2))::DECIMAL(20, 2) AS spend
        FROM {CLEAN_LINES} WHERE quantity > 0 AND unitprice > 0 GROUP BY customerid
    """
    assert_matches_sql(segments_df.drop("segment"), rfm_sql, folder)

    customers_pdf = segments_df.toArrow().to_pandas()
    log_features = np.log1p(
        customers_pdf[["recency_days", "order_count", "spend"]].astype(float)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.9
    assert (
        squared_distances[customers_pdf.index, customers_pdf.segment].sum()
        <= 0.45 * (scaled_features.to_numpy() ** 2).sum()
    )
