"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest

from tallyhouse.queries import analytics, ledger_changes, ledger_reports, loads, quality
from tallyhouse.session import session_settings


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    """Return a function that captures a query's physical plan, with auto-broadcast disabled to mimic large tables."""

    def explain(query):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with session_settings(spark, settings):
            query(spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (ledger_reports.sides_with_repeats, 0),
        (ledger_reports.sides_as_set, 1),
        (ledger_reports.first_trades, 0),
        (ledger_reports.largest_pending_trades, 0),
        (ledger_reports.prices_against_one_trade, 0),
        (quality.broken_value_rules, 0),
        (quality.repeated_customer_keys, 1),
        (quality.trip_column_profile, 0),
        (loads.bad_trade_file_records, 0),
        (analytics.implausible_trips, 2),
    ],
)
def test_plan_has_no_unnecessary_shuffles(plan_of, query, shuffles):
    assert (
        len(re.findall("Exchange (hash|range)partitioning", plan_of(query))) == shuffles
    )


@pytest.mark.parametrize(
    "query",
    [
        ledger_reports.price_per_share,
        ledger_reports.top_bought_tickers,
        ledger_reports.largest_pending_trades,
        ledger_changes.ledger_differences,
        quality.orphan_rows,
        quality.trade_quality_report,
        analytics.top_routes,
        analytics.genre_totals,
    ],
)
def test_plan_avoids_forced_broadcasts_and_group_materialization(plan_of, query):
    assert not re.search(
        "Broadcast|Cartesian|Window|collect_list|Python", plan_of(query)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(transaction_id,17), EqualTo(ticker_symbol,NZV)" in plan_of(
        ledger_reports.trade_lookups
    )
    assert "StringStartsWith(ticker_symbol,N)" in plan_of(
        ledger_reports.small_pending_trades
    )
    expected_read_schema = (
        "ReadSchema: struct<ticker_symbol:string,trade_type:string,quantity:int>"
    )
    assert expected_read_schema in plan_of(ledger_reports.top_bought_tickers)


def test_top_n_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(analytics.retail_top_products)
    )
