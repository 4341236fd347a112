"""Tests comparing the predefined queries with DuckDB, or with plain Python where SQL can't express the result."""

from itertools import groupby

import pytest

from tallyhouse.queries import analytics, ledger_changes, ledger_reports, loads, quality
from tallyhouse.queries.shared_sql import ACCEPTED_INSERTS, MERGED_TRADES, VALID_CHANGES
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    read_dataset_rows,
    run_sql,
    collect_sorted_tuples,
)


def test_merge_and_replay_enforce_stricter_constraints(spark, data_dir):
    valid_condition = (
        "length(ticker_symbol) = 3 AND trade_type IN ('BUY', 'SELL') AND price >= 2000"
    )
    merged_sql = f"""
        WITH fit_trades AS (FROM trades WHERE {valid_condition}),
             fit_changes AS (FROM trade_changes WHERE change_kind = 'delete' OR {valid_condition})
        FROM {MERGED_TRADES.replace("FROM trades ", "FROM fit_trades ").replace("trade_changes", "fit_changes")}
    """
    trades = collect_sorted_tuples(run_sql(merged_sql, data_dir))
    replayed_trades = brute_force.replay(
        trades, read_dataset_rows(data_dir, "transfer_requests"), lowest_price=2000
    )
    expected = [
        (*trade[:3], *replayed[1:3], trade[5])
        for trade, replayed in zip(trades, replayed_trades, strict=True)
    ]
    assert_rows_equal(
        ledger_changes.ledger_under_stricter_rules(spark, data_dir), expected
    )


def test_closed_ledger_matches_sequential_insert_merge_and_replay(spark, data_dir):
    pre_transfer_sql = f"""
        WITH with_inserts AS (
            FROM trades UNION ALL BY NAME
            SELECT (SELECT max(transaction_id) FROM (FROM trades UNION ALL BY NAME FROM {VALID_CHANGES})
                    WHERE change_kind IS DISTINCT FROM 'delete')
                   + row_number() OVER (ORDER BY row_no) AS transaction_id, *
            FROM {ACCEPTED_INSERTS}
        )
        FROM {MERGED_TRADES.replace("FROM trades ", "FROM with_inserts ")}
    """
    trades = collect_sorted_tuples(run_sql(pre_transfer_sql, data_dir))
    replayed_trades = brute_force.replay(
        trades, read_dataset_rows(data_dir, "transfer_requests")
    )
    expected = [
        (*trade[:3], *replayed[1:3], trade[5])
        for trade, replayed in zip(trades, replayed_trades, strict=True)
    ]
    assert_rows_equal(ledger_changes.closed_ledger(spark, data_dir), expected)


def test_identity_groups_match_brute_force_reference(spark, data_dir):
    accounts = read_dataset_rows(
        data_dir,
        "customer_details",
        ["customer_id", "email_of_customer", "phone_of_customer"],
    )
    assert_rows_equal(
        analytics.customer_identities(spark, data_dir),
        brute_force.identity_groups(accounts),
    )


def test_staged_load_keeps_records_from_valid_loads(spark, data_dir):
    records = brute_force.get_loadable_records(
        read_dataset_rows(data_dir, "staged_files"), "load_id"
    )
    expected = [
        (record.load_id, record.file_name, *record.values) for record in records
    ]
    assert_rows_equal(loads.loaded_trade_files(spark, data_dir), expected)


def test_dry_run_lists_every_bad_record(spark, data_dir):
    records = brute_force.parse_staged_records(
        read_dataset_rows(data_dir, "staged_files")
    )
    expected = [
        (*record[:3], len(record.fields), record.reason)
        for record in records
        if record.reason
    ]
    assert_rows_equal(loads.bad_trade_file_records(spark, data_dir), expected)


def test_each_failed_load_is_reported_with_its_first_bad_record(spark, data_dir):
    records = brute_force.parse_staged_records(
        read_dataset_rows(data_dir, "staged_files")
    )
    bad_records = sorted(
        (record.load_id, *record[:2], record.reason)
        for record in records
        if record.reason
    )
    bad_records_by_load = [
        list(group) for _, group in groupby(bad_records, key=lambda row: row[0])
    ]
    expected = [(rows[0][0], len(rows), *rows[0][1:]) for rows in bad_records_by_load]
    assert_rows_equal(loads.failed_trade_file_loads(spark, data_dir), expected)


def test_frequently_bought_tickers_are_sorted_by_buy_count_descending(spark, data_dir):
    counts = [
        row.buy_count
        for row in ledger_reports.frequently_bought_tickers(spark, data_dir).collect()
    ]
    assert len(set(counts)) > 1
    assert counts == sorted(counts, reverse=True)
