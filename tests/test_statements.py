"""Tests for insert, update, delete and truncate statements under table constraints."""

import pytest

from tallyhouse.errors import DependencyError, ConstraintViolationError
from tallyhouse.ledger.maintenance import RAISE_LOW_PRICES
from tallyhouse.ledger.schema import INSTRUMENTS, TRADES
from tallyhouse.tables.inserts import InsertReport, insert
from tallyhouse.tables.statements import (
    Delete,
    Update,
    execute,
    execute_returning,
    run_script,
    truncate,
)
from tests import small_ledger
from tests.helpers import assert_rows_equal, create_df, values

VALID_TRADE = {
    "ticker_symbol": "AAA",
    "trade_type": "BUY",
    "price": "2500.5",
    "quantity": 100,
}


def test_rejected_rows_list_violated_constraints_and_consume_no_ids(ledger):
    input_rows = [
        VALID_TRADE | {"ticker_symbol": "aaa", "quantity": 0},
        VALID_TRADE,
        VALID_TRADE | {"price": "1,250"},
        VALID_TRADE,
    ]
    assert ledger.insert_values(input_rows) == InsertReport(inserted=2, rejected=2)
    assert_rows_equal(
        ledger.trades.read(),
        small_ledger.TRADES + [(n, "AAA", "BUY", 2500.5, 100, "XTB") for n in (8, 9)],
    )
    assert_rows_equal(
        ledger.trades.beside("rejects").read().select("price", "reason"),
        [
            ("2500.5", "quantity_positive,known_ticker"),
            ("1,250", "price_unreadable,price_not_null"),
        ],
    )


def test_default_applies_to_omitted_column_but_not_explicit_null(spark, ledger):
    schema = "ticker_symbol string, trade_type string, price double, quantity double, trading_platform string"
    df = create_df(
        spark,
        schema,
        [("AAA", "BUY", 50.0, 2.5, None), ("ABB", "BUY", 50.0, 1.0, "WEB")],
    )
    with pytest.raises(ConstraintViolationError, match="trading_platform_not_null"):
        insert(ledger.trades, df, ["ticker_symbol"])
    insert(ledger.trades, df.drop("trading_platform"), ["ticker_symbol"])
    expected = [(8, "AAA", "BUY", 50.0, 3, "XTB"), (9, "ABB", "BUY", 50.0, 1, "XTB")]
    assert_rows_equal(ledger.trades.read(), small_ledger.TRADES + expected)


def test_insert_rejects_existing_and_duplicate_keys(spark, ledger):
    input_rows = [
        ("AAA", "Stored"),
        ("NEW", "Once"),
        ("TWO", "First"),
        ("TWO", "Second"),
        (None, "No key"),
    ]
    assert ledger.insert_instruments(
        create_df(spark, INSTRUMENTS.columns, input_rows)
    ) == InsertReport(1, 4)
    assert values(ledger.instruments.read(), "ticker_symbol") == [
        "AAA",
        "ABB",
        "CCC",
        "DDD",
        "NEW",
    ]


def test_ids_are_not_reused_after_delete_or_truncate(ledger):
    assert execute(ledger.trades, Delete("transaction_id > 5")) == 2
    assert truncate(ledger.trades) == ["trades"]
    ledger.insert_values([VALID_TRADE])
    assert values(ledger.trades.read(), "transaction_id") == [8]


def test_truncating_referenced_table_requires_cascade(ledger):
    with pytest.raises(DependencyError):
        truncate(ledger.instruments)
    assert truncate(ledger.instruments, cascade=True) == ["trades", "instruments"]
    assert ledger.trades.read().isEmpty()
    assert ledger.trades.state().spec == TRADES


def test_returning_filters_on_old_values_and_returns_new_values(ledger):
    updated_df = execute_returning(ledger.trades, RAISE_LOW_PRICES)
    assert values(updated_df, "transaction_id") == [1, 2, 4, 6, 7]
    assert values(updated_df, "price")[-1] == 22000
    assert values(ledger.trades.read(), "price")[-3:] == [22000, 49999.5, 50000]


def test_returning_includes_rows_that_did_not_change(ledger):
    noop_update = Update(
        {"company_name": "company_name"}, "company_name = company_name"
    )
    assert_rows_equal(
        execute_returning(ledger.instruments, noop_update), small_ledger.INSTRUMENTS
    )


def test_assignments_use_old_values_and_null_predicates_do_not_match(spark):
    df = create_df(spark, "a int, b int", [(1, 2), (None, 3)])
    assert_rows_equal(
        Update({"a": "b", "b": "a"}, "a < b").applied(df), [(2, 1), (None, 3)]
    )
    assert_rows_equal(Delete("a < b").applied(df), [(None, 3)])


def test_script_skips_statements_violating_constraints_and_continues(ledger):
    script = [
        ("trades", Update({"quantity": "150"}, "trade_type = 'BUY'")),
        ("trades", Update({"quantity": "quantity * 1000000L"})),
        ("trades", Update({"transaction_id": "1"}, "transaction_id = 2")),
        ("trades", Update({"ticker_symbol": "'ZZZ'"}, "transaction_id = 2")),
        ("instruments", Delete("ticker_symbol = 'CCC'")),
        ("trades", Delete("ticker_symbol = 'CCC'")),
        ("instruments", Delete("ticker_symbol = 'CCC'")),
    ]
    assert [
        (report.matched, *report.broken_rules)
        for report in run_script(ledger.namespace, script)
    ] == [
        (5, "price_above_quantity"),
        (7, "column_type", "quantity_not_null", "price_above_quantity"),
        (1, "transaction_id_unique"),
        (1, "known_ticker"),
        (1, "trades.known_ticker"),
        (2,),
        (1,),
    ]
    assert_rows_equal(ledger.trades.read(), small_ledger.TRADES[:5])
    assert values(ledger.instruments.read(), "ticker_symbol") == ["AAA", "ABB", "DDD"]


def test_long_script_commits_once(spark, namespace):
    table = namespace.table("numbers")
    table.replace(spark.range(3, numPartitions=1))
    run_script(namespace, [("numbers", Update({"id": "id + 1"}, "id > 0"))] * 16)
    assert values(table.read(), "id") == [0, 17, 18]
    assert len(table.unused_folders()) == 1
