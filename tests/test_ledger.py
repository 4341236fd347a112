"""Tests for ledger reports, change feed merges and end-of-day processing."""

import re
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.errors import TallyhouseError
from tallyhouse.ledger import feed, lots, reports
from tallyhouse.ledger.book import build_ledger
from tallyhouse.ledger.feed import MergeReport
from tallyhouse.ledger.replay import get_outcome_log, replay_transfers
from tallyhouse.ledger.schema import (
    CHANGE_COLUMNS,
    INSTRUMENTS,
    PENDING_TRADE_COLUMNS,
    TRADES,
    TRANSFER_REQUEST_COLUMNS,
)
from tallyhouse.ledger.totals import TickerTotals
from tallyhouse.operators.changes import apply_changes
from tallyhouse.operators.quality import Check
from tallyhouse.plans.end_of_day import DayFeeds, close_day
from tallyhouse.plans.scheduled_append import catch_up
from tallyhouse.session import session_settings
from tallyhouse.tables import alter, clustering
from tallyhouse.tables.inserts import InsertReport
from tallyhouse.tables.spec import Buckets, ForeignKey, Unique
from tallyhouse.tables.statements import Delete, Update, execute
from tests import small_ledger
from tests.helpers import (
    assert_rows_equal,
    create_df,
    stopping_at,
    collect_sorted_tuples,
    values,
)
from tests.small_ledger import make_change_row, make_transfer_request

MONDAY = date(2024, 11, 4)
WEDNESDAY = date(2024, 11, 6)
FRIDAY = date(2024, 11, 8)


def create_pending_buys_df(spark, *rows):
    """Create a DataFrame of pending buys from (row number, run date, quantity) tuples."""
    full_rows = [
        (row_no, run_date, "AAA", "BUY", "5000", quantity, None, None)
        for row_no, run_date, quantity in rows
    ]
    return create_df(spark, PENDING_TRADE_COLUMNS, full_rows)


def get_quantities_by_id(trades_df):
    return dict(collect_sorted_tuples(trades_df.select("transaction_id", "quantity")))


def test_reports_on_small_ledger(spark):
    trades_df = create_df(spark, TRADES.columns, small_ledger.TRADES)
    instruments_df = create_df(spark, INSTRUMENTS.columns, small_ledger.INSTRUMENTS)
    assert_rows_equal(
        reports.compute_totals_by_side(trades_df, instruments_df),
        [("BUY", 1202, 63100.0), ("SELL", 6040, 69999.5)],
    )
    assert_rows_equal(
        reports.get_frequently_bought_tickers(trades_df, instruments_df),
        [("AAA", "BUY", 3)],
    )
    assert_rows_equal(
        reports.most_bought(trades_df), [("AAA", "BUY", 600), ("ABB", "BUY", 600)]
    )
    assert_rows_equal(reports.most_bought(trades_df, "SELL"), [("ABB", "SELL", 6000)])
    assert reports.most_bought(trades_df.filter("trade_type = 'SELL'")).isEmpty()
    assert Decimal("50.13") in values(
        reports.share_prices(trades_df, instruments_df), "price_per_share"
    )
    bands = [
        band
        for _, _, band, *_ in collect_sorted_tuples(
            reports.assign_price_bands(trades_df, instruments_df)
        )
    ]
    assert bands == ["Low", "Medium", "High", "Medium", "Medium", "Low", "Medium"]


def test_lots_are_matched_in_fifo_order(spark, scratch):
    sides = [
        ("SELL", 5),
        ("BUY", 10),
        ("SELL", 5),
        ("BUY", 4),
        ("Sell", 9),
        ("SELL", 1),
    ]
    trades = [
        (trade_id, "AAA", side, 100.0, shares, "XTB")
        for trade_id, (side, shares) in enumerate(sides, start=1)
    ]
    matched_df = lots.match_lots(
        create_df(spark, TRADES.columns, [*trades, (7, "ABB", "SELL", 8.0, 2, "XTB")]),
        scratch,
    )
    expected = [
        (2, 1, 5, 50.0, 100.0),
        (2, 3, 5, 50.0, 100.0),
        (4, 6, 1, 25.0, 100.0),
        (4, None, 3, 75.0, None),
    ]
    assert_rows_equal(
        matched_df.drop("ticker_symbol"), [*expected, (None, 7, 2, None, 8.0)]
    )


def test_build_ledger_is_idempotent(spark, namespace):
    instruments_df = create_df(spark, INSTRUMENTS.columns, small_ledger.INSTRUMENTS)
    for _ in range(2):
        ledger = build_ledger(
            namespace,
            instruments_df,
            create_pending_buys_df(spark, (9, None, 10), (5, None, 0), (3, None, 30)),
        )
        assert get_quantities_by_id(ledger.trades.read()) == {1: 30, 2: 10}
        assert ledger.trades.beside("rejects").state().rows == 1


def test_catch_up_appends_each_run_exactly_once_despite_interruptions(spark, namespace):
    pending_df = create_pending_buys_df(
        spark, (1, FRIDAY, 10), (2, MONDAY, -20), (3, None, 30), (4, MONDAY, None)
    )
    log_table = namespace.table("log")
    assert catch_up(pending_df, log_table, WEDNESDAY) == InsertReport(2, 0)
    with stopping_at(log_table, "append"):
        catch_up(pending_df, log_table)
    assert [catch_up(pending_df, log_table).inserted for _ in range(2)] == [1, 0]
    assert_rows_equal(
        log_table.read().select("id", "quantity"), [(1, -20.0), (2, None), (3, 10.0)]
    )
    assert values(log_table.beside("unscheduled").read(), "row_no") == [3]


def test_late_arriving_rows_are_appended_in_next_run(spark, namespace):
    log_table = namespace.table("log")
    on_time_rows = [(1, FRIDAY, 10), (2, WEDNESDAY, 20)]
    catch_up(create_pending_buys_df(spark, *on_time_rows), log_table, WEDNESDAY)
    for last_run in (MONDAY, FRIDAY):
        catch_up(
            create_pending_buys_df(
                spark, *on_time_rows, (3, WEDNESDAY, 30), (4, MONDAY, 40)
            ),
            log_table,
            last_run,
        )
    assert_rows_equal(
        log_table.read().select("id", "quantity"),
        [(1, 20.0), (2, 40.0), (3, 30.0), (4, 10.0)],
    )


def test_merge_reports_row_counts_and_quarantines_invalid_changes(spark, ledger):
    valid_changes = [
        make_change_row(2, "update", 1, 22),
        make_change_row(1, "delete", 1),
        make_change_row(3, "delete", 2),
        make_change_row(4, "update", 50, 44),
    ]
    noop_or_invalid_changes = [
        make_change_row(5, "delete", 51),
        make_change_row(6, "update", 1, ticker="ZZZ"),
        make_change_row(7, "upsert", 3),
    ]
    report = feed.merge_changes(
        ledger,
        create_df(spark, CHANGE_COLUMNS, (valid_changes + noop_or_invalid_changes) * 2),
    )
    assert report == MergeReport(refused=2, inserted=1, updated=1, deleted=1)
    assert get_quantities_by_id(ledger.trades.read()) == {
        1: 22,
        3: 300,
        4: 600,
        5: 6000,
        6: 2,
        7: 40,
        50: 44,
    }
    rejected_df = ledger.trades.beside("changes_rejects").read()
    assert_rows_equal(
        rejected_df.select("change_id", "reason"),
        [(6, "known_ticker"), (7, "known_change_kind")],
    )

    row_counts_before = [table.state().rows for table in ledger.namespace.tables()]
    assert feed.merge_changes(
        ledger,
        create_df(spark, CHANGE_COLUMNS, valid_changes + noop_or_invalid_changes),
    ) == MergeReport(0)
    assert [
        table.state().rows for table in ledger.namespace.tables()
    ] == row_counts_before


def test_merge_ignores_stale_and_duplicate_changes(spark, ledger):
    initial_changes = [
        make_change_row(5, "delete", 1),
        make_change_row(6, "update", 2, 66),
    ]
    feed.merge_changes(ledger, create_df(spark, CHANGE_COLUMNS, initial_changes))
    execute(ledger.trades, Update({"quantity": "67"}, "transaction_id = 2"))
    stale_changes = [
        make_change_row(3, "insert", 1, 33),
        make_change_row(4, "update", 2, 44),
    ]
    assert feed.merge_changes(
        ledger, create_df(spark, CHANGE_COLUMNS, initial_changes + stale_changes)
    ) == MergeReport(0)
    assert get_quantities_by_id(ledger.trades.read().filter("transaction_id < 3")) == {
        2: 67
    }


@pytest.mark.parametrize("divided", [False, True])
def test_interrupted_merge_leaves_table_unchanged_and_writable(spark, ledger, divided):
    if divided:
        clustering.divide(ledger.trades, "transaction_id", 3)
    changes_df = create_df(
        spark,
        CHANGE_COLUMNS,
        [make_change_row(5, "delete", 1), make_change_row(6, "insert", 20)],
    )
    with stopping_at(ledger.trades, "rewrite"):
        feed.merge_changes(ledger, changes_df)
    assert_rows_equal(ledger.trades.read(), small_ledger.TRADES)
    assert execute(ledger.trades, Delete("transaction_id = 7")) == 1
    assert (
        feed.merge_changes(
            ledger, create_df(spark, CHANGE_COLUMNS, [make_change_row(4, "update", 1)])
        ).updated
        == 1
    )
    feed.merge_changes(ledger, changes_df)
    ledger.insert_trades(create_pending_buys_df(spark, (1, None, 10)))
    assert values(ledger.trades.read(), "transaction_id") == [2, 3, 4, 5, 6, 20, 21]


def test_small_merge_or_replay_rewrites_only_affected_range_partitions(spark, ledger):
    clustering.divide(ledger.trades, "transaction_id", 2)
    files_before = set(ledger.trades.read().inputFiles())
    feed.merge_changes(
        ledger,
        create_df(
            spark,
            CHANGE_COLUMNS,
            [make_change_row(1, "delete", 1), make_change_row(2, "insert", 9, 9)],
        ),
    )
    replay_transfers(
        ledger,
        create_df(
            spark, TRANSFER_REQUEST_COLUMNS, [make_transfer_request(1, 7, 9, "10")]
        ),
    )
    catalog_df = spark.table(ledger.trades.sql_name)
    assert get_quantities_by_id(catalog_df) == {
        2: 200,
        3: 300,
        4: 600,
        5: 6000,
        6: 2,
        7: 30,
        9: 19,
    }
    assert catalog_df.columns == list(TRADES.columns)
    unchanged_files = files_before & set(ledger.trades.read().inputFiles())
    assert values(spark.read.parquet(*unchanged_files), "transaction_id") == [
        2,
        3,
        4,
        5,
    ]
    assert ledger.trades.state().rows == 7


def test_merges_and_transfers_preserve_added_column_and_constraints(spark, ledger):
    feed.merge_changes(
        ledger, create_df(spark, CHANGE_COLUMNS, [make_change_row(1, "delete", 5)])
    )
    alter.add_column(
        ledger.trades,
        "description",
        "string",
        [Check("small", "quantity < 1000", ("quantity",))],
    )
    execute(ledger.trades, Update({"description": "'kept'"}))
    changes_df = create_df(
        spark,
        CHANGE_COLUMNS,
        [make_change_row(2, "update", 1, 1000), make_change_row(3, "update", 2, 999)],
    )
    assert feed.merge_changes(ledger, changes_df) == MergeReport(refused=1, updated=1)

    replay_transfers(
        ledger,
        create_df(
            spark,
            TRANSFER_REQUEST_COLUMNS,
            [
                make_transfer_request(1, 1, 2, "10"),
                make_transfer_request(2, 3, 4, "10"),
            ],
        ),
    )
    assert_rows_equal(
        get_outcome_log(ledger).confirmed().select("request_id", "outcome"),
        [(1, "invalid"), (2, "applied")],
    )
    alter.drop_rule(ledger.trades, "small")
    replay_transfers(
        ledger,
        create_df(
            spark, TRANSFER_REQUEST_COLUMNS, [make_transfer_request(3, 1, 2, "10")]
        ),
    )
    updated_df = (
        ledger.trades.read()
        .filter("transaction_id <= 2")
        .select("quantity", "description")
    )
    assert_rows_equal(updated_df, [(90, "kept"), (1009, None)])


def test_merge_rejects_only_changes_violating_added_key_constraints(spark, ledger):
    ledger.namespace.table("platforms").replace(
        create_df(spark, "code string", [("XTB",)])
    )
    constraints = [
        Unique("one_size", ("ticker_symbol", "quantity")),
        ForeignKey("listed", "trading_platform", "platforms", "code"),
    ]
    alter.add_rules(ledger.trades, constraints)
    rows = [
        make_change_row(1, "update", 1, 100),
        make_change_row(2, "insert", 8, 200),
        make_change_row(3, "insert", 9, 7),
        make_change_row(4, "insert", 10, 7),
    ]
    report = feed.merge_changes(
        ledger,
        create_df(
            spark,
            CHANGE_COLUMNS,
            [*rows, (*make_change_row(5, "insert", 11)[:-1], "ELS")],
        ),
    )
    assert report == MergeReport(refused=3, inserted=1, updated=1)
    rejected_df = (
        ledger.trades.beside("changes_rejects").read().select("change_id", "reason")
    )
    assert_rows_equal(rejected_df, [(2, "one_size"), (4, "one_size"), (5, "listed")])


def test_bucketed_ledger_applies_all_change_types_without_shuffling_trades(
    spark, ledger, capsys
):
    clustering.bucket(ledger.trades, "transaction_id", 3)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ledger.insert_trades(create_pending_buys_df(spark, (1, None, 80)))
        changes_df = create_df(
            spark,
            CHANGE_COLUMNS,
            [make_change_row(1, "delete", 1), make_change_row(2, "insert", 9, 9)],
        )
        align_to_buckets = ledger.trades.state().spec.aligned
        latest_changes_df = feed.get_latest_changes(
            changes_df, ledger.instruments.read()
        )
        align_to_buckets(
            apply_changes(
                ledger.trades.read(),
                align_to_buckets(latest_changes_df),
                ["transaction_id"],
            )
        ).explain()
        feed.merge_changes(ledger, changes_df)
        replay_transfers(
            ledger,
            create_df(
                spark, TRANSFER_REQUEST_COLUMNS, [make_transfer_request(1, 8, 9, "30")]
            ),
        )
        execute(ledger.trades, Delete("quantity > 200"))

    shuffled_scans = re.findall(
        r"Exchange.*?FileScan parquet ([\w.]*)", capsys.readouterr().out, re.DOTALL
    )
    assert shuffled_scans
    assert not any(name.endswith(".trades") for name in shuffled_scans)
    assert get_quantities_by_id(ledger.trades.read()) == {
        2: 200,
        6: 2,
        7: 40,
        8: 50,
        9: 39,
    }
    assert get_quantities_by_id(ledger.trades.read().filter("transaction_id = 9")) == {
        9: 39
    }
    assert ledger.trades.state().spec == replace(
        TRADES, buckets=Buckets("transaction_id", 3)
    )


def test_history_supports_point_in_time_queries(spark, ledger):
    rows = [
        make_change_row(1, "update", 1, 11),
        make_change_row(2, "delete", 1),
        make_change_row(3, "insert", 1, 33),
    ]
    changes_df = create_df(spark, CHANGE_COLUMNS, rows)
    history_table = ledger.trades.beside("history")
    feed.write_history(
        history_table, ledger.trades.read(), changes_df, ledger.instruments.read()
    )
    assert [
        get_quantities_by_id(
            feed.get_trades_as_of(history_table.read(), change_id)
        ).get(1)
        for change_id in range(4)
    ] == [100, 11, None, 33]


def test_totals_stay_consistent_across_failures_retries_and_external_writes(
    spark, ledger
):
    changes_df = create_df(
        spark,
        CHANGE_COLUMNS,
        [make_change_row(1, "update", 6, 5), make_change_row(2, "delete", 5)],
    )
    expected = [("AAA", "BUY", 4, 605), ("ABB", "BUY", 1, 600), ("CCC", "SELL", 1, 40)]
    totals = TickerTotals(ledger)
    totals.rebuild()
    totals_before = collect_sorted_tuples(totals.table.read())
    with stopping_at(totals.table, "replace"):
        totals.refresh(changes_df)
    assert_rows_equal(totals.table.read(), totals_before)
    for _ in range(2):
        totals.refresh(changes_df)
        assert_rows_equal(totals.table.read(), expected)
    execute(ledger.trades, Delete("trade_type = 'SELL'"))
    totals.refresh(changes_df)
    assert_rows_equal(totals.table.read(), expected[:2])


def test_totals_refresh_incrementally_without_ledger_write_or_full_rebuild(
    spark, ledger, monkeypatch
):
    def refresh(*rows, merge=False):
        totals.refresh(create_df(spark, CHANGE_COLUMNS, rows), merge)
        return values(
            totals.table.read().filter("ticker_symbol = 'AAA'"), "total_quantity"
        )

    clustering.divide(ledger.trades, "transaction_id", 2)
    totals = TickerTotals(ledger)
    state_before = ledger.trades.state()
    totals.rebuild()
    monkeypatch.delattr(TickerTotals, "rebuild")
    assert refresh(
        make_change_row(5, "update", 1, 1), make_change_row(6, "delete", 2)
    ) == [301]
    assert refresh(
        make_change_row(4, "update", 2, 50), make_change_row(7, "update", 1, 2)
    ) == [302]
    assert ledger.trades.state() == state_before
    assert refresh(
        make_change_row(7, "update", 1, 2),
        make_change_row(8, "update", 3, 30),
        merge=True,
    ) == [32]
    assert refresh(make_change_row(9, "delete", 3)) == [2]


def test_deleting_unknown_trade_does_not_advance_id_sequence(spark, ledger):
    changes_df = create_df(
        spark, CHANGE_COLUMNS, [make_change_row(1, "delete", 2**63 - 1)]
    )
    close_day(
        ledger,
        MONDAY,
        DayFeeds(
            create_pending_buys_df(spark, (1, MONDAY, 80)),
            changes_df,
            create_df(spark, TRANSFER_REQUEST_COLUMNS, []),
        ),
    )
    assert get_quantities_by_id(ledger.trades.read())[8] == 80


def test_resumed_close_day_applies_each_feed_exactly_once(spark, ledger):
    feeds = DayFeeds(
        create_pending_buys_df(spark, (1, MONDAY, 80), (2, MONDAY, 0)),
        create_df(
            spark,
            CHANGE_COLUMNS,
            [make_change_row(1, "insert", 8, 10), make_change_row(2, "delete", 4)],
        ),
        create_df(
            spark,
            TRANSFER_REQUEST_COLUMNS,
            [
                make_transfer_request(1, 9, 8, "30"),
                make_transfer_request(2, 8, 1, "20"),
            ],
        ),
    )
    with stopping_at(ledger.namespace.table("end_of_day_log"), "append"):
        close_day(ledger, WEDNESDAY, feeds)
    with stopping_at(ledger.namespace.table("transfer_outcomes"), "append"):
        close_day(ledger, WEDNESDAY, feeds)
    for _ in range(2):
        log_df = close_day(ledger, WEDNESDAY, feeds)

    assert values(log_df, "job") == [
        "apply_transfers",
        "insert_trades",
        "merge_changes",
        "refresh_views",
    ]
    assert get_quantities_by_id(ledger.trades.read()) == {
        1: 120,
        2: 200,
        3: 300,
        5: 6000,
        6: 2,
        7: 40,
        8: 20,
        9: 50,
    }
    assert ledger.trades.beside("rejects").state().rows == 1
    assert_rows_equal(
        spark.table(ledger.namespace.sql_name("most_bought")), [("AAA", "BUY", 690)]
    )
    assert spark.table(ledger.namespace.sql_name("share_prices")).count() == 8
    with pytest.raises(TallyhouseError, match="has been closed"):
        close_day(ledger, MONDAY, feeds)
