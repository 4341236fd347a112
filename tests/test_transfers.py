"""Tests for batch transfers, sequential replay and replay in dependency-ordered waves."""

import random
import re
from itertools import pairwise

import pytest

from tallyhouse.ledger.replay import (
    get_outcome_log,
    replay,
    replay_transfers,
    build_transfer_statement,
)
from tallyhouse.ledger.schema import TRADES, TRANSFER_REQUEST_COLUMNS
from tallyhouse.ledger.transfers import (
    POLICIES,
    get_deferred_requests,
    evaluate_transfers,
    run_transfers,
    with_balances,
)
from tallyhouse.operators.quality import Check
from tallyhouse.queries.ledger_changes import copy_stored_trades
from tallyhouse.session import session_settings
from tallyhouse.sources.parquet import read_dataset
from tallyhouse.tables import alter, clustering
from tests import brute_force, small_ledger
from tests.helpers import assert_rows_equal, create_df, stopping_at, values
from tests.small_ledger import make_transfer_request


def requests(spark, *rows):
    return create_df(spark, TRANSFER_REQUEST_COLUMNS, rows)


@pytest.mark.parametrize(
    ("policy", "source", "target", "amount", "outcome"),
    [
        ("quantity", 1, 2, "50", "applied"),
        ("quantity", 1, 2, "51", "insufficient"),
        ("quantity", 1, 1, "99", "applied"),
        ("quantity", 3, 6, "100", "invalid"),
        ("quantity", 99, 2, "10", "applied"),
        ("price", 2, 1, "1000.01", "insufficient"),
        ("floor", 2, 1, "1700", "applied"),
        ("floor", 2, 1, "1900", "invalid"),
        ("precheck", 2, 1, "2000.01", "insufficient"),
        ("stepwise", 1, 99, "51", "source_failed"),
        ("stepwise", 1, 99, "10", "target_failed"),
        ("conserving", 99, 2, "10", "unknown_trade"),
        ("conserving", 1, 2, "0.5", "fractional"),
    ],
)
def test_outcome_of_a_single_request(spark, policy, source, target, amount, outcome):
    trades_df = create_df(spark, TRADES.columns, small_ledger.TRADES)
    outcomes_df = evaluate_transfers(
        trades_df,
        requests(spark, make_transfer_request(1, source, target, amount)),
        POLICIES[policy],
    )
    assert values(outcomes_df, "outcome") == [outcome]


def test_deferred_requests_are_retried_after_a_failed_batch(spark, ledger):
    policy = POLICIES["quantity"]
    run_transfers(
        ledger,
        requests(
            spark,
            make_transfer_request(1, 3, 1, "100"),
            make_transfer_request(2, 1, 2, "100"),
        ),
        policy,
    )
    with stopping_at(ledger.trades, "replace"):
        run_transfers(ledger, requests(spark), policy)
    assert values(get_deferred_requests(ledger, "quantity"), "request_id") == [2]
    assert values(run_transfers(ledger, requests(spark), policy), "outcome") == [
        "applied"
    ]
    balances_df = (
        ledger.trades.read()
        .filter("transaction_id <= 3")
        .select("transaction_id", "quantity")
    )
    assert_rows_equal(balances_df, [(1, 100), (2, 300), (3, 200)])


def test_conserving_transfers_move_shares_and_preserve_total_quantity(spark, data_dir):
    ledger = copy_stored_trades(spark, data_dir)
    quantities_before = values(ledger.trades.read(), "quantity")
    run_transfers(
        ledger,
        read_dataset(spark, data_dir, "transfer_requests"),
        POLICIES["conserving"],
    )
    quantities_after = values(ledger.trades.read(), "quantity")
    assert quantities_after != quantities_before
    assert sum(quantities_after) == sum(quantities_before)


def test_added_check_constraint_rejects_only_violating_requests(spark, ledger):
    min_price_check = Check(
        "sells_keep_value",
        "trade_type = 'BUY' OR price >= 20000",
        ("trade_type", "price"),
    )
    alter.add_rules(ledger.trades, [min_price_check])
    rows = [
        make_transfer_request(1, 7, 1, "1", "price"),
        make_transfer_request(2, 5, 2, "1", "price"),
        make_transfer_request(3, 4, 3, "1", "price"),
    ]
    outcomes_df = run_transfers(ledger, requests(spark, *rows), POLICIES["price"])
    assert_rows_equal(
        outcomes_df.select("request_id", "outcome"),
        [(1, "invalid"), (2, "applied"), (3, "applied")],
    )


def test_hot_key_join_does_not_shuffle_the_bucketed_ledger(spark, ledger, capsys):
    clustering.bucket(ledger.trades, "transaction_id", 8)
    outcomes_df = spark.range(300).selectExpr(
        "id AS request_id", "'' AS outcome", "1L AS from_id", "nullif(id, 3) AS to_id"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        balances_df = with_balances(outcomes_df, ledger.trades.read(), "quantity")
        balances_df.explain()
        quantity_by_id = {
            trade[0]: trade[4] for trade in small_ledger.TRADES if trade[0] != 3
        }
        assert_rows_equal(
            balances_df, [(i, "", 100, quantity_by_id.get(i)) for i in range(300)]
        )
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert set(
        re.findall(r"Exchange hashpartitioning.*?(FileScan|Range)", plan, re.DOTALL)
    ) == {"Range"}


def make_conflicting_requests(count=180):
    """Generate requests split evenly among a hot key, a dependency chain and random trade pairs."""
    rng = random.Random(3)
    candidate_ids = [None, *range(300)]
    rows = []
    for i in range(count):
        id_pairs = [
            [0, rng.choice(candidate_ids)],
            [100 + i // 3, 101 + i // 3],
            rng.choices(candidate_ids, k=2),
        ]
        source, target = rng.sample(id_pairs[i % 3], 2)
        amount = f"{rng.uniform(-10, 60):.1f}"
        rows.append(
            make_transfer_request(
                i**3, source, target, amount, rng.choice(["quantity", "price"])
            )
        )
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("task_requests", [70, 1000])
def test_replay_matches_brute_force_regardless_of_per_task_request_limit(
    spark, scratch, task_requests
):
    trades = [(i, "AAA", "BUY", 150.0, 100, "XTB") for i in range(280)]
    rows = make_conflicting_requests()
    _, closing_balances_df = replay(
        create_df(spark, TRADES.columns, trades),
        requests(spark, *rows),
        scratch,
        task_requests,
    )
    referenced_ids = {trade_id for row in rows for trade_id in row[2:4]}
    expected = [
        trade[:3]
        for trade in brute_force.replay(trades, rows)
        if trade[0] in referenced_ids
    ]
    assert_rows_equal(
        closing_balances_df.select("transaction_id", "price", "quantity"), expected
    )


def interleave_disjoint_copy(rows):
    """Return the requests plus a copy on disjoint trade IDs, with interleaved request IDs and all amounts set to 1."""
    offset_requests = [
        (
            row[0],
            [None if trade_id is None else trade_id + 10_000 for trade_id in row[2:4]],
        )
        for row in rows
    ]
    return [make_transfer_request(2 * row[0], *row[2:4], "1") for row in rows] + [
        make_transfer_request(2 * request_id + 1, *id_pair, "1")
        for request_id, id_pair in offset_requests
    ]


def make_hot_key_requests_with_chains():
    """Generate short request chains starting at hot trade 0. Some loop back before its next request."""
    rng = random.Random(5)
    timed_pairs = []
    for chain_id in range(1, 150):
        trade_ids = [
            0,
            *range(10 * chain_id, 10 * chain_id + rng.randint(0, 4)),
            rng.choice([0, None]),
        ]
        start_time, interval = rng.uniform(0, 300), rng.choice([0.1, 50, 50, 50])
        timed_pairs += [
            (start_time + i * interval, id_pair)
            for i, id_pair in enumerate(pairwise(trade_ids))
        ]
    return [
        make_transfer_request(request_id, *id_pair, "1")
        for request_id, (_, id_pair) in enumerate(sorted(timed_pairs))
    ]


def test_replay_interrupted_after_logging_applies_each_request_exactly_once(
    spark, ledger
):
    rows = [
        make_transfer_request(1, 3, 1, "100"),
        make_transfer_request(2, 1, 2, "100"),
        make_transfer_request(3, 1, 2, "51"),
        make_transfer_request(4, 1, 2, None),
    ]
    with stopping_at(ledger.trades, "rewrite"):
        replay_transfers(ledger, requests(spark, *rows))
    assert_rows_equal(ledger.trades.read(), small_ledger.TRADES)
    assert [replay_transfers(ledger, requests(spark, *rows)) for _ in range(2)] == [
        4,
        0,
    ]
    assert_rows_equal(
        build_transfer_statement(ledger), brute_force.replay(small_ledger.TRADES, rows)
    )
    outcomes_df = get_outcome_log(ledger).confirmed().select("request_id", "outcome")
    assert_rows_equal(
        outcomes_df,
        [(1, "applied"), (2, "applied"), (3, "insufficient"), (4, "ignored")],
    )
