"""Replay transfers sequentially, so each request sees the results of all earlier ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import named, quote
from tallyhouse.ledger.book import Ledger
from tallyhouse.ledger.schema import TRADES, TRANSFER_REQUEST_COLUMNS
from tallyhouse.ledger.transfers import (
    ASSETS,
    ANY_ASSET_POLICY,
    TransferPolicy,
    get_active_checks,
    build_updated_trade_expressions,
    build_transfer_expressions,
)
from tallyhouse.operators.changes import DELETED, earliest_per_key
from tallyhouse.operators.ordered_fold import (
    KEY,
    RESULT,
    TASK_EVENTS,
    VALUE,
    Fold,
    fold_in_order,
)
from tallyhouse.operators.quality import Check
from tallyhouse.storage.scratch import Scratch
from tallyhouse.tables.receipts import ReceiptLog
from tallyhouse.tables.upserts import write_changes


def replay(
    trades: DataFrame,
    requests: DataFrame,
    scratch: Scratch,
    requests_per_task: int = TASK_EVENTS,
    policy: TransferPolicy = ANY_ASSET_POLICY,
    checks: Sequence[Check] = tuple(TRADES.checks),
) -> tuple[DataFrame, DataFrame]:
    """Apply requests in ``request_id`` order. Return them with their ``outcome``, and the referenced trades' final state.

    ``policy`` rejects requests just as in batch mode, and each leg must satisfy ``checks``. Requests for an asset
    that the policy doesn't cover are marked ``ignored``.
    """
    eligible_df = requests.filter(
        F.col("asset").isin([policy.asset] if policy.asset else list(ASSETS))
    )
    state_columns = trades.drop("transaction_id").columns
    initial_state_df = trades.select(
        F.col("transaction_id").alias(KEY),
        F.struct(*map(named, state_columns)).alias(VALUE),
    )

    def build_next_state_sql(trade: str, value: str) -> str:
        fields = ", ".join(
            f"{expr} AS {quote(name)}"
            for name, expr in build_updated_trade_expressions(
                policy, trade, value, state_columns
            ).items()
        )
        return f"if({RESULT} = 'applied' AND {trade} IS NOT NULL, struct({fields}), {trade})"

    step_exprs = build_transfer_expressions(policy, checks)
    step_exprs[RESULT] = step_exprs.pop("outcome")
    step_exprs |= {
        "first_after": build_next_state_sql("source", "source_after"),
        "second_after": build_next_state_sql("target", "target_credited"),
    }
    fold = Fold("request_id", ("from_id", "to_id"), ("source", "target"), step_exprs)
    results_df, final_state_df = fold_in_order(
        eligible_df.select(*TRANSFER_REQUEST_COLUMNS),
        initial_state_df,
        fold,
        scratch,
        requests_per_task,
    )
    outcomes_df = requests.join(results_df, "request_id", "left").select(
        *requests.columns, F.coalesce(RESULT, F.lit("ignored")).alias("outcome")
    )
    updated_trades_df = final_state_df.select(
        F.col(KEY).alias("transaction_id"), f"{VALUE}.*"
    )
    return outcomes_df, updated_trades_df.select(*map(named, trades.columns))


def get_outcome_log(ledger: Ledger) -> ReceiptLog:
    """Return the ``transfer_outcomes`` log, with one row per request replayed on the ledger."""
    return ReceiptLog(ledger.namespace.table("transfer_outcomes"), ledger.trades)


def replay_transfers(
    ledger: Ledger, requests: DataFrame, policy: TransferPolicy = ANY_ASSET_POLICY
) -> int:
    """Apply unprocessed requests to the trades table in ``request_id`` order and return their count.

    Each leg must satisfy the table's current constraints. An asset-specific ``policy`` skips other assets' requests.
    Replay is idempotent on ``request_id``, so resubmitting a request, e.g. after a restart, is a no-op. Rows sharing
    an id are deduplicated to the one that sorts first; :func:`replay_deliveries` uses arrival order instead.
    """
    checks = get_active_checks(ledger)
    outcome_log = get_outcome_log(ledger)
    new_requests_df = earliest_per_key(
        requests.select(*TRANSFER_REQUEST_COLUMNS),
        ["request_id"],
        list(TRANSFER_REQUEST_COLUMNS),
    )
    if policy.asset:
        new_requests_df = new_requests_df.filter(F.col("asset") == policy.asset)
    if (processed_df := outcome_log.confirmed()) is not None:
        # Ids increase over time, so this lower bound lets the scan skip nearly all earlier outcomes.
        recent_outcomes_df = processed_df.filter(
            F.col("request_id") >= requests.agg(F.min("request_id")).scalar()
        )
        new_requests_df = new_requests_df.join(
            recent_outcomes_df, "request_id", "left_anti"
        )
    with Scratch(ledger.spark) as scratch:
        new_requests_df, metrics = scratch.save_measured(new_requests_df)
        if metrics["rows"] or processed_df is None:
            trade_ids_df = new_requests_df.select(
                F.explode(F.array("from_id", "to_id")).alias("transaction_id")
            )
            trades_df = ledger.trades.read(ledger.trades.ranges_of(trade_ids_df))
            outcomes_df, updated_trades_df = replay(
                trades_df, new_requests_df, scratch, policy=policy, checks=checks
            )
            updated_trades_df = scratch.save(
                updated_trades_df.withColumn(DELETED, F.lit(False))
            )
            write_changes(
                ledger.trades,
                updated_trades_df,
                ["transaction_id"],
                outcome_log.issue(outcomes_df),
            )
    return metrics["rows"]


def replay_deliveries(ledger: Ledger, received_requests: DataFrame) -> int:
    """Apply late or redelivered requests, keeping the first arrival of each, and return the number processed.

    Requests run in ``delivery_no`` order, then ``request_id`` order, so the result is the same whether deliveries are
    submitted individually or all at once after an outage. Don't split a delivery across calls. A redelivered request
    is a no-op, even if its payload differs or it was previously rejected. The ``credit`` column is optional,
    and rows with a null ``delivery_no`` are processed last.
    """
    if "credit" not in received_requests.columns:
        received_requests = received_requests.withColumn(
            "credit", F.lit(None).cast(TRANSFER_REQUEST_COLUMNS["credit"])
        )
    with Scratch(ledger.spark) as scratch:
        filled_df = received_requests.fillna({"delivery_no": 2**31 - 1})
        deduplicated_df = earliest_per_key(
            filled_df, ["request_id"], ["delivery_no", "receipt_no"]
        )
        deduplicated_df, metrics = scratch.save_measured(
            deduplicated_df.sortWithinPartitions("delivery_no"),
            numbers=F.collect_set("delivery_no"),
        )
        deliveries = (
            deduplicated_df.filter(F.col("delivery_no") == delivery_no)
            for delivery_no in sorted(metrics["numbers"])
        )
        return sum(replay_transfers(ledger, requests) for requests in deliveries)


def build_transfer_statement(ledger: Ledger) -> DataFrame:
    """Return each trade's price and quantity, with the number of applied transfers that reference it."""
    trades_df = ledger.trades.read().select("transaction_id", "price", "quantity")
    outcomes_df = get_outcome_log(ledger).confirmed()
    if outcomes_df is None:
        return trades_df.withColumn("transfers_applied", F.lit(0).cast("bigint"))
    trade_id = F.explode(F.array("from_id", F.nullif("to_id", "from_id"))).alias(
        "transaction_id"
    )
    counts_df = (
        outcomes_df.filter("outcome = 'applied'")
        .select(trade_id)
        .groupBy("transaction_id")
        .count()
    )
    return trades_df.join(counts_df, "transaction_id", "left").select(
        *trades_df.columns, F.zeroifnull("count").alias("transfers_applied")
    )
