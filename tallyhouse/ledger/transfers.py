"""Validated batch transfers between trades.

A request atomically debits one trade's quantity or price and then credits another's. A leg whose trade doesn't
exist is skipped. A batch processes only the first request per trade, since those can't conflict with each
other, and defers the rest. :mod:`tallyhouse.ledger.replay` processes all requests sequentially instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import named, quote, bind_sql_variables
from tallyhouse.errors import DependencyError
from tallyhouse.ledger.book import Ledger
from tallyhouse.ledger.schema import TRADES, TRANSFER_REQUEST_COLUMNS
from tallyhouse.operators.quality import Check
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.storage.files import RunFolder
from tallyhouse.storage.scratch import materialize_with_metrics
from tallyhouse.tables.catalog import WriterCheckpoint

ASSETS = ("price", "quantity")


@dataclass(frozen=True)
class TransferPolicy:
    """The column to transfer (None to use each request's asset) and the rules for rejecting a request.

    ``refusals`` pairs an outcome with a SQL condition; the first match applies. Conditions may reference
    ``amount``, the asset column's values ``source_before``, ``target_before``, ``source_debited``,
    ``target_credited`` and ``source_after``, and the flags ``debit_breaks`` and ``credit_breaks``, which mark
    a leg that violates the ledger's constraints. All but ``amount`` are null for a trade that doesn't exist.
    """

    asset: str | None
    refusals: tuple[tuple[str, str], ...]
    separate_credit: bool = False


_INVALID_REQUEST_RULE = ("invalid", "amount IS NULL OR debit_breaks OR credit_breaks")

# Evaluated after the debit, so the source needs twice the amount.
_INSUFFICIENT_BALANCE_RULE = ("insufficient", "source_after < amount")

POLICIES = {
    "quantity": TransferPolicy(
        "quantity", (_INVALID_REQUEST_RULE, _INSUFFICIENT_BALANCE_RULE)
    ),
    "price": TransferPolicy(
        "price", (_INVALID_REQUEST_RULE, _INSUFFICIENT_BALANCE_RULE)
    ),
    "floor": TransferPolicy(
        "price", (("insufficient", "source_debited < 0"), _INVALID_REQUEST_RULE)
    ),
    "unequal": TransferPolicy(
        "price",
        (_INVALID_REQUEST_RULE, _INSUFFICIENT_BALANCE_RULE),
        separate_credit=True,
    ),
    "precheck": TransferPolicy(
        "price",
        (("insufficient", "source_before < amount"), _INVALID_REQUEST_RULE),
        separate_credit=True,
    ),
    "stepwise": TransferPolicy(
        "quantity",
        (
            (
                "source_failed",
                "amount IS NULL OR debit_breaks OR source_debited < amount",
            ),
            (
                "target_failed",
                "target_credited IS NULL OR credit_breaks OR target_credited < amount",
            ),
        ),
    ),
    # Total quantity is conserved, because a leg is never skipped and the amount is never rounded.
    "conserving": TransferPolicy(
        "quantity",
        (
            ("unknown_trade", "source_before IS NULL OR target_before IS NULL"),
            ("fractional", "amount <> floor(amount)"),
            _INVALID_REQUEST_RULE,
            _INSUFFICIENT_BALANCE_RULE,
        ),
    ),
}

# For replaying all requests together: applies the rules of the first two policies to each request's own asset.
ANY_ASSET_POLICY = TransferPolicy(
    None,
    (("ignored", "amount IS NULL"), _INVALID_REQUEST_RULE, _INSUFFICIENT_BALANCE_RULE),
)


def run_transfers(
    ledger: Ledger,
    requests_df: DataFrame,
    policy: TransferPolicy,
    checkpoint: WriterCheckpoint | None = None,
) -> DataFrame:
    """Apply the requests for the policy's asset, along with those deferred by the previous run.

    Returns the requests with their ``outcome``, or no rows if ``checkpoint`` is already committed. Outcomes are
    written to a folder referenced by the new ledger version, so the ledger and deferred requests commit atomically.
    """
    checks = get_active_checks(ledger)
    trades_df = ledger.trades.read()
    batch_df = requests_df.filter(F.col("asset") == policy.asset).select(
        *TRANSFER_REQUEST_COLUMNS
    )
    if ledger.trades.includes(checkpoint):
        return batch_df.filter("false").withColumn("outcome", F.lit(""))
    deferred_df = get_deferred_requests(ledger, policy.asset)
    if deferred_df is not None:
        batch_df = deferred_df.unionByName(
            batch_df.join(deferred_df, "request_id", "left_anti")
        )

    run_folder = RunFolder(
        ledger.spark, f"{ledger.namespace.folder}/transfer_runs", policy.asset
    )
    outcomes_df, _ = materialize_with_metrics(
        evaluate_transfers(trades_df, batch_df, policy, checks), run_folder.path
    )
    updated_trades_df = _apply_transfers(trades_df, outcomes_df, policy.asset)
    ledger.trades.replace(
        updated_trades_df,
        step=checkpoint,
        notes={_last_run_key(policy.asset): run_folder.path},
    )
    return outcomes_df.select(*TRANSFER_REQUEST_COLUMNS, "outcome")


def get_active_checks(ledger: Ledger) -> list[Check]:
    """Return the current trade checks. Raises for key constraints on price or quantity that can't be checked per leg."""
    spec = ledger.trades.state().spec
    keys = [
        *spec.foreign_keys,
        *(key for key in spec.unique_keys if "transaction_id" not in key.columns),
    ]
    unenforceable_keys = [key.name for key in keys if set(ASSETS) & set(key.columns)]
    if unenforceable_keys:
        raise DependencyError(
            f"transfers can't enforce the rules {', '.join(unenforceable_keys)}"
        )
    return spec.checks


def get_deferred_requests(ledger: Ledger, asset: str) -> DataFrame | None:
    """Return the requests deferred by the last batch for ``asset``, or None if no batch has run."""
    path = ledger.trades.state().notes.get(_last_run_key(asset))
    if path is None:
        return None
    return (
        ledger.spark.read.parquet(path)
        .filter("outcome = 'deferred'")
        .select(*TRANSFER_REQUEST_COLUMNS)
    )


def evaluate_transfers(
    trades_df: DataFrame,
    requests_df: DataFrame,
    policy: TransferPolicy,
    checks: Sequence[Check] = tuple(TRADES.checks),
) -> DataFrame:
    """Return each request with its ``outcome`` and the new values of both trades if it is ``applied``."""
    legs_df = requests_df.join(
        _get_first_requests_per_trade(
            trades_df, requests_df, get_checked_columns(checks)
        ),
        "request_id",
        "left",
    )
    for name, expression in build_transfer_expressions(policy, checks).items():
        legs_df = legs_df.withColumn(name, F.expr(expression))
    referenced_trade_count = F.expr(
        "int(from_id IS NOT NULL) + int(nullif(to_id, from_id) IS NOT NULL)"
    )
    outcome = F.when(
        F.zeroifnull("trades_claimed") < referenced_trade_count, "deferred"
    ).otherwise(F.col("outcome"))
    return legs_df.select(
        *requests_df.columns,
        outcome.alias("outcome"),
        "source_after",
        "target_credited",
    )


def build_transfer_expressions(
    policy: TransferPolicy, checks: Sequence[Check]
) -> dict[str, str]:
    """Build the named SQL expressions that derive a request's ``outcome`` from its ``source`` and ``target`` trades.

    Each trade is a struct of the columns from :func:`get_checked_columns`, null if missing. Used by batches and replays.
    """
    is_price_sql = _is_price_transfer_sql(policy)
    credit_sql = "coalesce(credit, amount)" if policy.separate_credit else "amount"
    violation_condition = " OR ".join(
        [
            "quantity IS NULL",
            *(
                f"({check.condition}) IS FALSE"
                for check in _filter_asset_checks(checks)
            ),
        ]
    )

    def build_balance_sql(trade: str) -> str:
        return f"if({is_price_sql}, double({trade}.price), double({trade}.quantity))"

    def build_adjusted_balance_sql(balance: str, delta: str) -> str:
        return f"if({is_price_sql}, double(float({balance} + double({delta}))), double(round(bigint({balance}) + {delta})))"

    def build_violation_sql(trade: str, balance: str) -> str:
        updated_columns = build_updated_trade_expressions(
            policy, trade, balance, get_checked_columns(checks)
        )
        return f"CASE WHEN {balance} IS NOT NULL THEN {bind_sql_variables(updated_columns, violation_condition)} END"

    rejection_clauses = " ".join(
        f"WHEN {condition} THEN '{outcome}'" for outcome, condition in policy.refusals
    )
    return {
        "source_before": build_balance_sql("source"),
        "target_before": build_balance_sql("target"),
        "source_debited": build_adjusted_balance_sql("source_before", "-amount"),
        "target_credited": build_adjusted_balance_sql(
            "if(from_id = to_id, source_debited, target_before)", credit_sql
        ),
        "source_after": "if(from_id = to_id, target_credited, source_debited)",
        "debit_breaks": build_violation_sql("source", "source_debited"),
        "credit_breaks": build_violation_sql("target", "target_credited"),
        "outcome": f"CASE {rejection_clauses} ELSE 'applied' END",
    }


def build_updated_trade_expressions(
    policy: TransferPolicy, trade: str, balance: str, columns: Sequence[str]
) -> dict[str, str]:
    """Build SQL for a trade's ``columns`` with the transferred asset set to ``balance``. Quantity is null on overflow."""
    return {name: f"{trade}.{quote(name)}" for name in columns} | {
        "price": f"if({_is_price_transfer_sql(policy)}, float({balance}), {trade}.price)",
        "quantity": f"if({_is_price_transfer_sql(policy)}, {trade}.quantity, try_cast({balance} AS int))",
    }


def get_checked_columns(checks: Sequence[Check]) -> list[str]:
    """Return price, quantity and any other columns referenced by their checks."""
    return list(
        dict.fromkeys(
            [
                *ASSETS,
                *(
                    name
                    for check in _filter_asset_checks(checks)
                    for name in check.columns
                ),
            ]
        )
    )


def with_balances(
    outcomes_df: DataFrame, trades_df: DataFrame, asset: str
) -> DataFrame:
    """Join each request's outcome to the balances of its two trades in ``trades_df``.

    Salting would lose the trades' bucketing, so the hot keys, whose number is bounded, use a broadcast join.
    To avoid skew in the main join, their requests use ``request_id`` as the join key and match nothing there.
    """
    hot_keys = [
        trade_id
        for trade_id in find_hot_keys(outcomes_df, "from_id", "to_id")
        if trade_id is not None
    ]
    result_df = outcomes_df.select("request_id", "outcome", "from_id", "to_id")
    balances_df = trades_df.select("transaction_id", asset)
    for side in ("from", "to"):
        trade_id, balance_column = F.col(f"{side}_id"), f"{side}_{asset}"
        is_cold_key = trade_id.isNotNull() & ~trade_id.isin(hot_keys)
        join_key = F.when(is_cold_key, trade_id).otherwise(F.col("request_id"))
        result_df = result_df.join(
            balances_df.toDF("_quiet", balance_column),
            is_cold_key & (join_key == F.col("_quiet")),
            "left",
        )
        if hot_keys:
            hot_balances_df = F.broadcast(
                balances_df.toDF("_busy", "_held").filter(F.col("_busy").isin(hot_keys))
            )
            result_df = result_df.join(
                hot_balances_df, trade_id == F.col("_busy"), "left"
            ).withColumn(balance_column, F.coalesce(balance_column, "_held"))
        result_df = result_df.drop(f"{side}_id", "_quiet", "_busy", "_held")
    return result_df


def _is_price_transfer_sql(policy: TransferPolicy) -> str:
    return "asset = 'price'" if policy.asset is None else str(policy.asset == "price")


def _filter_asset_checks(checks: Sequence[Check]) -> list[Check]:
    return [check for check in checks if set(ASSETS) & set(check.columns)]


def _get_first_requests_per_trade(
    trades_df: DataFrame, requests_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each request that is first for some trade, with those trades as ``source`` and ``target`` and their count.

    Requests are reduced to the first per trade before joining, so join keys are unique even for hot trades.
    """
    first_requests_df = (
        requests_df.withColumn("transaction_id", F.explode(F.array("from_id", "to_id")))
        .filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            *(
                F.min_by(name, "request_id").alias(name)
                for name in ("request_id", "from_id", "to_id")
            )
        )
    )
    trade_structs = []
    for side, key in (("source", "from_id"), ("target", "to_id")):
        matches_side = F.col("transaction_id") == F.col(key)
        trade_structs.append(
            F.struct(
                *(
                    F.max(F.when(matches_side, named(name))).alias(name)
                    for name in columns
                )
            ).alias(side)
        )
    joined_df = first_requests_df.join(trades_df, "transaction_id", "left")
    return joined_df.groupBy("request_id").agg(
        F.count("*").alias("trades_claimed"), *trade_structs
    )


def _apply_transfers(
    trades_df: DataFrame, outcomes_df: DataFrame, asset: str
) -> DataFrame:
    legs = F.array(
        F.struct(
            F.col("from_id").alias("transaction_id"),
            F.col("source_after").alias("moved"),
        ),
        F.struct(
            F.nullif("to_id", "from_id").alias("transaction_id"),
            F.col("target_credited").alias("moved"),
        ),
    )
    updates_df = outcomes_df.filter("outcome = 'applied'").select(F.inline(legs))
    new_value = F.coalesce(F.col("moved").cast(TRADES.columns[asset]), asset)
    return (
        trades_df.join(updates_df, "transaction_id", "left")
        .withColumn(asset, new_value)
        .drop("moved")
    )


def _last_run_key(asset: str) -> str:
    return f"last_transfer_run.{asset}"
