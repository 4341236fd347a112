"""Create, restore and load the ledger tables."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any, Self

from pyspark.sql import DataFrame

from tallyhouse.ledger.schema import (
    DEFAULT_PLATFORM,
    INSTRUMENTS,
    PENDING_TRADE_COLUMNS,
    TRADES,
)
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.tables.catalog import Namespace, WriterCheckpoint
from tallyhouse.tables.clustering import plan_buckets, plan_ranges
from tallyhouse.tables.inserts import InsertReport, insert


class Ledger:
    """The ``instruments`` and ``trades`` tables in a namespace."""

    def __init__(self, namespace: Namespace) -> None:
        self.namespace = namespace
        self.spark = namespace.spark
        self.instruments = namespace.table("instruments")
        self.trades = namespace.table("trades")

    @classmethod
    def create(cls, namespace: Namespace) -> Self:
        """Create an empty ledger, dropping the namespace's existing contents from the catalog."""
        namespace.drop()
        ledger = cls(namespace.create())
        ledger.instruments.create(INSTRUMENTS)
        ledger.trades.create(TRADES)
        return ledger

    @classmethod
    def restore(
        cls,
        namespace: Namespace,
        trades: DataFrame,
        instruments: DataFrame | None = None,
        bucketed: bool = False,
        divided: bool = False,
    ) -> Self:
        """Create a ledger from a snapshot. Rows keep their ids and are not revalidated.

        Either layout costs one upfront shuffle of the trades. ``bucketed`` avoids a shuffle in every later join
        on id, and ``divided`` range-partitions the table so a small merge or replay can skip most of it.
        """
        namespace.drop()
        ledger = cls(namespace.create())
        if instruments is None:
            ledger.instruments.create(INSTRUMENTS)
        else:
            ledger.instruments.replace(instruments, INSTRUMENTS)
        buckets = plan_buckets(trades, "transaction_id") if bucketed else None
        ranges = plan_ranges(trades, "transaction_id") if divided else None
        ledger.trades.replace(trades, replace(TRADES, buckets=buckets, ranges=ranges))
        return ledger

    def insert_instruments(self, instruments: DataFrame) -> InsertReport:
        """Insert instruments, routing rows that violate a constraint to ``instruments_rejects``."""
        return insert(
            self.instruments, instruments, rejects=self.instruments.beside("rejects")
        )

    def insert_trades(
        self, pending_trades: DataFrame, checkpoint: WriterCheckpoint | None = None
    ) -> InsertReport:
        """Insert valid trades with sequential ids in ``row_no`` order, routing the rest to ``trades_rejects``.

        Trading desks send null for an omitted platform, so nulls are filled with the default.
        """
        filled_df = pending_trades.fillna({"trading_platform": DEFAULT_PLATFORM})
        return insert(
            self.trades,
            filled_df,
            ["row_no"],
            self.trades.beside("rejects"),
            checkpoint,
        )

    def insert_values(self, trades: Sequence[Mapping[str, Any]]) -> InsertReport:
        """Insert trades from literal values, in order and with the same validation as :meth:`insert_trades`."""
        numbered_rows = [
            {**trade, "row_no": row_no} for row_no, trade in enumerate(trades, start=1)
        ]
        return self.insert_trades(
            create_literal_df(self.spark, numbered_rows, PENDING_TRADE_COLUMNS)
        )


def build_ledger(
    namespace: Namespace, instruments: DataFrame, pending_trades: DataFrame
) -> Ledger:
    """Create and load a new ledger. Instruments are inserted first because trades reference them."""
    ledger = Ledger.create(namespace)
    ledger.insert_instruments(instruments)
    ledger.insert_trades(pending_trades)
    return ledger
