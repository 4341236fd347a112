"""Materialized totals per ticker and side, refreshed incrementally from the change feed to avoid a full scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.ledger.book import Ledger
from tallyhouse.ledger.feed import (
    merge_changes,
    get_merged_versions,
    filter_newer_changes,
    ingest_changes,
)
from tallyhouse.operators.changes import DELETED, apply_changes
from tallyhouse.operators.relational import union_all
from tallyhouse.storage.scratch import Scratch
from tallyhouse.tables.catalog import WriterCheckpoint
from tallyhouse.tables.receipts import CompactedReceiptLog

_MERGE_KEY = "transaction_id"
_GROUP_KEYS = ("ticker_symbol", "trade_type")
_LEDGER_VERSION = "ledger_version"


class TickerTotals:
    """Maintains the ``trades_totals`` table, with ``trade_count`` and ``total_quantity`` per ticker and side.

    The totals may be ahead of the ledger: ``trades_totals_counted`` records the last change applied to them for
    each trade, which overrides the stored trade until the ledger has merged it too.
    """

    def __init__(self, ledger: Ledger) -> None:
        self.ledger = ledger
        self.table = ledger.trades.beside("totals")
        self._counted = CompactedReceiptLog(
            self.table.beside("counted"),
            self.table,
            _MERGE_KEY,
            ledger.trades.state().spec.ranges,
        )

    def rebuild(self) -> None:
        """Recompute the totals from the full ledger."""
        self._store(_compute_deltas(self._trades(), 1))

    def refresh(self, changes: DataFrame, merge: bool = False) -> None:
        """Update the totals incrementally by subtracting each changed trade's old row and adding its new row.

        Only the range partitions containing these trades are read. The ledger is not written unless ``merge`` is set,
        which also applies the feed to it. If anything else has modified the ledger since the last refresh, deltas
        would give incorrect results, so the totals are rebuilt first.
        """
        if not self.table.exists() or self.table.state().notes != self._notes():
            self.rebuild()
        new_changes_df = filter_newer_changes(
            ingest_changes(self.ledger, changes)[0], self._counted.latest(near=changes)
        )
        with Scratch(self.ledger.spark) as scratch:
            new_changes_df, metrics = scratch.save_measured(
                new_changes_df.select(
                    _MERGE_KEY, *_GROUP_KEYS, "quantity", "change_id", DELETED
                )
            )
            if metrics["rows"]:
                old_trades_df = self._trades(near=new_changes_df).join(
                    new_changes_df, _MERGE_KEY, "left_semi"
                )
                deltas = [
                    _compute_deltas(old_trades_df, -1),
                    _compute_deltas(new_changes_df.filter(~F.col(DELETED)), 1),
                ]
                self._store(
                    union_all([self.table.read(), *deltas]),
                    self._counted.issue(new_changes_df),
                )
        if merge:
            merge_changes(self.ledger, changes)
            self.table.amend(notes=self._notes())

    def _trades(self, near: DataFrame | None = None) -> DataFrame:
        """Return the trades as reflected in the totals, optionally pruned to the partitions covering the ids in ``near``."""
        trades_table = self.ledger.trades
        existing_df = trades_table.read(
            None if near is None else trades_table.ranges_of(near)
        ).select(_MERGE_KEY, *_GROUP_KEYS, "quantity")
        counted_changes_df = self._counted.latest(near)
        if counted_changes_df is None:
            return existing_df
        return apply_changes(
            existing_df,
            filter_newer_changes(
                counted_changes_df, get_merged_versions(self.ledger).latest(near)
            ),
            [_MERGE_KEY],
        )

    def _notes(self) -> dict[str, str]:
        return {_LEDGER_VERSION: self.ledger.trades.state().version}

    def _store(
        self, partial_totals: DataFrame, checkpoint: WriterCheckpoint | None = None
    ) -> None:
        totals_df = partial_totals.groupBy(*_GROUP_KEYS).agg(
            F.sum("trade_count").alias("trade_count"),
            F.sum("total_quantity").alias("total_quantity"),
        )
        self.table.replace(
            totals_df.filter("trade_count > 0"), step=checkpoint, notes=self._notes()
        )


def _compute_deltas(trades: DataFrame, sign: int) -> DataFrame:
    return trades.selectExpr(
        *_GROUP_KEYS, f"{sign}L AS trade_count", f"{sign}L * quantity AS total_quantity"
    )
