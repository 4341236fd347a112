"""Streaming jobs for the ledger's inputs: new trades, the change feed, transfer requests and staged files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.ledger.book import Ledger
from tallyhouse.ledger.feed import merge_changes
from tallyhouse.ledger.replay import replay_deliveries, replay_transfers
from tallyhouse.operators.relational import at_least_all
from tallyhouse.plans.staged_loads import load_files
from tallyhouse.sources.csv_files import TEXT_CSV, CsvFormat
from tallyhouse.streaming.runner import StreamRun, cached
from tallyhouse.tables.catalog import WriterCheckpoint, Table
from tallyhouse.tables.spec import TableSpec

BOUGHT_TOTALS = TableSpec(
    {
        "ticker_symbol": "string",
        "company_name": "string",
        "buy_count": "bigint",
        "total_quantity": "bigint",
        "is_top": "boolean",
    }
)


def maintain_buy_totals(
    pending_trades: DataFrame, instruments: DataFrame, target: Table, run: StreamRun
) -> None:
    """Maintain the buy count and total quantity bought per instrument, flagging those with the highest quantity.

    All tickers are aggregated before each batch is joined to ``instruments``. This reduces a hot ticker to one row
    before the join, and an instrument that is listed later still appears with all its buys.
    """
    buys = pending_trades.filter("trade_type = 'BUY' AND quantity > 0")
    totals = buys.groupBy("ticker_symbol").agg(
        F.count("*").alias("buy_count"), F.sum("quantity").alias("total_quantity")
    )
    target.create(BOUGHT_TOTALS, if_absent=True)

    # Each batch contains all totals, so replays are idempotent. Skipping one would leave its state uncommitted.
    def write_batch(batch: DataFrame, _: WriterCheckpoint) -> None:
        with cached(batch):
            instrument_totals = batch.join(instruments, "ticker_symbol")
            is_top = at_least_all(
                F.col("total_quantity"), instrument_totals.select("total_quantity")
            )
            target.replace(instrument_totals.withColumn("is_top", is_top))

    run.for_each_batch(totals, write_batch, "complete")


def follow_changes(changes: DataFrame, ledger: Ledger, run: StreamRun) -> None:
    """Merge the change feed into the ledger. Each batch is committed to the stored trades before the next starts.

    Range-partition a large ledger first, so that each batch rewrites only the affected partitions.
    """
    run.for_each_batch(changes, lambda batch, _: merge_changes(ledger, batch))


def follow_transfers(requests: DataFrame, ledger: Ledger, run: StreamRun) -> None:
    """Apply incoming transfer requests to the stored trades exactly once, in ``request_id`` order within a batch."""
    run.for_each_batch(requests, lambda batch, _: replay_transfers(ledger, batch))


def apply_transfer_deliveries(
    deliveries: DataFrame, ledger: Ledger, run: StreamRun
) -> None:
    """Apply numbered deliveries of transfer requests. The result is independent of batch boundaries."""
    run.for_each_batch(deliveries, lambda batch, _: replay_deliveries(ledger, batch))


def load_arriving_files(
    files: DataFrame, target: Table, run: StreamRun, csv_format: CsvFormat = TEXT_CSV
) -> None:
    """Load each file in a stream of ``file_name`` and ``csv_text`` rows atomically and exactly once."""
    run.for_each_batch(
        files,
        lambda batch, checkpoint: load_files(
            batch, target, csv_format, "file_name", checkpoint
        ),
    )
