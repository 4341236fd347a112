"""Streaming commands that process files as they arrive in a directory."""

from tallyhouse.datasets.web_logs import RECORD_COLUMNS
from tallyhouse.ledger.book import Ledger
from tallyhouse.ledger.schema import (
    CHANGE_COLUMNS,
    PENDING_TRADE_COLUMNS,
    TRANSFER_DELIVERY_COLUMNS,
    TRANSFER_REQUEST_COLUMNS,
)
from tallyhouse.plans.staged_loads import STAGED_TRADES
from tallyhouse.sources.csv_files import TEXT_CSV, CsvFormat
from tallyhouse.streaming import trades, web_logs
from tallyhouse.streaming.runner import Inbox, StreamRun, read_staged_file_stream
from tallyhouse.tables.catalog import Table


def land(inbox: Inbox, target: Table, run: StreamRun) -> None:
    """Land raw web-log records in a table, unchanged and exactly once."""
    web_logs.land_records(
        inbox.stream(RECORD_COLUMNS), target.namespace, target.name, run
    )


def flatten(inbox: Inbox, target: Table, run: StreamRun) -> None:
    """Flatten web-log records into typed columns; malformed records go to ``<target>_quarantine``."""
    web_logs.flatten_records(inbox.stream(RECORD_COLUMNS), target, run)


def route(inbox: Inbox, target: Table, run: StreamRun) -> None:
    """Route on-time web-log records to the target and all others to ``<target>_dead_letters``."""
    web_logs.route_by_age(
        inbox.stream(RECORD_COLUMNS), target, target.beside("dead_letters"), run
    )


def deduplicate(inbox: Inbox, target: Table, run: StreamRun) -> None:
    """Deduplicate and store complete web-log events, no matter how late duplicates arrive."""
    web_logs.deduplicate_events(
        inbox.stream(RECORD_COLUMNS), target.namespace, target.name, run
    )


def count(
    inbox: Inbox,
    target: Table,
    run: StreamRun,
    window_seconds: int = web_logs.WINDOW_SECONDS,
) -> None:
    """Aggregate requests, server errors and bytes per event-time window."""
    web_logs.count_in_windows(inbox.stream(RECORD_COLUMNS), target, run, window_seconds)


def sessions(
    inbox: Inbox,
    target: Table,
    run: StreamRun,
    gap_seconds: int = web_logs.SESSION_GAP_SECONDS,
) -> None:
    """Sessionize events per visitor, updating sessions when late events arrive."""
    web_logs.track_sessions(inbox.stream(RECORD_COLUMNS), target, run, gap_seconds)


def staged_files(
    folder: str, target: Table, run: StreamRun, csv_format: CsvFormat = TEXT_CSV
) -> None:
    """Load each CSV file atomically as it arrives. A missing target is created with the trade schema."""
    file_stream = read_staged_file_stream(target.spark, folder, csv_format)
    trades.load_arriving_files(
        file_stream, target.create(STAGED_TRADES, if_absent=True), run, csv_format
    )


def buys(inbox: Inbox, ledger: Ledger, target: Table, run: StreamRun) -> None:
    """Maintain running totals of shares bought per instrument from a stream of new trades."""
    trades.maintain_buy_totals(
        inbox.stream(PENDING_TRADE_COLUMNS), ledger.instruments.read(), target, run
    )


def changes(inbox: Inbox, ledger: Ledger, run: StreamRun) -> None:
    """Apply a streaming change feed to the ledger."""
    trades.follow_changes(inbox.stream(CHANGE_COLUMNS), ledger, run)


def transfers(inbox: Inbox, ledger: Ledger, run: StreamRun) -> None:
    """Apply transfer requests to the ledger idempotently as they arrive."""
    trades.follow_transfers(inbox.stream(TRANSFER_REQUEST_COLUMNS), ledger, run)


def deliveries(inbox: Inbox, ledger: Ledger, run: StreamRun) -> None:
    """Apply numbered deliveries of transfer requests to the ledger, using each request's first received version."""
    trades.apply_transfer_deliveries(
        inbox.stream(TRANSFER_DELIVERY_COLUMNS), ledger, run
    )
