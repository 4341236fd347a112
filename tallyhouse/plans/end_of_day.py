"""Restartable end-of-day job: insert trades, merge the change feed, apply transfers and refresh views."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import TallyhouseError
from tallyhouse.ledger.book import Ledger
from tallyhouse.ledger.feed import merge_changes, get_valid_changes
from tallyhouse.ledger.replay import replay_transfers
from tallyhouse.ledger.reports import build_most_bought_sql, build_share_prices_sql
from tallyhouse.ledger.totals import TickerTotals
from tallyhouse.operators.changes import DELETED
from tallyhouse.plans.run_log import RunLog
from tallyhouse.tables.catalog import WriterCheckpoint
from tallyhouse.tables.views import MaterializedView, View

_WRITER = "end_of_day"


@dataclass(frozen=True)
class DayFeeds:
    """The ledger's input feeds for one day."""

    pending_trades: DataFrame
    changes: DataFrame
    transfer_requests: DataFrame


def close_day(ledger: Ledger, business_date: date, feeds: DayFeeds) -> DataFrame:
    """Apply a day's feeds, refresh the views and return the run log with metrics for the four steps.

    After a failure, rerun with the same date. Logged steps are skipped, and each step is idempotent in case
    the job failed between its write and its log entry. Days must be closed in order.
    """
    checkpoint = WriterCheckpoint(_WRITER, business_date.isoformat())
    last_closed_date = ledger.trades.state().progress.get(_WRITER, "")
    if last_closed_date > checkpoint.position:
        raise TallyhouseError(
            f"{business_date} lies before {last_closed_date}, which has been closed"
        )

    run_log = RunLog(
        ledger.namespace.table("end_of_day_log"), business_date.isoformat()
    )
    run_log.run_once("insert_trades", lambda: _insert_trades(ledger, feeds, checkpoint))
    run_log.run_once(
        "merge_changes", lambda: asdict(merge_changes(ledger, feeds.changes))
    )
    run_log.run_once(
        "apply_transfers",
        lambda: {"requests": replay_transfers(ledger, feeds.transfer_requests)},
    )
    run_log.run_once("refresh_views", lambda: _refresh_views(ledger))
    return run_log.finished()


def _insert_trades(
    ledger: Ledger, feeds: DayFeeds, checkpoint: WriterCheckpoint
) -> dict[str, int]:
    # Reserve the ids used by the change feed, or the merge would overwrite new trades assigned the same ids.
    upserts_df = get_valid_changes(feeds.changes, ledger.instruments.read()).filter(
        ~F.col(DELETED)
    )
    ledger.trades.amend(last_id=upserts_df.agg(F.max("transaction_id")).first()[0] or 0)
    return asdict(ledger.insert_trades(feeds.pending_trades, checkpoint))


def _refresh_views(ledger: Ledger) -> dict[str, int]:
    trades_table_name = ledger.trades.sql_name
    View(ledger.namespace, "share_prices").define(
        build_share_prices_sql(trades_table_name)
    )
    MaterializedView(ledger.namespace, "most_bought").define(
        build_most_bought_sql(trades_table_name)
    )
    TickerTotals(ledger).rebuild()
    return {"trades": ledger.trades.state().rows}
