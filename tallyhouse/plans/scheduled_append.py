"""Incremental append of each scheduled run's new trades to a log table with serial ids."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.quality import max_length
from tallyhouse.tables.catalog import WriterCheckpoint, Table
from tallyhouse.tables.inserts import InsertReport, insert
from tallyhouse.tables.spec import TableSpec, primary_key

TRADE_LOG = TableSpec(
    columns={
        "id": "bigint",
        "stock_id": "string",
        "stock_type": "string",
        "price": "double",
        "quantity": "double",
    },
    rules=(*primary_key("id"), max_length("stock_id", 5), max_length("stock_type", 5)),
    serial="id",
)

_WRITER = "schedule"


def catch_up(
    pending: DataFrame, target: Table, last_run: date | None = None
) -> InsertReport:
    """Append all unprocessed runs up to ``last_run``, defaulting to the latest run in ``pending``.

    Missed runs are backfilled in a single write, with ids assigned by run date and then ``row_no``. The same write
    checkpoints the last completed run and the last row received, so late-arriving rows are picked up by the next
    run. Rejected rows go to ``<target>_rejects``, and rows without a run date go to ``<target>_unscheduled``.
    """
    checkpoint = target.create(TRADE_LOG, if_absent=True).state().progress.get(_WRITER)
    run_date = F.col("run_date")
    row_no = F.col("row_no")
    unscheduled_df = pending.filter(run_date.isNull()).withColumn(
        "reason", F.lit("run_date_not_null")
    )
    target.beside("unscheduled").replace(unscheduled_df)

    run_watermark, row_watermark = map(F.lit, checkpoint or (None, None))
    run_watermark = run_watermark.cast("date")
    is_processed = ((run_date <= run_watermark) & (row_no <= row_watermark)).eqNullSafe(
        True
    )
    batch_df = pending.filter(
        (run_date <= F.greatest(F.lit(last_run or date.max), run_watermark))
        & ~is_processed
    )
    row_count, *new_position = batch_df.agg(
        F.count("*"),
        F.greatest(F.max(run_date), run_watermark).cast("string"),
        F.greatest(F.max(row_no), row_watermark),
    ).first()
    if not row_count:
        return InsertReport(0, 0)
    df = batch_df.withColumnsRenamed(
        {"ticker_symbol": "stock_id", "trade_type": "stock_type"}
    )
    return insert(
        target,
        df,
        ["run_date", "row_no"],
        target.beside("rejects"),
        WriterCheckpoint(_WRITER, new_position),
    )
