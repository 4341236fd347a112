"""A log of processed inputs that stays consistent with its target table even if a job is interrupted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.changes import latest_per_key
from tallyhouse.tables.catalog import WriterCheckpoint, Table
from tallyhouse.tables.spec import Ranges, TableSpec

_RUN_COLUMN = "run_no"


class ReceiptLog:
    """A write-ahead log of receipts, stored in ``log``, that record the inputs written to ``target``.

    Two tables can't be written atomically, so receipts are written first, tagged with a run number. They count as
    committed only once the write to the target has committed that run number.
    """

    def __init__(self, log: Table, target: Table) -> None:
        self.log = log
        self.target = target

    def confirmed(self) -> DataFrame | None:
        """Return the receipts of all committed writes, or None before the first commit."""
        last_run = self._last_confirmed_run()
        return (
            self.log.read().filter(F.col(_RUN_COLUMN) <= last_run).drop(_RUN_COLUMN)
            if last_run
            else None
        )

    def issue(self, receipts_df: DataFrame) -> WriterCheckpoint:
        """Log the receipts for a pending write, and return the checkpoint that the write must use to commit them."""
        checkpoint = WriterCheckpoint(self.log.name, self._last_confirmed_run() + 1)
        pending_df = receipts_df.withColumn(_RUN_COLUMN, F.lit(checkpoint.position))
        if self.log.includes(checkpoint):
            # A previous run was interrupted between the log and target writes, so discard its uncommitted receipts.
            self.log.replace(
                self.log.read()
                .filter(F.col(_RUN_COLUMN) < checkpoint.position)
                .unionByName(pending_df)
            )
        else:
            self._add(pending_df, checkpoint)
        return checkpoint

    def _add(self, pending_df: DataFrame, checkpoint: WriterCheckpoint) -> None:
        self.log.append(pending_df, checkpoint)

    def _last_confirmed_run(self) -> int:
        return (
            self.target.state().progress.get(self.log.name, 0)
            if self.target.exists()
            else 0
        )


class CompactedReceiptLog(ReceiptLog):
    """A log compacted to the latest receipt per ``key``, so it grows with the number of keys rather than runs.

    If ``ranges`` partitions the log by key, a run reads and rewrites only the partitions that contain its keys.
    """

    def __init__(
        self, log: Table, target: Table, key: str, ranges: Ranges | None
    ) -> None:
        super().__init__(log, target)
        self.key = key
        self.ranges = ranges

    def latest(self, near: DataFrame | None = None) -> DataFrame | None:
        """Return the latest committed receipt per key, at least for keys in ``near``, or None before any commit."""
        last_run = self._last_confirmed_run()
        if not last_run:
            return None
        log_df = self.log.read(None if near is None else self.log.ranges_of(near))
        return latest_per_key(
            log_df.filter(F.col(_RUN_COLUMN) <= last_run), [self.key], [_RUN_COLUMN]
        ).drop(_RUN_COLUMN)

    def _add(self, pending_df: DataFrame, checkpoint: WriterCheckpoint) -> None:
        if not self.log.exists():
            self.log.replace(
                pending_df,
                TableSpec(dict(pending_df.dtypes), ranges=self.ranges),
                checkpoint,
            )
            return
        affected_ranges = self.log.ranges_of(pending_df)
        self.log.rewrite(
            affected_ranges,
            latest_per_key(
                self.log.read(affected_ranges), [self.key], [_RUN_COLUMN]
            ).unionByName(pending_df),
            checkpoint,
        )
