"""Event deduplication against the full history of a stream.

A watermark would drop late events, and a state store without one would grow unbounded. Seen events are instead stored
in a table partitioned by hour, in files sorted by event time. A duplicate has the same event time as its original,
so each batch is compared only with the partitions it has events for, and only within its own time ranges.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import Columns
from tallyhouse.storage.scratch import Scratch
from tallyhouse.tables.catalog import Namespace
from tallyhouse.tables.partitioned import PartitionedTable

EVENT_HOUR_COLUMN = "event_hour"

# Number of a batch's most recent hours that get their own time-range predicate. All earlier hours share one.
_MAX_PRUNING_HOURS = 24


class SeenEvents:
    """A deduplication store of distinct event keys. The ``key`` columns must include ``event_time`` and be non-null."""

    def __init__(self, namespace: Namespace, name: str, key: Columns) -> None:
        self.key = list(key)
        self.table = PartitionedTable(namespace, name, EVENT_HOUR_COLUMN).create(
            {**key, EVENT_HOUR_COLUMN: "string"}
        )

    def add(self, events: DataFrame) -> None:
        """Record new events as seen. This is idempotent, even after a partial failure."""
        with self.taking_new(events):
            pass

    @contextmanager
    def taking_new(self, events: DataFrame) -> Iterator[DataFrame]:
        """Yield the distinct new events, then record them as seen if the ``with`` block succeeds.

        The block must write them using the batch's writer checkpoint. If the job fails before that write, the events
        are still new on restart; if it fails afterwards, the checkpoint prevents a duplicate write.
        """
        hour = F.format_string(
            "%sT%02d",
            F.col("event_time").cast("date").cast("string"),
            F.hour("event_time"),
        )
        with Scratch(self.table.spark) as scratch:
            batch = scratch.save(events.distinct().withColumn(EVENT_HOUR_COLUMN, hour))
            # Semi-join the history against the batch, rather than the reverse, to avoid shuffling the history.
            duplicates = scratch.save(
                self.history_around(batch).join(batch, self.key, "left_semi")
            )
            new_events = batch.join(duplicates, self.key, "left_anti")
            yield new_events.drop(EVENT_HOUR_COLUMN)
            repartitioned = new_events.select(
                *self.key, EVENT_HOUR_COLUMN
            ).repartitionByRange("event_time", *self.key)
            self.table.append(
                repartitioned.sortWithinPartitions(EVENT_HOUR_COLUMN, "event_time")
            )

    def history_around(self, batch: DataFrame) -> DataFrame:
        """Return the seen events that ``batch`` could duplicate.

        ``batch`` must contain ``EVENT_HOUR_COLUMN`` and ``event_time``.
        """
        bounds = (agg_func("event_time").cast("string") for agg_func in (F.min, F.max))
        hour_bounds = sorted(batch.groupBy(EVENT_HOUR_COLUMN).agg(*bounds).collect())
        return self.table.read().filter(
            F.col(EVENT_HOUR_COLUMN).isin([hour for hour, _, _ in hour_bounds])
            & _build_hour_filter(hour_bounds)
        )


def _build_hour_filter(hour_bounds: list[tuple[str, str, str]]) -> Column:
    time_ranges = [(start, end) for _, start, end in hour_bounds]
    if older_ranges := time_ranges[:-_MAX_PRUNING_HOURS]:
        time_ranges[:-_MAX_PRUNING_HOURS] = [(older_ranges[0][0], older_ranges[-1][1])]
    predicates = (
        f"event_time BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"
        for start, end in time_ranges
    )
    return F.expr(" OR ".join(predicates) or "false")
