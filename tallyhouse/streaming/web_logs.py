"""Streaming jobs for web log records. Results are independent of arrival order, batch boundaries and restarts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.datasets.web_logs import (
    MAX_AGE_SECONDS,
    RECORD_COLUMNS,
    flatten,
    with_route,
)
from tallyhouse.operators.changes import DELETED
from tallyhouse.operators.sessions import aggregate_event_spans, merge_spans
from tallyhouse.storage.scratch import Scratch
from tallyhouse.streaming.runner import StreamRun, cached
from tallyhouse.streaming.seen import EVENT_HOUR_COLUMN, SeenEvents
from tallyhouse.tables.catalog import Namespace, WriterCheckpoint, Table
from tallyhouse.tables.spec import LAST_RANGE, Ranges, TableSpec
from tallyhouse.tables.upserts import write_changes

WINDOW_SECONDS = 30
SESSION_GAP_SECONDS = 1800

# Both tables are partitioned by day, so each batch rewrites only the affected partitions.
WINDOW_TOTALS = TableSpec(
    {
        "window_start": "timestamp_ntz",
        "requests": "bigint",
        "server_errors": "bigint",
        "total_bytes": "bigint",
    },
    ranges=Ranges("window_start", 1),
)
SESSIONS = TableSpec(
    {
        "visitor_id": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "event_count": "bigint",
    },
    ranges=Ranges("session_end", 1),
)

_SESSION_KEY = ["visitor_id", "session_start", "session_end"]


def land_records(
    records: DataFrame, namespace: Namespace, name: str, run: StreamRun
) -> DataFrame:
    """Append the records unchanged to a raw table partitioned by ``arrival_date``, and return that table."""
    dated_records = records.withColumn("arrival_date", F.col("arrived_at").cast("date"))
    writer = run.configure(dated_records.writeStream).option(
        "path", f"{namespace.folder}/{name}"
    )
    writer.toTable(
        namespace.sql_name(name), "parquet", partitionBy="arrival_date"
    ).awaitTermination()
    namespace.spark.catalog.refreshTable(namespace.sql_name(name))
    return namespace.spark.table(namespace.sql_name(name))


def flatten_records(records: DataFrame, target: Table, run: StreamRun) -> None:
    """Append parseable records to ``target`` as typed columns, and malformed records to ``<target>_quarantine``."""
    flattened = flatten(records)
    quarantine = target.beside("quarantine").create(
        TableSpec(RECORD_COLUMNS), if_absent=True
    )
    target.create(TableSpec.of(flattened.drop("payload", "readable")), if_absent=True)

    def write_batch(batch: DataFrame, checkpoint: WriterCheckpoint) -> None:
        with cached(batch):
            quarantine.append(
                batch.filter("NOT readable").select(*RECORD_COLUMNS), checkpoint
            )
            target.append(
                batch.filter("readable").drop("payload", "readable"), checkpoint
            )

    run.for_each_batch(
        flattened.withColumn("payload", F.expr("if(readable, NULL, payload)")),
        write_batch,
    )


def route_by_age(
    records: DataFrame,
    delivered_table: Table,
    dead_letter_table: Table,
    run: StreamRun,
    max_age_seconds: int = MAX_AGE_SECONDS,
) -> None:
    """Append on-time records to ``delivered_table``, and all others to ``dead_letter_table`` with a ``reason``."""
    routed = with_route(flatten(records, ["event_time"]), max_age_seconds)
    routed = routed.selectExpr(*RECORD_COLUMNS, "age_micros", "route AS reason")
    delivered_table.create(TableSpec.of(routed.drop("reason")), if_absent=True)
    dead_letter_table.create(TableSpec.of(routed), if_absent=True)

    def write_batch(batch: DataFrame, checkpoint: WriterCheckpoint) -> None:
        with cached(batch):
            dead_letter_table.append(batch.filter("reason <> 'delivered'"), checkpoint)
            delivered_table.append(
                batch.filter("reason = 'delivered'").drop("reason"), checkpoint
            )

    run.for_each_batch(routed, write_batch)


def deduplicate_events(
    records: DataFrame, namespace: Namespace, name: str, run: StreamRun
) -> DataFrame:
    """Append each complete event to a table exactly once, even if duplicated or late, and return that table."""
    events = _complete_events(records, ["event_id", "event_time", "visitor_id", "path"])
    seen = SeenEvents(namespace, name, dict(events.dtypes))
    run.for_each_batch(events, lambda batch, _: seen.add(batch))
    return seen.table.read().drop(EVENT_HOUR_COLUMN)


def count_in_windows(
    records: DataFrame,
    target: Table,
    run: StreamRun,
    window_seconds: int = WINDOW_SECONDS,
) -> None:
    """Maintain request, server error and byte totals per event-time window for on-time records."""
    on_time_records = with_route(
        flatten(records, ["event_time", "status", "bytes"])
    ).filter("route = 'delivered'")
    target.create(WINDOW_TOTALS, if_absent=True)
    dedup_key = {"sequence_no": "bigint", "event_time": "timestamp_ntz"}
    seen = SeenEvents(target.namespace, f"{target.name}_seen", dedup_key)

    def write_batch(batch: DataFrame, checkpoint: WriterCheckpoint) -> None:
        with seen.taking_new(batch) as new_events:
            increments = _to_window_totals(new_events, window_seconds)
            days = target.ranges_of(increments)
            sums = [
                F.sum(name).alias(name)
                for name in ("requests", "server_errors", "total_bytes")
            ]
            target.rewrite(
                days,
                target.read(days)
                .unionByName(increments)
                .groupBy("window_start")
                .agg(*sums),
                checkpoint,
            )

    run.for_each_batch(
        on_time_records.select(*dedup_key, "status", "bytes"), write_batch
    )


def track_sessions(
    records: DataFrame,
    target: Table,
    run: StreamRun,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> None:
    """Incrementally sessionize events per visitor. A late event can extend an existing session or merge two."""
    events = _complete_events(records, ["event_id", "event_time", "visitor_id"])
    target.create(SESSIONS, if_absent=True)
    seen = SeenEvents(target.namespace, f"{target.name}_seen", dict(events.dtypes))

    def write_batch(batch: DataFrame, checkpoint: WriterCheckpoint) -> None:
        with seen.taking_new(batch) as new_events, Scratch(target.spark) as scratch:
            write_changes(
                target,
                _session_changes(target, new_events, gap_seconds, scratch),
                _SESSION_KEY,
                checkpoint,
            )

    run.for_each_batch(events, write_batch)


def _complete_events(records: DataFrame, columns: list[str]) -> DataFrame:
    return flatten(records, columns).select(columns).na.drop()


def _to_window_totals(records: DataFrame, window_seconds: int) -> DataFrame:
    """Return each record's contribution to its window's totals."""
    return records.select(
        F.window("event_time", f"{window_seconds} seconds")["start"].alias(
            "window_start"
        ),
        F.lit(1).alias("requests"),
        F.expr("if(status >= 500, 1, 0)").alias("server_errors"),
        F.zeroifnull("bytes").alias("total_bytes"),
    )


def _session_changes(
    sessions: Table, new_events: DataFrame, gap_seconds: int, scratch: Scratch
) -> DataFrame:
    """Return upserts for sessions containing new events, and deletes for the stored sessions they supersede."""
    cutoff = new_events.agg(
        (F.min("event_time") - timedelta(seconds=gap_seconds)).alias("session_end")
    )
    days = sessions.ranges_of(cutoff)
    stored = sessions.read(days and range(min(days), LAST_RANGE + 1)).filter(
        F.col("session_end") >= cutoff.scalar()
    )
    candidates = scratch.save(
        stored.join(
            new_events.select("visitor_id").distinct(), "visitor_id", "left_semi"
        )
    )
    spans = aggregate_event_spans(new_events, "visitor_id", "event_time", gap_seconds)
    merged = scratch.save(
        merge_spans(candidates.unionByName(spans), "visitor_id", gap_seconds)
    )
    upserts = merged.join(candidates, merged.columns, "left_anti")
    deletes = candidates.join(merged, _SESSION_KEY, "left_anti")
    return upserts.withColumn(DELETED, F.lit(False)).unionByName(
        deletes.withColumn(DELETED, F.lit(True))
    )
