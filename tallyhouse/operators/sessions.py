"""Sessionization: grouping each key's events into sessions based on a maximum inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import seconds_between


def aggregate_event_spans(
    events_df: DataFrame, key: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Pre-aggregate events into spans with ``session_start``, ``session_end`` and ``event_count``.

    Events in the same tumbling window of ``gap_seconds`` always share a session, so this step is lossless. It
    reduces even a hot key to one row per window for :func:`merge_spans` to sort.
    """
    spans_df = events_df.groupBy(key, F.window(time_col, f"{gap_seconds} seconds")).agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("session_end"),
        F.count("*").alias("event_count"),
    )
    return spans_df.drop("window")


def merge_spans(spans_df: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap_seconds`` apart."""
    key_window = Window.partitionBy(key).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        seconds_between(max_previous_end, F.col("session_start")) > gap_seconds
    )
    return (
        spans_df.withColumn("_after_gap", is_new_session)
        .withColumn("_session", F.count_if("_after_gap").over(key_window))
        .groupBy(key, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("_session")
    )
