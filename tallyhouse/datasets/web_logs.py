"""Web-log records, each with a sequence number, an arrival timestamp and a JSON payload.

The row-level transformations support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.columns import with_columns_evaluated_once
from tallyhouse.functions.json_text import (
    ALLOW_DUPLICATE_KEYS_CONFIG,
    is_json_object,
    json_shape,
    extract_leaf_fields,
    parse_object,
)
from tallyhouse.functions.text import join_list
from tallyhouse.functions.times import read_iso_time, seconds_between
from tallyhouse.session import session_settings
from tallyhouse.storage.scratch import Scratch

RECORD_COLUMNS = {
    "sequence_no": "bigint",
    "arrived_at": "timestamp_ntz",
    "payload": "string",
}

# Maps each flattened column to the path and type of its JSON value in the payload.
PAYLOAD_FIELDS = {
    "event_id": ("id", "string"),
    "event_time": ("time", "string"),
    "visitor_id": ("visitor.id", "string"),
    "ip": ("visitor.ip", "string"),
    "agent": ("visitor.agent", "string"),
    "method": ("request.method", "string"),
    "path": ("request.path", "string"),
    "status": ("response.status", "int"),
    "bytes": ("response.bytes", "bigint"),
    "tags": ("tags", "array<string>"),
}

_CONVERSIONS = {"event_time": read_iso_time, "tags": join_list}

# Maximum delay between event time and arrival before a record is considered expired.
MAX_AGE_SECONDS = 60


def flatten(
    records: DataFrame, columns: Sequence[str] = tuple(PAYLOAD_FIELDS)
) -> DataFrame:
    """Add the requested payload fields and a ``readable`` flag, true if the payload is a single valid JSON object."""
    event = parse_object(
        F.col("payload"), dict(PAYLOAD_FIELDS[name] for name in columns)
    )
    flat_df = with_columns_evaluated_once(records, {"_event": event}).selectExpr(
        *records.columns,
        "_event IS NOT NULL AS readable",
        *(f"_event.{PAYLOAD_FIELDS[name][0]} AS {name}" for name in columns),
    )
    return flat_df.withColumns(
        {
            name: convert(F.col(name))
            for name, convert in _CONVERSIONS.items()
            if name in columns
        }
    )


def with_route(flat_df: DataFrame, max_age_seconds: int = MAX_AGE_SECONDS) -> DataFrame:
    """Add ``age_micros`` (arrival delay) and ``route``: ``delivered``, ``expired`` or ``unreadable`` (no timestamp)."""
    age = seconds_between(F.col("event_time"), F.col("arrived_at"))
    route = (
        F.when(age.isNull(), "unreadable")
        .when(age > max_age_seconds, "expired")
        .otherwise("delivered")
    )
    return flat_df.withColumns(
        {"age_micros": (age * 1_000_000).cast("bigint"), "route": route}
    )


def estimate_daily_visitors(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Count records per event date and estimate daily and cumulative distinct visitors with HyperLogLog."""
    visits_df = (
        flatten(records, ["event_time", "visitor_id"])
        .select(
            "sequence_no",
            F.col("event_time").cast("date").alias("event_date"),
            "visitor_id",
        )
        .na.drop()
        .distinct()
    )
    daily_df = visits_df.groupBy("event_date").agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg(F.xxhash64("visitor_id"), lg_config_k).alias("sketch"),
    )
    # The unpartitioned window processes only one fixed-size sketch per day, regardless of record count.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("event_date"))
    return daily_df.select(
        "event_date",
        "records",
        F.hll_sketch_estimate("sketch").alias("visitors"),
        F.hll_sketch_estimate(cumulative_sketch).alias("visitors_to_date"),
    )


def profile_payload_fields(records: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the record count and first-seen timestamp for each payload field path and JSON type.

    There are far fewer distinct shapes than distinct payloads, so records are pre-aggregated by shape and
    only the shapes are parsed.
    """
    shapes_df = (
        records.select(
            "sequence_no", "arrived_at", json_shape(F.col("payload")).alias("shape")
        )
        .distinct()
        .groupBy("shape")
        .agg(F.count("*").alias("records"), F.min("arrived_at").alias("first_seen"))
    )
    leaf_fields = F.when(
        is_json_object(F.col("shape")), extract_leaf_fields(F.col("shape"))
    )
    profile_df = (
        shapes_df.select("records", "first_seen", F.inline(leaf_fields))
        .groupBy("field_path", "json_type")
        .agg(F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"))
    )
    with session_settings(records.sparkSession, ALLOW_DUPLICATE_KEYS_CONFIG):
        return scratch.save(profile_df)
