"""Process a change data capture (CDC) feed of inserts, updates and deletes that may be duplicated or out of order.

For each trade, the valid change with the highest ``change_id`` is applied. Inserts and updates are both treated
as full-row upserts.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import named
from tallyhouse.functions.text import concat_matching_names
from tallyhouse.ledger.book import Ledger
from tallyhouse.ledger.schema import TRADES
from tallyhouse.operators.changes import (
    DELETED,
    diff_snapshots,
    latest_per_key,
    build_version_history,
)
from tallyhouse.operators.quality import flag_orphans
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import Scratch
from tallyhouse.tables.catalog import Table
from tallyhouse.tables.receipts import CompactedReceiptLog
from tallyhouse.tables.spec import TableSpec, Unique
from tallyhouse.tables.upserts import write_changes

_MERGE_KEY = "transaction_id"


@dataclass(frozen=True)
class MergeReport:
    """Counts of the changes rejected and the trades inserted, updated and deleted by a merge."""

    refused: int
    inserted: int = 0
    updated: int = 0
    deleted: int = 0


def get_rejected_changes(changes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the distinct changes that fail validation against the default constraints, each with its ``reason``."""
    return _select_rejected(
        _validate_changes(changes, {"instruments": instruments}, TRADES), changes
    )


def get_valid_changes(changes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the valid changes as full trade rows with ``change_id`` and ``deleted``."""
    return _select_valid(
        _validate_changes(changes, {"instruments": instruments}, TRADES), TRADES
    )


def get_latest_changes(changes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the latest valid change for each trade."""
    return latest_per_key(
        get_valid_changes(changes, instruments), [_MERGE_KEY], ["change_id"]
    )


def ingest_changes(ledger: Ledger, changes: DataFrame) -> tuple[DataFrame, int]:
    """Validate a feed against the trades table's current constraints and append rejects to ``trades_changes_rejects``.

    Returns each trade's latest valid change, unless already merged or superseded, and the number of new rejects.
    """
    spec = ledger.trades.state().spec
    validated_df = _validate_changes(
        changes,
        {
            key.parent: ledger.namespace.table(key.parent).read()
            for key in spec.foreign_keys
        },
        spec,
    )
    for key in spec.unique_keys:
        if _MERGE_KEY not in key.columns:
            validated_df = _reject_unique_conflicts(
                validated_df, ledger.trades.read(), key
            )

    rejects_table = ledger.trades.beside("changes_rejects")
    rejected_df = _select_rejected(validated_df, changes)
    if rejects_table.exists():
        # Ids increase over time, so this lower bound lets the scan skip nearly all earlier rejects.
        recent_rejects_df = rejects_table.read().filter(
            F.col("change_id") >= changes.agg(F.min("change_id")).scalar()
        )
        rejected_df = rejected_df.join(recent_rejects_df, "change_id", "left_anti")
    latest_df = latest_per_key(
        _select_valid(validated_df, spec), [_MERGE_KEY], ["change_id"]
    )
    return filter_newer_changes(
        latest_df, get_merged_versions(ledger).latest(near=changes)
    ), rejects_table.append(rejected_df)


def get_merged_versions(ledger: Ledger) -> CompactedReceiptLog:
    """Return the ``trades_versions`` log of the last ``change_id`` merged for each trade, including deletes."""
    return CompactedReceiptLog(
        ledger.trades.beside("versions"),
        ledger.trades,
        _MERGE_KEY,
        ledger.trades.state().spec.ranges,
    )


def filter_newer_changes(
    changes: DataFrame, known_versions: DataFrame | None
) -> DataFrame:
    """Drop changes whose trade has the same or a higher ``change_id`` in ``known_versions``."""
    if known_versions is None:
        return changes
    known_versions = known_versions.select(_MERGE_KEY, "change_id").toDF(
        "known_trade", "known_change"
    )
    return changes.join(
        known_versions,
        F.expr(f"{_MERGE_KEY} = known_trade AND change_id <= known_change"),
        "left_anti",
    )


def merge_changes(ledger: Ledger, changes: DataFrame) -> MergeReport:
    """Atomically merge a feed of inserts, updates and deletes into the trades table.

    The merge is idempotent: changes already applied or superseded by an earlier feed are skipped.
    """
    new_changes_df, rejected_count = ingest_changes(ledger, changes)
    with Scratch(ledger.spark) as scratch:
        existing_df = ledger.trades.read(ledger.trades.ranges_of(changes)).select(
            _MERGE_KEY, F.lit(True).alias("stored")
        )
        new_changes_df, metrics = scratch.save_measured(
            new_changes_df.join(existing_df, _MERGE_KEY, "left"),
            inserted=F.expr("count_if(NOT deleted AND stored IS NULL)"),
            updated=F.expr("count_if(NOT deleted AND stored)"),
            deleted=F.expr("count_if(deleted AND stored)"),
        )
        if metrics.pop("rows"):
            write_changes(
                ledger.trades,
                new_changes_df,
                [_MERGE_KEY],
                get_merged_versions(ledger).issue(
                    new_changes_df.select(_MERGE_KEY, "change_id")
                ),
            )
    return MergeReport(rejected_count, **metrics)


def compute_feed_diff(
    trades: DataFrame, changes: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return the trades that a feed would insert, update or delete. Only trades in the feed are compared."""
    latest_df = get_latest_changes(changes, instruments)
    before_df = trades.join(latest_df, _MERGE_KEY, "left_semi")
    after_df = latest_df.filter(~F.col(DELETED)).select(*trades.columns)
    return diff_snapshots(before_df, after_df, [_MERGE_KEY]).selectExpr(
        _MERGE_KEY,
        "difference",
        "changed_columns",
        "old.quantity AS old_quantity",
        "new.quantity AS new_quantity",
    )


def write_history(
    target: Table, trades: DataFrame, changes: DataFrame, instruments: DataFrame
) -> int:
    """Overwrite ``target`` with the trades' SCD Type 2 history, bounding each version by its start and end change ids."""
    with Scratch(target.spark) as scratch:
        valid_df = get_valid_changes(changes, instruments).distinct()
        return target.replace(
            build_version_history(trades, valid_df, _MERGE_KEY, "change_id", scratch)
        )


def get_last_change_id_before(changes: DataFrame, cutoff_date: date) -> int:
    """Return the ``change_id`` up to which no change was issued on or after ``cutoff_date``.

    Changes are ordered by id because timestamps are subject to clock drift.
    """
    first_excluded_id = F.min(
        F.when(F.col("issued_at").cast("date") >= cutoff_date, F.col("change_id"))
    )
    return changes.agg(
        F.coalesce(first_excluded_id - 1, F.max("change_id"), F.lit(0))
    ).first()[0]


def get_trades_as_of(history: DataFrame, change_id: int) -> DataFrame:
    """Return a point-in-time snapshot of the trades immediately after ``change_id``."""
    has_started = F.col("from_change").isNull() | (F.col("from_change") <= change_id)
    not_ended = F.col("to_change").isNull() | (F.col("to_change") > change_id)
    return history.filter(has_started & not_ended).select(*TRADES.columns)


def _validate_changes(
    changes: DataFrame, parent_tables: Mapping[str, DataFrame], spec: TableSpec
) -> DataFrame:
    """Add a ``reason`` column listing the checks and foreign keys in ``spec`` that a change violates (empty if valid).

    Table columns missing from the feed, such as those added by schema evolution, are filled with their defaults.
    """
    missing_columns = {
        name: data_type
        for name, data_type in spec.columns.items()
        if name not in changes.columns
    }
    flagged_df = changes = changes.withColumns(
        {
            name: F.lit(spec.defaults.get(name)).cast(data_type)
            for name, data_type in missing_columns.items()
        }
    )
    violations = {check.name: check.is_broken() for check in spec.checks}
    for key in spec.foreign_keys:
        flagged_df = flag_orphans(
            flagged_df,
            key.column,
            parent_tables[key.parent],
            key.parent_column,
            f"_{key.name}",
        )
        violations[key.name] = named(f"_{key.name}")
    change_kind = F.col("change_kind")
    reason = (
        F.when(F.col(_MERGE_KEY).isNull(), "transaction_id_not_null")
        .when(change_kind == "delete", "")
        .when(change_kind.isin("insert", "update"), concat_matching_names(violations))
        .otherwise("known_change_kind")
    )
    return flagged_df.select(*changes.columns, reason.alias("reason"))


def _reject_unique_conflicts(
    validated_df: DataFrame, existing_df: DataFrame, key: Unique
) -> DataFrame:
    """Reject changes that reuse another trade's unique key value.

    An existing trade with the value takes precedence, followed by the first trade assigned it in the feed.
    """
    all_non_null = F.lit(True)
    for name in key.columns:
        all_non_null &= named(name).isNotNull()
    key_value = F.when(
        all_non_null,
        F.to_json(
            F.struct(*(named(name).cast("string").alias(name) for name in key.columns))
        ),
    )
    keyed_df = validated_df.withColumn(
        "_value", F.when(F.expr("reason = '' AND change_kind <> 'delete'"), key_value)
    )
    existing_keys_df = existing_df.select(_MERGE_KEY, key_value.alias("_value")).join(
        keyed_df.select("_value").distinct(), "_value", "left_semi"
    )
    owners_df = (
        keyed_df.select(_MERGE_KEY, "_value", "change_id")
        .unionByName(existing_keys_df, allowMissingColumns=True)
        .groupBy("_value")
        .agg(F.min_by(_MERGE_KEY, F.struct("change_id")).alias("_owner"))
    )
    reason = F.when(F.col("_owner") != F.col(_MERGE_KEY), key.name).otherwise(
        F.col("reason")
    )
    return (
        lookup_join(keyed_df, owners_df, "_value", "left")
        .withColumn("reason", reason)
        .select(*validated_df.columns)
    )


def _select_rejected(validated_df: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        validated_df.filter("reason <> ''")
        .select(*changes.columns, "reason")
        .distinct()
    )


def _select_valid(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    is_deleted = (F.col("change_kind") == "delete").alias(DELETED)
    return validated_df.filter("reason = ''").select(
        *map(named, spec.columns), "change_id", is_deleted
    )
