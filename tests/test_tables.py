"""Tests for table commits, schema changes, data layout and views."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import (
    DependencyError,
    ConstraintViolationError,
    SchemaError,
    TableExistsError,
    TallyhouseError,
)
from tallyhouse.operators.quality import Check, not_null
from tallyhouse.tables import alter, clustering
from tallyhouse.tables.catalog import Namespace, WriterCheckpoint, Table
from tallyhouse.tables.partitioned import PartitionedTable
from tallyhouse.tables.spec import LAST_RANGE, Ranges, TableSpec, Unique
from tallyhouse.tables.views import MaterializedView, View
from tests.helpers import (
    assert_rows_equal,
    make_failing_df,
    create_df,
    stopping_at,
    collect_sorted_tuples,
    values,
)


@pytest.fixture
def table(spark, namespace):
    numbers_table = namespace.table("numbers")
    numbers_table.replace(spark.range(3, numPartitions=1))
    return numbers_table


def test_table_is_readable_by_name_after_append_replace_and_clear(spark, table):
    table.append(spark.range(3, 5))
    assert values(spark.table(table.sql_name), "id") == [0, 1, 2, 3, 4]
    table.replace(table.read().filter("id > 2"))
    assert values(spark.table(table.sql_name), "id") == [3, 4]
    assert table.state().rows == 2
    table.clear()
    assert spark.table(table.sql_name).isEmpty()


def test_range_partitioned_table_supports_all_writes_under_one_catalog_name(
    spark, table
):
    clustering.divide(table, "id", 2)
    snapshot_df = table.read()
    table.append(create_df(spark, "id bigint", [(-9,), (3,), (2**63 - 1,), (None,)]))
    assert {range_id for _, range_id in table.state().parts} == {0, 1, LAST_RANGE}
    table.rewrite({0, LAST_RANGE}, spark.range(1))
    alter.add_column(table, "note", "string")
    assert_rows_equal(spark.table(table.sql_name), [(0, None), (2, None), (3, None)])
    assert (
        table.state().rows,
        len(table.unused_folders()),
        values(snapshot_df, "id"),
    ) == (3, 4, [0, 1, 2])
    alter.drop_column(table, "note")
    assert table.state().spec.ranges == Ranges("id", 2)
    table.clear()
    assert spark.table(table.sql_name).isEmpty()
    clustering.cluster_table(table, ["id"])
    assert [
        entry.name
        for entry in spark.catalog.listTables(table.namespace.name)
        if not entry.isTemporary
    ] == ["numbers"]


def test_write_to_multiple_range_partitions_is_atomic(spark, table):
    clustering.divide(table, "id", 2)
    with stopping_at(table, "_register"):
        table.rewrite({0, 1}, spark.range(1, 4))
    assert values(spark.table(table.sql_name), "id") == [0, 1, 2]
    assert (
        values(table.read(), "id")
        == values(spark.table(table.sql_name), "id")
        == [1, 2, 3]
    )


@pytest.mark.parametrize("interruptions", [1, 2], ids=["interrupted", "killed"])
def test_interrupted_drop_column_preserves_the_original_table(
    spark, table, monkeypatch, interruptions
):
    alter.add_column(table, "note", "string")
    original_register = Table._register
    attempts = iter(range(9))

    def flaky_register(*args):
        if next(attempts) < interruptions:
            raise KeyboardInterrupt
        original_register(*args)

    monkeypatch.setattr(Table, "_register", flaky_register)
    with pytest.raises(KeyboardInterrupt):
        alter.drop_column(table, "note")
    assert spark.catalog.tableExists(table.sql_name) == (interruptions == 1)
    assert_rows_equal(
        table.namespace.table(table.name).read(), [(0, None), (1, None), (2, None)]
    )
    assert spark.table(table.sql_name).columns == ["id", "note"]


def test_dataframe_snapshot_is_isolated_from_later_writes(spark, table):
    snapshot_df = table.read()
    table.append(spark.range(1))
    table.replace(spark.range(1))
    assert values(snapshot_df, "id") == [0, 1, 2]
    assert len(table.unused_folders()) == 1


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_preserves_existing_rows(spark, table, write):
    with pytest.raises(Exception, match="broken on purpose"):
        getattr(table, write)(make_failing_df(spark.range(9)))
    with pytest.raises(SchemaError):
        getattr(table, write)(spark.range(9).selectExpr("string(id) AS id"))
    assert values(table.read(), "id") == [0, 1, 2]


def test_append_with_writer_checkpoint_is_idempotent(spark, table):
    checkpoints = [
        WriterCheckpoint("feed", 1),
        WriterCheckpoint("feed", 1),
        WriterCheckpoint("feed", 0),
        WriterCheckpoint("other", 0),
        WriterCheckpoint("feed", 2),
    ]
    assert [table.append(spark.range(1), checkpoint) for checkpoint in checkpoints] == [
        1,
        0,
        0,
        1,
        1,
    ]
    assert table.read().count() == table.state().rows == 6


def test_creating_an_existing_table_raises_unless_if_absent_is_set(table):
    with pytest.raises(TableExistsError):
        table.create(TableSpec({"id": "bigint"}))
    assert table.create(TableSpec({"other": "int"}), if_absent=True).state().rows == 3


def test_tables_created_outside_the_library_are_not_replaced_or_dropped(
    spark, namespace
):
    spark.range(2).write.saveAsTable(namespace.create().sql_name("theirs"))
    with pytest.raises(TallyhouseError, match="not made by this library"):
        namespace.table("theirs").replace(spark.range(1))
    with pytest.raises(DependencyError):
        namespace.drop()
    assert spark.table(namespace.sql_name("theirs")).count() == 2


def test_drop_preserves_data_files(spark, table):
    table.beside("more").replace(spark.range(2))
    combined_df = table.read().union(table.beside("more").read())
    for _ in range(2):
        table.drop()
    assert not table.exists()
    table.namespace.drop()
    assert not table.namespace.exists()
    assert combined_df.count() == 5


def test_constraints_are_added_atomically_and_persisted(spark, table):
    satisfied_rule = Unique("id_unique", ("id",))
    violated_rule = Check("positive", "id > 0", ("id",))
    with pytest.raises(ConstraintViolationError, match="positive"):
        alter.add_rules(table, [satisfied_rule, violated_rule])
    assert table.state().spec.rules == ()
    alter.add_rules(table, [satisfied_rule])
    assert Namespace(spark, table.namespace.name).table(
        "numbers"
    ).state().spec.rules == (satisfied_rule,)
    alter.drop_rule(table, "id_unique")
    with pytest.raises(SchemaError):
        alter.drop_rule(table, "id_unique")


def test_add_column_does_not_rewrite_data_files(spark, table):
    files_before = set(table.read().inputFiles())
    with pytest.raises(ConstraintViolationError):
        alter.add_column(table, "note", "string", [not_null("note")])
    alter.add_column(table, "note", "string")
    with pytest.raises(SchemaError):
        alter.add_column(table, "NOTE", "int")
    assert set(table.read().inputFiles()) == files_before
    assert_rows_equal(spark.table(table.sql_name), [(0, None), (1, None), (2, None)])


def test_drop_column_removes_its_values_and_only_dependent_constraints(spark, ledger):
    with pytest.raises(SchemaError):
        alter.drop_column(ledger.trades, "typo")
    with pytest.raises(DependencyError):
        alter.drop_column(ledger.trades, "quantity")
    dropped_rules = alter.drop_column(ledger.trades, "quantity", cascade=True)
    assert dropped_rules == [
        "quantity_not_null",
        "quantity_positive",
        "price_above_quantity",
    ]
    assert "price_positive" in ledger.trades.state().spec.rule_names
    alter.add_column(ledger.trades, "quantity", "int")
    assert values(spark.table(ledger.trades.sql_name), "quantity") == [None] * 7


def test_dropping_a_key_column_cascades_to_referencing_foreign_keys(ledger):
    assert "known_ticker" in alter.drop_column(
        ledger.instruments, "ticker_symbol", cascade=True
    )
    assert ledger.trades.state().spec.foreign_keys == []


def test_clustered_files_have_disjoint_key_ranges(spark, table):
    clustering.cluster_table(table, ["id"], spark.range(1000).repartition(3), files=4)
    key_ranges = collect_sorted_tuples(
        table.read()
        .groupBy(F.input_file_name().alias("file"))
        .agg(F.min("id"), F.max("id"))
        .drop("file")
    )
    assert len(key_ranges) == 4
    assert all(previous[1] < current[0] for previous, current in pairwise(key_ranges))
    assert values(
        clustering.lookup_by_keys(
            table, create_df(spark, "id bigint", [(5,), (5,), (None,), (2000,)])
        ),
        "id",
    ) == [5]


def test_bucketed_table_reflects_writes_from_another_session_and_can_be_reclustered(
    spark, table
):
    clustering.bucket(table, "id", 2)
    snapshot_df = table.read()
    other_session = spark.newSession()
    Namespace(other_session, table.namespace.name).table(table.name).replace(
        other_session.range(5)
    )
    assert values(table.read(), "id") == [0, 1, 2, 3, 4]
    assert values(snapshot_df, "id") == [0, 1, 2]
    clustering.cluster_table(table, ["id"])
    assert table.state().spec.buckets is None
    assert spark.table(table.sql_name).count() == 5


def test_partition_overwrite_preserves_files_in_other_partitions(spark, namespace):
    schema = {"n": "int", "month": "string"}
    monthly_table = PartitionedTable(namespace, "months", "month").create(schema)
    monthly_table.append(create_df(spark, schema, [(1, "jan"), (2, "feb")]))
    february_files = collect_sorted_tuples(
        monthly_table.read().filter("month = 'feb'").select(F.input_file_name())
    )
    replacement_df = create_df(spark, schema, [(3, "jan"), (4, "feb"), (5, "mar")])
    with pytest.raises(Exception, match="broken on purpose"):
        monthly_table.replace_part("jan", make_failing_df(replacement_df))
    assert values(monthly_table.read(), "n") == [1, 2]
    for month in ("jan", "jan", "mar"):
        assert monthly_table.replace_part(month, replacement_df) == 1
    assert_rows_equal(monthly_table.read(), [(3, "jan"), (2, "feb"), (5, "mar")])
    assert (
        collect_sorted_tuples(
            monthly_table.read().filter("month = 'feb'").select(F.input_file_name())
        )
        == february_files
    )


def test_view_reflects_table_changes_and_dropping_it_preserves_the_table(spark, table):
    view = View(table.namespace, "total").define(
        f"SELECT sum(id) AS total FROM {table.sql_name}"
    )
    assert values(view.read(), "total") == [3]
    table.append(spark.range(10, 11))
    assert values(view.read(), "total") == [13]
    view.drop()
    assert not spark.catalog.tableExists(view.sql_name)
    assert table.read().count() == 4


def test_failed_materialized_view_refresh_preserves_the_previous_snapshot(spark, table):
    query = f"SELECT if(max(id) > 50, raise_error('too large'), max(id)) AS top FROM {table.sql_name}"
    MaterializedView(table.namespace, "top").define(query)
    materialized_view = MaterializedView(table.namespace, "top")
    table.replace(spark.range(100))
    with pytest.raises(Exception, match="too large"):
        materialized_view.refresh()
    assert values(materialized_view.read(), "top") == [2]
    table.replace(spark.range(10))
    materialized_view.refresh()
    assert values(materialized_view.read(), "top") == [9]
