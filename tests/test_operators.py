"""Tests for the table-agnostic DataFrame operators."""

import random
from itertools import pairwise
from math import nan

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import SchemaError
from tallyhouse.operators import changes, cleaning, relational
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.ordering import (
    PARTITION_ID,
    find_gaps,
    in_ordered_pieces,
    number_rows,
    add_running_aggregate,
)
from tallyhouse.operators.reconciliation import reconcile
from tallyhouse.operators.skew import find_hot_keys, lookup_join
from tallyhouse.session import session_settings
from tallyhouse.sources.literals import create_literal_df
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    make_failing_df,
    create_df,
    count_shuffled_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def many_pieces(spark):
    """Disable AQE partition coalescing so small inputs span multiple partitions, as large ones would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize(
    ("others", "expected"),
    [
        ([], [True, True, True]),
        ([1, 2], [False, True, None]),
        ([2, None], [False, None, None]),
        ([None], [None, None, None]),
    ],
)
def test_at_least_all_follows_three_valued_logic(spark, others, expected):
    comparison = relational.at_least_all(
        F.col("n"), create_df(spark, "other int", [(other,) for other in others])
    )
    df = create_df(spark, "n int", [(1,), (2,), (None,)])
    assert_rows_equal(
        df.select("n", comparison), zip([1, 2, None], expected, strict=True)
    )


def test_union_of_no_tables_returns_empty_df_with_schema(spark):
    union_df = relational.union_tables(spark, {}, {"n": "int"})
    assert union_df.dtypes == [("source", "string"), ("n", "int")]
    assert union_df.isEmpty()


def test_literal_df_casts_values_and_fills_missing_columns_with_null(spark):
    columns = {"n": "int", "name": "string"}
    assert_rows_equal(
        create_literal_df(spark, [{"n": "7"}, {"name": "x"}], columns),
        [(7, None), (None, "x")],
    )
    with pytest.raises(SchemaError, match="typo"):
        create_literal_df(spark, [{"typo": 1}], columns)


def test_dropping_or_renaming_unknown_column_raises(spark):
    with pytest.raises(SchemaError, match="typo"):
        cleaning.drop_columns(spark.range(1), ["typo"])
    with pytest.raises(SchemaError, match="typo"):
        cleaning.rename_columns(spark.range(1), {"typo": "other"})


def test_null_and_nan_are_the_same_missing_value(spark):
    df = create_df(
        spark,
        "`odd.name` double, word string",
        [(nan, "a"), (None, "a"), (1.0, ""), (1.0, "")],
    )
    assert_rows_equal(cleaning.distinct_rows(df), [(None, "a"), (1.0, "")])
    assert_rows_equal(cleaning.drop_incomplete_and_duplicate_rows(df), [(1.0, "")])


@pytest.mark.parametrize(
    "replaced",
    [{}, {"_row_hash": lambda _: F.xxhash64("word")}, {"SIEVE_KEYS": 0}],
    ids=["usual", "colliding hashes", "full filter"],
)
def test_audit_counts_are_exact_despite_hash_collisions_or_full_bloom_filter(
    spark, monkeypatch, replaced
):
    for name, value in replaced.items():
        monkeypatch.setattr(cleaning, name, value)
    complete = [
        (0.0, "a"),
        (-0.0, "a"),
        (1.0, "a"),
        (1.0, "A"),
        (1.0, "a "),
        (1.0, ""),
        (2.0, "b"),
        (2.0, "c"),
    ]
    incomplete = [
        (nan, "a"),
        (None, "a"),
        (None, "d"),
        (1.0, None),
        (2.0, None),
        *[(None, None)] * 3,
    ]
    df = create_df(spark, "`odd.name` double, word string", complete + incomplete)
    expected = [
        ("", 8, 1, 0, 7),
        ("odd.name", 3, 1, 2, 0),
        ("word", 2, 0, 2, 0),
        ("odd.name,word", 3, 2, 1, 0),
    ]
    assert_rows_equal(cleaning.audit_dropped_rows(df), expected)


@pytest.mark.parametrize(
    ("copies", "expected"), [(0, []), (1, [("", 9, 0, 0, 9)]), (2, [("", 18, 9, 0, 9)])]
)
def test_audit_handles_empty_unique_and_fully_duplicated_input(spark, copies, expected):
    assert_rows_equal(
        cleaning.audit_dropped_rows(
            create_df(spark, "n int", [(n,) for n in range(9)] * copies)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "value",
    [
        "collate(if(id = 0, 'a', 'A'), 'UTF8_LCASE')",
        "if(id = 0, map(1, 2, 3, 4), map(3, 4, 1, 2))",
    ],
)
def test_audit_detects_duplicates_with_different_binary_representations(spark, value):
    df = spark.range(10).selectExpr("id % 9 AS n", f"{value} AS value")
    assert_rows_equal(cleaning.audit_dropped_rows(df), [("", 10, 1, 0, 9)])


def test_audit_avoids_shuffling_unique_rows_and_each_hot_key_duplicate(spark):
    audit_df = cleaning.audit_dropped_rows(
        spark.range(0, 10_000, numPartitions=4).selectExpr("if(id % 5 = 0, 0, id) AS n")
    )
    assert count_shuffled_rows(audit_df) < 100
    assert_rows_equal(audit_df, [("", 10_000, 1999, 0, 8001)])


def test_audit_groups_duplicated_file_without_broadcasting_bloom_filter(spark, capsys):
    audit_df = cleaning.audit_dropped_rows(
        spark.range(0, 1000, numPartitions=10).selectExpr("id % 900 AS n")
    )
    audit_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert count_shuffled_rows(audit_df) < 250
    assert_rows_equal(audit_df, [("", 1000, 100, 0, 900)])


@pytest.mark.parametrize(
    "hashed", [("`odd.name`", "word"), ("word",)], ids=["usual", "colliding hashes"]
)
@pytest.mark.parametrize(
    ("complete", "expected"),
    [
        ([], []),
        ([(0.0, ""), (-0.0, "")], [("", 2, 1, 0, 1)]),
        (
            [(1.0, "a"), (1.0, "a"), (2.0, "a"), (1.0, "A"), (1.0, "a ")],
            [("", 5, 1, 0, 4)],
        ),
    ],
)
def test_audit_detects_sparse_duplicates_among_incomplete_rows(
    spark, monkeypatch, hashed, complete, expected
):
    monkeypatch.setattr(cleaning, "_row_hash", lambda _: F.xxhash64(*hashed))
    incomplete = [
        (nan, "a"),
        (None, "a"),
        (1.0, None),
        (None, None),
        (nan, None),
        *((None, str(n)) for n in range(20)),
    ]
    audit_df = cleaning.audit_dropped_rows(
        create_df(spark, "`odd.name` double, word string", complete + incomplete)
    )
    assert_rows_equal(
        audit_df,
        [
            *expected,
            ("odd.name", 22, 1, 21, 0),
            ("word", 1, 0, 1, 0),
            ("odd.name,word", 2, 1, 1, 0),
        ],
    )


@pytest.mark.usefixtures("many_pieces")
def test_row_numbers_are_consecutive_across_partitions(spark, scratch):
    keys = [(None, 5), (1, -(2**63)), *((2, n * n) for n in range(500)), (3, 2**63 - 1)]
    df = create_df(
        spark, "day int, place bigint", random.Random(1).sample(keys, len(keys))
    )
    expected = [(*key, row_number) for row_number, key in enumerate(keys, start=2**40)]
    assert_rows_equal(number_rows(df, ["day", "place"], "id", 2**40, scratch), expected)


@pytest.mark.usefixtures("many_pieces")
def test_hot_key_is_spread_evenly_across_partitions(spark, scratch):
    df = spark.range(8000).selectExpr("if(id < 6000, 0, id) AS key", "id")
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            in_ordered_pieces(df, ["key", "id"], scratch).groupBy(PARTITION_ID).count()
        )
    ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 1500


@pytest.mark.usefixtures("many_pieces")
def test_running_total_accumulates_across_partitions(spark, scratch):
    df = spark.range(600).selectExpr(
        "if(id < 400, 0, id DIV 50) AS key", "-id AS place", "nullif(id, 7) AS value"
    )
    expected_df = df.selectExpr(
        "*", "sum(value) OVER (PARTITION BY key ORDER BY place)"
    )
    assert_rows_equal(
        add_running_aggregate(df, "key", "place", F.sum, "value", "total", scratch),
        collect_sorted_tuples(expected_df),
    )


def test_gaps_are_found_inside_and_between_blocks(spark):
    numbers = [
        -(2**63),
        -(2**22),
        -1,
        0,
        2,
        2**22 - 1,
        2**22,
        2**23 + 1,
        2**44 - 1,
        2**44 + 1,
        2**63 - 1,
    ]
    df = create_df(spark, "n bigint", [(number,) for number in (*numbers, 2, None)])
    assert_rows_equal(
        find_gaps(df, "n"),
        [(low + 1, high - 1) for low, high in pairwise(numbers) if high - low > 1],
    )


def test_reconcile_detects_swapped_values_and_changed_duplicates_but_ignores_row_order(
    spark,
):
    schema = "part string, a int, b int"
    source_rows = [
        ("same", 1, 2),
        ("same", 3, 4),
        ("moved", 1, None),
        ("repeat", 1, 1),
        ("repeat", 1, 1),
        (None, 0, 0),
    ]
    target_rows = [
        ("same", 3, 4),
        ("same", 1, 2),
        ("moved", None, 1),
        ("repeat", 2, 2),
        ("repeat", 2, 2),
    ]
    expected = [
        ("same", 2, 2, True),
        ("moved", 1, 1, False),
        ("repeat", 2, 2, False),
        (None, 1, 0, False),
    ]
    assert_rows_equal(
        reconcile(
            create_df(spark, schema, source_rows),
            create_df(spark, schema, target_rows),
            F.col("part"),
        ),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(900).selectExpr(
        "id", "CASE WHEN id < 400 THEN 1 + id DIV 300 WHEN id > 500 THEN id END AS k"
    )
    lookup_df = create_df(
        spark,
        "k bigint, name string",
        [(1, "busy"), (1, "twice"), (700, "rare"), (None, "null")],
    )
    assert set(find_hot_keys(df, "k")) == {1, 2, None}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            lookup_join(df, lookup_df, "k", how),
            collect_sorted_tuples(df.join(lookup_df, "k", how)),
        )


def test_lookup_join_skips_hot_key_detection_for_small_lookup(spark):
    assert lookup_join(
        make_failing_df(spark.range(9)), spark.range(9), "id"
    ).columns == ["id"]


@pytest.mark.usefixtures("many_pieces")
def test_salted_join_splits_hot_key_across_partitions(spark):
    df = spark.range(9000).selectExpr("id AS n", "if(id < 3000, 0, id) AS id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_sizes = collect_sorted_tuples(
            lookup_join(df, spark.range(9000), "id")
            .groupBy(F.spark_partition_id())
            .count()
        )
    assert max(size for _, size in partition_sizes) < 1800


@pytest.mark.usefixtures("many_pieces")
def test_hot_key_version_history_is_consistent_across_partitions(spark, scratch):
    rng = random.Random(2)
    initial_rows = [(1, -1), (2, -2), (9, -9)]
    change_rows = [
        (rng.choice([1, 1, 1, 1, 2, 3]), n, n, rng.random() < 0.4) for n in range(300)
    ]
    history = {key: [[key, 1, value, None, None]] for key, value in initial_rows}
    for key, value, change_id, deleted in change_rows:
        versions = history.setdefault(key, [])
        if versions and versions[-1][4] is None:
            versions[-1][4] = change_id
        if not deleted:
            versions.append([key, len(versions) + 1, value, change_id, None])

    initial_df = create_df(spark, "key int, value int", initial_rows)
    changes_df = create_df(
        spark, "key int, value int, change_id bigint, deleted boolean", change_rows
    )
    expected = [version for versions in history.values() for version in versions]
    assert_rows_equal(
        changes.build_version_history(
            initial_df, changes_df, "key", "change_id", scratch
        ),
        expected,
    )


@pytest.mark.parametrize("finishing_edges", [0, 50])
def test_connected_components_of_chain_star_and_cycle_graphs(
    spark, scratch, finishing_edges
):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-1, -2), (-2, -3), (-3, -1)]
    )
    ignored_edges = [(5000, 5000), (5001, None)]
    labelled_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges * 2 + ignored_edges),
        scratch,
        finishing_edges,
    )
    components_df = (
        labelled_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_rows_equal(
        components_df,
        [
            (sorted(component),)
            for component in brute_force.find_connected_components(edges)
        ],
    )
