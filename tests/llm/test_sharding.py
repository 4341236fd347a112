"""Tests for the Hilbert curve index and Hilbert-ordered sharding."""

import random
from itertools import accumulate, pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.hilbert import hilbert_index
from tallyhouse.llm.sharding import assign_shards, text_size, write_shards
from tallyhouse.session import session_settings
from tests.helpers import assert_rows_equal, create_df, collect_sorted_tuples
from tests.llm.texts import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_rows_with_edge_cases,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, score double"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_balanced_shards(sharded_df, num_shards):
    rows = collect_sorted_tuples(
        sharded_df.select("shard", "slot", "curve_index", text_size())
    )
    assert [row[2] for row in rows] == sorted(row[2] for row in rows)
    mean_shard_size = sum(row[3] for row in rows) / num_shards
    max_doc_size = max(row[3] for row in rows)
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row[0] == shard]
        assert [row[1] for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row[3] for row in shard_rows) - mean_shard_size) <= max_doc_size


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    grid_df = create_df(
        spark,
        {f"x{axis}": "int" for axis in range(dimensions)},
        product(range(2**bits), repeat=dimensions),
    )
    path = collect_sorted_tuples(
        grid_df.select(
            hilbert_index([F.col(name) for name in grid_df.columns], bits), "*"
        )
    )
    assert [cell[0] for cell in path] == list(range(2 ** (bits * dimensions)))
    assert {
        sum(abs(x - y) for x, y in zip(a[1:], b[1:], strict=True))
        for a, b in pairwise(path)
    } == {1}


def test_shards_are_balanced_and_deterministic_with_skewed_keys(spark):
    rng = random.Random(1)
    rows = [
        (n, "é" * rng.randint(0, 40), f"s{n % 7}", rng.random()) for n in range(500)
    ]
    docs_df = create_documents_df(
        spark,
        rows + [(n, "copy", "hot", 0.5) for n in range(500, 1000)],
        DOCUMENTS_SCHEMA,
    )
    with session_settings(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(docs_df, ["source", "score"], 8)
    assert_balanced_shards(sharded_df, 8)
    assignment_columns = ["doc_id", "shard", "slot"]
    assert_rows_equal(
        assign_shards(docs_df.repartition(5), ["source", "score"], 8).select(
            assignment_columns
        ),
        collect_sorted_tuples(sharded_df.select(assignment_columns)),
    )


@pytest.mark.parametrize("shards", [3, 25])
def test_shard_boundaries_across_partitions_match_global_cumulative_sum(spark, shards):
    rng = random.Random(shards)
    rows = [(n, "x" * rng.choice([0, 3, 20, 900]), "hot", 0.5) for n in range(150)]
    with session_settings(
        spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "60"}
    ):
        sharded_df = assign_shards(
            create_df(spark, DOCUMENTS_SCHEMA, rows), ["source"], shards
        )
    offsets = [0, *accumulate(len(row[1]) + 1 for row in rows)]
    expected = [
        (start + end) * shards // (2 * offsets[-1]) for start, end in pairwise(offsets)
    ]
    assert_rows_equal(sharded_df.select("doc_id", "shard"), enumerate(expected))


def test_clustered_long_texts_are_distributed_across_tasks(spark):
    lengths = [50_000 if n % 10 == 0 else 100 for n in range(800)]
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "x" * length, "hot", float(length)) for n, length in enumerate(lengths)],
    )
    with session_settings(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(docs_df, ["score"], 4)
    assert_balanced_shards(sharded_df, 4)
    task_sizes_df = (
        sharded_df.withColumn("file", F.input_file_name())
        .groupBy("file")
        .agg(F.sum(text_size()))
    )
    assert (
        max(size for _, size in collect_sorted_tuples(task_sizes_df)) < sum(lengths) / 4
    )


def test_slots_for_null_ids_are_independent_of_input_order(spark):
    rows = [(None, f"text {n:03d}", "hot", 0.5) for n in range(200)]
    forward_df, reversed_df = (
        assign_shards(create_df(spark, DOCUMENTS_SCHEMA, input_rows), ["source"], 8)
        for input_rows in (rows, rows[::-1])
    )
    assert_rows_equal(forward_df, collect_sorted_tuples(reversed_df))


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (n, "text", f"s{rng.randrange(100):02d}", rng.expovariate(1))
        for n in range(3200)
    ]
    write_shards(
        assign_shards(create_df(spark, DOCUMENTS_SCHEMA, rows), ["source", "score"], 4),
        str(tmp_path / "out"),
        50,
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select(
            "doc_id", "text", "source", "score"
        ),
        rows,
    )
    row_groups = [
        pq.read_metadata(file).row_group(0) for file in tmp_path.glob("out/*/*.parquet")
    ]
    for column_index, value in ((2, "s37"), (3, 0.4)):
        column_stats = [
            row_group.column(column_index).statistics for row_group in row_groups
        ]
        assert (
            sum(stats.min <= value <= stats.max for stats in column_stats)
            <= len(row_groups) / 4
        )


def test_assigns_slot_to_every_edge_case_row(spark):
    scores = [None, float("nan"), float("-inf"), 1.0]
    rows = [
        (*row, [None, "", 'a"'][n % 3], scores[n % 4])
        for n, row in enumerate(make_rows_with_edge_cases(["a", "b"]))
    ]
    docs_df = create_documents_df(spark, rows, DOCUMENTS_SCHEMA)
    sharded_df = assign_shards(
        docs_df.withColumn("Shard", F.lit("old")), ["source", "score"], 8
    )
    assert_balanced_shards(sharded_df, 8)
    assert_rows_equal(sharded_df.select("doc_id", "text", "source", "score"), rows)
    assert_extra_columns_preserved(sharded_df, docs_df)
    assert assign_shards(
        create_documents_df(spark, [], DOCUMENTS_SCHEMA), ["source", "score"], 8
    ).isEmpty()
