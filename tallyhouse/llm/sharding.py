"""Split a corpus into equally sized shards along a Hilbert curve over its metadata.

Rows that are close on the curve are close in every dimension. Each file therefore covers a narrow range of
languages, sources and lengths, so a reader that filters on any of them can skip most files.

Sorting takes one range shuffle. Only per-partition and per-shard summaries are collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.columns import named
from tallyhouse.llm.corpus import (
    PACKED_ROW_COLUMN,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from tallyhouse.llm.expressions import array_literal
from tallyhouse.llm.hilbert import hilbert_index
from tallyhouse.operators.ordering import PARTITION_ID, ROW_POSITION, in_ordered_pieces
from tallyhouse.storage.scratch import Scratch

# Bytes of text that weigh as much as one extra row in the range shuffle.
_BYTES_PER_PLACEHOLDER = 1024


def text_size() -> Column:
    """Return a document's size in a shard: the UTF-8 bytes of its text plus one for a separator."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    size: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (zero-based) and ``slot`` (zero-based, contiguous per shard) to every row.

    Each of the ``dimensions`` is quantized into ``2 ** bits`` equal-frequency buckets. Shards are contiguous ranges
    of the curve. ``size`` must be positive and defaults to :func:`text_size`. Each shard's total size differs from the
    mean by at most the largest row. Texts are never split, so a very long one can leave a shard empty.

    Null dimensions sort first and null texts count as empty. Ties on the curve are broken by ``doc_id`` (nulls
    first), then size, then row hash, so a skewed cell is spread deterministically across tasks and shards. Duplicate
    rows each get a slot. Input columns are preserved unless one of the three output columns has the same name.
    Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    curve_index = hilbert_index(_quantize_dimensions(docs, dimensions, bits), bits)
    rows = pack_rows(
        docs,
        curve=curve_index,
        id=F.col("doc_id"),
        weight=text_size() if size is None else size,
    )
    rows = rows.withColumn("tie", F.xxhash64(F.col(PACKED_ROW_COLUMN).cast("string")))
    partitioner = (
        _range_partition_by_bytes if "text" in docs.columns else in_ordered_pieces
    )
    ranked_df, boundary_df = _split_by_weight(
        partitioner(rows, ["curve", "id", "weight", "tie"], Scratch(docs.sparkSession)),
        num_shards,
    )
    shard_starts_df = boundary_df.groupBy("part").agg(F.min("rank"))
    shard_ids, shard_starts = zip(
        *sorted(shard_starts_df.collect()) or [(0, 0)], strict=True
    )
    first_ranks = array_literal(list(shard_starts), "array<bigint>")
    index = _binary_search_floor(first_ranks, len(shard_starts), F.col("rank"))
    shard = array_literal(list(shard_ids), "array<int>")[index]
    return unpack_rows(
        ranked_df,
        curve_index=F.col("curve"),
        shard=shard,
        slot=F.col("rank") - first_ranks[index],
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of :func:`assign_shards` as Parquet to a new directory, partitioned by shard.

    Each file holds consecutive slots, which keeps its min/max statistics tight. Large shards are written in parallel.
    """
    (
        sharded_df.repartition("shard", F.expr(f"slot DIV {rows_per_file}"))
        .sortWithinPartitions("shard", "slot")
        .write.option("maxRecordsPerFile", rows_per_file)
        .partitionBy("shard")
        .parquet(path)
    )


def _quantize_dimensions(
    docs: DataFrame, dimensions: Sequence[str], bits: int
) -> list[Column]:
    """Return a quantile bucket column per dimension, assigning each value by its midpoint rank. Counts are exact."""
    fields = [f"value_{axis}" for axis in range(len(dimensions))]
    axes_df = docs.select(*map(named, dimensions)).toDF(*fields)
    axes_df = axes_df.withColumn("axis", F.explode(F.lit(list(range(len(fields))))))
    axis_values = [
        F.when(F.col("axis") == axis, F.col(field)).alias(field)
        for axis, field in enumerate(fields)
    ]
    with Scratch(docs.sparkSession) as scratch:
        counts = axes_df.groupBy("axis", *axis_values).agg(F.count("*").alias("weight"))
        # The axes are sorted consecutively and have equal total weight, so one running total buckets them all.
        _, boundary_df = _split_by_weight(
            in_ordered_pieces(counts, ["axis", *fields], scratch), len(fields) * 2**bits
        )
        bucket = F.col("part") % 2**bits
        min_values = (
            F.min_by(F.to_json(F.struct(F.col(field).alias("low"))), "rank").alias(
                field
            )
            for field in fields
        )
        bucket_starts = sorted(
            boundary_df.groupBy("axis", bucket.alias("cell")).agg(*min_values).collect()
        )

    def bucketize(axis: int, field: str) -> Column:
        axis_starts = [start for start in bucket_starts if start["axis"] == axis]
        data_type = (
            f"array<struct<low:{axes_df.schema[field].dataType.simpleString()}>>"
        )
        lower_bounds = F.from_json(
            F.lit(f"[{','.join(start[field] for start in axis_starts)}]"), data_type
        )["low"]
        bucket_ids = array_literal(
            [start["cell"] for start in axis_starts] or [0], "array<int>"
        )
        return bucket_ids[
            _binary_search_floor(
                lower_bounds, len(axis_starts), named(dimensions[axis])
            )
        ]

    return [bucketize(axis, field) for axis, field in enumerate(fields)]


def _range_partition_by_bytes(
    rows: DataFrame, order: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Range-partition packed rows like :func:`in_ordered_pieces`, but balance the partitions by text size.

    Spark balances ranges by row count, which causes skew because the curve clusters the longest texts. To compensate,
    each row adds placeholder rows in proportion to its bytes. They hold only the sort key and are dropped after the
    shuffle.
    """
    text_bytes = F.coalesce(
        F.octet_length(F.col(PACKED_ROW_COLUMN)["text"].cast("string")), F.lit(0)
    )
    is_original = F.col("stand_in") == 0
    return scratch.save(
        rows.withColumn(
            "stand_in",
            F.explode(
                F.sequence(F.lit(0), F.floor(text_bytes / _BYTES_PER_PLACEHOLDER))
            ),
        )
        .select(
            F.when(is_original, F.col(PACKED_ROW_COLUMN)).alias(PACKED_ROW_COLUMN),
            *order,
        )
        .repartitionByRange(*order)
        # spark_partition_id() blocks predicate pushdown, so the placeholders are not filtered out before the shuffle.
        .withColumn(PARTITION_ID, F.spark_partition_id())
        .filter(F.col(PACKED_ROW_COLUMN).isNotNull())
        .sortWithinPartitions(*order)
        .withColumn(ROW_POSITION, F.monotonically_increasing_id())
    )


def _split_by_weight(
    sorted_df: DataFrame, num_parts: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with a zero-based ``rank``, and the rows of boundary partitions with their ``part``.

    The total ``weight`` is split into ``num_parts`` equal ranges, and each row is assigned to the one containing its
    midpoint. The boundary rows include the first row of every part. Computing the running total reshuffles at most
    two partitions per boundary.
    """
    summaries = (
        sorted_df.groupBy(PARTITION_ID)
        .agg(F.min(ROW_POSITION), F.count("*"), F.sum("weight"))
        .collect()
    )
    by_partition = {partition: summary for partition, *summary in summaries}
    all_summaries = (
        by_partition.get(partition, (0, 0, 0))
        for partition in range(max(by_partition, default=0) + 1)
    )
    starts, counts, weights = zip(*all_summaries, strict=True)
    offsets = [
        first_rank - start
        for first_rank, start in zip([0, *accumulate(counts[:-1])], starts, strict=True)
    ]
    ranked_df = sorted_df.withColumn(
        "rank",
        F.col(ROW_POSITION)
        + array_literal(offsets, "array<bigint>")[F.col(PARTITION_ID)],
    )
    bounds = [0, *accumulate(weights)]
    running_weight = F.sum("weight").over(
        Window.partitionBy(PARTITION_ID).orderBy(ROW_POSITION)
    )
    midpoint = (
        array_literal(bounds, "array<bigint>")[F.col(PARTITION_ID)]
        + running_weight
        - F.col("weight") / 2
    )
    part = F.least(
        F.floor(midpoint * num_parts / max(bounds[-1], 1)), F.lit(num_parts - 1)
    ).cast("int")
    return ranked_df, ranked_df.filter(
        F.col(PARTITION_ID).isin(_find_boundary_partitions(bounds, num_parts))
    ).withColumn("part", part)


def _find_boundary_partitions(bounds: Sequence[int], num_parts: int) -> list[int]:
    """Return partitions where a part can start: each with a boundary, plus the next in case a row straddles it."""
    total_weight = max(bounds[-1], 1)
    boundary_partitions = []
    previous_part = -1
    for partition, (start, end) in enumerate(pairwise(bounds)):
        if start < end:
            if previous_part < min(end * num_parts // total_weight, num_parts - 1):
                boundary_partitions.append(partition)
            previous_part = start * num_parts // total_weight
    return boundary_partitions


def _binary_search_floor(sorted_array: Column, length: int, value: Column) -> Column:
    """Binary search for the index of the last element that is at most ``value``; 0 if there is none."""
    steps = array_literal(
        [2**power for power in reversed(range(length.bit_length()))], "array<int>"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(sorted_array, idx + step) <= value, idx + step
        ).otherwise(idx),
    )
