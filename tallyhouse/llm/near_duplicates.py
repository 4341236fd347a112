"""Cluster near-duplicates using BagMinHash signatures, LSH banding, exact multiset overlap and connected components.

Identical texts are first deduplicated into one node. Nodes whose signatures match in a band share a bucket.
Candidate pairs are never materialised: each bucket is split into blocks of bounded load, and a task compares one
*tile* (one or two blocks) at a time. It filters by signature, verifies the remaining candidates against their exact
shingle bags, and emits only edges that merge separate components.

The first pass is cheap. It compares within blocks and sends each text to at most two tiles, which connects nearly
every cluster regardless of size. The second pass is exhaustive: it compares all nodes that share a bucket but are
still in different components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.bag_minhash import build_shingle_bags, compute_signatures
from tallyhouse.llm.batches import (
    counts_to_offsets,
    flatten_text_bytes,
    slice_batches,
    flatten_struct_lists,
)
from tallyhouse.llm.corpus import (
    PACKED_ROW_COLUMN,
    doc_id,
    id_rank,
    pack_rows,
    text_key,
    unpack_rows,
    text_or_empty,
)
from tallyhouse.llm.joins import get_prefilter_rejects, prefilter_by_key, sparse_join
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import Scratch

_TILES_IN_FIRST_PASS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their bags of ``shingle_words``-word shingles have a weighted Jaccard similarity of at least
    ``threshold``. With the default bands, the false negative rate is below one in 100,000 at the threshold and below
    one in a hundred million at 0.85. A block holds about ``block_nodes`` texts or ``block_shingles`` shingles,
    whichever limit is reached first; block size controls task memory and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    block_nodes: int = 256
    block_shingles: int = 2**18

    @property
    def slots(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_slots

    @property
    def least_agreement(self) -> float:
        """The minimum matching slots for a candidate pair: five standard deviations below the mean at the threshold."""
        return self.slots * self.threshold - 5 * math.sqrt(
            self.slots * self.threshold * (1 - self.threshold)
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each input row.

    A cluster is a connected component of matching rows. Its ``class_id`` is its lowest ``doc_id``, and only that row
    is marked ``kept``. Words are split on whitespace, ASCII case is ignored, and a text shorter than a shingle is
    treated as a single shingle.

    Texts are compared without truncation. Null text is treated as empty, and a text without words matches only
    identical texts. Null ids sort last. Only one of a set of duplicate rows is kept; different texts with the same id
    are treated separately, with ties broken by hash. Other columns are ignored, and empty input gives empty output.
    """
    result_scratch = Scratch(docs.sparkSession)
    signatures_df = result_scratch.save(_compute_document_signatures(docs, similarity))
    with Scratch(docs.sparkSession) as scratch:
        clusters_df = result_scratch.save(
            _build_clusters(docs, signatures_df, similarity, scratch)
        )
    return lookup_join(
        signatures_df.select("row", "doc_id", "text_key"),
        clusters_df,
        "text_key",
        "left",
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(row = kept_row, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` marks as ``kept``, with all columns unchanged."""
    with Scratch(docs.sparkSession) as scratch:
        clusters_df = _build_clusters(
            docs,
            scratch.save(_compute_document_signatures(docs, similarity)),
            similarity,
            scratch,
        )
        clusters_df = Scratch(docs.sparkSession).save(clusters_df)
    packed_df = pack_rows(docs, doc_id=doc_id(), text_key=text_key())
    dedup_window = Window.partitionBy("text_key").orderBy(
        F.xxhash64(F.col(PACKED_ROW_COLUMN).cast("string"))
    )
    deduplicated_df = (
        lookup_join(
            prefilter_by_key(packed_df, clusters_df, "text_key"),
            clusters_df,
            "text_key",
            "left",
        )
        .filter("node IS NULL OR (node = kept_row AND doc_id <=> class_id)")
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
    )
    return unpack_rows(
        deduplicated_df.select(PACKED_ROW_COLUMN).union(
            get_prefilter_rejects(packed_df, clusters_df, "text_key").select(
                PACKED_ROW_COLUMN
            )
        )
    )


def _compute_document_signatures(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 2**18):
            bags = build_shingle_bags(batch["text"], similarity.shingle_words)
            signatures = pa.array(
                [row.tobytes() for row in compute_signatures(bags, similarity.slots)],
                pa.binary(),
            )
            batch_with_size = batch.drop_columns("text").append_column(
                "size", pa.array(bags.sizes)
            )
            yield batch_with_size.append_column("signature", signatures)

    keyed_df = docs.select(
        doc_id().alias("doc_id"),
        text_key().alias("text_key"),
        text_or_empty().alias("text"),
    )
    signatures_df = keyed_df.mapInArrow(
        add_signatures, "doc_id bigint, text_key string, size bigint, signature binary"
    )
    return signatures_df.withColumn("row", F.monotonically_increasing_id())


def _build_clusters(
    docs: DataFrame,
    signatures_df: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return one row per distinct text in a multi-row cluster. ``node`` identifies the first row with that text."""
    nodes_df = scratch.save(
        signatures_df.groupBy("text_key", "size", "signature").agg(
            F.min_by("row", id_rank()).alias("node"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
        )
    )
    members_df = scratch.save(_assign_lsh_buckets(nodes_df, similarity, scratch))

    def find_components(tiled_df: DataFrame) -> DataFrame:
        tiled_signatures_df = tiled_df.join(
            nodes_df.select("node", "text_key", "signature"), "node"
        )
        candidates_df = scratch.save(
            _filter_by_signature(tiled_signatures_df, similarity)
        )
        return scratch.save(
            connected_components(
                _find_verified_edges(docs, candidates_df, similarity), scratch
            )
        )

    first_pass_df = find_components(_build_intra_block_tiles(members_df))
    second_pass_df = find_components(
        _build_cross_component_tiles(
            scratch.save(_with_component(members_df, first_pass_df, "node")), scratch
        )
    )

    labelled_df = scratch.save(
        _with_component(
            _with_component(nodes_df.drop("signature"), first_pass_df, "node"),
            second_pass_df,
            "component",
        )
    )
    representative = F.min(F.struct(id_rank(), "text_key", "node", "doc_id"))
    clusters_df = labelled_df.groupBy("component").agg(
        representative["doc_id"].alias("class_id"),
        representative["node"].alias("kept_row"),
        F.sum("copies").alias("class_size"),
    )
    joined_df = lookup_join(
        labelled_df, clusters_df.filter("class_size > 1"), "component"
    )
    return joined_df.select("text_key", "node", "class_id", "kept_row", "class_size")


def _with_component(
    df: DataFrame, components_df: DataFrame, join_key: str
) -> DataFrame:
    """Look up ``component`` by ``join_key``, falling back to the key itself for isolated nodes."""
    joined_df = lookup_join(df, components_df.toDF(join_key, "label"), join_key, "left")
    return joined_df.withColumn("component", F.coalesce("label", join_key)).drop(
        "label"
    )


def _assign_lsh_buckets(
    nodes_df: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return one row per node and band with a bucket collision, including the bucket's number of ``blocks``."""
    band_bytes = 2 * similarity.band_slots
    bands = [
        F.substring("signature", band * band_bytes + 1, band_bytes)
        for band in range(similarity.bands)
    ]
    buckets = F.array(
        *(F.xxhash64(F.lit(band_index), band) for band_index, band in enumerate(bands))
    )
    # Load is the fraction of a block's capacity that a node uses.
    load = F.least(
        F.greatest(
            F.col("size") / similarity.block_shingles, F.lit(1 / similarity.block_nodes)
        ),
        F.lit(0.5),
    )
    banded_df = nodes_df.filter("size > 0").select(
        "node", load.alias("load"), F.posexplode(buckets).alias("band", "bucket")
    )
    bucket_sizes_df = banded_df.groupBy("bucket").agg(
        F.count("*").alias("nodes"), F.ceil(F.sum("load")).alias("blocks")
    )
    return sparse_join(
        banded_df,
        scratch.save(bucket_sizes_df.filter("nodes > 1").drop("nodes")),
        "bucket",
    )


def _assign_block(block_count_col: str) -> Column:
    """Hash a node to a block. Including the bucket makes a large cluster's blocks overlap across bands."""
    return F.pmod(F.xxhash64("bucket", "node"), F.col(block_count_col))


def _build_intra_block_tiles(members_df: DataFrame) -> DataFrame:
    band_rank = F.row_number().over(Window.partitionBy("node").orderBy("band"))
    first_bands_df = members_df.withColumn("turn", band_rank).filter(
        F.col("turn") <= _TILES_IN_FIRST_PASS
    )
    return first_bands_df.withColumns(
        {
            "tile": F.struct("bucket", _assign_block("blocks").alias("block")),
            "component": F.col("node"),
            "covered_bands": F.when(F.col("blocks") == 1, F.col("band")).otherwise(0),
        }
    )


def _build_cross_component_tiles(members_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Build tiles covering every node pair in a bucket, except pairs within its largest component."""
    component_loads_df = members_df.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    bucket_stats_df = component_loads_df.groupBy("bucket").agg(
        F.count("*").alias("components"),
        F.max_by("component", "load").alias("largest"),
        F.ceil(F.max("load")).alias("settled"),
        F.ceil(F.sum("load") - F.max("load")).alias("loose"),
    )
    bucket_stats_df = scratch.save(bucket_stats_df.filter("components > 1"))
    is_outside_largest = F.col("component") != F.col("largest")
    n_outside_blocks = F.col("loose")
    block = F.col("block")
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_outside_largest, n_outside_blocks + F.col("settled")).otherwise(
            n_outside_blocks
        )
        - 1,
    )
    tile = F.struct(
        "bucket",
        F.least(block, "partner").alias("low"),
        F.greatest(block, "partner").alias("high"),
    )
    return (
        lookup_join(members_df, bucket_stats_df, "bucket")
        .withColumn(
            "block",
            F.when(is_outside_largest, _assign_block("loose")).otherwise(
                n_outside_blocks + _assign_block("settled")
            ),
        )
        .withColumn("partner", F.explode(F.array_remove(partner_blocks, block)))
        .withColumns({"tile": tile, "covered_bands": F.col("band")})
    )


def _filter_by_signature(
    tiled_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members of each tile whose signature is similar to that of a member in another component.

    Pairs that also collide in one of the first ``covered_bands`` bands are skipped, as that band's bucket covers them.
    """
    output_cols = ["tile", "band", "node", "component", "text_key"]

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, offsets = flatten_struct_lists(batch["members"])
            slots = flatten_text_bytes(members["signature"])[0].view(np.uint16)
            signatures = slots.reshape(-1, similarity.bands, similarity.band_slots)
            components = members["component"].to_numpy()
            is_candidate = np.zeros(len(members), bool)
            for (start, end), covered_bands in zip(
                pairwise(offsets), batch["covered_bands"].to_pylist(), strict=True
            ):
                is_candidate[start:end] = _has_close_partner(
                    signatures[start:end],
                    components[start:end],
                    covered_bands,
                    similarity,
                )
            yield members.select(output_cols).filter(is_candidate)

    members_agg = F.collect_list(F.struct(*output_cols, "signature")).alias("members")
    tiles_df = tiled_df.groupBy("tile", "covered_bands").agg(members_agg)
    return (
        tiles_df.filter("size(members) > 1")
        .drop("tile")
        .mapInArrow(filter_batches, tiled_df.select(output_cols).schema)
    )


def _has_close_partner(
    signatures: np.ndarray,
    components: np.ndarray,
    covered_bands: int,
    similarity: SimilarityConfig,
) -> np.ndarray:
    equal_slots = np.zeros(
        (len(signatures), len(signatures), similarity.bands), np.uint8
    )
    for slot in np.ascontiguousarray(signatures.transpose(2, 0, 1)):
        equal_slots += slot[:, None] == slot
    is_similar = equal_slots.sum(axis=2, dtype=np.uint16) >= similarity.least_agreement
    is_covered = (equal_slots[:, :, :covered_bands] == similarity.band_slots).any(
        axis=2
    )
    return (is_similar & ~is_covered & (components[:, None] != components)).any(axis=1)


def _find_verified_edges(
    docs: DataFrame, candidates_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between components, verified by exact comparison. A tile emits fewer edges than it has members."""
    texts_df = docs.select(text_key().alias("text_key"), text_or_empty().alias("text"))
    texts_df = prefilter_by_key(texts_df, candidates_df, "text_key").dropDuplicates(
        ["text_key"]
    )
    tiles = lookup_join(candidates_df, texts_df, "text_key").groupBy("tile")
    tiles = tiles.agg(
        F.collect_list(F.struct("component", "text")).alias("members")
    ).filter("size(members) > 1")
    return tiles.select("members").mapInArrow(
        partial(_verify_batches, similarity), "a bigint, b bigint"
    )


def _verify_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, offsets = flatten_struct_lists(batch["members"])
        tiles = (members[start:end] for start, end in pairwise(offsets.tolist()))
        edges = [
            edge for tile in tiles for edge in _find_spanning_edges(tile, similarity)
        ]
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": a, "b": b})


def _find_spanning_edges(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges by comparing each member with all later ones, unless all are already in its component."""
    bags = [
        build_shingle_bags(chunk["text"], similarity.shingle_words)
        for chunk in slice_batches([tile])
    ]
    sizes = np.concatenate([chunk.sizes for chunk in bags])
    unique_elements, element_ids = np.unique(
        np.concatenate([chunk.occurrences() for chunk in bags]), return_inverse=True
    )
    offsets = counts_to_offsets(sizes)
    components = tile["component"].to_numpy().copy()
    for row, next_row in pairwise(range(len(tile))):
        if (components[next_row:] == components[row]).all():
            continue
        in_bag = np.zeros(len(unique_elements), bool)
        in_bag[element_ids[offsets[row] : offsets[next_row]]] = True
        intersection_sizes = np.add.reduceat(
            in_bag[element_ids[offsets[next_row] :]],
            offsets[next_row:-1] - offsets[next_row],
            dtype=np.int64,
        )
        is_similar = (
            intersection_sizes / (sizes[row] + sizes[next_row:] - intersection_sizes)
            >= similarity.threshold
        )
        matched_components = list(
            set(components[next_row:][is_similar].tolist()) - {components[row]}
        )
        yield from ((components[row], other) for other in matched_components)
        components[np.isin(components, matched_components)] = components[row]
