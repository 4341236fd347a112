"""Remove long passages that are exact or near duplicates of text in an earlier document.

1. Select minimizers as seeds: the word k-mer with the lowest hash in each window of consecutive k-mers.
2. Join each seed occurrence to the first document containing that seed. A passage in a million documents therefore
   costs a million comparisons rather than one per pair.
3. Build collinear chains from the seeds that a document shares with each source.
4. Join and align only the excerpts around each chain, so long texts with little overlap are cheap to compare.
5. Two later documents containing a seed may overlap more with each other than with the first. To cover this, take
   the passage-length windows that start along a chain and are missing from its source, and join them on exact matches.
6. These steps remove most duplicates cheaply. :mod:`tallyhouse.llm.leftovers` searches the remaining text with seeds
   that every duplicate passage is guaranteed to contain.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import (
    Words,
    hash_words,
    slice_batches,
    flatten_struct_lists,
)
from tallyhouse.llm.chaining import Match, align_chain, find_collinear_chains
from tallyhouse.llm.contexts import MatchThresholds
from tallyhouse.llm.corpus import (
    PACKED_ROW_COLUMN,
    document_key,
    id_rank,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from tallyhouse.llm.expressions import let
from tallyhouse.llm.joins import sparse_left_join, prefilter_by_key, sparse_join
from tallyhouse.llm.leftovers import find_remaining_passages
from tallyhouse.llm.seeding import SEEDS_TYPE, SLICE_BYTES, Kmers
from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import session_settings
from tallyhouse.storage.scratch import Scratch

_SPARK_CONFIG = {
    # Every step is materialised, so its shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A row may hold a whole tile or text, so a row limit does not bound a Python worker's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Saved rows are mostly hashes, which dictionary-encode poorly, and increasing offsets, which delta-encode well.
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v2",
}

_DOCUMENT_FIELDS = {"doc": pa.int64(), "rank": pa.int64()}
_PAIR_FIELDS = {**_DOCUMENT_FIELDS, "source_doc": pa.int64(), "source_id": pa.int64()}
_EXCERPT_FIELDS = dict.fromkeys(
    ("low", "high", "source_low", "source_high"), pa.int32()
)
_SPAN_FIELDS = dict.fromkeys(
    ("start", "end", "source_start", "source_end", "n_words"), pa.int32()
)
_PASSAGES_TYPE = pa.list_(
    pa.struct({**_SPAN_FIELDS, "identity": pa.float64(), "source_id": pa.int64()})
)

_SEEDED_SCHEMA = pa.schema({**_DOCUMENT_FIELDS, "seeds": SEEDS_TYPE})
# Positions and offsets in a chain and its windows are relative to the excerpt, which starts after ``skipped`` words.
_ORIGIN_FIELDS = {"skipped": pa.int32(), "low": pa.int32()}
_CHAINS_SCHEMA = pa.schema(
    {
        **_PAIR_FIELDS,
        **_ORIGIN_FIELDS,
        **_EXCERPT_FIELDS,
        "matches": pa.list_(pa.list_(pa.int32())),
    }
)
_ALIGNED_SCHEMA = pa.schema(
    {
        **_DOCUMENT_FIELDS,
        **_ORIGIN_FIELDS,
        "passages": _PASSAGES_TYPE,
        "cut_windows": SEEDS_TYPE,
        "open_windows": SEEDS_TYPE,
    }
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Search settings. A duplicate passage needs at least ``min_words`` words and ``min_identity`` alignment identity.

    Every exact match of ``seed_words + seed_window - 1`` words is guaranteed to contain a seed in the first, sparse
    pass. The second pass derives its seed length from ``min_words`` and ``min_identity``: four words by default.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    seed_window: int = 16

    def __post_init__(self) -> None:
        if self.min_words < self.seed_words + self.seed_window - 1:
            raise ValueError("a passage must be long enough to hold a window of seeds")


def remove_duplicate_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return every row with duplicate ``passages`` removed from ``text``. The lowest-id document keeps each passage.

    Each passage has ``start`` and ``end`` as UTF-8 byte offsets in the original text, the corresponding source
    offsets, ``source_id``, ``n_words`` and ``identity``. Passages may overlap. Words are split on whitespace, and
    ASCII case is ignored. A duplicate is found regardless of which earlier document contains it or how its edits are
    distributed. A passage starts and ends with a matching word, but not one isolated by several consecutive edits.
    A long edited passage may be reported as overlapping parts.

    Texts are searched without truncation, and null or empty texts are unchanged. Null ids sort last. Rows with the
    same id, including duplicate rows, are not compared with each other. Other columns are preserved, except that an
    existing ``passages`` column is overwritten. Empty input gives empty output.
    """
    keys = {"key": document_key(), "rank": id_rank()}
    result_scratch = Scratch(docs.sparkSession)
    with session_settings(docs.sparkSession, _SPARK_CONFIG), Scratch(
        docs.sparkSession
    ) as scratch:
        with_doc_index = _build_doc_indexer(docs, result_scratch)
        texts_df = with_doc_index(
            pack_rows(docs, **keys, text=text_or_empty()).drop(PACKED_ROW_COLUMN)
        ).select(*_DOCUMENT_FIELDS, "text")
        passages_df, thresholds = _find_sparse_seed_passages(
            texts_df, search, scratch
        ), MatchThresholds(search.min_words, search.min_identity)
        passages_df = passages_df.unionByName(
            find_remaining_passages(texts_df, passages_df, thresholds, scratch)
        )
        passages = F.sort_array(
            F.collect_set(F.struct(*passages_df.drop("doc").columns))
        )
        passages_df = result_scratch.save(
            passages_df.groupBy("doc").agg(passages.alias("found"))
        )
    text = F.col(PACKED_ROW_COLUMN)["text"]
    return unpack_rows(
        sparse_left_join(with_doc_index(pack_rows(docs, **keys)), passages_df, "doc"),
        text=F.when(F.col("found").isNull(), text).otherwise(
            _remove_passages(text, F.col("found"))
        ),
        passages=F.coalesce("found", F.array()),
    )


def _build_doc_indexer(
    docs: DataFrame, result_scratch: Scratch
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform replacing ``key`` with a numeric ``doc``: the ``rank``, or a key digest for duplicate ids."""
    id_counts_df = docs.groupBy(id_rank().alias("rank")).count()
    duplicate_ids_df, metrics = result_scratch.save_measured(
        id_counts_df.where("count > 1")
    )
    if not metrics["rows"]:
        return lambda df: df.withColumn("doc", F.col("rank")).drop("key")
    # Take the first 64 bits of the key and flip the sign bit to preserve sort order as a signed integer.
    digest = (
        F.conv(F.substring("key", 1, 16), 16, -10).cast("bigint").bitwiseXOR(-(2**63))
    )
    doc_index = F.when(F.col("count").isNull(), F.col("rank")).otherwise(digest)
    return (
        lambda df: sparse_left_join(df, duplicate_ids_df, "rank")
        .withColumn("doc", doc_index)
        .drop("key", "count")
    )


def _find_sparse_seed_passages(
    texts_df: DataFrame, search: PassageSearchConfig, result_scratch: Scratch
) -> DataFrame:
    """Find duplicate passages using sparse seeds and materialise the result."""
    with Scratch(texts_df.sparkSession) as scratch:
        chains_df = _build_chains(texts_df, search, scratch)
        aligned_df = _with_excerpts(chains_df, texts_df).mapInArrow(
            partial(_align_batches, search), from_arrow_schema(_ALIGNED_SCHEMA)
        )
        aligned_df = scratch.save(aligned_df)
        passages_df = aligned_df.select("doc", F.inline("passages"))
        return result_scratch.save(
            passages_df.unionByName(
                _find_verbatim_passages(aligned_df, search, scratch)
            )
        )


def _build_chains(
    texts_df: DataFrame, search: PassageSearchConfig, result_scratch: Scratch
) -> DataFrame:
    """Build and materialise seed chains. The document's word count bounds the ``anchors`` per document-source pair."""
    with Scratch(texts_df.sparkSession) as scratch:
        seeded_df = scratch.save(
            texts_df.mapInArrow(
                partial(_seed_batches, search), from_arrow_schema(_SEEDED_SCHEMA)
            )
        )
        anchors = F.sort_array(
            F.collect_set(F.struct("place", "source_place", *_EXCERPT_FIELDS))
        )
        pairs_df = (
            _with_first_occurrence(seeded_df, scratch)
            .where("doc <> source_doc OR place <> source_place")
            .groupBy(*_PAIR_FIELDS)
            .agg(anchors.alias("anchors"))
        )
        return result_scratch.save(
            pairs_df.mapInArrow(
                partial(_chain_batches, search), from_arrow_schema(_CHAINS_SCHEMA)
            )
        )


def _with_first_occurrence(seeded_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Join each occurrence of a seed shared by multiple document ids to that seed's first occurrence."""
    grouped_by_seed = seeded_df.select(
        "rank", F.explode("seeds.seed").alias("seed")
    ).groupBy("seed")
    shared_seeds_df = grouped_by_seed.agg(
        F.min("rank").alias("source_id"), F.max("rank").alias("last_id")
    )
    shared_seeds_df = scratch.save(
        shared_seeds_df.where("source_id < last_id").drop("last_id")
    )
    occurrences_df = scratch.save(
        sparse_join(
            seeded_df.select(*_DOCUMENT_FIELDS, F.inline("seeds")),
            shared_seeds_df,
            "seed",
        )
    )
    first_occurrence = F.min(
        F.struct(F.col("doc").alias("source_doc"), *_alias_source_columns())
    )
    first_occurrences_df = (
        occurrences_df.where("rank = source_id")
        .groupBy("seed")
        .agg(first_occurrence.alias("first"))
        .select("seed", "first.*")
    )
    return lookup_join(occurrences_df, first_occurrences_df, "seed")


def _alias_source_columns() -> list[Column]:
    return [F.col(name).alias(f"source_{name}") for name in ("place", "low", "high")]


def _with_excerpts(chains_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Add both excerpts to each chain. Slicing right after each join avoids shuffling a full text once per chain."""
    joined_df = chains_df
    for join_key, prefix in (("source_doc", "source_"), ("doc", "")):
        full_texts_df = prefilter_by_key(
            texts_df.select(F.col("doc").alias(join_key), "text"), chains_df, join_key
        ).dropDuplicates([join_key])
        low = F.col(f"{prefix}low")
        high = F.col(f"{prefix}high")
        joined_df = lookup_join(
            joined_df,
            full_texts_df.select(join_key, F.col("text").cast("binary")),
            join_key,
            keys_from=chains_df,
        )
        joined_df = joined_df.withColumn(
            f"{prefix}excerpt", F.substring("text", low + 1, high - low)
        ).drop("text")
    return joined_df


def _find_verbatim_passages(
    aligned_df: DataFrame, search: PassageSearchConfig, scratch: Scratch
) -> DataFrame:
    """Find ``open_windows`` that also occur in an earlier document, merging consecutive windows into one passage."""

    def explode_windows(column: str) -> DataFrame:
        return aligned_df.select(
            *_DOCUMENT_FIELDS, *_ORIGIN_FIELDS, F.explode(column).alias("w")
        ).selectExpr(
            *_DOCUMENT_FIELDS,
            "w.seed",
            "w.place + skipped AS place",
            "w.low + low AS low",
            "w.high + low AS high",
        )

    query_windows_df = explode_windows("open_windows")
    removed_windows_df = prefilter_by_key(
        explode_windows("cut_windows"), query_windows_df, "seed"
    )
    all_windows_df = query_windows_df.withColumn("seeker", F.col("rank")).unionByName(
        removed_windows_df, allowMissingColumns=True
    )
    first_occurrence = F.min(
        F.struct(F.col("rank").alias("source_id"), *_alias_source_columns())
    )
    first_occurrences_df = all_windows_df.groupBy("seed").agg(
        first_occurrence.alias("first"), F.max("seeker").alias("last_id")
    )
    first_occurrences_df = scratch.save(
        first_occurrences_df.where("first.source_id < last_id").select(
            "seed", "first.*"
        )
    )
    partition_cols = ["doc", "source_id", "diagonal"]
    return (
        sparse_join(query_windows_df, first_occurrences_df, "seed")
        .where("rank > source_id")
        .withColumn("diagonal", F.col("place") - F.col("source_place"))
        .withColumn(
            "run",
            F.col("place")
            - F.dense_rank().over(Window.partitionBy(*partition_cols).orderBy("place")),
        )
        .groupBy(*partition_cols, "run")
        .agg(
            *(
                F.min(f"{prefix}low").alias(f"{prefix}start")
                for prefix in ("", "source_")
            ),
            *(
                F.max(f"{prefix}high").alias(f"{prefix}end")
                for prefix in ("", "source_")
            ),
            (F.max("place") - F.min("place") + search.min_words).alias("n_words"),
        )
        .select("doc", *_SPAN_FIELDS, F.lit(1.0).alias("identity"), "source_id")
    )


def _seed_batches(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SLICE_BYTES):
        minimizers = Kmers.of(hash_words(batch["text"]), search.seed_words).minimizers(
            search.seed_window
        )
        yield batch.drop_columns("text").append_column(
            "seeds", minimizers.as_seeds(margin=search.min_words)
        )


def _chain_batches(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge nearby anchors on the same diagonal into matches, then group the matches into collinear chains."""
    for pairs in slice_batches(
        batches, 2**16, lambda batch: batch["anchors"].value_lengths().to_numpy()
    ):
        anchors, offsets = flatten_struct_lists(pairs["anchors"])
        positions, source_positions, low, high, source_low, source_high = (
            values.to_numpy() for values in anchors.columns
        )
        is_boundary = np.ones(len(positions) + 1, bool)
        is_boundary[1:-1] = (np.diff(positions) > search.seed_window) | (
            np.diff(positions) != np.diff(source_positions)
        )
        is_boundary[offsets] = True
        first_anchors, last_anchors = np.flatnonzero(is_boundary[:-1]), np.flatnonzero(
            is_boundary[1:]
        )
        lengths = positions[last_anchors] - positions[first_anchors] + search.seed_words
        matches = [
            Match(*match)
            for match in np.column_stack(
                [positions[first_anchors], source_positions[first_anchors], lengths]
            ).tolist()
        ]
        rows = []
        for pair, (start, end) in zip(
            _iter_tuples(pairs, *_PAIR_FIELDS),
            pairwise(np.searchsorted(first_anchors, offsets)),
            strict=True,
        ):
            for match_indices in find_collinear_chains(matches[start:end]):
                chain = [matches[start + index] for index in match_indices]
                head = first_anchors[start + match_indices[0]]
                tail = last_anchors[start + match_indices[-1]]
                skipped, source_skipped = (
                    max(position - search.min_words, 0) for position in chain[0][:2]
                )
                relative_matches = [
                    (m.start - skipped, m.source_start - source_skipped, m.length)
                    for m in chain
                ]
                rows.append(
                    (
                        *pair,
                        skipped,
                        low[head],
                        high[tail],
                        source_low[head],
                        source_high[tail],
                        relative_matches,
                    )
                )
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(list(_CHAINS_SCHEMA)))
        )


def _align_batches(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chain's passages and the windows missing from its source, split by whether a passage contains them."""

    def get_word_hashes(words: Words, row: int) -> list[int]:
        return words.hashes[words.bounds[row] : words.bounds[row + 1]].tolist()

    def get_byte_span(
        words: Words, row: int, start: int, end: int, base_offset: int
    ) -> tuple[int, int]:
        return (
            base_offset + words.starts[words.bounds[row] + start],
            base_offset + words.ends[words.bounds[row] + end - 1],
        )

    min_words = search.min_words
    for batch in slice_batches(
        batches,
        SLICE_BYTES,
        lambda chains: chains["high"].to_numpy() - chains["low"].to_numpy(),
    ):
        doc_words = hash_words(batch["excerpt"])
        source_words = hash_words(batch["source_excerpt"])
        passages: list[list[tuple]] = [[] for _ in range(len(batch))]
        # Masks for the window starting at each word: its first seed is in the chain; it lies inside a passage.
        is_seeded, is_removed = np.zeros((2, len(doc_words.hashes)), bool)
        chain_rows = _iter_tuples(
            batch, "matches", "low", "source_low", "rank", "source_id"
        )
        for row, (matches, low, source_low, rank, source_id) in enumerate(chain_rows):
            chain = [Match(*match) for match in matches]
            row_offset = doc_words.bounds[row]
            first_window = max(chain[0].start - search.seed_window + 1, 0)
            last_window = chain[-1].end - search.seed_words
            is_seeded[row_offset + first_window : row_offset + last_window + 1] = True
            if rank == source_id:
                continue
            for alignment in align_chain(
                get_word_hashes(doc_words, row),
                get_word_hashes(source_words, row),
                chain,
                min_words,
                search.min_identity,
            ):
                if (n_words := alignment.end - alignment.start) >= min_words:
                    is_removed[
                        row_offset
                        + alignment.start : row_offset
                        + alignment.end
                        - min_words
                        + 1
                    ] = True
                    span = get_byte_span(
                        doc_words, row, alignment.start, alignment.end, low
                    )
                    source_span = get_byte_span(
                        source_words,
                        row,
                        alignment.source_start,
                        alignment.source_end,
                        source_low,
                    )
                    passages[row].append(
                        (
                            *span,
                            *source_span,
                            n_words,
                            round(alignment.identity, 4),
                            source_id,
                        )
                    )
        windows = Kmers.of(doc_words, min_words)
        windows = windows.only(is_seeded[windows.first_words]).missing_from(
            Kmers.of(source_words, min_words)
        )
        in_passage = is_removed[windows.first_words]
        output_arrays = [
            pa.array(passages, _PASSAGES_TYPE),
            windows.only(in_passage).as_seeds(),
            windows.only(~in_passage).as_seeds(),
        ]
        yield pa.record_batch(
            [
                *batch.select([*_DOCUMENT_FIELDS, *_ORIGIN_FIELDS]).columns,
                *output_arrays,
            ],
            names=_ALIGNED_SCHEMA.names,
        )


def _iter_tuples(batch: pa.RecordBatch, *column_names: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in column_names), strict=True)


def _remove_passages(text: Column, passages: Column) -> Column:
    """Return ``text`` with ``passages`` removed. The passages must be sorted by start offset."""

    def make_accumulator(gaps: Column, max_end: Column) -> Column:
        return F.struct(gaps.alias("gaps"), max_end.alias("reach"))

    def concat_gaps(text_bytes: Column) -> Column:
        def append_gap(acc: Column, end: Column) -> Column:
            gap = F.substring(text_bytes, acc["reach"] + 1, end - acc["reach"])
            return F.array_append(acc["gaps"], gap.cast("string"))

        return F.aggregate(
            passages,
            make_accumulator(F.array().cast("array<string>"), F.lit(0)),
            lambda acc, passage: make_accumulator(
                append_gap(acc, passage["start"]),
                F.greatest(acc["reach"], passage["end"]),
            ),
            lambda acc: F.concat_ws("", append_gap(acc, F.length(text_bytes))),
        )

    return let(text.cast("binary"), concat_gaps)
