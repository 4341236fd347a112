"""Find the near-duplicate passages that the sparse-seed search missed.

1. Every word n-gram is a seed, short enough that each passage contains at least one exact seed match.
2. An occurrence not yet covered by a cut (a known duplicate span) is a query (``seeks``) if an earlier text has its
   seed after a different word. If the preceding word is the same, the previous seed represents both, so one edited
   copy of a common line does not cause all its texts to be compared again at every word. Occurrences well inside an
   exact copy are represented by the original.
3. A skewed seed, with many queries and many candidate sources (``holds``), is split into groups by
   :mod:`tallyhouse.llm.crowds`. Every other seed forms a single group.
4. Queries are compared with all earlier candidate sources in their groups, in bounded-size tiles, using one byte per
   word. This eliminates nearly all candidates. The rest are regrouped by seed and aligned using full hashes.

Occurrences and tiles are several times larger than the text, and a group's tiles grow quadratically with its size.
Both are therefore shuffled in passes of roughly the text's size, and only each pass's small result is materialized.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import (
    Words,
    counts_to_offsets,
    expand_group_indices,
    hash_words,
    slice_batches,
    flatten_struct_lists,
)
from tallyhouse.llm.contexts import (
    CLUSTER_WORDS,
    EXACT_WORD_DTYPE,
    COARSE_WORD_DTYPE,
    Contexts,
    MatchThresholds,
)
from tallyhouse.llm.crowds import group_holders, pack_runs, pick_groups, shared_runs
from tallyhouse.llm.joins import sparse_left_join, prefilter_by_key, sparse_join
from tallyhouse.llm.packs import (
    PACK_SCHEMA,
    unpack_records,
    filter_by_bucket,
    pack_records,
)
from tallyhouse.llm.seeding import SLICE_BYTES, Kmers
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import Scratch

# Minimum shuffle budget per pass, regardless of the text size.
_LEAST_WAVE_BYTES = 2**28
# Estimated shuffle bytes for the packs of one byte of text, a packed n-gram, and a row without context.
_PACKED_BYTES = 2
_RUN_BYTES = 10
_ROW_BYTES = 40

# Bytes of text per seed bucket. Occurrences are too numerous for one row each, so they are shuffled in packs.
_BYTES_PER_BUCKET = 2**22
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("seed", "<u4"),
        ("marks", "<u4"),
        ("place", "<i4"),
        ("rank", "<i8"),
        ("twin", "<i8"),
    ]
)
# Flags in the low bits of ``marks``: the seed has an uncut word; the previous seed is cut or missing; the context window
# overlaps a cut; an earlier text contains the exact context window. The remaining bits come from the preceding word's hash.
_OPEN = 1
_FIRST_OPEN = 2
_NEAR_CUT = 4
_COPIED = 8
_FLAG_BITS = 4
# Identity has four decimal places, which can hide an edit in a longer passage.
_EXACT_MATCH_CONDITION = "identity = 1 AND n_words < 10000"

# Approximate maximum number of queries, and of candidate sources, per tile.
_TILE_SIDE = {COARSE_WORD_DTYPE: 4096, EXACT_WORD_DTYPE: 1024}

_EPSILON = 1e-3

# A ``usual`` occurrence follows its seed's majority preceding word. Only ``needs_all`` queries are compared with those.
_FLAGS = ["repeats", "seeks", "holds", "near_cut", "usual", "needs_all"]
_ROLES_SCHEMA = "seed long, doc long, rank long, place int, " + ", ".join(
    f"{flag} boolean" for flag in _FLAGS
)
_MEMBER_COLUMNS = ["seed", "doc", "rank", "seeks", "places"]
_SHARED_RUNS_SCHEMA = "member long, step int, group long, size long"
_GROUPED_SCHEMA = "member long, group long"
_SPAN_FIELDS = dict.fromkeys(
    ("start", "end", "source_start", "source_end", "n_words"), pa.int32()
)
_PASSAGE_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        **_SPAN_FIELDS,
        "identity": pa.float64(),
        "source_id": pa.int64(),
    }
)


def find_remaining_passages(
    texts: DataFrame, known: DataFrame, likeness: MatchThresholds, scratch: Scratch
) -> DataFrame:
    """Find passages in ``texts`` (``doc``, ``rank``, ``text``) with an exact seed match outside the ``known`` passages.

    Like the result, ``known`` has one row per passage. It must cover all exact duplicates.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    with Scratch(texts.sparkSession) as filter_scratch:
        members = _find_candidate_members(texts, size, known, likeness, filter_scratch)
        encoded = filter_scratch.save(
            _encode_texts(
                prefilter_by_key(texts.select("doc", "text"), members, "doc"),
                COARSE_WORD_DTYPE,
            )
        )
        grouped = _assign_groups(
            members, texts.select("doc", "text"), size, likeness, filter_scratch
        )
        filtered = _map_tiles(
            _filter_candidate_batches,
            members.schema,
            grouped,
            encoded,
            size,
            COARSE_WORD_DTYPE,
            likeness,
            filter_scratch,
        )
        members = scratch.save(filtered.distinct()).withColumn("group", F.col("seed"))
    texts = texts.select("doc", "text")
    matches = _map_tiles(
        _align_batches,
        from_arrow_schema(_PASSAGE_SCHEMA),
        members,
        texts,
        size,
        EXACT_WORD_DTYPE,
        likeness,
        scratch,
    )
    passages = F.sort_array(F.collect_set(F.struct(*_PASSAGE_SCHEMA.names[1:])))
    return (
        matches.groupBy("doc")
        .agg(passages.alias("all"))
        .select("doc", F.inline(_minimal_cover(F.col("all"))))
    )


def _materialize_in_passes(
    build_pass: Callable[[int, int], DataFrame],
    shuffle_bytes: int,
    size: int,
    scratch: Scratch,
) -> DataFrame:
    """Materialize each ``build_pass(pass_index, n_passes)`` in turn and union them, shuffling about ``size`` bytes per pass."""
    n_passes = max(-(-shuffle_bytes // max(size, _LEAST_WAVE_BYTES)), 1)
    return reduce(
        DataFrame.unionByName,
        [
            scratch.save(build_pass(pass_index, n_passes))
            for pass_index in range(n_passes)
        ],
    )


def _assign_pass(n_passes: int, *key: str) -> Column:
    return F.pmod(F.xxhash64(*key), n_passes)


def _get_pass_buckets(pass_index: int, n_passes: int, size: int) -> range:
    return range(
        pass_index, n_passes * (size // (n_passes * _BYTES_PER_BUCKET) + 1), n_passes
    )


def _compute_seed_roles(
    texts: DataFrame,
    size: int,
    known: DataFrame,
    likeness: MatchThresholds,
    scratch: Scratch,
) -> DataFrame:
    """Materialize the occurrences that repeat an earlier text's seed and are not fully cut, or are candidate sources."""
    cut = F.struct("start", "end", F.expr(_EXACT_MATCH_CONDITION).alias("unchanged"))
    cuts = scratch.save(known.groupBy("doc").agg(F.collect_list(cut).alias("cuts")))
    texts_with_cuts = sparse_left_join(texts, cuts, "doc").select(
        "doc", "rank", "text", F.coalesce("cuts", F.array()).alias("cuts")
    )

    def build_pass(pass_index: int, n_passes: int) -> DataFrame:
        packs = texts_with_cuts.mapInArrow(
            partial(
                _pack_occurrences,
                likeness,
                _get_pass_buckets(pass_index, n_passes, size),
            ),
            PACK_SCHEMA,
        )
        return packs.groupBy("bucket").applyInArrow(_assign_roles, _ROLES_SCHEMA)

    return _materialize_in_passes(build_pass, _PACKED_BYTES * size, size, scratch)


def _find_candidate_members(
    texts: DataFrame,
    size: int,
    known: DataFrame,
    likeness: MatchThresholds,
    output_scratch: Scratch,
) -> DataFrame:
    """Materialize the queries with enough repeated seeds nearby to form a passage, and their earlier candidate sources."""

    def select_queries(pass_index: int, n_passes: int) -> DataFrame:
        repeats = roles.where(
            F.col("repeats") & (_assign_pass(n_passes, "doc") == pass_index)
        )
        candidates = _with_seed_density(repeats, likeness).where(
            "seeks AND (enough OR near_cut)"
        )
        return candidates.select(*_MEMBER_COLUMNS[:-1], "place", "needs_all")

    def select_members(pass_index: int, n_passes: int) -> DataFrame:
        in_pass = _assign_pass(n_passes, "seed") == pass_index
        sources = lookup_join(
            roles.where(F.col("holds") & in_pass), max_ranks.where(in_pass), "seed"
        )
        sources = sources.where("rank < if(usual, last_for_all, last_id)").withColumn(
            "seeks", F.lit(False)
        )
        return (
            queries.where(in_pass)
            .unionByName(sources, allowMissingColumns=True)
            .groupBy(*_MEMBER_COLUMNS[:-1], F.floor(F.col("place") / CLUSTER_WORDS))
            .agg(F.sort_array(F.collect_set("place")).alias("places"))
            .select(_MEMBER_COLUMNS)
        )

    with Scratch(texts.sparkSession) as scratch:
        roles = _compute_seed_roles(texts, size, known, likeness, scratch)
        shuffle_bytes = roles.count() * _ROW_BYTES
        queries = _materialize_in_passes(select_queries, shuffle_bytes, size, scratch)
        max_needs_all_rank = F.max(F.when(F.col("needs_all"), F.col("rank"))).alias(
            "last_for_all"
        )
        max_ranks = scratch.save(
            queries.groupBy("seed").agg(
                F.max("rank").alias("last_id"), max_needs_all_rank
            )
        )
        return _materialize_in_passes(
            select_members, 2 * shuffle_bytes, size, output_scratch
        )


def _with_seed_density(repeats: DataFrame, likeness: MatchThresholds) -> DataFrame:
    """Add ``enough``: whether a span containing the seed has enough repeated seeds for a passage of its length.

    Each seed adds one to a running ``surplus``, and each word subtracts the fraction of seeds that must survive edits.
    """
    width = likeness.seed_words
    radius = likeness.reach
    min_density = 1 - likeness.loss(width)
    min_extra_seeds = max(likeness.fewest_shared(width) - 1, 0)
    asc_window = Window.partitionBy("doc").orderBy("place")
    desc_window = Window.partitionBy("doc").orderBy(F.desc("place"))
    max_gain = F.max("gain").over(asc_window.rowsBetween(-min_extra_seeds, 0))
    n_nearby_seeds = F.count("*").over(asc_window.rangeBetween(-radius, radius))
    return (
        repeats.withColumn(
            "surplus", -F.row_number().over(desc_window) - min_density * F.col("place")
        )
        .withColumn("highest", F.max("surplus").over(desc_window))
        .withColumn(
            "gain",
            F.lead("highest", min_extra_seeds).over(asc_window)
            - F.min("surplus").over(asc_window),
        )
        .withColumn(
            "enough",
            (n_nearby_seeds > min_extra_seeds)
            & (max_gain + (1 - min_density) * width >= -_EPSILON),
        )
    )


def _assign_groups(
    members: DataFrame,
    texts: DataFrame,
    size: int,
    likeness: MatchThresholds,
    output_scratch: Scratch,
) -> DataFrame:
    """Return one row per member and assigned ``group``. A query shares a group with each of its sources."""
    is_query = F.col("seeks")
    counts = members.groupBy("seed").agg(
        F.count_if(is_query).alias("seekers"), F.count_if(~is_query).alias("holders")
    )
    skewed_seeds = counts.where(
        F.least("seekers", "holders") > _TILE_SIDE[COARSE_WORD_DTYPE]
    )
    skewed_seeds, metrics = output_scratch.save_measured(
        skewed_seeds, members=F.expr("sum(seekers + holders)")
    )
    default_groups = members.withColumn("group", F.col("seed"))
    if not metrics["rows"]:
        return default_groups
    with Scratch(texts.sparkSession) as scratch:
        skewed_members = scratch.save(
            sparse_join(members, skewed_seeds, "seed").withColumn(
                "member", F.xxhash64(*_MEMBER_COLUMNS)
            )
        )
        shuffle_bytes = metrics["members"] * 2 * likeness.reach * _RUN_BYTES
        regrouped = skewed_members.join(
            _split_skewed_seeds(
                skewed_members, texts, shuffle_bytes, size, likeness, scratch
            ),
            "member",
        )
        return lookup_join(default_groups, skewed_seeds, "seed", "anti").unionByName(
            output_scratch.save(regrouped.select(default_groups.columns))
        )


def _split_skewed_seeds(
    skewed_members: DataFrame,
    texts: DataFrame,
    shuffle_bytes: int,
    size: int,
    likeness: MatchThresholds,
    scratch: Scratch,
) -> DataFrame:
    """Return (``member``, ``group``) assignments for the occurrences of skewed seeds."""
    first_pos = F.array_min("places")
    last_pos = F.array_max("places")
    member_struct = F.struct(
        "member",
        "seed",
        "rank",
        "seeks",
        first_pos.alias("first"),
        last_pos.alias("last"),
    )
    texts = scratch.save(
        prefilter_by_key(texts, skewed_members, "doc").dropDuplicates(["doc"])
    )

    def build_packs(members: DataFrame, pass_index: int, n_passes: int) -> DataFrame:
        docs = (
            members.groupBy("doc")
            .agg(F.collect_list(member_struct).alias("wanted"))
            .join(texts, "doc")
        )
        return docs.mapInArrow(
            partial(
                pack_runs,
                likeness,
                _get_pass_buckets(pass_index, n_passes, shuffle_bytes),
            ),
            PACK_SCHEMA,
        )

    def find_shared_ngrams(pass_index: int, n_passes: int) -> DataFrame:
        return (
            build_packs(skewed_members, pass_index, n_passes)
            .groupBy("bucket")
            .applyInArrow(shared_runs, _SHARED_RUNS_SCHEMA)
        )

    def assign_source_groups(pass_index: int, n_passes: int) -> DataFrame:
        source_packs = build_packs(sources, pass_index, n_passes).groupBy("bucket")
        query_groups = max_ranks.where("group < 0").withColumn(
            "bucket", F.shiftright(F.bitwise_not("group"), 32)
        )
        query_groups = query_groups.where(
            F.col("bucket") % n_passes == pass_index
        ).groupBy("bucket")
        return (
            source_packs.cogroup(query_groups)
            .applyInArrow(group_holders, _GROUPED_SCHEMA)
            .distinct()
        )

    ngrams = _materialize_in_passes(
        find_shared_ngrams, shuffle_bytes, size, scratch
    ).groupBy("member")
    ngrams = ngrams.agg(F.collect_list(F.struct("step", "group", "size")).alias("runs"))
    span_length = last_pos - first_pos + likeness.seed_words
    ngrams_or_empty = F.coalesce("runs", F.array())
    queries = skewed_members.where("seeks").join(ngrams, "member", "left")
    queries = queries.select(
        "member",
        "seed",
        "holders",
        span_length.alias("span"),
        ngrams_or_empty.alias("runs"),
    )
    queries = scratch.save(
        queries.mapInArrow(partial(pick_groups, likeness), _GROUPED_SCHEMA)
    )
    max_ranks = scratch.save(
        queries.join(skewed_members, "member")
        .groupBy("group")
        .agg(F.max("rank").alias("last_id"))
    )
    sources = skewed_members.where("NOT seeks")
    unsplit_sources = lookup_join(
        sources.withColumnRenamed("seed", "group"), max_ranks, "group"
    ).where("rank < last_id")
    return queries.union(unsplit_sources.select(queries.columns)).union(
        _materialize_in_passes(assign_source_groups, shuffle_bytes, size, scratch)
    )


def _map_tiles(
    compare: Callable[
        [MatchThresholds, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
    ],
    schema: StructType,
    members: DataFrame,
    texts: DataFrame,
    size: int,
    record: np.dtype,
    likeness: MatchThresholds,
    scratch: Scratch,
) -> DataFrame:
    """Apply ``compare`` to all tiles and materialize the result. Each query-source pair in a group shares exactly one tile."""
    is_query = F.col("seeks")
    counts = [F.count_if(role) for role in (is_query, ~is_query)]
    block_counts = [F.ceil(count / _TILE_SIDE[record]) for count in counts]
    n_copies = counts[0] * block_counts[1] + counts[1] * block_counts[0]
    groups = members.groupBy("group").agg(
        F.array(*block_counts).alias("blocks"), n_copies.alias("copies")
    )
    groups, metrics = scratch.save_measured(groups, copies=F.sum("copies"))
    df = sparse_left_join(
        members,
        scratch.save(groups.where("array_max(blocks) > 1").drop("copies")),
        "group",
    )
    n_own_blocks, n_other_blocks = (
        F.coalesce(F.get("blocks", role.cast("int")), F.lit(1))
        for role in (~is_query, is_query)
    )
    block = F.pmod(F.xxhash64("doc", "places"), n_own_blocks)
    df = df.select(
        *_MEMBER_COLUMNS, "group", block.alias("block"), n_other_blocks.alias("others")
    )
    tile_id = F.when(is_query, F.xxhash64("group", "block", "other")).otherwise(
        F.xxhash64("group", "other", "block")
    )

    def build_pass(pass_index: int, n_passes: int) -> DataFrame:
        # A tile's pass is derived from the sum of its two block indexes, so each member generates only this pass's tiles.
        first_block = F.pmod(
            pass_index - _assign_pass(n_passes, "group") - F.col("block"), n_passes
        )
        other_block = F.explode(
            F.sequence(first_block, F.col("others") - 1, F.lit(n_passes))
        )
        pass_members = (
            df.where(first_block < F.col("others"))
            .withColumn("other", other_block)
            .select(*_MEMBER_COLUMNS, tile_id.alias("tile"))
        )
        return _tiles(pass_members, texts, record, likeness).mapInArrow(
            partial(compare, likeness), schema
        )

    member_bytes = (
        _ROW_BYTES + (2 * likeness.reach + likeness.seed_words) * record.itemsize
    )
    return _materialize_in_passes(
        build_pass, (metrics["copies"] or 0) * member_bytes, size, scratch
    )


def _tiles(
    members: DataFrame, texts: DataFrame, record: np.dtype, likeness: MatchThresholds
) -> DataFrame:
    """Collect the ``members`` of each seed and tile, along with their contexts.

    ``texts`` may already be encoded. If records are larger than words, it is cheaper to encode here, after the shuffle.
    """
    members_by_doc = members.repartition("doc").groupBy("doc")
    members_by_doc = members_by_doc.agg(
        F.collect_list(F.struct(*members.drop("doc").columns)).alias("wanted")
    )
    if "text" in texts.columns:
        df = _encode_texts(
            members_by_doc.join(
                prefilter_by_key(texts, members, "doc").dropDuplicates(["doc"]), "doc"
            ),
            record,
        )
    else:
        df = members_by_doc.join(texts.dropDuplicates(["doc"]), "doc")
    payload_columns = df.drop("doc", "wanted").columns
    start = F.greatest(F.array_min("places") - likeness.reach, F.lit(0))
    end = F.array_max("places") + likeness.seed_words + likeness.reach
    context = F.substring(
        "context", start * record.itemsize + 1, (end - start) * record.itemsize
    )
    df = df.select("doc", *payload_columns, F.inline("wanted")).withColumn(
        "context", context
    )
    sorted_members = F.sort_array(
        F.collect_list(F.struct(*_MEMBER_COLUMNS, *payload_columns))
    )
    return (
        df.repartition("seed", "tile")
        .groupBy("seed", "tile")
        .agg(sorted_members.alias("members"))
        .select("members")
    )


def _encode_texts(texts: DataFrame, record: np.dtype) -> DataFrame:
    """Replace ``text`` with a binary ``context`` column holding one record per word."""
    schema = texts.drop("text").withColumn("context", F.lit(None).cast("binary")).schema
    return texts.mapInArrow(partial(_encode_batches, record), schema)


def _minimal_cover(passages: Column) -> Column:
    """Return the smallest subset of the sorted ``passages`` that covers the same text."""

    def add_passage(acc: Column, passage: Column) -> Column:
        last = F.get(acc, F.size(acc) - 1)
        second_last = F.get(acc, F.size(acc) - 2)
        replaces_last = (passage["start"] == last["start"]) | (
            passage["start"] <= second_last["end"]
        )
        prefix = F.when(replaces_last, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc)
        return F.when(passage["end"] <= last["end"], acc).otherwise(
            F.array_append(prefix, passage)
        )

    return F.aggregate(passages, F.slice(passages, 1, 1), add_passage)


def _pack_occurrences(
    likeness: MatchThresholds, buckets: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def extract_occurrences(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        seeds = Kmers.of(hash_words(batch["text"]), likeness.seed_words)
        selected, bucket_ids = filter_by_bucket(seeds.hashes, buckets)
        seeds = seeds.only(selected)
        ranks = batch["rank"].to_numpy()
        rank_xor_doc = ranks ^ batch["doc"].to_numpy()
        flags = _compute_seed_flags(seeds, batch["cuts"], likeness.reach)
        fields = (seeds.hashes, flags, seeds.places, seeds.rows, bucket_ids)
        not_copied = flags & _COPIED == 0
        hashes, flags, positions, rows, bucket_ids = (
            values[not_copied] for values in fields
        )
        return hashes, flags, positions, ranks[rows], rank_xor_doc[rows], bucket_ids

    for batch in slice_batches(batches, 2**21):
        *fields, bucket_ids = map(
            np.concatenate,
            zip(
                *map(extract_occurrences, slice_batches([batch], SLICE_BYTES)),
                strict=True,
            ),
        )
        yield pack_records(fields, _OCCURRENCE_DTYPE, bucket_ids)


def _compute_seed_flags(seeds: Kmers, cuts: pa.ListArray, radius: int) -> np.ndarray:
    is_cut, is_copied = _compute_cut_masks(seeds.words, cuts, radius, seeds.width)
    cut_cumsum = counts_to_offsets(is_cut)
    starts = seeds.first_words
    has_uncut_word = cut_cumsum[starts + seeds.width] - cut_cumsum[starts] < seeds.width
    is_first_uncut = (seeds.places == 0) | (
        cut_cumsum[starts + seeds.width - 1] - cut_cumsum[starts - 1] == seeds.width
    )
    offsets = seeds.words.bounds
    context_starts = np.maximum(starts - radius, offsets[seeds.rows])
    context_ends = starts + seeds.width + radius
    is_near_cut = (
        cut_cumsum[np.minimum(context_ends, offsets[seeds.rows + 1])]
        > cut_cumsum[context_starts]
    )
    flags = (
        seeds.words.hashes[starts - 1].astype(np.uint32) * (seeds.places > 0)
        << _FLAG_BITS
    )
    flag_masks = {
        _OPEN: has_uncut_word,
        _FIRST_OPEN: is_first_uncut,
        _NEAR_CUT: is_near_cut,
        _COPIED: is_copied[starts],
    }
    for flag, is_set in flag_masks.items():
        flags |= np.uint8(flag) * is_set
    return flags


def _compute_cut_masks(
    words: Words, cuts: pa.ListArray, radius: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two per-word masks: the word is cut; its seed and full context lie within a single exact-match cut."""
    spans, offsets = flatten_struct_lists(cuts)
    is_cut, is_copied = np.zeros((2, len(words.hashes)), bool)
    for row, *span, is_exact in zip(
        expand_group_indices(np.diff(offsets))[0],
        *spans.to_pydict().values(),
        strict=True,
    ):
        doc_start, doc_end = words.bounds[row : row + 2]
        cut_start, cut_end = doc_start + np.searchsorted(
            words.starts[doc_start:doc_end], span
        )
        is_cut[cut_start:cut_end] = True
        if is_exact:
            is_copied[
                cut_start
                + radius
                * (cut_start > doc_start) : max(
                    cut_end - (radius + width - 1) * (cut_end < doc_end), 0
                )
            ] = True
    return is_cut, is_copied


def _assign_roles(packs: pa.Table) -> pa.Table:
    occurrences = unpack_records(packs, _OCCURRENCE_DTYPE)
    seeds = occurrences["seed"].astype(np.uint64)
    sort_keys = np.sort(seeds << np.uint64(32) | np.arange(len(seeds), dtype=np.uint64))
    same_seed = np.diff(sort_keys >> np.uint64(32)) == 0
    duplicates = sort_keys[
        np.append(same_seed, False) | np.insert(same_seed, 0, False)
    ].astype(np.uint32)
    duplicates = occurrences.take(duplicates)
    duplicates = duplicates.take(np.lexsort((duplicates["rank"], duplicates["seed"])))

    seeds = duplicates["seed"].astype(np.int64)
    flags = duplicates["marks"]
    ranks = duplicates["rank"]
    is_group_start = np.diff(seeds, prepend=-1) != 0
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    first_in_group = group_starts[group_ids]
    prev_words = flags >> _FLAG_BITS
    mismatch_cumsum = np.cumsum(prev_words != prev_words[first_in_group])
    # The median equals the majority value if one exists. Otherwise any word is acceptable.
    prev_word_keys = group_ids << 32 | prev_words
    is_majority = (
        prev_word_keys
        == np.sort(prev_word_keys)[group_starts + np.bincount(group_ids) // 2][
            group_ids
        ]
    )
    is_repeat = (flags & _OPEN > 0) & (ranks > ranks[first_in_group])
    is_query = is_repeat & (
        (flags & _FIRST_OPEN > 0) | (mismatch_cumsum > mismatch_cumsum[first_in_group])
    )
    needs_all = is_query & ((flags & _FIRST_OPEN > 0) | ~is_majority)
    max_ranks = (
        np.maximum.reduceat(np.where(role, ranks, ranks[first_in_group]), group_starts)[
            group_ids
        ]
        for role in (needs_all, is_query)
    )
    is_source = ranks < np.where(is_majority, *max_ranks)
    columns = {
        "seed": packs["bucket"][0].as_py() << 32 | seeds,
        "doc": ranks ^ duplicates["twin"],
        "rank": ranks,
        "place": duplicates["place"],
        "repeats": is_repeat,
        "seeks": is_query,
        "holds": is_source,
        "near_cut": flags & _NEAR_CUT > 0,
        "usual": is_majority,
        "needs_all": needs_all,
    }
    output_indices = np.flatnonzero(is_repeat | is_source)
    return pa.table({name: values[output_indices] for name, values in columns.items()})


def _encode_batches(
    record: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = hash_words(batch["text"])
        records = np.empty(len(words.hashes), record)
        for name in record.names:
            records[name] = getattr(words, name)
        encoded_texts = [
            records[start:end].tobytes()
            for start, end in pairwise(words.bounds.tolist())
        ]
        yield batch.drop_columns("text").append_column(
            "context", pa.array(encoded_texts, pa.binary())
        )


def _iter_contexts(
    batches: Iterator[pa.RecordBatch], record: np.dtype, likeness: MatchThresholds
) -> Iterator[Contexts]:
    for tiles in slice_batches(
        batches, 2048, lambda batch: batch["members"].value_lengths().to_numpy()
    ):
        yield Contexts(tiles["members"], record, likeness)


def _filter_candidate_batches(
    likeness: MatchThresholds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for contexts in _iter_contexts(batches, COARSE_WORD_DTYPE, likeness):
        yield contexts.members.select(_MEMBER_COLUMNS).filter(contexts.with_partner())


def _align_batches(
    likeness: MatchThresholds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for contexts in _iter_contexts(batches, EXACT_WORD_DTYPE, likeness):
        doc_ids = contexts.members["doc"].to_pylist()
        rows = [(doc_ids[member], *passage) for member, *passage in contexts.passages()]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(list(_PASSAGE_SCHEMA)))
        )
