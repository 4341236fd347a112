"""Partition the occurrences of high-frequency seeds by the rarer k-mers around them.

A passage has too few edits to break every k-mer around its seed. Each query therefore selects its rarest k-mers until
the rest are too few to form a passage, and is compared only with the sources that contain a selected k-mer. Most
queries share too few k-mers to begin with. A *group* is keyed by a seed and one nearby k-mer.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import (
    expand_group_indices,
    hash_words,
    slice_batches,
    flatten_struct_lists,
    mix64,
)
from tallyhouse.llm.contexts import MatchThresholds
from tallyhouse.llm.packs import unpack_records, filter_by_bucket, pack_records
from tallyhouse.llm.seeding import SLICE_BYTES, Kmers

# ``step`` indexes a query's k-mers outwards from the seed, first on the left and then on the right.
_RUN_DTYPE = np.dtype(
    [("run", "<u4"), ("step", "<i4"), ("rank", "<i8"), ("member", "<i8")]
)
_SOURCE_MARKER = -1
# A query that needs more groups than this is compared with all sources of its seed instead.
_MAX_GROUPS = 32
_EPSILON = 1e-6


def pack_runs(
    likeness: MatchThresholds, buckets: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packed records of the k-mers in the context windows of the ``wanted`` members of each ``text``."""
    kmer_size = likeness.run_words
    reach = likeness.reach

    def estimate_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return (
            pc.binary_length(batch["text"]).to_numpy()
            + 2 * reach * batch["wanted"].value_lengths().to_numpy()
        )

    for batch in slice_batches(batches, sizes=estimate_row_sizes):
        kmers = Kmers.of(hash_words(batch["text"]), kmer_size)
        row_offsets = np.searchsorted(kmers.rows, np.arange(len(batch) + 1))
        members, member_offsets = flatten_struct_lists(batch["wanted"])
        members = members.append_column(
            "row", pa.array(expand_group_indices(np.diff(member_offsets))[0])
        )
        for chunk in slice_batches(
            [members],
            SLICE_BYTES,
            lambda member_batch: np.full(len(member_batch), 2 * reach),
        ):
            columns = chunk.select(
                ["member", "seed", "rank", "seeks", "first", "last", "row"]
            ).columns
            member, seed, rank, is_query, first, last, row = (
                column.to_numpy(zero_copy_only=False) for column in columns
            )
            last = last + likeness.seed_words - kmer_size
            context_starts = np.maximum(first - reach, 0)
            member_indices, positions = expand_group_indices(
                np.minimum(last + reach + 1, np.diff(row_offsets)[row]) - context_starts
            )
            positions += context_starts[member_indices]
            hashes = mix64(
                kmers.hashes[row_offsets[row][member_indices] + positions]
                + seed.view(np.uint64)[member_indices]
            )
            selected, bucket_ids = filter_by_bucket(hashes, buckets)
            hashes = hashes[selected]
            member_indices = member_indices[selected]
            positions = positions[selected]
            left = first[member_indices] - positions
            right = positions - last[member_indices]
            steps = np.where(
                is_query[member_indices],
                np.where(left > 0, left, reach + right) - 1,
                _SOURCE_MARKER,
            )
            keep_mask = ~is_query[member_indices] | (left > 0) | (right > 0)
            fields = hashes, steps, rank[member_indices], member[member_indices]
            yield pack_records(
                [values[keep_mask] for values in fields],
                _RUN_DTYPE,
                bucket_ids[keep_mask],
            )


def shared_runs(packs: pa.Table) -> pa.Table:
    """Return the query k-mers that also occur in an earlier source of the seed, each with its group's ``size``."""
    kmers = unpack_records(packs, _RUN_DTYPE)
    unique_hashes, groups = np.unique(kmers["run"], return_inverse=True)
    is_source = kmers["step"] == _SOURCE_MARKER
    min_ranks = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, groups[is_source], kmers["rank"][is_source])
    is_shared = ~is_source & (kmers["rank"] > min_ranks[groups])
    kmers = kmers[is_shared]
    sizes = np.bincount(groups[is_source], minlength=len(unique_hashes))[
        groups[is_shared]
    ]
    return pa.table(
        {
            "member": kmers["member"],
            "step": kmers["step"],
            "group": _compute_group_ids(packs, kmers),
            "size": sizes,
        }
    )


def pick_groups(
    likeness: MatchThresholds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select groups that cover all matching sources of each query. Fall back to its seed if that saves no work."""
    for batch in slice_batches(
        batches, 2**19, lambda queries: np.full(len(queries), 2 * likeness.reach)
    ):
        kmers, offsets = flatten_struct_lists(batch["runs"])
        indices = expand_group_indices(np.diff(offsets))[0], kmers["step"].to_numpy()
        sizes, groups = np.zeros((2, len(batch), 2 * likeness.reach), np.int64)
        sizes[indices], groups[indices] = (
            kmers["size"].to_numpy(),
            kmers["group"].to_numpy(),
        )
        remaining = sizes > 0
        seed_spans = batch["span"].to_numpy()
        pending = np.arange(len(batch))
        for _ in range(_MAX_GROUPS + 1):
            feasible, span_masks = _find_best_spans(
                remaining[pending], seed_spans[pending], likeness
            )
            if not len(pending := pending[feasible]):
                break
            rarest = np.where(
                span_masks[feasible] & remaining[pending], sizes[pending], np.inf
            ).argmin(1)
            remaining[pending, rarest] = False
        sizes[remaining] = 0
        use_seed = sizes.sum(1) >= batch["holders"].to_numpy()
        use_seed[pending] = True
        sizes[use_seed] = 0
        rows, steps = np.nonzero(sizes)
        members = batch["member"].to_numpy()
        seeds = batch["seed"].to_numpy()
        yield pa.record_batch(
            {
                "member": np.append(members[rows], members[use_seed]),
                "group": np.append(groups[rows, steps], seeds[use_seed]),
            }
        )


def group_holders(packs: pa.Table, picked: pa.Table) -> pa.Table:
    """Return the sources in each ``picked`` group that rank before the group's last query."""
    if not len(packs) or not len(picked):
        return pa.table(dict.fromkeys(("member", "group"), pa.array([], pa.int64())))
    kmers = unpack_records(packs, _RUN_DTYPE)
    groups = pa.array(_compute_group_ids(packs, kmers))
    last_ids = picked["last_id"].take(pc.index_in(groups, picked["group"]))
    return pa.table({"member": kmers["member"], "group": groups}).filter(
        pc.less(pa.array(kmers["rank"]), last_ids)
    )


def _compute_group_ids(packs: pa.Table, kmers: np.ndarray) -> np.ndarray:
    """Build group ids from the bucket and k-mer hash. Ids are negative so they can't collide with seeds."""
    return ~(packs["bucket"][0].as_py() << 32 | kmers["run"].astype(np.int64))


def _find_best_spans(
    shared: np.ndarray, seed_spans: np.ndarray, likeness: MatchThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each query's ``shared`` k-mers allow a passage, and a mask of the k-mers in its best span.

    The best span has the largest remaining edit budget. The ``seed_spans`` words from a query's first seed to the
    end of its last are treated as unedited.
    """
    lengths = np.arange(likeness.reach + 1)
    max_edit_rate = 1 - likeness.min_identity
    edits = _compute_min_edits(
        np.vstack(np.hsplit(shared, 2)),
        np.tile(seed_spans == likeness.seed_words, 2),
        likeness,
    )
    left, right = np.vsplit(max_edit_rate * lengths - edits, 2)
    min_right = np.maximum(likeness.min_words - seed_spans[:, None] - lengths, 0)
    totals = left + np.take_along_axis(
        np.maximum.accumulate(right[:, ::-1], 1)[:, ::-1], min_right, 1
    )
    left_lengths = totals.argmax(1, keepdims=True)
    right_lengths = np.where(
        lengths >= np.take_along_axis(min_right, left_lengths, 1), right, -np.inf
    ).argmax(1, keepdims=True)
    return totals.max(1) + max_edit_rate * seed_spans >= -_EPSILON, np.hstack(
        [lengths[:-1] < left_lengths, lengths[:-1] < right_lengths]
    )


def _compute_min_edits(
    shared: np.ndarray, anchored: np.ndarray, likeness: MatchThresholds
) -> np.ndarray:
    """Compute the minimum edits that break all k-mers except the ``shared`` ones, for each seed flank and length.

    An ``anchored`` flank extends an exact match. A word that appears only in the source lengthens the passage, so it
    costs less than a full edit.
    """
    # One state row per number of trailing matched words. The last row also covers all higher counts.
    costs = np.zeros((likeness.run_words, len(shared)))
    costs[:-1, anchored] = np.inf
    min_edits = [costs.min(0)]
    for penalty in np.where(shared.T, 0, np.inf):
        np.minimum(costs[0], min_edits[-1] + likeness.min_identity, out=costs[0])
        match_cost = costs[-1] + penalty
        costs[1:], costs[0] = costs[:-1], min_edits[-1] + 1
        np.minimum(costs[-1], match_cost, out=costs[-1])
        min_edits.append(costs.min(0))
    return np.array(min_edits).T
