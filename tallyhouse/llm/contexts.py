"""Vectorized filtering and alignment of the context windows around seed occurrences.

A *query* is an occurrence that may be part of a near-duplicate passage, and a *source* is one it may be copied from.
A *tile* is a block of queries and sources that share a seed. The filters use lower bounds on the n-grams that survive
the allowed edits, so they produce no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.batches import (
    counts_to_offsets,
    expand_group_indices,
    flatten_text_bytes,
    flatten_struct_lists,
)

# A context is an array of either record type. The coarse type stores only the lowest byte of each word hash.
COARSE_WORD_DTYPE = np.dtype([("hashes", "u1")])
EXACT_WORD_DTYPE = np.dtype([("hashes", "<u8"), ("starts", "<i4"), ("ends", "<i4")])
# Occurrences of a seed within this many words in the same text share a context.
CLUSTER_WORDS = 32

_EPSILON = 1e-9
# Score of one shared n-gram. The filters use fixed-point arithmetic on small integers.
_POINTS = 60
_WORD_BINS = 251
_PAIRS_PER_FILTER = 4096
_PAIRS_PER_TABLE = 512
_MAX_PENDING_PAIRS = 2**18
_MEMBERS_PER_COUNT = 256
# Above this many sources, a tile's bitmap indexes only get rows for the bigrams that occur in its queries.
_SMALL_SOURCE_COUNT = 128


@dataclass(frozen=True)
class MatchThresholds:
    """Bounds derived from a passage's minimum length (``min_words``) and unedited fraction (``min_identity``)."""

    min_words: int
    min_identity: float

    @property
    def reach(self) -> int:
        """Number of context words on each side of a seed. Any longer passage has a half that qualifies on its own."""
        return 2 * self.min_words

    @cached_property
    def seed_words(self) -> int:
        """Length of the exact match that every passage contains, however its edits are distributed."""
        lengths = range(self.min_words, 2 * self.reach)
        return max(
            min(
                math.ceil((n - self.most_edits(n)) / (self.most_edits(n) + 1))
                for n in lengths
            ),
            1,
        )

    @property
    def run_words(self) -> int:
        """Length of the shorter exact matches that occur many times in a passage."""
        return max(self.seed_words - 1, 1)

    def most_edits(self, length: int) -> int:
        """Return the maximum number of edits allowed in a passage of ``length`` words."""
        return int((1 - self.min_identity) * length + _EPSILON)

    def loss(self, ngram_size: int) -> float:
        """Return the maximum number of n-grams lost to edits, per word of a passage."""
        return (1 - self.min_identity) * max(
            ngram_size, (ngram_size - 1) / max(self.min_identity, _EPSILON)
        )

    def fewest_shared(self, ngram_size: int) -> int:
        """Return a lower bound on the number of n-grams that a passage shares with its source."""
        return (
            math.ceil(self.min_words * (1 - self.loss(ngram_size)) - _EPSILON)
            - ngram_size
            + 1
        )


class _Candidates(NamedTuple):
    """A query and its candidate sources, packed eight per byte of ``bits``. ``near`` masks the valid candidates.

    For each query word, ``bits`` flags the sources that contain it: anywhere; directly before the query's next word;
    one or two words before that next word; and one or two words before the query's word after next.
    """

    seeker: int
    holders: np.ndarray
    near: np.ndarray
    bits: np.ndarray


class Contexts:
    """Context matrix for a batch of tiles, with one row per member and its first seed at column ``reach``."""

    def __init__(
        self, tiles: pa.ListArray, word_dtype: np.dtype, thresholds: MatchThresholds
    ) -> None:
        self.members, self._bounds = flatten_struct_lists(tiles)
        self._likeness = thresholds
        self._tiles = expand_group_indices(np.diff(self._bounds))[0]
        self._ranks = self.members["rank"].to_numpy()
        self._seeks = self.members["seeks"].to_numpy(zero_copy_only=False)

        positions = self.members["places"].flatten().to_numpy()
        counts = self.members["places"].value_lengths().to_numpy()
        offsets = counts_to_offsets(counts)
        member_indices = expand_group_indices(counts)[0]
        shifts = thresholds.reach - positions[offsets[:-1]]
        self._last_seeds = positions[offsets[1:] - 1] + shifts

        data, offsets = flatten_text_bytes(self.members["context"])
        columns = np.arange(
            2 * thresholds.reach + thresholds.seed_words + CLUSTER_WORDS
        )
        starts = np.maximum(shifts, 0)[:, None]
        self._real = (columns >= starts) & (
            columns < starts + np.diff(offsets)[:, None] // word_dtype.itemsize
        )
        self._records = np.zeros(self._real.shape, word_dtype)
        self._words = self._records["hashes"]
        # Pad queries with 0 and sources with 1 so that their padding never matches.
        self._words[~self._seeks] = 1
        self._records[self._real] = data.view(word_dtype)
        self._ahead = sliding_window_view(self._words, thresholds.min_words, axis=1)
        self._is_seed = np.zeros_like(self._real)
        self._is_seed[member_indices, positions + shifts[member_indices]] = True

    def with_partner(self) -> np.ndarray:
        """Return a mask of the members that may share a passage with another member."""
        paired = np.zeros(len(self.members), bool)
        for query, sources in self._partners(~self._seeks):
            paired[query] = paired[sources] = True
        return paired

    def passages(self) -> Iterator[tuple]:
        """Yield the member, both spans, length, identity and source id for each query seed inside a passage.

        If several sources match, the one with the longest exact match from the seed is chosen.
        """
        pending, pending_pairs = [], 0
        for query, sources in self._partners(self._distinct_holders()):
            for anchors in self._anchors(query, sources):
                pending.append(anchors)
                pending_pairs += len(anchors)
            if pending_pairs >= _MAX_PENDING_PAIRS:
                yield from self._first_passages(pending)
                pending, pending_pairs = [], 0
        yield from self._first_passages(pending)

    def _distinct_holders(self) -> np.ndarray:
        """Return a mask that deduplicates each tile's sources by context, keeping the earliest."""
        sources = np.flatnonzero(~self._seeks)
        earliest = {}
        for row in sources[np.argsort(self._ranks[sources], kind="stable")]:
            earliest.setdefault(
                (
                    self._tiles[row],
                    self._words[row].tobytes(),
                    self._is_seed[row].tobytes(),
                ),
                row,
            )
        return np.isin(np.arange(len(self.members)), list(earliest.values()))

    def _partners(self, source_mask: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query with the earlier sources, in rank order, that share enough of its words and bigrams."""
        pending, pending_pairs = [], 0
        for candidates in self._candidates(source_mask):
            pending.append(candidates)
            pending_pairs += len(candidates.holders)
            if pending_pairs >= _PAIRS_PER_FILTER:
                yield from self._close_enough(pending)
                pending, pending_pairs = [], 0
        if pending:
            yield from self._close_enough(pending)

    @cached_property
    def _word_counts(self) -> np.ndarray:
        """Histogram of word hashes for each member. A word can't be matched more often than it occurs."""
        counts = np.empty(
            (len(self._words), _WORD_BINS), np.min_scalar_type(self._words.shape[1])
        )
        for start in range(0, len(counts), _MEMBERS_PER_COUNT):
            words, valid, chunk = (
                matrix[start : start + _MEMBERS_PER_COUNT]
                for matrix in (self._words, self._real, counts)
            )
            flat_indices = (
                words % _WORD_BINS
                + _WORD_BINS * np.arange(len(words), dtype=np.uint32)[:, None]
            )
            chunk[:] = np.bincount(
                flat_indices[valid].astype(np.intp), minlength=chunk.size
            ).reshape(chunk.shape)
        return counts

    def _candidates(self, source_mask: np.ndarray) -> Iterator[_Candidates]:
        """Yield each query with the earlier sources that share enough words and bigrams, regardless of position."""
        codes = self._words.astype(np.uint16)
        code_count = min(256**self._words.itemsize, 2**16)
        bigrams, skipgrams = (
            codes.byteswap() ^ np.roll(codes, -step, axis=1) for step in (1, 2)
        )
        viable_queries = self._hopeful(
            bigrams[:, :-2].astype(np.uint32) << 8 ^ codes[:, 2:], source_mask
        )
        min_unigrams, min_bigrams = (
            max(self._likeness.fewest_shared(n), 0) for n in (1, 2)
        )
        count_dtype = np.min_scalar_type(codes.shape[1])
        tiles, tile_starts = np.unique(self._tiles[viable_queries], return_index=True)
        for tile, queries in zip(
            tiles, np.split(viable_queries, tile_starts)[1:], strict=True
        ):
            rows = slice(*self._bounds[tile : tile + 2])
            sources = rows.start + np.flatnonzero(source_mask[rows])
            sources = sources[np.argsort(self._ranks[sources], kind="stable")]
            bigram_count = (
                _remap_values((bigrams, skipgrams), rows, queries)
                if len(sources) > _SMALL_SOURCE_COUNT
                else 2**16
            )
            word_index = endpoint_index = None
            bigram_index = _build_bitmap_index(bigrams[sources], bigram_count)
            for query, n_earlier in zip(
                queries,
                np.searchsorted(self._ranks[sources], self._ranks[queries]),
                strict=True,
            ):
                bits = bigram_index.take(bigrams[query][self._real[query]], axis=0)[
                    :, : n_earlier // 8 + 1
                ]
                is_candidate = (
                    np.unpackbits(bits.ravel())
                    .reshape(len(bits), -1)
                    .sum(0, count_dtype)
                    >= min_bigrams
                )
                is_candidate[n_earlier:] = False
                if len(indices := is_candidate.nonzero()[0]):
                    shared_counts = np.minimum(
                        self._word_counts[sources[indices]], self._word_counts[query]
                    )
                    is_candidate[indices] = (
                        shared_counts.sum(1, count_dtype) >= min_unigrams
                    )
                if not len(byte_indices := np.packbits(is_candidate).nonzero()[0]):
                    continue
                if word_index is None:
                    word_index = _build_bitmap_index(codes[sources], code_count)
                    endpoint_index = _build_bitmap_index(
                        skipgrams[sources], bigram_count
                    )
                    endpoint_index |= bigram_index
                indices = (8 * byte_indices[:, None] + np.arange(8)).ravel()
                lookups = (
                    (word_index, codes),
                    (bigram_index, bigrams),
                    (endpoint_index, bigrams),
                    (endpoint_index, skipgrams),
                )
                bits = np.array(
                    [bitmap.take(values[query], axis=0) for bitmap, values in lookups]
                )
                yield _Candidates(
                    query,
                    sources.take(indices, mode="clip"),
                    is_candidate[indices],
                    bits.take(byte_indices, axis=2),
                )

    def _close_enough(
        self, pending: list[_Candidates]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Keep the candidates with a dense span of shared words whose endpoints are not isolated matches."""
        widths = [candidates.bits.shape[2] for candidates in pending]
        queries = np.repeat([candidates.seeker for candidates in pending], widths)
        bits = np.concatenate([candidates.bits for candidates in pending], axis=2)
        bits *= self._real[queries].T
        words, bigrams, with_next, with_second = bits
        seeds = self._is_seed[queries].T * np.uint8(255)
        before_seed = (
            np.arange(len(words))[:, None] <= self._last_seeds[queries]
        ) * np.uint8(255)
        can_start = (with_next | with_second | seeds) & words & before_seed
        can_end = (
            np.roll(with_next, 1, axis=0) | np.roll(with_second, 2, axis=0) | seeds
        ) & words
        words, bigrams, can_start, can_end, before_seed = np.unpackbits(
            [words, bigrams, can_start, can_end, before_seed], axis=2
        )
        is_dense = self._dense_enough(
            words, 1, can_start, can_end
        ) & self._dense_enough(bigrams, 2, before_seed)
        for candidates, mask in zip(
            pending, np.split(is_dense, 8 * np.cumsum(widths)[:-1]), strict=True
        ):
            if len(sources := candidates.holders[candidates.near & mask]):
                yield candidates.seeker, sources

    def _hopeful(self, trigrams: np.ndarray, source_mask: np.ndarray) -> np.ndarray:
        """Return the queries that share enough trigrams with the union of their tile's sources."""
        trigrams += self._tiles.astype(np.uint32)[:, None] * np.uint32(0x9E3779)
        trigrams &= 2**24 - 1
        in_sources = np.zeros(2**24, bool)
        queries = np.flatnonzero(self._seeks)
        in_sources[trigrams[source_mask]] = True
        shared = in_sources.take(trigrams[queries]) & self._real[queries, :-2]
        del in_sources
        before_seed = np.arange(shared.shape[1])[:, None] <= self._last_seeds[queries]
        return queries[
            self._dense_enough(np.ascontiguousarray(shared.T), 3, before_seed)
        ]

    def _dense_enough(
        self,
        shared: np.ndarray,
        ngram_size: int,
        can_start: np.ndarray,
        can_end: np.ndarray | bool = True,
    ) -> np.ndarray:
        """Check each column for a span over a seed with the length and shared n-gram density that a passage needs.

        A span runs from a row flagged in ``can_start`` to one flagged in ``can_end``. Rounding favours acceptance.
        """
        thresholds = self._likeness
        penalty = _POINTS * (len(shared) + ngram_size)
        score_type = np.min_scalar_type(-2 * penalty).type
        loss = min(math.ceil(_POINTS * thresholds.loss(ngram_size) - _EPSILON), _POINTS)
        scores = shared * score_type(_POINTS) + score_type(loss - _POINTS)
        prefix_sums = _accumulate_in_place(np.add, scores.copy())
        start_scores = _accumulate_in_place(
            np.minimum,
            prefix_sums - scores + np.logical_not(can_start) * score_type(penalty),
        )
        end_scores = prefix_sums + (
            score_type(loss * (ngram_size - 1))
            - np.logical_not(can_end) * score_type(penalty)
        )
        min_gap = max(thresholds.min_words - ngram_size, 0)
        first_end = max(thresholds.reach + thresholds.seed_words - ngram_size, 0)
        return (
            end_scores[first_end:]
            >= start_scores[first_end - min_gap : len(shared) - min_gap]
        ).any(0)

    def _anchors(self, query: int, sources: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (query, query column, source, source column) rows for each seed, longest exact match first."""
        seed_rows, seed_positions = np.nonzero(self._is_seed[sources])
        seed_rows = sources[seed_rows]
        min_words = self._likeness.min_words
        previous_words = self._words[seed_rows, seed_positions - 1]
        for position in np.flatnonzero(self._is_seed[query]):
            rows, positions = seed_rows, seed_positions
            if self._is_seed[query, position - 1]:
                is_new_match = previous_words != self._words[query, position - 1]
                rows = rows[is_new_match]
                positions = positions[is_new_match]
            if len(rows):
                matches = self._ahead[rows, positions] == self._ahead[query, position]
                match_lengths = np.where(matches.all(1), min_words, matches.argmin(1))
                order = np.argsort(-match_lengths, kind="stable")[
                    : np.count_nonzero(match_lengths >= self._likeness.seed_words)
                ]
                anchors = np.empty((len(order), 4), np.int32)
                anchors[:, :2], anchors[:, 2], anchors[:, 3] = (
                    (query, position),
                    rows[order],
                    positions[order],
                )
                yield anchors

    def _first_passages(self, queues: list[np.ndarray]) -> Iterator[tuple]:
        """Align each queue's anchors in growing batches until one yields a passage or the queue is empty."""
        batch_size = 1
        while queues := [queue for queue in queues if len(queue)]:
            anchors = np.concatenate([queue[:batch_size] for queue in queues])
            queue_ids, resolved = (
                expand_group_indices(
                    np.minimum([len(queue) for queue in queues], batch_size)
                )[0],
                set(),
            )
            for start in range(0, len(anchors), _PAIRS_PER_TABLE):
                for index, passage in self._aligned(
                    anchors[start : start + _PAIRS_PER_TABLE]
                ):
                    if queue_ids[start + index] not in resolved:
                        resolved.add(queue_ids[start + index])
                        yield passage
            queues, batch_size = [
                queue[batch_size:]
                for queue_id, queue in enumerate(queues)
                if queue_id not in resolved
            ], 4 * batch_size

    @cached_property
    def _codes(self) -> np.ndarray:
        """Dictionary-encoded words in the smallest dtype that fits. The padding values 0 and 1 are preserved."""
        encoded = pa.array(
            np.insert(self._words.ravel(), 0, [0, 1])
        ).dictionary_encode()
        return (
            encoded.indices.to_numpy()[2:]
            .astype(np.min_scalar_type(len(encoded.dictionary)))
            .reshape(self._words.shape)
        )

    def _aligned(self, anchors: np.ndarray) -> Iterator[tuple[int, tuple]]:
        """Yield (anchor index, passage) for each anchor that extends to a passage."""
        reach = self._likeness.reach
        seed_words = self._likeness.seed_words
        windows = sliding_window_view(self._codes, reach, axis=1)

        def extract_flanks(rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    windows[rows, positions - reach, ::-1],
                    windows[rows, positions + seed_words],
                ]
            ).T.copy()

        def get_span(
            row: int, position: int, words_before: int, words_after: int
        ) -> tuple[int, int]:
            words = self._records[row]
            return int(words["starts"][position - words_before]), int(
                words["ends"][position + seed_words + words_after - 1]
            )

        query_words = extract_flanks(*anchors.T[:2])
        source_words = extract_flanks(*anchors.T[2:])
        distances = _compute_banded_edit_distances(
            query_words, source_words, self._likeness.most_edits(reach + seed_words)
        )
        for index, (query_lengths, source_lengths, edits) in _find_best_endpoints(
            distances, self._likeness
        ):
            query, query_position, source, source_position = anchors[index].tolist()
            n_words = seed_words + sum(query_lengths)
            identity = round(
                1 - sum(edits) / max(n_words, seed_words + sum(source_lengths)), 4
            )
            spans = *get_span(query, query_position, *query_lengths), *get_span(
                source, source_position, *source_lengths
            )
            yield index, (query, *spans, n_words, identity, int(self._ranks[source]))


def _remap_values(
    matrices: tuple[np.ndarray, ...], rows: slice, queries: np.ndarray
) -> int:
    """Remap the 16-bit values in ``rows`` to dense ids in place and return the number of ids.

    Values that occur in ``queries`` are numbered from zero, and all others share one id.
    """
    used = np.zeros(2**16, bool)
    for values in matrices:
        used[values[queries]] = True
    dense_ids = np.where(used, np.cumsum(used) - 1, used.sum()).astype(np.uint16)
    for values in matrices:
        values[rows] = dense_ids[values[rows]]
    return int(dense_ids.max()) + 1


def _build_bitmap_index(values: np.ndarray, cardinality: int) -> np.ndarray:
    """Map each integer below ``cardinality`` to a bitmap of the rows of ``values`` that contain it."""
    bitmap = np.zeros((cardinality, -(-len(values) // 8)), np.uint8)
    for bit in range(min(len(values), 8)):
        flat_indices = values[bit::8] * np.intp(bitmap.shape[1])
        flat_indices += np.arange(len(flat_indices))[:, None]
        bitmap.put(flat_indices, bitmap.take(flat_indices) | 128 >> bit)
    return bitmap


def _accumulate_in_place(ufunc: np.ufunc, rows: np.ndarray) -> np.ndarray:
    """Accumulate along axis 0 in place. On wide rows this is many times faster than ``ufunc.accumulate``."""
    for prev_row, row in pairwise(rows):
        ufunc(prev_row, row, out=row)
    return rows


def _compute_banded_edit_distances(
    query: np.ndarray, source: np.ndarray, band: int
) -> np.ndarray:
    """Compute banded edit distances between query and source prefixes that end in a matching word.

    Entry ``[i, band + j - i, column]`` compares ``i`` query words with ``j`` source words. An isolated match after
    several consecutive edits is treated as coincidental and is not a valid endpoint.
    """
    source = np.pad(source, ((band, band), (0, 0)), constant_values=1)
    # This sentinel exceeds any passage's edit count. The smallest dtype that fits all counts is the fastest.
    unreachable = 4 * band + 4
    count_dtype = np.min_scalar_type(unreachable + len(query) + band)
    distances = np.full(
        (len(query) + 1, 2 * band + 1, query.shape[1]), unreachable, count_dtype
    )
    distances[0, band] = 0
    row = distances[0].copy()
    prev_matches = distances[0] == 0
    prev2_matches = np.zeros(distances.shape[1:], bool)
    for i, words in enumerate(query):
        for step in (2**power for power in range(band.bit_length())):
            np.minimum(row[step:], row[:-step] + step, out=row[step:])
        matches = source[i : i + 2 * band + 1] == words
        follows_match = prev_matches | prev2_matches
        follows_match[1:] |= prev_matches[:-1]
        follows_match[:-1] |= prev2_matches[1:]
        # Unsigned 0 - 1 wraps around to the dtype's maximum, which masks out invalid endpoints.
        np.bitwise_or(
            row,
            (matches & follows_match).view(np.uint8) - count_dtype.type(1),
            out=distances[i + 1],
        )
        prev_matches, prev2_matches = matches, prev_matches
        prev_row = row
        row = row + (~matches).view(np.uint8)
        np.minimum(row[:-1], prev_row[1:] + 1, out=row[:-1])
    return distances


def _find_best_endpoints(
    distances: np.ndarray, thresholds: MatchThresholds
) -> list[tuple[int, list]]:
    """Return each anchor that yields a passage, with its query length, source length and edits per side of the seed.

    ``distances`` holds all left flanks followed by all right flanks. Endpoints maximize the remaining edit budget.
    Identity is relative to the longer span, so the budget is computed from the source length, then the query length.
    """
    band = distances.shape[1] // 2
    max_edit_rate = 1 - thresholds.min_identity
    endpoints = {}
    lengths = np.arange(len(distances))
    diagonals = np.arange(-band, band + 1)
    min_right = np.maximum(thresholds.min_words - thresholds.seed_words - lengths, 0)

    def combine_flanks(slack: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # The epsilon breaks ties in favour of the longer passage.
        left, right = np.split(
            slack + (max_edit_rate + _EPSILON) * lengths[:, None], 2, axis=1
        )
        totals = left + np.maximum.accumulate(right[::-1])[::-1][min_right]
        return (
            np.flatnonzero(totals.max(0) + max_edit_rate * thresholds.seed_words >= 0),
            totals,
            right,
        )

    # Each extra source word costs an edit, which bounds the bonus and prunes most anchors cheaply.
    candidates = combine_flanks(_EPSILON - thresholds.min_identity * distances.min(1))[
        0
    ]
    distances = distances.take(
        np.concatenate([candidates, candidates + distances.shape[2] // 2]), axis=2
    )
    for bonuses in (max_edit_rate * diagonals, 0 * diagonals):
        slack = np.full(distances.shape[::2], -np.inf)
        for diagonal, bonus in enumerate(bonuses):
            np.maximum(slack, bonus - distances[:, diagonal], out=slack)
        valid, totals, right = combine_flanks(slack)
        left_lengths = totals[:, valid].argmax(0)
        right_lengths = np.where(
            lengths[:, None] >= min_right[left_lengths], right[:, valid], -np.inf
        ).argmax(0)
        query_lengths = np.stack([left_lengths, right_lengths])
        columns = np.stack([valid, valid + len(candidates)])
        end_diagonals = (bonuses - distances[query_lengths, :, columns]).argmax(2)
        flanks = np.stack(
            [
                query_lengths,
                query_lengths + end_diagonals - band,
                distances[query_lengths, end_diagonals, columns],
            ]
        )
        endpoints |= zip(
            candidates[valid].tolist(), flanks.transpose(2, 0, 1).tolist(), strict=True
        )
    return sorted(endpoints.items())
