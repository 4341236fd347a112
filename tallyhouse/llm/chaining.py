"""Chain and align seed matches between two texts to find shared passages. Positions are word offsets."""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from operator import ne
from typing import NamedTuple

# Penalty per word skipped in either text. Each matched word adds one to a chain's score.
GAP_COST = 0.1
# A chain is split into separate passages at any gap whose edit distance exceeds this.
MAX_GAP_EDITS = 20

# An extension scores one per word minus _EDIT_COST per edit, and stops once it is over _X_DROP below its best score.
_EDIT_COST = 5
_X_DROP = 24


class Match(NamedTuple):
    """A matching span of ``length`` words at ``start`` in a text and at ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        """The exclusive end offset in the text."""
        return self.start + self.length

    @property
    def source_end(self) -> int:
        """The exclusive end offset in the source."""
        return self.source_start + self.length


class Passage(NamedTuple):
    """Two aligned spans that differ by ``edits`` word insertions, deletions and substitutions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        """The fraction of the longer span that needs no edits."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class _MaxFenwickTree:
    """A Fenwick tree with O(log n) updates and prefix maximum queries."""

    def __init__(self, size: int, min_value: tuple[float, int]) -> None:
        self._nodes = [min_value] * (size + 1)

    def offer(self, index: int, value: tuple[float, int]) -> None:
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], value)
            index += index & -index

    def up_to(self, index: int) -> tuple[float, int]:
        best = self._nodes[0]
        while index:
            best = max(best, self._nodes[index])
            index &= index - 1
        return best


def find_collinear_chains(matches: Sequence[Match]) -> Iterator[list[int]]:
    """Partition matches, sorted by start, into chains that are ordered in both texts. Yields the best chain first.

    The gap cost separates into one term for each adjacent match. The best predecessor is therefore a maximum over
    the matches that have ended both in the text (tracked by a sweep line) and in the source (queried from a Fenwick
    tree). See Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison", 2005.
    """
    source_ends = sorted({match.source_end for match in matches})
    predecessor_tree = _MaxFenwickTree(len(source_ends), (-math.inf, -1))
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    scores, predecessors = [], []
    for match in matches:
        while (candidate := matches[pending[-1]]).end <= match.start:
            index = pending.pop()
            value = scores[index] + GAP_COST * (candidate.end + candidate.source_end)
            predecessor_tree.offer(
                bisect_right(source_ends, candidate.source_end), (value, index)
            )
        value, index = predecessor_tree.up_to(
            bisect_right(source_ends, match.source_start)
        )
        gain = value - GAP_COST * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)

    visited = {-1}
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(index)
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    words: list,
    source_words: list,
    chain: Sequence[Match],
    max_extension: int,
    min_identity: float,
) -> Iterator[Passage]:
    """Align the gaps in a chain and extend each end by up to ``max_extension`` words.

    A segment below ``min_identity`` is split at its highest-cost gap, so high-identity passages in it aren't missed.
    """
    substitutions = [
        sum(
            map(ne, words[m.start : m.end], source_words[m.source_start : m.source_end])
        )
        for m in chain
    ]
    gap_edits = [
        _bounded_edit_distance(
            words[a.end : b.start], source_words[a.source_end : b.source_start]
        )
        for a, b in pairwise(chain)
    ]
    segments = list(
        pairwise(
            [
                0,
                *(
                    gap + 1
                    for gap, edits in enumerate(gap_edits)
                    if edits > MAX_GAP_EDITS
                ),
                len(chain),
            ]
        )
    )
    while segments:
        low, high = segments.pop()
        first, last = chain[low], chain[high - 1]
        left = _extend_alignment(
            _reversed_words_before(words, first.start, max_extension),
            _reversed_words_before(source_words, first.source_start, max_extension),
        )
        right = _extend_alignment(
            words[last.end : last.end + max_extension],
            source_words[last.source_end : last.source_end + max_extension],
        )
        passage = Passage(
            first.start - left.end,
            last.end + right.end,
            first.source_start - left.source_end,
            last.source_end + right.source_end,
            left.edits
            + sum(substitutions[low:high])
            + sum(gap_edits[low : high - 1])
            + right.edits,
        )
        if passage.identity >= min_identity:
            yield passage
        elif high - low > 1:
            split_index = (
                max(
                    range(low, high - 1),
                    key=lambda gap: (gap_edits[gap], -abs(2 * gap - low - high)),
                )
                + 1
            )
            segments += [(low, split_index), (split_index, high)]


def _reversed_words_before(words: list, position: int, count: int) -> list:
    return words[max(position - count, 0) : position][::-1]


def _wavefronts(a: list, b: list) -> Iterator[list[tuple[int, int]]]:
    """Yield the furthest-reaching prefix lengths on each diagonal for 0, 1, 2, ... edits (Ukkonen, 1985)."""
    furthest = {0: 0}
    a_length = len(a)
    b_length = len(b)
    while True:
        wavefront = []
        for diagonal, i in furthest.items():
            j = i + diagonal
            while i < a_length and j < b_length and a[i] == b[j]:
                i, j = i + 1, j + 1
            wavefront.append((i, j))
        yield wavefront
        furthest = {j - i: i + (i < a_length and j < b_length) for i, j in wavefront}
        for i, j in wavefront:
            if i < a_length and i >= furthest.get(j - i - 1, 0):
                furthest[j - i - 1] = i + 1
            if j < b_length and i > furthest.get(j - i + 1, -1):
                furthest[j - i + 1] = i


def _bounded_edit_distance(a: list, b: list) -> int:
    """Return the edit distance, capped at ``MAX_GAP_EDITS + 1``."""
    wavefronts = enumerate(islice(_wavefronts(a, b), MAX_GAP_EDITS + 1))
    return next(
        (edits for edits, wavefront in wavefronts if (len(a), len(b)) in wavefront),
        MAX_GAP_EDITS + 1,
    )


def _extend_alignment(a: list, b: list) -> Passage:
    """Return the best-scoring alignment of a prefix of ``a`` with a prefix of ``b``, using X-drop extension."""
    best_score = 0
    best_alignment = Passage(0, 0, 0, 0, 0)
    for edits, wavefront in enumerate(_wavefronts(a, b)):
        i, j = max(wavefront, key=min)
        score = min(i, j) - _EDIT_COST * edits
        if score > best_score:
            best_score = score
            best_alignment = Passage(0, i, 0, j, edits)
        elif (
            score < best_score - _X_DROP
            or min(len(a), len(b)) - _EDIT_COST * edits <= best_score
        ):
            break
        # Edits can only improve the score if one of them is followed by at least _EDIT_COST matching words.
        if not edits and set(_iter_ngrams(a[i:], _EDIT_COST)).isdisjoint(
            _iter_ngrams(b[j:], _EDIT_COST)
        ):
            break
    return best_alignment


def _iter_ngrams(words: list, width: int) -> Iterator[tuple]:
    return zip(*(words[offset:] for offset in range(width)), strict=False)
