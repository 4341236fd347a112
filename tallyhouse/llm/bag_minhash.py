"""BagMinHash signatures and exact overlaps of bags of word shingles (Ertl, "BagMinHash", 2018).

A bag weights each shingle by its frequency in the text. Each weight level runs one Poisson process per shingle,
whose points are assigned to random slots. Each signature slot holds the earliest point from the levels up to the
shingle's weight. The probability that two bags agree in a slot then equals their weighted Jaccard similarity.

The levels form a hierarchy. One process covers each of the ranges 1, 2, 3 to 4, 5 to 8 and so on, and random bits
bisect the range to assign each point to a level. A process stops once it can't lower any slot's minimum, so the
cost is logarithmic in the weights, and a long text needs about one point per shingle.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import (
    GOLDEN_GAMMA,
    expand_group_indices,
    hash_shingles,
    hash_words,
    mix64,
)

# Number of bisections per point. Weights up to 131,072 are exact, and larger ones are discretised.
_DEPTH = 16


class ShingleBags(NamedTuple):
    """Each text's distinct shingles as ``elements`` with ``weights``, and its total weight in ``sizes``."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def occurrences(self) -> np.ndarray:
        """Expand the bags into sets, concatenated in text order, with a distinct element per shingle occurrence."""
        element_indices, occurrence_indices = expand_group_indices(self.weights)
        return (
            self.elements[element_indices]
            + occurrence_indices.view(np.uint64) * GOLDEN_GAMMA
        )


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Build a bag (multiset) of ``width``-word shingles for each text."""
    hashes, offsets = hash_shingles(hash_words(texts), width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(run_starts, offsets))
    )
    return ShingleBags(
        text_indices, hashes[run_starts[:-1]], np.diff(run_starts), np.diff(offsets)
    )


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute one signature row of 16-bit values per bag. Each signature is independent of the other bags."""
    min_times = np.full((len(bags.sizes), num_slots), np.inf)
    element_indices, range_indices = expand_group_indices(
        np.frexp(bags.weights - 1)[1] + 1
    )
    lower_bounds = (1 << range_indices) >> 1
    rates = np.maximum(lower_bounds, 1)
    thresholds = (bags.weights[element_indices] - lower_bounds) / rates * 2**_DEPTH
    seeds, text_indices = (
        bags.elements[element_indices]
        ^ (range_indices.view(np.uint64) << np.uint64(56)),
        bags.owners[element_indices],
    )
    last_times, num_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        # Every process draws points in the same chunk sizes, so floating-point rounding is identical across bags.
        point_indices = np.arange(
            num_drawn, num_drawn := num_drawn + max(1, num_drawn // 2), dtype=np.uint64
        )
        random_bits = mix64(point_indices[:, None] * GOLDEN_GAMMA + seeds).view(
            np.int64
        )
        arrival_times = (
            last_times
            - np.log(((random_bits & 0xFFFFFFFF) + 0.5) / 2**32).cumsum(axis=0) / rates
        )
        slot_indices = text_indices * num_slots + (
            ((random_bits >> 32) & 0xFFFF) * num_slots >> 16
        )
        within_weight = (random_bits >> 48) & (2**_DEPTH - 1) < thresholds
        np.minimum.at(
            min_times.reshape(-1),
            slot_indices.ravel(),
            np.where(within_weight, arrival_times, np.inf).ravel(),
        )
        active_indices = np.flatnonzero(
            arrival_times[-1] < min_times.max(axis=1)[text_indices]
        )
        seeds, text_indices, rates, thresholds, last_times = (
            values[active_indices]
            for values in (seeds, text_indices, rates, thresholds, arrival_times[-1])
        )
    return mix64(min_times.astype(np.float32).view(np.uint32).astype(np.uint64)).astype(
        np.uint16
    )
