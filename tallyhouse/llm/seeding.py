"""Word k-mers (shingles) used as seeds for matching texts that share a passage."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import GOLDEN_GAMMA, Words, expand_group_indices, mix64

# ``place`` is the index of the seed's first word. ``low`` and ``high`` are the UTF-8 byte offsets of its excerpt.
SEEDS_TYPE = pa.list_(
    pa.struct(
        {"seed": pa.int64(), **dict.fromkeys(("place", "low", "high"), pa.int32())}
    )
)
# The k-mer arrays are about 20 times the size of the text. This slice size keeps them in the CPU cache.
SLICE_BYTES = 2**18


@dataclass(frozen=True)
class Kmers:
    """Ordered k-mers of ``width`` words, each with its hash, its text's row index and its position in that text."""

    words: Words
    width: int
    hashes: np.ndarray
    rows: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, words: Words, width: int) -> Self:
        """Build all k-mers. Texts with fewer than ``width`` words produce none."""
        hashes = words.hashes[: max(len(words.hashes) - width + 1, 0)].copy()
        for offset in range(1, width):
            hashes *= GOLDEN_GAMMA
            hashes += words.hashes[offset : offset + len(hashes)]
        rows, positions = expand_group_indices(
            np.maximum(np.diff(words.bounds) - width + 1, 0)
        )
        return cls(
            words,
            width,
            mix64(hashes.take(words.bounds.take(rows) + positions)),
            rows,
            positions,
        )

    @property
    def first_words(self) -> np.ndarray:
        """Index of each k-mer's first word in the flattened words of all texts."""
        return self.words.bounds[self.rows] + self.places

    def only(self, selector: np.ndarray) -> Self:
        """Select k-mers by boolean mask or ascending indices."""
        return type(self)(
            self.words,
            self.width,
            self.hashes[selector],
            self.rows[selector],
            self.places[selector],
        )

    def missing_from(self, other: Self) -> Self:
        """Return the k-mers that do not occur in the same row of ``other``."""
        keys, other_keys = (
            kmers.hashes + kmers.rows.view(np.uint64) for kmers in (self, other)
        )
        other_keys = np.append(np.sort(other_keys), np.uint64(0))
        return self.only(other_keys[np.searchsorted(other_keys[:-1], keys)] != keys)

    def minimizers(self, window: int) -> Self:
        """Select the k-mer with the lowest hash from each ``window`` of consecutive k-mers within a text."""
        minima = self.hashes << np.uint64(32) | np.arange(
            len(self.hashes), dtype=np.uint64
        )
        covered = 1
        while covered < window:
            step = min(covered, window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        is_minimizer = np.zeros(len(self.hashes), bool)
        is_minimizer[
            minima[self.rows[: len(minima)] == self.rows[window - 1 :]].astype(
                np.uint32
            )
        ] = True
        indices = np.flatnonzero(is_minimizer)
        # In repetitive text the same k-mer repeatedly ties for the minimum; one occurrence per window is enough.
        is_repeat = np.zeros(len(indices), bool)
        is_repeat[1:] = (np.diff(self.hashes[indices]) == 0) & (
            np.diff(indices) <= self.places[indices[1:]] % window
        )
        return self.only(indices[~is_repeat])

    def as_seeds(self, margin: int = 0) -> pa.ListArray:
        """Return one ``SEEDS_TYPE`` list per text, with excerpts extended by ``margin`` words on each side."""
        words, first_words = self.words, self.first_words
        starts = words.starts[np.maximum(first_words - margin, words.bounds[self.rows])]
        ends = words.ends[
            np.minimum(first_words + self.width + margin, words.bounds[self.rows + 1])
            - 1
        ]
        fields = [
            self.hashes.view(np.int64),
            *(values.astype(np.int32) for values in (self.places, starts, ends)),
        ]
        seeds = pa.StructArray.from_arrays(fields, fields=list(SEEDS_TYPE.value_type))
        return pa.ListArray.from_arrays(
            np.searchsorted(self.rows, np.arange(len(words.bounds))), seeds
        )
