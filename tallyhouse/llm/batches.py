"""Vectorised NumPy helpers for text batches, used by the operators that run inside ``mapInArrow``."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd 64-bit multiplier derived from the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The hashed words of a batch of texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are UTF-8 byte offsets relative to the text containing the word.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_size: int = 2**20,
    sizes: Callable[[pa.RecordBatch], np.ndarray] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of roughly ``target_size`` to bound a task's memory use.

    Without ``sizes``, a row's size is the byte length of its ``text``, with a minimum of 1 KiB.
    """
    for batch in batches:
        row_sizes = (
            sizes(batch)
            if sizes
            else np.maximum(pc.binary_length(batch["text"]).to_numpy(), 1024)
        )
        slice_starts = np.flatnonzero(
            np.diff(np.cumsum(row_sizes) // target_size, prepend=-1)
        ).tolist()
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets delimiting each text."""
    _, offsets_buffer, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_struct_lists(
    struct_lists: pa.ListArray,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Flatten lists of structs into one record batch and return it with the offsets delimiting each list."""
    return pa.RecordBatch.from_struct_array(struct_lists.flatten()), counts_to_offsets(
        struct_lists.value_lengths().to_numpy()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the last group's end offset."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers into pseudorandom values using the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(texts: pa.Array, ignore_case: bool = True) -> Words:
    """Split on ASCII whitespace and hash each word to 64 bits. Case folding applies only to A-Z."""
    data, text_offsets = flatten_text_bytes(texts)
    translation_table = (
        _WHITESPACE_TO_SPACE.lower() if ignore_case else _WHITESPACE_TO_SPACE
    )
    padded = (
        b" "
        + np.insert(data, text_offsets[1:], _SPACE)
        .tobytes()
        .translate(translation_table)
        + b" " * 8
    )
    text_offsets = text_offsets + np.arange(1, len(text_offsets) + 1)
    is_space = np.frombuffer(padded, np.uint8) == _SPACE
    word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    word_offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(word_offsets))
    return Words(
        _hash_ranges(padded, starts, ends),
        starts - text_starts,
        ends - text_starts,
        word_offsets,
    )


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the offsets delimiting each text.

    A non-empty text with fewer than ``width`` words produces a single shingle of all its words.
    """
    word_counts = np.diff(words.bounds)
    # Zero-pad between texts so a short text's shingle doesn't include words from the next text.
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width - 1), 0)
    rolling_hashes = np.zeros(len(padded) - (width - 1), np.uint64)
    for offset in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - (width - 1), np.minimum(word_counts, 1))
    text_indices, positions = expand_group_indices(shingle_counts)
    return mix64(
        rolling_hashes[
            counts_to_offsets(word_counts + width - 1)[text_indices] + positions
        ]
    ), counts_to_offsets(shingle_counts)


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte blocks. ``data`` must extend at least seven bytes past the last range."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    multi_block_indices = np.flatnonzero(lengths > 8)
    range_indices, block_indices = expand_group_indices(
        (lengths[multi_block_indices] - 1) // 8
    )
    range_indices = multi_block_indices[range_indices]
    byte_offsets = 8 * (block_indices + 1)
    remaining_blocks = (
        blocks[starts[range_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - byte_offsets, 8)]
    )
    np.add.at(
        hashes,
        range_indices,
        mix64(remaining_blocks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
    )
    return hashes
