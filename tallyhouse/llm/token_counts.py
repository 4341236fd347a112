"""Count tokens with a unigram model, deduplicating words before segmentation.

Each task builds a trie from the distinct pre-tokens of many documents. The best segmentation of a prefix doesn't
depend on what follows, so the forward (Viterbi) score is computed once per trie node, one level at a time, and a
pre-token's count is read at its terminal node. There is no shuffle, so frequent words can't cause skew.
"""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import counts_to_offsets, flatten_text_bytes, slice_batches
from tallyhouse.llm.corpus import select_id_and_text

# Pre-tokens over this many bytes are segmented individually, as sparse trie levels are slow. Counts are unaffected.
_TRIE_DEPTH = 512
# Bytes of text processed per trie.
_SLICE_BYTES = 8 * 2**20
# Byte fallback tokens score this much below the rarest piece, so they are used only where no piece matches.
_FALLBACK_PENALTY = 10.0
_SPACE, _NEWLINE = b" \n"


class _Trie(NamedTuple):
    """A trie of byte strings, with nodes numbered in level order from the root at 0.

    ``edges`` holds ``256 * parent + byte`` for every node and is sorted. ``levels`` holds the offsets of the levels
    below the root, and ``terminals`` the node at which each string ends.
    """

    edges: np.ndarray
    levels: list[int]
    terminals: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Self:
        data, bounds = flatten_text_bytes(strings)
        lengths = np.diff(bounds)
        edges = [np.array([-1])]
        levels = [1]
        nodes = np.zeros(len(strings), np.int64)
        active = np.arange(len(strings))
        for depth in range(lengths.max(initial=0)):
            active = active[lengths[active] > depth]
            level_edges, inverse = np.unique(
                256 * nodes[active] + data[bounds[active] + depth], return_inverse=True
            )
            nodes[active] = levels[-1] + inverse
            edges.append(level_edges)
            levels.append(levels[-1] + len(level_edges))
        return cls(np.concatenate(edges), levels, nodes)

    def children(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child for each node and byte pair, or 0 if there is none."""
        edge_keys = 256 * nodes + next_bytes
        indices = np.searchsorted(self.edges, edge_keys, side="right") - 1
        return np.where(self.edges[indices] == edge_keys, indices, 0)


class UnigramVocabulary:
    """Subword pieces with their log probabilities. Out-of-vocabulary text falls back to one token per UTF-8 byte."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        fallback_score = min(scores.values(), default=0.0) - _FALLBACK_PENALTY
        pieces = {bytes([byte]): fallback_score for byte in range(256)}
        pieces |= {piece.encode()[::-1]: score for piece, score in scores.items()}
        # Store pieces reversed, so that walking from a node toward the root finds all pieces ending at that node.
        self._endings = _Trie.of(pa.array(pieces.keys(), pa.binary()))
        self._scores = np.full(len(self._endings.edges), -np.inf)
        self._scores[self._endings.terminals] = list(pieces.values())
        self._ending_scores = {
            piece[:length]: -np.inf
            for piece in pieces
            for length in range(1, len(piece))
        } | pieces

    def count_tokens(self, pretokens: pa.Array) -> np.ndarray:
        """Return the number of pieces in the most likely segmentation of each pre-token."""
        is_long = pc.binary_length(pretokens).to_numpy() > _TRIE_DEPTH
        long_pretokens = pretokens.filter(is_long).cast(pa.large_binary())
        counts = np.zeros(len(pretokens), np.int64)
        counts[~is_long] = self._count_in_trie(pretokens.filter(~is_long))
        counts[is_long] = [
            self._count_alone(pretoken) for pretoken in long_pretokens.to_pylist()
        ]
        return counts

    def _count_alone(self, pretoken: bytes) -> int:
        """Count one pre-token's pieces with a Viterbi pass whose history is bounded by the longest piece."""
        reversed_bytes = pretoken[::-1]
        history = deque([(0.0, 0)], len(self._endings.levels))
        for start in reversed(range(len(reversed_bytes))):
            best = (-np.inf, 0)
            for end, (forward_score, count) in enumerate(history, start + 1):
                if (
                    score := self._ending_scores.get(reversed_bytes[start:end])
                ) is None:
                    break
                if forward_score + score >= best[0]:
                    best = (forward_score + score, count + 1)
            history.appendleft(best)
        return history[0][1]

    def _count_in_trie(self, pretokens: pa.Array) -> np.ndarray:
        trie = _Trie.of(pretokens)
        forward_scores = np.full(len(trie.edges), -np.inf)
        forward_scores[0] = 0.0
        counts = np.zeros(len(trie.edges), np.int64)
        for start, end in pairwise(trie.levels):
            nodes = ancestors = np.arange(start, end)
            suffixes = np.zeros_like(nodes)
            while len(nodes):
                ancestors, last_bytes = np.divmod(trie.edges[ancestors], 256)
                suffixes = self._endings.children(suffixes, last_bytes)
                candidates = forward_scores[ancestors] + self._scores[suffixes]
                better = (suffixes > 0) & (candidates >= forward_scores[nodes])
                forward_scores[nodes[better]], counts[nodes[better]] = (
                    candidates[better],
                    counts[ancestors[better]] + 1,
                )
                active = (suffixes > 0) & (ancestors > 0)
                nodes = nodes[active]
                ancestors = ancestors[active]
                suffixes = suffixes[active]
        return counts[trie.terminals]


def load_sentencepiece_scores(model_file: str) -> dict[str, float]:
    """Load a SentencePiece model's pieces and log probabilities, replacing the whitespace marker with a space.

    Unigram models provide log probabilities. BPE models only rank their pieces, so probabilities are estimated with
    Zipf's law; the resulting counts only approximate those of the original tokenizer.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_token_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if (scores == scores.round()).all():
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    return {
        model.id_to_piece(piece_id).replace("▁", " "): float(score)
        for piece_id, score in zip(ids, scores, strict=True)
    }


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens`` and ``n_tokens`` for each input row.

    A space is prepended to each text. A pre-token is a line break, or a word with its leading spaces. Ties between
    segmentations go to the one with the longer last piece. Texts are never truncated, and null or empty texts have
    zero counts. Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty
    output.
    """

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            pretokens, bounds = _pretokenize(batch["text"])
            encoded = pretokens.dictionary_encode()
            token_offsets = counts_to_offsets(
                vocabulary.count_tokens(encoded.dictionary)[encoded.indices.to_numpy()]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pretokens": np.diff(bounds),
                    "n_tokens": np.diff(token_offsets[bounds]),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        count_partition_tokens, "doc_id bigint, n_pretokens bigint, n_tokens bigint"
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all pre-tokens, and each text's offsets into it."""
    data, bounds = flatten_text_bytes(texts)
    is_non_empty = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][is_non_empty], _SPACE)
    bounds = bounds + counts_to_offsets(is_non_empty)
    is_space = data == _SPACE
    is_newline = data == _NEWLINE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (is_space[1:] & ~is_space[:-1]) | is_newline[1:] | is_newline[:-1]
    )
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    pretokens = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )
    return pretokens, np.searchsorted(offsets, bounds)
