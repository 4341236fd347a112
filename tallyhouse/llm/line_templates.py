"""Drop boilerplate lines, including those that differ in a name, a date or a number.

Lines are parsed like log messages, using a fixed-depth tree (He et al., "Drain", 2017). Obviously variable tokens
are masked with wildcards. Each line is routed to a leaf by its token count and then its leading tokens. Within a
leaf, tokens are counted by position, and a token far rarer than the rest of its line is masked too. The result is
the line's template, such as ``Posted by <*> in the forum on <*>``. Unlike sequential parsing, this frequency vote
does not depend on line order or partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    expand_group_indices,
    hash_words,
    slice_batches,
    flatten_struct_lists,
    mix64,
)
from tallyhouse.llm.corpus import (
    PACKED_ROW_COLUMN,
    doc_id,
    pack_rows,
    text_key,
    unpack_rows,
    text_or_empty,
)
from tallyhouse.llm.expressions import evaluate_once, let, split_words
from tallyhouse.llm.joins import sparse_left_join
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import Scratch

WILDCARD = "<*>"

# Matches numbers, dates, IDs, addresses and URLs.
_VARIABLE_TOKEN_PATTERN = "[0-9@]|://"
# Minimum task memory cost of a line, measured in tokens.
_LINE_LOAD = 50

# For each token, ``votes`` holds the number of lines in the leaf that have it at the same position.
_VOTES_SCHEMA = "text_key string, line_no int, wording string, votes array<bigint>"


@dataclass(frozen=True)
class TemplateTree:
    """Line parsing settings, and the number of distinct texts a template must occur in to count as boilerplate.

    Voting preserves the ``leading_tokens`` and at least a ``constant_share`` fraction of the remaining tokens. A leaf
    larger than ``leaf_tokens`` is split into blocks of about that size, whose partial counts are summed; this does
    not affect the result.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    constant_share: float = 0.5
    leaf_tokens: int = 100_000


def find_recurring_templates(
    docs: DataFrame, config: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each ``template`` that :func:`drop_template_lines` would drop, with its ``n_documents``."""
    return _filter_recurring(
        _assign_line_templates(docs, config, Scratch(docs.sparkSession)),
        "template",
        config,
    )


def drop_template_lines(
    docs: DataFrame, config: TemplateTree = TemplateTree()
) -> DataFrame:
    """Remove lines matching recurring templates from ``text`` and count them in ``n_dropped_lines``, keeping all rows.

    Every occurrence is removed, so drop near-duplicate documents first. Identical texts, including duplicate rows,
    count as one document and get the same result. Lines end at ``\\n``; blank and non-matching lines are unchanged.

    Texts and lines are never truncated. Null and empty texts are unchanged, and IDs do not affect the result. Other
    columns are preserved, but an existing ``n_dropped_lines`` is overwritten. Empty input produces empty output.
    """
    with Scratch(docs.sparkSession) as scratch:
        lines = _assign_line_templates(docs, config, scratch)
        lines = scratch.save(
            lines.select(
                "text_key", "line_no", F.sha2("template", 256).alias("template_key")
            )
        )
        recurring = scratch.save(_filter_recurring(lines, "template_key", config))
        dropped_lines = lookup_join(lines, recurring, "template_key").groupBy(
            "text_key"
        )
        dropped_lines = Scratch(docs.sparkSession).save(
            dropped_lines.agg(F.collect_list("line_no").alias("dropped"))
        )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    text = F.col(PACKED_ROW_COLUMN)["text"]
    is_unchanged = F.col("dropped").isNull()
    return unpack_rows(
        sparse_left_join(
            pack_rows(docs, doc_id=doc_id(), text_key=text_key()),
            dropped_lines,
            "text_key",
        ),
        text=F.when(is_unchanged, text).otherwise(
            let(F.split(text, "\n"), join_remaining_lines)
        ),
        n_dropped_lines=F.when(is_unchanged, 0)
        .otherwise(F.size("dropped"))
        .cast("bigint"),
    )


def _filter_recurring(
    lines: DataFrame, template_column: str, config: TemplateTree
) -> DataFrame:
    doc_counts = lines.groupBy(template_column).agg(
        F.count_distinct("text_key").alias("n_documents")
    )
    return doc_counts.filter(F.col("n_documents") >= config.min_documents)


def _assign_line_templates(
    docs: DataFrame, config: TemplateTree, scratch: Scratch
) -> DataFrame:
    """Assign a ``template`` to each line of each distinct text, skipping lines with too few votes to recur often enough."""
    lines = _parse_lines(docs, config)
    n_blocks = F.ceil(
        F.sum(F.greatest("n_tokens", F.lit(_LINE_LOAD))) / config.leaf_tokens
    )
    skewed_leaves, metrics = scratch.save_measured(
        lines.groupBy("leaf").agg(n_blocks.alias("blocks")).filter("blocks > 1")
    )
    line_votes = _vote_by_leaves(
        lookup_join(lines, skewed_leaves, "leaf", "anti"), config
    )
    if metrics["rows"]:
        line_votes = line_votes.unionByName(
            _vote_by_blocks(lookup_join(lines, skewed_leaves, "leaf"), scratch)
        )

    n_leading = F.least(F.size("votes"), F.lit(config.leading_tokens))
    n_constant = n_leading + F.ceil(
        (F.size("votes") - n_leading) * config.constant_share
    ).cast("int")

    def mask_rare_token(token: Column, votes: Column) -> Column:
        return F.when(2 * votes > F.col("quorum"), token).otherwise(WILDCARD)

    return (
        line_votes.withColumn(
            "quorum", evaluate_once(F.sort_array("votes", asc=False)[n_constant - 1])
        )
        .filter(F.col("quorum") >= config.min_documents)
        .withColumn(
            "template",
            F.array_join(
                F.zip_with(F.split("wording", " "), "votes", mask_rare_token), " "
            ),
        )
    )


def _parse_lines(docs: DataFrame, config: TemplateTree) -> DataFrame:
    """Return each non-blank line's ``leaf`` and ``wording``, with whitespace normalized and variable tokens masked."""

    def mask_variable_tokens(tokens: Column) -> Column:
        """Mask variable tokens. A mostly numeric line is treated as data and left unmasked, so it only matches itself."""
        masked = F.transform(
            tokens,
            lambda token: F.when(
                token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD
            ).otherwise(token),
        )
        has_enough_constants = (
            F.size(F.array_remove(masked, WILDCARD))
            >= F.size(tokens) * config.constant_share
        )
        return F.array_join(F.when(has_enough_constants, masked).otherwise(tokens), " ")

    line, normalized = F.col("line"), F.col("wording")
    is_plain = ~(
        line.rlike(r"[0-9@\t-\r]") | line.contains("  ") | line.contains("://")
    )
    n_tokens = (
        F.octet_length(normalized)
        - F.octet_length(F.replace(normalized, F.lit(" ")))
        + 1
    )
    return (
        docs.select(text_key().alias("text_key"), text_or_empty().alias("text"))
        .select(
            "text_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .withColumn(
            "wording",
            evaluate_once(
                F.when(is_plain, F.trim(line)).otherwise(
                    let(split_words(line), mask_variable_tokens)
                )
            ),
        )
        .filter(normalized != "")
        .withColumn("n_tokens", evaluate_once(n_tokens))
        .withColumn(
            "leaf",
            F.xxhash64(
                "n_tokens", F.substring_index(normalized, " ", config.leading_tokens)
            ),
        )
        .drop("line")
    )


def _group_lines(lines: DataFrame, *keys: str | Column) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.collect_set(F.struct("text_key", "line_no", "wording")).alias("lines")
    )


def _vote_by_leaves(lines: DataFrame, config: TemplateTree) -> DataFrame:
    """Count token votes in bounded-size leaves, processing each leaf in a single task."""

    def count_leaf_tokens(leaves: pa.RecordBatch) -> np.ndarray:
        return leaves["n_tokens"].to_numpy() * leaves[
            "lines"
        ].value_lengths().to_numpy().astype(np.int64)

    def attach_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vote_counts in map(
            _TokenVoteCounts, slice_batches(batches, 2**18, count_leaf_tokens)
        ):
            yield vote_counts.lines_with(vote_counts.tallies)

    return (
        _group_lines(lines, "leaf", "n_tokens")
        .filter(F.size("lines") >= config.min_documents)
        .mapInArrow(attach_votes, _VOTES_SCHEMA)
    )


def _vote_by_blocks(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Count token votes in leaves of any size, pre-aggregating their ``blocks`` so only partial counts are summed."""

    def count_block_votes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_row_batches(batches):
            vote_counts = _TokenVoteCounts(block)
            block_ids = block["block"].to_numpy().repeat(len(vote_counts.ballots))
            yield pa.record_batch(
                {
                    "block": block_ids,
                    "ballot": vote_counts.ballots,
                    "tally": vote_counts.tallies,
                }
            )

    def attach_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_row_batches(batches):
            yield _TokenVoteCounts(block).lines_with(
                block["totals"].flatten().to_numpy()
            )

    salted_key = F.xxhash64(
        "leaf", F.pmod(F.xxhash64("text_key", "line_no"), F.col("blocks"))
    )
    blocks = scratch.save(_group_lines(lines, "leaf", salted_key.alias("block")))
    partial_counts = scratch.save(
        blocks.mapInArrow(
            count_block_votes, "block bigint, ballot bigint, tally bigint"
        )
    )
    totals = partial_counts.groupBy("ballot").agg(F.sum("tally").alias("total"))
    ordered_totals = F.sort_array(F.collect_list(F.struct("ballot", "total")))["total"]
    totals_by_block = (
        lookup_join(partial_counts, totals, "ballot")
        .groupBy("block")
        .agg(ordered_totals.alias("totals"))
    )
    return blocks.join(totals_by_block, "block").mapInArrow(attach_votes, _VOTES_SCHEMA)


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


class _TokenVoteCounts:
    """Sorted (leaf, position, token) hashes (``ballots``) and their counts (``tallies``) for groups of lines."""

    def __init__(self, groups: pa.RecordBatch) -> None:
        self._lines, line_offsets = flatten_struct_lists(groups["lines"])
        tokens = hash_words(self._lines["wording"], ignore_case=False)
        line_indices, positions = expand_group_indices(np.diff(tokens.bounds))
        leaves = groups["leaf"].to_numpy().repeat(np.diff(line_offsets))[line_indices]
        token_keys = (tokens.hashes + mix64((leaves + positions).view(np.uint64))).view(
            np.int64
        )
        self.ballots, self._choices, self.tallies = np.unique(
            token_keys, return_inverse=True, return_counts=True
        )
        self._bounds = tokens.bounds

    def lines_with(self, totals: np.ndarray) -> pa.RecordBatch:
        """Return the lines with a ``votes`` column, given the total count for each key in ``ballots``."""
        return self._lines.append_column(
            "votes", pa.ListArray.from_arrays(self._bounds, totals[self._choices])
        )
