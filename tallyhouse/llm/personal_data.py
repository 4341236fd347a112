"""Detect personal data (PII) by bootstrapping from seed identifiers that match strict formats.

The seeds and all other identifier-like strings are the instances in a bipartite graph, and their surrounding words
are the patterns. Scores propagate in both directions: a pattern is trusted for a kind if it mostly matches instances
of that kind, and an instance is accepted if trusted patterns match it, making it evidence for further patterns. For
example, ``call me on _`` is learned from international phone numbers and then finds local ones (Agichtein and
Gravano, "Snowball", 2000).

The texts are scanned once. Every later step is an aggregation or a salted join over the mentions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import identifiers
from tallyhouse.llm.batches import slice_batches
from tallyhouse.llm.corpus import select_id_and_text
from tallyhouse.llm.joins import sparse_left_join
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import Scratch

# Permissive format checks that a discovered identifier must pass for its kind.
_LOOSE_PATTERNS = {
    "email": r"(@|\[at\]|\(at\))\w",
    "ip": r"^([0-9a-fx*]*+[.:]){3}",
    "card": r"^([^0-9x*]*+[0-9x*]){12}",
    "phone": r"^(?!\d{4}-\d\d-\d\d$)(\D*+\d){7}",
}

_MENTIONS_TYPE = "array<struct<start:int,end:int,kind:string,instance:string,patterns:array<string>>>"
_MENTION_TYPES = (
    pa.int32(),
    pa.int32(),
    pa.string(),
    pa.string(),
    pa.list_(pa.string()),
)
_MENTIONS = pa.list_(
    pa.struct(zip(identifiers.Mention._fields, _MENTION_TYPES, strict=True))
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting patterns and instances during bootstrapping.

    A pattern needs at least ``min_support`` distinct known instances of one kind and a score of ``min_confidence``.
    Instances of other kinds count against it at full weight, and unlabelled ones at ``unknown_weight``.
    """

    iterations: int = 3
    min_support: int = 5
    min_confidence: float = 0.7
    unknown_weight: float = 0.25

    def __post_init__(self) -> None:
        if self.iterations < 1:
            raise ValueError("bootstrapping takes at least one iteration")


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``start``, ``end``, ``kind``, ``seed``, ``confidence``) for each input row.

    Offsets are in code points. Seeds are email addresses, IPv4 addresses, card numbers that pass the Luhn check and
    international phone numbers. Other strings are reported only where they match a trusted pattern.

    Texts are searched without truncation, and null or empty texts have no spans. Null ids and duplicate rows are
    preserved; duplicate mentions add no evidence. Ties between kinds resolve to the last in alphabetical order.
    Other columns are ignored, and empty input gives empty output.
    """
    result_scratch = Scratch(docs.sparkSession)
    scanned_df = select_id_and_text(docs).mapInArrow(
        _extract_mentions, f"doc_id bigint, mentions {_MENTIONS_TYPE}"
    )
    scanned_df = result_scratch.save(
        scanned_df.withColumn("row", F.monotonically_increasing_id())
    )
    mentions_df = scanned_df.select("row", F.inline("mentions")).withColumn(
        "pattern", F.explode("patterns")
    )
    with Scratch(docs.sparkSession) as scratch:
        edges_df = scratch.save(
            mentions_df.groupBy("pattern", "instance").agg(
                F.max("kind").alias("seed_kind")
            )
        )
        patterns_df = _bootstrap_patterns(edges_df, config, scratch)
        unlabelled_df = mentions_df.filter("kind IS NULL").select(
            "row", "start", "end", "instance", "pattern"
        )
        span = F.struct(
            "start", "end", "kind", F.lit(False).alias("seed"), "confidence"
        )
        accepted_df = _score_candidates(
            unlabelled_df, patterns_df, "row", "start", "end"
        )
        discovered_df = result_scratch.save(
            accepted_df.groupBy("row").agg(F.collect_list(span).alias("discovered"))
        )
    seed_spans = F.expr(
        "transform(filter(mentions, m -> m.kind IS NOT NULL),"
        " m -> named_struct('start', m.start, 'end', m.end, 'kind', m.kind, 'seed', true, 'confidence', 1D))"
    )
    spans = F.sort_array(F.concat(seed_spans, F.coalesce("discovered", F.array())))
    return sparse_left_join(scanned_df, discovered_df, "row").select(
        "doc_id", spans.alias("spans")
    )


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        mentions = pa.array(
            [identifiers.find_mentions(text) for text in batch["text"].to_pylist()],
            _MENTIONS,
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "mentions": mentions})


def _bootstrap_patterns(
    edges_df: DataFrame, config: BootstrapConfig, scratch: Scratch
) -> DataFrame:
    """Learn trusted patterns until the iteration limit is reached or the accepted instance count stops changing."""
    seeds_df = edges_df.filter("seed_kind IS NOT NULL").selectExpr(
        "pattern", "seed_kind AS kind", "1D AS confidence"
    )
    unlabelled_df = edges_df.filter("seed_kind IS NULL").select("pattern", "instance")

    def learn_patterns(non_seed_df: DataFrame) -> DataFrame:
        return scratch.save(
            _select_trusted_patterns(
                seeds_df.unionByName(non_seed_df, allowMissingColumns=True), config
            )
        )

    patterns_df = learn_patterns(unlabelled_df)
    n_accepted = 0
    for _ in range(config.iterations - 1):
        instances_df, metrics = scratch.save_measured(
            _score_candidates(unlabelled_df, patterns_df, "instance")
        )
        if metrics["rows"] == n_accepted:
            break
        patterns_df = learn_patterns(
            lookup_join(unlabelled_df, instances_df, "instance", "left")
        )
        n_accepted = metrics["rows"]
    return patterns_df


def _select_trusted_patterns(edges_df: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Keep patterns with enough support and confidence. One negative pseudocount smooths rare patterns' scores."""
    weight = F.sum(F.coalesce("confidence", F.lit(config.unknown_weight)))
    # Each pattern's window partition has at most one row per kind, plus one for unlabelled instances.
    pattern_stats_df = edges_df.groupBy("pattern", "kind").agg(
        weight.alias("weight"), F.count("*").alias("support")
    )
    confidence = F.col("weight") / (
        F.sum("weight").over(Window.partitionBy("pattern")) + 1
    )
    return (
        pattern_stats_df.withColumn("confidence", F.round(confidence, 6))
        .filter(F.col("kind").isNotNull() & (F.col("support") >= config.min_support))
        .filter(F.col("confidence") >= config.min_confidence)
        .select("pattern", "kind", "confidence")
    )


def _score_candidates(
    occurrences_df: DataFrame, patterns_df: DataFrame, *group_keys: str
) -> DataFrame:
    """Return each key's most likely ``kind`` and its ``confidence``, the noisy-OR of its patterns' confidences."""
    matches_format = F.lit(False)
    for kind, regex in _LOOSE_PATTERNS.items():
        matches_format |= (F.col("kind") == kind) & F.col("instance").rlike(regex)
    confidence = F.round(1 - F.product(1 - F.col("confidence")), 6)
    return (
        lookup_join(occurrences_df, patterns_df, "pattern")
        .filter(matches_format)
        .groupBy(*group_keys, "kind")
        .agg(confidence.alias("confidence"))
        .groupBy(*group_keys)
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .select(*group_keys, "best.kind", "best.confidence")
    )
