"""Filter low-quality documents with interpretable rules learned from labels.

Two base rules apply first: a text needs at least 20 words, and at most 30% of them may fall in repeated windows. A
decision list classifies the rest. Inference is a single projection of built-in expressions: no shuffle or Python UDFs.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    doc_id,
    select_id_and_text,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from tallyhouse.llm.decision_lists import Rule, first_matching_rule, learn_rules
from tallyhouse.llm.expressions import evaluate_once, array_literal
from tallyhouse.llm.text_statistics import (
    extract_stems,
    extract_terms,
    text_counts,
    text_statistics,
)
from tallyhouse.storage.scratch import Scratch

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Additive smoothing: a non-toxic pseudocount added to every term so that rare terms don't appear predictive.
_MAX_BENIGN_OCCURRENCES = 2
_TERMS_PER_EXAMPLE = 4
_MAX_FLAGGED_TERMS = 2000


@dataclass(frozen=True)
class QualityModel:
    """Ordered rejection ``rules``, with the terms and weights used for ``n_flagged_terms`` and ``stem_score``."""

    rules: tuple[Rule, ...] = ()
    flagged_terms: tuple[str, ...] = ()
    stem_weights: tuple[tuple[str, float], ...] = ()


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> QualityModel:
    """Learn rules for ``low_quality`` and ``toxic`` texts from ``labels`` (``doc_id``, ``quality``, ``toxic``).

    Samples at most ``max_examples`` labelled documents by id hash and collects only their statistics to the driver.
    Labels are 0 or 1. Null labels, conflicting labels and null ids are ignored, and identical texts are
    deduplicated. Without usable labels the model has no rules.
    """
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.save(_select_training_examples(docs, labels, max_examples))
        flagged_terms = _learn_flagged_terms(examples)
        stem_weights = _learn_stem_weights(examples)
        counts = F.col("counts")
        statistics = text_statistics(counts)
        rows = (
            examples.withColumn(
                "counts",
                evaluate_once(text_counts(F.col("text"), flagged_terms, stem_weights)),
            )
            .filter(_base_rejection_reason(counts).isNull())
            .select(F.xxhash64("text"), "low_quality", "toxic", *statistics.values())
            .collect()
        )
    matrix = np.array([row[1:] for row in sorted(rows, key=lambda row: row[0])], float)
    low_quality, toxic, *features = matrix.reshape(len(rows), 2 + len(statistics)).T
    rules = learn_rules(
        dict(zip(statistics, features, strict=True)),
        {"low_quality": low_quality, "toxic": toxic},
    )
    return QualityModel(tuple(rules), flagged_terms, stem_weights)


def evaluate_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, :func:`text_counts`, ``base_failed``, ``kept``, ``reason`` and ``rule`` for each input row.

    ``reason`` is null for accepted texts, and ``rule`` describes the learned rule that rejected a text. Texts are
    never truncated; null or empty texts have no words and are ``too_short``. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input gives empty output.
    """
    counts_df = docs.select(
        doc_id().alias("doc_id"), _text_counts_column(model).alias("counts")
    )
    result_columns = _build_result_columns(F.col("counts"), model)
    return counts_df.select(
        "doc_id",
        "counts.*",
        *(column.alias(name) for name, column in result_columns.items()),
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    packed_df = pack_rows(docs, counts=_text_counts_column(model))
    return unpack_rows(
        packed_df.filter(_build_result_columns(F.col("counts"), model)["kept"])
    )


def _text_counts_column(model: QualityModel) -> Column:
    return evaluate_once(
        text_counts(text_or_empty(), model.flagged_terms, model.stem_weights)
    )


def _build_result_columns(counts: Column, model: QualityModel) -> dict[str, Column]:
    base_reason = _base_rejection_reason(counts)
    rule_match = first_matching_rule(model.rules, text_statistics(counts))
    reason = F.coalesce(base_reason, rule_match["outcome"])
    return {
        "base_failed": base_reason.isNotNull(),
        "kept": reason.isNull(),
        "reason": reason,
        "rule": F.when(base_reason.isNull(), rule_match["rule"]),
    }


def _base_rejection_reason(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return F.when(counts["n_words"] < MIN_WORDS, "too_short").when(
        is_repetitive, "repetitive"
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample rows of ``text``, ``low_quality`` and ``toxic``. ``max_examples`` caps the result and the broadcast."""
    label_cols = ("low_quality", "toxic")
    consensus_labels = [
        F.when(F.min(name) == F.max(name), F.min(name)).alias(name)
        for name in label_cols
    ]
    texts = select_id_and_text(docs)
    sample = (
        labels.select(
            doc_id().alias("doc_id"),
            (1 - F.col("quality").cast("int")).alias("low_quality"),
            F.col("toxic").cast("int").alias("toxic"),
        )
        .groupBy("doc_id")
        .agg(*consensus_labels)
        .join(texts.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    per_id = (
        texts.join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", *label_cols)
        .agg(F.max("text").alias("text"))
    )
    return per_id.groupBy("text").agg(*consensus_labels)


def _learn_flagged_terms(examples: DataFrame) -> tuple[str, ...]:
    """Return terms whose smoothed toxicity rate is at least halfway between the base rate and 1.

    Each toxic example contributes only its most frequent few, because near duplicates make its benign words appear
    predictive too.
    """
    labelled_df = examples.filter("toxic IS NOT NULL")
    doc_terms = extract_terms(F.col("text"))
    threshold = labelled_df.agg((1 + F.avg("toxic")) / 2).scalar()
    candidates_df = (
        labelled_df.select(
            "toxic", F.explode(F.array_distinct(doc_terms)).alias("term")
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("hits"), F.count("*").alias("uses"))
        .filter(F.col("hits") / (F.col("uses") + _MAX_BENIGN_OCCURRENCES) >= threshold)
    )
    ranked = [
        row["term"]
        for row in candidates_df.orderBy(F.desc("hits"), "term")
        .limit(_MAX_FLAGGED_TERMS)
        .collect()
    ]
    top_terms = F.slice(
        F.array_intersect(array_literal(ranked, "array<string>"), doc_terms),
        1,
        _TERMS_PER_EXAMPLE,
    )
    flagged_df = labelled_df.filter("toxic = 1").select(F.explode(top_terms)).distinct()
    return tuple(sorted(term for (term,) in flagged_df.collect()))


def _learn_stem_weights(examples: DataFrame) -> tuple[tuple[str, float], ...]:
    """Return ``(stem, log_odds)`` for each stem with positive smoothed log odds of occurring in a toxic example.

    Stemming pools the evidence of terms too rare to flag individually. A text's score is the sum over its terms.
    """
    stems_df = examples.filter("toxic IS NOT NULL").select(
        "toxic", F.explode(extract_stems(extract_terms(F.col("text")))).alias("stem")
    )
    odds = F.sum("toxic") / (F.sum(1 - F.col("toxic")) + _MAX_BENIGN_OCCURRENCES)
    weights_df = (
        stems_df.groupBy("stem")
        .agg(odds.alias("odds"))
        .filter("odds > 1")
        .select("stem", F.log("odds"))
    )
    return tuple(sorted(map(tuple, weights_df.collect())))
