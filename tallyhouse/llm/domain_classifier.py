"""Naive Bayes over hashed word features, trained with Spark aggregations and applied as a built-in expression."""

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import named
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.expressions import array_literal, let, split_words, total

WORD_BUCKETS = 4096


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model with per-domain log likelihoods for each hash bucket and a uniform prior."""

    log_likelihoods: dict[str, list[float]]

    @property
    def domains(self) -> list[str]:
        """Domain names, in the same order as the posteriors."""
        return list(self.log_likelihoods)

    def membership(self, text: Column) -> Column:
        """Return a struct of ``n_tokens`` (alphanumeric token count) and ``posteriors`` for a non-null text.

        Words in a text are not independent, so the log likelihood is divided by the square root of the token count.
        Short or mixed texts therefore get a soft assignment across several domains.
        """

        def score_domain(buckets: Column, weights: list[float]) -> Column:
            weight_array = array_literal(weights, "array<double>")
            log_likelihood = F.aggregate(
                buckets, F.lit(0.0), lambda acc, bucket: acc + weight_array[bucket]
            )
            return log_likelihood / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))

        def classify(buckets: Column) -> Column:
            scores = F.array(
                *(
                    score_domain(buckets, weights)
                    for weights in self.log_likelihoods.values()
                )
            )
            posteriors = let(scores.cast("array<double>"), _softmax)
            return F.struct(
                F.size(buckets).cast("bigint").alias("n_tokens"),
                posteriors.alias("posteriors"),
            )

        return let(F.transform(_words(text), _bucket), classify)


def fit_domain_classifier(
    labelled_df: DataFrame,
    label_col: str,
    domains: Collection[str],
    max_examples: int = 10_000,
) -> DomainClassifier:
    """Fit a classifier on the rows of ``labelled_df`` whose ``label_col`` is one of ``domains``.

    At most ``max_examples`` distinct (label, ``text``) pairs are sampled deterministically by hash. Null labels and
    texts without words contribute no counts, and domains without examples are omitted.
    """
    examples_df = labelled_df.select(
        named(label_col).cast("string").alias("domain"), text_or_empty().alias("text")
    )
    examples_df = examples_df.filter(F.col("domain").isin(list(domains))).withColumn(
        "draw", F.xxhash64("domain", "text")
    )
    (hash_cutoff,) = (
        examples_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
        .agg(F.max("draw"))
        .first()
    )
    counts_df = (
        examples_df.filter(F.col("draw") <= F.lit(hash_cutoff))
        .distinct()
        .select("domain", F.explode(_words(F.col("text"))).alias("word"))
        .groupBy("domain", _bucket(F.col("word")))
        .count()
    )
    counts: dict[str, list[int]] = {}
    for domain, bucket, count in counts_df.collect():
        if domain not in counts:
            counts[domain] = [0] * WORD_BUCKETS
        counts[domain][bucket] = count
    return DomainClassifier(
        {domain: _smoothed_log_probs(counts[domain]) for domain in sorted(counts)}
    )


def _words(text: Column) -> Column:
    return split_words(F.lower(text), r"[^\p{L}0-9]+")


def _bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(WORD_BUCKETS))


def _smoothed_log_probs(counts: list[int]) -> list[float]:
    """Return log probabilities with 10% uniform smoothing, so an unseen word penalizes every domain equally."""
    total_words = sum(counts)
    return [
        round(math.log(0.9 * count / total_words + 0.1 / len(counts)), 3)
        for count in counts
    ]


def _softmax(scores: Column) -> Column:
    exp_scores = F.transform(scores, lambda score: F.exp(score - F.array_max(scores)))
    return let(
        exp_scores,
        lambda values: F.transform(values, lambda value: value / total(values)),
    )
