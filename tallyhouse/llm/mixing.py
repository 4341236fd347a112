"""Mix a corpus to target weights when its documents belong to domains only in part.

Document ``i`` has ``t[i]`` tokens, a posterior ``p[i][d]`` per domain and a sampling rate ``r[i]``. Domain ``d``
then expects ``sum(r[i] * t[i] * p[i][d])`` tokens. Projected gradient descent finds rates between zero and a
ceiling that minimise the squared misses of the targets, each divided by the tokens that its domain has. With that
scaling a step of length one is always safe.

A step is one aggregate over all documents. A rate follows from its document's posteriors and the list of steps, so
no rate is ever collected, and applying the mix needs neither a join nor a shuffle. Only built-in expressions run.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import doc_id, pack_rows, unpack_rows, text_or_empty
from tallyhouse.llm.domain_classifier import DomainClassifier
from tallyhouse.llm.expressions import evaluate_once, array_literal, total
from tallyhouse.storage.scratch import Scratch


@dataclass(frozen=True)
class Mixture:
    """What to aim for: ``weights`` per domain, and ``volume`` times the corpus's tokens in all.

    No document is taken more than ``max_rate`` times. The descent ends after ``max_steps``, or once a step moves no
    domain by ``tolerance`` of the corpus.
    """

    weights: Mapping[str, float]
    volume: float = 1.0
    max_rate: float = 4.0
    max_steps: int = 50
    tolerance: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.weights.values(), default=-1) < 0
            or min(sum(self.weights.values()), self.volume, self.max_rate) <= 0
        ):
            raise ValueError(
                "no weight may be negative, and their sum, the volume and max_rate must be positive"
            )


def compute_mixing_rates(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens``, ``domain``, ``posteriors``, ``rate`` and ``copies``.

    ``posteriors`` follow ``classifier.domains``, and ``domain`` is the first of the likeliest. ``copies`` is the rate
    rounded up or down by a hash of the id and text, so every run draws the same. The weights are shared out among
    the domains that the classifier knows; if it knows none that has weight, every rate is one. Targets that can't
    be reached are approached as closely as ``max_rate`` allows.

    Texts of any length are classified whole. Null or empty ones have no tokens and equal posteriors. Null ids are
    passed on, repeated rows get the same result, other columns are ignored, and no rows give none.
    """
    members = Scratch(docs.sparkSession).save(
        _classify_documents(docs, classifier, mixture)
    )
    rate = _fit_rate(members, classifier.domains, mixture)
    likeliest = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    domain = F.get(F.lit(classifier.domains).cast("array<string>"), likeliest)
    return members.withColumn("rate", rate).select(
        "doc_id",
        "n_tokens",
        domain.alias("domain"),
        "posteriors",
        "rate",
        _copy_count(F.col("rate")).alias("copies"),
    )


def mix_domains(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """Every row as many times as :func:`mixing_rates` gives it ``copies``, with all its columns unchanged."""
    with Scratch(docs.sparkSession) as scratch:
        rate = _fit_rate(
            scratch.save(_classify_documents(docs, classifier, mixture)),
            classifier.domains,
            mixture,
        )
    rows = pack_rows(
        docs,
        draw=_uniform_draw(mixture),
        posteriors=evaluate_once(classifier.membership(text_or_empty())["posteriors"]),
    )
    return unpack_rows(
        rows.withColumn("copy", F.explode(F.array_repeat(F.lit(0), _copy_count(rate))))
    )


def _classify_documents(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    membership = F.inline(F.array(classifier.membership(text_or_empty())))
    return docs.select(
        doc_id().alias("doc_id"), _uniform_draw(mixture).alias("draw"), membership
    )


def _uniform_draw(mixture: Mixture) -> Column:
    """A number from 0 to just below 1."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(mixture.seed), doc_id(), text_or_empty()), 24
    ) / float(2**40)


def _copy_count(rate: Column) -> Column:
    return F.floor(rate + F.col("draw")).cast("int")


def _fit_rate(members: DataFrame, domains: list[str], mixture: Mixture) -> Column:
    """The fitted rate, as an expression of the column ``posteriors``."""
    weights = [mixture.weights.get(domain, 0.0) for domain in domains]
    if not any(weights):
        return F.lit(1.0)
    available = _expected_tokens(members, F.lit(1.0), len(domains))
    targets = [
        mixture.volume * sum(available) * weight / sum(weights) for weight in weights
    ]
    start = float(min(mixture.volume, mixture.max_rate))
    reached = [start * tokens for tokens in available]
    steps: list[list[float]] = []
    for _ in range(mixture.max_steps):
        # Rounding keeps the order in which tasks add up their sums out of the result.
        misses = zip(reached, targets, available, strict=True)
        steps.append(
            [
                round((got - wanted) / max(tokens, 1.0), 9)
                for got, wanted, tokens in misses
            ]
        )
        before, reached = reached, _expected_tokens(
            members,
            _projected_gradient_descent(start, steps, mixture.max_rate),
            len(domains),
        )
        if max(
            abs(new - old) for new, old in zip(reached, before, strict=True)
        ) <= mixture.tolerance * sum(available):
            break
    return _projected_gradient_descent(start, steps, mixture.max_rate)


def _projected_gradient_descent(
    start: float, steps: list[list[float]], ceiling: float
) -> Column:
    """Move against the gradient of each step's scaled misses, and project back into the allowed range."""

    def step(rate: Column, misses: Column) -> Column:
        gradient = total(
            F.zip_with("posteriors", misses, lambda posterior, miss: posterior * miss)
        )
        return F.least(F.greatest(rate - gradient, F.lit(0.0)), F.lit(float(ceiling)))

    return F.aggregate(array_literal(steps, "array<array<double>>"), F.lit(start), step)


def _expected_tokens(members: DataFrame, rate: Column, domains: int) -> list[float]:
    drawn = members.select(
        "posteriors", evaluate_once(rate * F.col("n_tokens")).alias("tokens")
    )
    sums = drawn.agg(
        *(
            F.sum(F.col("tokens") * F.col("posteriors")[domain])
            for domain in range(domains)
        )
    ).first()
    return [tokens or 0.0 for tokens in sums]
