"""Ordered threshold rules, learned by sequential covering and applied as one ``CASE`` expression.

A rule is grown on two thirds of the examples by FOIL's gain and pruned on the other third. The examples that it
covers are then set aside, and the next rule is sought (Cohen, "Fast Effective Rule Induction", 1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

type Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A statistic is above a threshold, or else at most that high."""

    statistic: str
    above: bool
    threshold: float

    def holds[T: (Column, np.ndarray)](self, statistics: Mapping[str, T]) -> T:
        """The test, on columns or on arrays of examples."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A row that meets all ``conditions`` gets the ``outcome``."""

    conditions: tuple[Condition, ...]
    outcome: str

    def covers[T: (Column, np.ndarray)](self, statistics: Mapping[str, T]) -> T:
        """The test, on columns or on arrays of examples."""
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """A struct of the ``outcome`` and the wording of the first ``rule`` that covers a row; null if none does."""
    cases = F.when(F.lit(False), F.lit(None).cast("struct<outcome:string,rule:string>"))
    for rule in rules:
        verdict = F.struct(
            F.lit(rule.outcome).alias("outcome"), F.lit(str(rule)).alias("rule")
        )
        cases = cases.when(rule.covers(statistics), verdict)
    return cases


def learn_rules(
    examples: Examples,
    outcomes: Mapping[str, np.ndarray],
    min_precision: float = 0.9,
    min_share: float = 0.002,
) -> list[Rule]:
    """Rules for one outcome after another. ``outcomes`` holds 1, 0 or NaN (not known) per example.

    A rule must be right for ``min_precision`` of the open examples that it covers, and these must be at least
    ``min_share`` of all and at least two. The first rule that falls short ends its outcome.
    """
    rules = []
    uncovered = np.ones(len(next(iter(examples.values()))), bool)
    held_out = np.arange(len(uncovered)) % 3 == 2
    for outcome, labels in outcomes.items():
        wanted = labels == 1
        while True:
            remaining = uncovered & ~np.isnan(labels)
            grown = _grow_rule(examples, wanted, remaining & ~held_out)
            if not grown:
                break
            rule = _prune_rule(
                Rule(grown, outcome), examples, wanted, remaining & held_out
            )
            hits = wanted[rule.covers(examples) & remaining]
            if (
                hits.sum() < max(2, min_share * len(labels))
                or hits.mean() < min_precision
            ):
                break
            rules.append(rule)
            uncovered &= ~rule.covers(examples)
    return rules


def _grow_rule(
    examples: Examples, wanted: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    """Add the most gainful condition until only wanted examples are covered, or none gains."""
    conditions = []
    while 0 < wanted[covered].sum() < covered.sum():
        offers = [
            _find_best_split(name, values[covered], wanted[covered])
            for name, values in examples.items()
        ]
        gain, condition = max(offers, key=lambda offer: offer[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return tuple(conditions)


def _find_best_split(
    name: str, values: np.ndarray, wanted: np.ndarray
) -> tuple[float, Condition | None]:
    """The highest gain of a threshold halfway between two neighbouring values, and its condition."""
    levels, places = np.unique(values.round(9), return_inverse=True)
    if len(levels) < 2:
        return 0.0, None
    rows_below, hits_below = (
        np.bincount(places, weights).cumsum()[:-1] for weights in (None, wanted)
    )
    hits = np.stack([hits_below, wanted.sum() - hits_below])
    rows = np.stack([rows_below, len(values) - rows_below])
    gains = hits * np.log2(np.maximum(hits, 1) / rows / wanted.mean())
    above, cut = np.unravel_index(gains.argmax(), gains.shape)
    return float(gains.max()), Condition(
        name, bool(above), float(levels[cut : cut + 2].mean())
    )


def _prune_rule(
    rule: Rule, examples: Examples, wanted: np.ndarray, held_out: np.ndarray
) -> Rule:
    """The shortest beginning of the rule with the best smoothed precision on the held-out examples.

    A condition that a later one tightens is left out.
    """

    def precision(candidate: Rule) -> float:
        hits = wanted[candidate.covers(examples) & held_out]
        return (hits.sum() + 1) / (len(hits) + 2)

    lengths = range(1, len(rule.conditions) + 1)
    best = max(
        (Rule(rule.conditions[:length], rule.outcome) for length in lengths),
        key=precision,
    )
    tightest = {
        (condition.statistic, condition.above): condition
        for condition in best.conditions
    }
    return Rule(tuple(tightest.values()), rule.outcome)
