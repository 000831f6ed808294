"""Decision lists of threshold rules, learned by sequential covering with incremental reduced-error pruning."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]

# A rule is accepted if its precision exceeds 50% by this many standard errors per threshold.
_CONFIDENCE_Z_SCORE = 1.64


@dataclass(frozen=True)
class Threshold:
    """The predicate ``feature > value`` if ``above`` is true, otherwise ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds(self, features: Mapping):
        """Evaluate the predicate on NumPy arrays or Spark columns."""
        return (
            features[self.feature] > self.value
            if self.above
            else features[self.feature] <= self.value
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules (conjunctions of thresholds) that predict the positive class. The first match takes precedence."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE WHEN expression that returns the text of the first matching rule, or null."""
        branches = [
            (_covers(rule, features), _format_rule(rule)) for rule in self.rules
        ]
        return reduce(
            lambda acc, branch: acc.when(*branch), branches, F.when(F.lit(False), "")
        )

    def __str__(self) -> str:
        return "\n".join(map(_format_rule, self.rules))


def learn_decision_list(features: Examples, labels: np.ndarray) -> DecisionList:
    """Grow a rule on two thirds of the examples, prune it on the rest, remove the covered examples, and repeat.

    ``labels`` is true for positive examples, and the examples should be in random order. Training stops when the best
    rule is no longer statistically significant, so the list is empty if there are no positive examples. Ties between
    thresholds are broken by the widest margin.
    """
    rules = []
    while labels.any():
        rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
        for fold in range(3):
            grow_mask = rank_in_class % 3 != fold
            unpruned_rule = _grow_rule(_subset(features, grow_mask), labels[grow_mask])
            rule = _prune_rule(
                unpruned_rule, _subset(features, ~grow_mask), labels[~grow_mask]
            )
            if rule and _is_significant(
                rule, labels[covered := _covers(rule, features)]
            ):
                break
        else:
            break
        rules.append(rule)
        features = _subset(features, ~covered)
        labels = labels[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(features: Examples, labels: np.ndarray) -> Rule:
    """Add the threshold with the greatest information gain until no negative example is covered."""
    rule = ()
    while labels.any() and not labels.all():
        splits = [
            split
            for name, values in features.items()
            for split in _best_thresholds(name, values, labels)
        ]
        (gain, _), threshold = max(
            splits, key=lambda split: split[0], default=((0, 0), None)
        )
        if gain <= 0:
            break
        rule = (*rule, threshold)
        covered = threshold.holds(features)
        features, labels = _subset(features, covered), labels[covered]
    return rule


def _best_thresholds(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple[float, float], Threshold]]:
    """Return ((gain, margin), threshold) for the best split in each direction, midway between adjacent values."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    rows_below = np.cumsum(np.bincount(inverse))[:-1]
    positives_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    counts = {
        False: (positives_below, rows_below),
        True: (labels.sum() - positives_below, len(values) - rows_below),
    }
    splits = []
    for above, (n_positive, n_rows) in counts.items():
        gains = n_positive * np.log2(np.maximum(n_positive, 1) / n_rows / labels.mean())
        best = int(gains.argmax())
        low = float(unique_values[best])
        high = float(unique_values[best + 1])
        margin = (high - low) / (values[~labels].std() + 1e-9)
        mid = (low + high) / 2
        splits.append(
            (
                (round(float(gains[best]), 9), margin),
                Threshold(name, above, mid if mid < high else low),
            )
        )
    return splits


def _prune_rule(rule: Rule, features: Examples, labels: np.ndarray) -> Rule:
    """Return the shortest prefix of the rule that minimizes errors on the held-out examples."""

    def count_errors(length: int) -> int:
        return int((_covers(rule[:length], features) != labels).sum())

    return rule[: min(range(1, len(rule) + 1), key=count_errors, default=0)]


def _is_significant(rule: Rule, labels: np.ndarray) -> bool:
    """Run a one-sided sign test on the covered examples. It is stricter for longer rules, which overfit more easily."""
    return 2 * labels.sum() - len(labels) > _CONFIDENCE_Z_SCORE * len(rule) * math.sqrt(
        len(labels)
    )


def _covers(rule: Rule, features: Mapping):
    return reduce(and_, (threshold.holds(features) for threshold in rule))


def _subset(features: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in features.items()}


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))
