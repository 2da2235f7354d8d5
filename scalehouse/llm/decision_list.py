"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

import numpy as np

from scalehouse.llm.arrays import run_offsets

Features = Mapping[str, Any]


class Threshold(NamedTuple):
    """The condition ``feature > value`` if ``above`` is true, otherwise ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value!r}"

    def holds(self, features: Features) -> Any:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        return (operator.gt if self.above else operator.le)(
            features[self.feature], self.value
        )


@dataclass(frozen=True)
class Rule:
    """A conjunction of threshold conditions."""

    thresholds: tuple[Threshold, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))

    def holds(self, features: Features) -> Any:
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return reduce(
            operator.and_, (threshold.holds(features) for threshold in self.thresholds)
        )


def learn_rules(
    features: Features,
    labels: np.ndarray,
    min_precision: float = 0.7,
    min_support: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rules that cover the positive rows with few false positives.

    Each rule is grown on two folds of the uncovered rows and pruned on the third. Learning stops when no choice of
    pruning fold gives a rule that reaches ``min_precision`` and covers at least ``min_support`` positive rows.
    """
    rules: list[Rule] = []
    uncovered, folds = (
        np.ones(len(labels), bool),
        np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3,
    )

    def try_learn_rule(fold: int) -> Rule | None:
        prune_mask = uncovered & (folds == fold)
        thresholds = _grow_rule(features, labels, uncovered & ~prune_mask)
        prefixes = [
            Rule(thresholds[:length]) for length in range(1, len(thresholds) + 1)
        ]
        rule = max(
            prefixes,
            key=lambda rule: _pruning_score(labels[prune_mask & rule.holds(features)]),
            default=None,
        )
        if (
            rule is None
            or np.count_nonzero(labels[uncovered & rule.holds(features)]) < min_support
        ):
            return None
        covered_labels = labels[prune_mask & rule.holds(features)]
        return (
            rule
            if covered_labels.any() and covered_labels.mean() >= min_precision
            else None
        )

    while rule := next(filter(None, map(try_learn_rule, range(3))), None):
        rules.append(rule)
        uncovered &= ~rule.holds(features)
    return rules


def _pruning_score(covered_labels: np.ndarray) -> float:
    """Return (positives - negatives) / covered rows, smoothed so that pure rules score higher with more coverage."""
    return (2 * np.count_nonzero(covered_labels) - len(covered_labels)) / (
        len(covered_labels) + 2
    )


def _grow_rule(
    features: Features, labels: np.ndarray, mask: np.ndarray
) -> tuple[Threshold, ...]:
    """Greedily add thresholds by information gain until only positive rows are covered or no split has any gain."""
    thresholds: tuple[Threshold, ...] = ()
    while labels[mask].any() and not labels[mask].all():
        splits = (
            split
            for name in features
            for split in _best_splits(name, features[name][mask], labels[mask])
        )
        gain, _, threshold = max(splits, default=(0, 0, None))
        if gain <= 1e-9:
            break
        thresholds, mask = (*thresholds, threshold), mask & threshold.holds(features)
    return thresholds


def _best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Threshold]]:
    """Return the best split in each direction as (FOIL gain, margin in standard deviations, threshold)."""
    order = np.argsort(values)
    values, split_indices = values[order], run_offsets(values[order])[1:-1]
    positives_below = np.cumsum(labels[order])[split_indices - 1]
    splits = []
    for above, positives, sizes in (
        (False, positives_below, split_indices),
        (True, labels.sum() - positives_below, len(values) - split_indices),
    ):
        gains = positives * np.log2(np.maximum(positives, 1) / sizes / labels.mean())
        if len(gains):
            low = values[split_indices[gains.argmax()] - 1]
            high = values[split_indices[gains.argmax()]]
            splits.append(
                (
                    gains.max(),
                    (high - low) / values.std(),
                    Threshold(feature, above, _simplest_split_value(low, high)),
                )
            )
    return splits


def _simplest_split_value(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle half of ``[low, high]``."""
    candidates = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(2 * value - low - high) < (high - low) / 2
        ),
        float(low),
    )
