"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log2
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = dict[str, np.ndarray]

# Every third example is held out of the growing set and used for pruning.
_PRUNING_STRIDE = 3


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds[Values: (np.ndarray, Column)](self, values: Values) -> Values:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, examples: Examples) -> np.ndarray:
        return reduce(
            and_,
            (
                condition.holds(examples[condition.statistic])
                for condition in self.conditions
            ),
        )

    def fires(self, statistics: Column) -> Column:
        return reduce(
            and_,
            (
                condition.holds(statistics[condition.statistic])
                for condition in self.conditions
            ),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], statistics: Column) -> Column:
    """Build a CASE expression returning the text of the first rule that matches the ``statistics`` struct, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.fires(statistics), str(rule))
    return case_expr


def _best_condition(
    examples: Examples, labels: np.ndarray, mask: np.ndarray
) -> Condition | None:
    """Return the split of the examples in ``mask`` with the highest FOIL gain, or None if no gain is positive.

    Ties are broken by the widest standardized gap between adjacent values.
    """
    best, best_score = None, (1e-9, 0.0)
    total = mask.sum()
    num_positives = labels[mask].sum()
    for statistic, column in examples.items():
        values, ranks = np.unique(column[mask], return_inverse=True)
        if len(values) < 2 or not num_positives:
            continue
        count_below, positives_below = (
            np.bincount(ranks, weights).cumsum()[:-1]
            for weights in (None, labels[mask])
        )
        gaps = np.diff(values) / column[mask].std()
        for above, coverage, true_positives in (
            (True, total - count_below, num_positives - positives_below),
            (False, count_below, positives_below),
        ):
            gains = true_positives * (
                np.log2(np.maximum(true_positives, 1) / coverage)
                - log2(num_positives / total)
            )
            split_index = np.lexsort((gaps, gains))[-1]
            if (gains[split_index], gaps[split_index]) > best_score:
                best = Condition(
                    statistic,
                    above,
                    float(values[split_index] + values[split_index + 1]) / 2,
                )
                best_score = gains[split_index], gaps[split_index]
    return best


def _grow_rule(
    examples: Examples, labels: np.ndarray, mask: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions = []
    while len(conditions) < max_conditions and (
        condition := _best_condition(examples, labels, mask)
    ):
        conditions.append(condition)
        mask = mask & condition.holds(examples[condition.statistic])
    return conditions


def _net_coverage(
    rule: Rule, examples: Examples, labels: np.ndarray, mask: np.ndarray
) -> int:
    """Return the rule's true positives minus its false positives among the examples in ``mask``."""
    covered_labels = labels[mask & rule.covers(examples)]
    return 2 * int(covered_labels.sum()) - len(covered_labels)


def _label_entropy_bits(labels: np.ndarray) -> float:
    counts = (int(labels.sum()), int((~labels).sum()))
    return sum(-count * log2(count / len(labels)) for count in counts if count)


def _reduces_description_length(
    rule: Rule, examples: Examples, labels: np.ndarray, mask: np.ndarray
) -> bool:
    """Check whether the bits saved encoding the labels in ``mask`` exceed the cost of encoding the rule (MDL)."""
    covered = rule.covers(examples)
    bits_saved = (
        _label_entropy_bits(labels[mask])
        - _label_entropy_bits(labels[mask & covered])
        - _label_entropy_bits(labels[mask & ~covered])
    )
    return bits_saved > len(rule.conditions) * log2(2 * len(examples) * mask.sum())


def learn_rules(
    examples: Examples, labels: np.ndarray, max_conditions: int = 4
) -> list[Rule]:
    """Learn rules that predict the positive class of the boolean ``labels``, and return them in evaluation order.

    Each rule is grown on two thirds of the uncovered examples, then pruned to the prefix of conditions that
    scores best on the remaining third. Learning stops when no such split yields a rule that has precision above
    50% and reduces the description length, which avoids overfitting to label noise. Empty or single-class input
    produces no rules.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(labels), bool)
    failures = 0
    while failures < _PRUNING_STRIDE:
        pruning_mask = np.zeros_like(uncovered)
        for class_mask in (labels, ~labels):
            pruning_mask[
                np.flatnonzero(uncovered & class_mask)[failures::_PRUNING_STRIDE]
            ] = True
        conditions = _grow_rule(
            examples, labels, uncovered & ~pruning_mask, max_conditions
        )
        prefixes = (Rule(tuple(conditions[: i + 1])) for i in range(len(conditions)))
        rule = max(
            prefixes,
            key=lambda prefix: _net_coverage(prefix, examples, labels, pruning_mask),
            default=None,
        )
        if (
            rule
            and _net_coverage(rule, examples, labels, uncovered) > 0
            and _reduces_description_length(rule, examples, labels, uncovered)
        ):
            rules.append(rule)
            uncovered &= ~rule.covers(examples)
            failures = 0
        else:
            failures += 1
    return rules
