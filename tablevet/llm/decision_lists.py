"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown by information gain on two thirds of the examples that are still uncovered, and
pruned on the other third (incremental reduced error pruning, by Fürnkranz, Widmer and Cohen).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self, values):
        """Evaluate the predicate on an array or a Spark column."""
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules evaluated in order. A rule matches when all of its conditions are true."""

    rules: tuple[Rule, ...] = ()

    def __str__(self) -> str:
        return "\n".join(map(_format_rule, self.rules))

    def first_fired(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            predicate = lit(True)
            for condition in rule:
                predicate &= condition.holds(features[condition.feature])
            case_expr = case_expr.when(predicate, _format_rule(rule))
        return case_expr


def _format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))


def learn_decision_list(
    features: Features,
    target: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules that predict where ``target`` is true. The examples should be shuffled.

    Training stops at the first rule with fewer than ``min_support`` true positives, or a precision
    below ``min_precision``, on the uncovered examples. No rules are learned unless both classes
    are present. Ties between conditions are broken by the widest margin.
    """
    rules: list[Rule] = []
    uncovered = np.arange(len(target))
    while target[uncovered].any():
        rows_by_class = uncovered[np.argsort(~target[uncovered], kind="stable")]
        unpruned_rule = _grow_rule(
            features, target, np.delete(rows_by_class, np.s_[2::3])
        )
        rule = _prune_rule(unpruned_rule, features, target, rows_by_class[2::3])
        matched = _get_matching_rows(rule, features, uncovered)
        if not rule or target[matched].sum() < max(
            min_support, min_precision * len(matched)
        ):
            break
        rules.append(rule)
        uncovered = np.setdiff1d(uncovered, matched)
    return DecisionList(tuple(rules))


def _get_matching_rows(rule: Rule, features: Features, rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows[condition.holds(features[condition.feature][rows])]
    return rows


def _grow_rule(features: Features, target: np.ndarray, rows: np.ndarray) -> Rule:
    """Add the highest-gain condition until the rule has no false positives or cannot improve."""
    rule: Rule = ()
    while not target[rows].all():
        candidate_splits = [
            split
            for name, values in features.items()
            for above in (True, False)
            if (split := _find_best_split(name, above, values[rows], target[rows]))
        ]
        if not candidate_splits:
            break
        rule += (max(candidate_splits, key=lambda split: split[0])[1],)
        rows = _get_matching_rows(rule[-1:], features, rows)
    return rule


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, target: np.ndarray
) -> tuple[tuple[float, float], Condition] | None:
    """Return ((gain, margin), condition) for the best split in one direction, or None if no gain."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(target[order])[:-1]
    precision = np.maximum(true_positives, 1) / np.arange(1, len(values))
    gains = (
        true_positives
        * np.log2(precision / target.mean())
        * (values[1:] != values[:-1])
    )
    if gains.max(initial=0) < 1e-9:
        return None
    low, high = sorted(values[gains.argmax() :][:2].tolist())
    score = round(gains.max(), 9), (high - low) / values.std()
    return score, Condition(feature, above, _round_between(low, high))


def _round_between(low: float, high: float) -> float:
    """Return the number with the fewest decimals in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (round(midpoint, decimals) for decimals in range(16))
    return next(
        (x for x in rounded if abs(x - midpoint) < (high - low) / 4 and x < high), low
    )


def _prune_rule(
    rule: Rule, features: Features, target: np.ndarray, rows: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule with the best score on the held-out examples."""

    def score_prefix(prefix: Rule) -> int:
        matched = _get_matching_rows(prefix, features, rows)
        return 2 * target[matched].sum() - len(matched)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )
