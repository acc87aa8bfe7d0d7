"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning.

Each rule is grown on two thirds of the examples and pruned on the remaining third. The examples it
covers are removed before the next rule is learned (Cohen, "Fast effective rule induction", 1995).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from lakewarden.llm.expressions import hash_to_unit_interval

MAX_EXAMPLES = 100_000


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"

    def holds(self, features):
        """Evaluate the condition to a Column for a DataFrame, or to a mask for a dict of arrays."""
        values = features[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds(self, features):
        """Evaluate the rule to a Column for a DataFrame, or to a mask for a dict of arrays."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )


def first_match(rules: Sequence[Rule], df: DataFrame) -> Column:
    """Build a CASE expression returning the text of the first matching rule, or null if none match."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(df), str(rule))
    return case_expr


def learn_rules(
    examples_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    key_col: str,
    max_examples: int = MAX_EXAMPLES,
    min_covered: int = 3,
) -> list[Rule]:
    """Learn rules that predict the boolean `label_col`, and return them in the order learned.

    Training uses at most `max_examples` rows, sampled and split by a hash of `key_col` so that the
    rules do not depend on row order. Rows with a null feature or label are dropped. Training stops
    at the first rule that covers fewer than `min_covered` positive examples or has no more true
    positives than false positives on the pruning set. Empty input yields no rules.
    """
    valid_df = examples_df.select(
        hash_to_unit_interval(key_col).alias("_draw"), label_col, *feature_cols
    ).dropna()
    fraction = 1.1 * max_examples / max(valid_df.count(), 1)
    sample_df = (
        valid_df.filter(col("_draw") < fraction)
        .orderBy(*valid_df.columns)
        .limit(max_examples)
    )
    matrix = np.array(sample_df.collect(), dtype=float).reshape(
        -1, len(valid_df.columns)
    )
    features = dict(zip(feature_cols, matrix[:, 2:].T))
    labels = matrix[:, 1] > 0
    pruning_mask = np.arange(len(matrix)) % 3 == 2

    rules = []
    uncovered = np.ones(len(matrix), dtype=bool)
    while conditions := _grow_rule(features, labels, uncovered & ~pruning_mask):
        rule = _prune_rule(conditions, features, labels, uncovered & pruning_mask)
        covered = rule.holds(features) & uncovered
        if (covered & labels).sum() < min_covered or _pruning_score(
            covered & pruning_mask, labels
        ) <= 0:
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _grow_rule(
    features: dict, labels: np.ndarray, mask: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until the rule covers only positive examples."""
    conditions = []
    while labels[mask].any() and not labels[mask].all():
        splits = (
            _find_best_split(name, values[mask], labels[mask])
            for name, values in features.items()
        )
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(condition)
        mask = mask & condition.holds(features)
    return tuple(conditions)


def _find_best_split(
    name: str, values: np.ndarray, labels: np.ndarray
) -> tuple[float, Condition | None]:
    """Find the threshold on one feature, midway between adjacent values, that maximizes FOIL gain."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, None
    counts_below = np.bincount(inverse).cumsum()[:-1]
    positives_below = np.bincount(inverse, weights=labels).cumsum()[:-1]
    counts = np.stack([counts_below, len(values) - counts_below])
    positives = np.stack([positives_below, labels.sum() - positives_below])
    gains = positives * np.log2(np.maximum(positives, 0.5) / counts / labels.mean())
    above, idx = np.unravel_index(gains.argmax(), gains.shape)
    return gains[above, idx], Condition(
        name, bool(above), float(unique_values[idx : idx + 2].mean())
    )


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: dict,
    labels: np.ndarray,
    mask: np.ndarray,
) -> Rule:
    """Return the rule prefix that scores best on the pruning set, preferring the shortest on ties."""
    prefixes = (Rule(conditions[:length]) for length in range(1, len(conditions) + 1))
    return max(
        prefixes, key=lambda rule: _pruning_score(rule.holds(features) & mask, labels)
    )


def _pruning_score(covered: np.ndarray, labels: np.ndarray) -> float:
    """Return true minus false positives as a fraction of covered rows, smoothed for low coverage."""
    true_positives = (covered & labels).sum()
    false_positives = (covered & ~labels).sum()
    return (true_positives - false_positives) / (true_positives + false_positives + 2)
