"""An interpretable quality classifier based on a sparse rule ensemble (RuleFit).

Candidate rules come from shallow boosted trees over text statistics: each path from a root is one
conjunction. Lasso logistic regression selects a few of them, which are compiled into a Spark column
expression, so scoring needs no Python UDF. See Friedman and Popescu, "Predictive Learning via Rule
Ensembles" (2008).
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import sample_labelled_docs, set_aside
from fleetgauge.llm.text_stats import RATIOS, build_stat_columns

STATISTICS = ("n_words", *RATIOS)
TREE_DEPTH = 3
STATISTICS_PER_SPLIT = 6
MIN_LEAF_ROWS = 2
LEARNING_RATE = 0.1
MAX_SWEEPS = 100


class Condition(NamedTuple):
    """A threshold predicate: ``statistic > limit`` if ``above``, else ``statistic <= limit``."""

    statistic: str
    above: bool
    limit: float

    def holds(self, statistics: dict) -> Column | np.ndarray:
        """Evaluate the condition on Spark columns or on NumPy arrays."""
        value = statistics[self.statistic]
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log odds of good quality: an intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def statistics(self) -> list[str]:
        """Return the sorted names of the statistics used by the rules."""
        return sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )

    def lowest_limit(self, statistic: str) -> float:
        """Return the lowest threshold on a statistic, or zero if no rule uses it.

        The rules don't distinguish between values at or below this threshold.
        """
        conditions = (condition for rule in self.weights for condition in rule)
        return min(
            (c.limit for c in conditions if c.statistic == statistic), default=0.0
        )

    def probability(self, statistics: dict[str, Column]) -> Column:
        """Return the predicted probability as a single column expression."""
        terms = (
            F.when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        rules = (
            f"{w:+.2f} if {' and '.join(map(str, r))}" for r, w in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 20_000,
    n_trees: int = 40,
    penalty: float = 1e-3,
) -> RuleEnsemble:
    """Fit the model on a sample of at most ``max_documents`` labelled documents; label 1 is good.

    A higher lasso ``penalty`` gives fewer rules. Without labels every score is 0.5. With only one
    class, all texts get the same score, biased towards that class.
    """

    def to_struct(statistics: dict[str, Column]) -> Column:
        return F.struct(*(value.alias(name) for name, value in statistics.items()))

    sample = sample_labelled_docs(docs, labels, label_col, max_documents)
    is_good = (F.col("label").cast("int") == 1).cast("double").alias("good")
    table = sample.select(
        "doc_id", is_good, build_stat_columns(STATISTICS, to_struct)
    ).toArrow()
    table = table.sort_by("doc_id")
    statistics = {name: table[name].to_numpy() for name in STATISTICS}
    y = table["good"].to_numpy()

    rules = _extract_tree_rules(statistics, y, n_trees) if 0 < y.sum() < len(y) else []
    if not rules:
        return RuleEnsemble(float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))), {})
    rule_matrix = np.stack([_evaluate_rule(rule, statistics) for rule in rules], axis=1)
    intercept, *weights = _fit_lasso_logistic(rule_matrix, y, penalty).tolist()
    return RuleEnsemble(intercept, {rule: w for rule, w in zip(rules, weights) if w})


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability of good quality. Statistics are 0 for null or empty text."""

    def to_score_struct(statistics: dict[str, Column]) -> Column:
        return F.struct(model.probability(statistics).alias("score"))

    repeat_threshold = model.lowest_limit("repeat_word_share")
    return docs.drop("score").select(
        "*", build_stat_columns(model.statistics(), to_score_struct, repeat_threshold)
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = 0.3
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    docs, restore = set_aside(docs)
    return restore(score_quality(docs, model).filter(F.col("score") >= min_score))


def _evaluate_rule(rule: Rule, statistics: dict) -> Column | np.ndarray:
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


def _extract_tree_rules(
    statistics: dict[str, np.ndarray], y: np.ndarray, n_trees: int
) -> list[Rule]:
    """Fit boosted trees and return their root-to-node paths as rules.

    Paths that match the same rows are deduplicated, keeping the shortest.
    """
    rng = np.random.default_rng(0)
    residuals = y - y.mean()

    def grow_tree(path: Rule, rows: np.ndarray) -> Iterator[Rule]:
        names = rng.choice(STATISTICS, STATISTICS_PER_SPLIT, replace=False).tolist()
        split = len(path) < TREE_DEPTH and _find_best_split(
            {name: statistics[name][rows] for name in names}, residuals[rows]
        )
        if split:
            for branch in (split, split._replace(above=False)):
                yield (*path, branch)
                yield from grow_tree(
                    (*path, branch), rows[branch.holds(statistics)[rows]]
                )
        elif path:
            residuals[_evaluate_rule(path, statistics)] -= (
                LEARNING_RATE * residuals[rows].mean()
            )

    paths = []
    for _ in range(n_trees):
        paths += grow_tree((), np.flatnonzero(rng.random(len(y)) < 0.7))
    rules_by_mask: dict[bytes, Rule] = {}
    for path in sorted(paths, key=len):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(path, statistics)).tobytes(), path
        )
    return list(rules_by_mask.values())


def _find_best_split(
    statistics: dict[str, np.ndarray], residuals: np.ndarray
) -> Condition | None:
    """Return the split that most reduces squared error, at the midpoint of two adjacent values."""
    n = len(residuals)
    if n < 2 * MIN_LEAF_ROWS:
        return None
    n_left = np.arange(MIN_LEAF_ROWS, n - MIN_LEAF_ROWS + 1)
    best, best_gain = None, 1e-9
    for name, values in statistics.items():
        order = np.argsort(values, kind="stable")
        lower = values[order[n_left - 1]]
        upper = values[order[n_left]]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[n_left - 1]
        gains = (upper - lower > 1e-9) * left_sums**2 * n / (n_left * (n - n_left))
        idx = gains.argmax()
        if gains[idx] > best_gain:
            best = Condition(name, True, float(lower[idx] + upper[idx]) / 2)
            best_gain = gains[idx]
    return best


def _fit_lasso_logistic(
    rule_matrix: np.ndarray, y: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an intercept and one weight per ``rule_matrix`` column by Newton coordinate descent."""
    packed = np.packbits(rule_matrix, axis=1)
    _, unique_rows, inverse = np.unique(
        packed, axis=0, return_index=True, return_inverse=True
    )
    freqs = np.bincount(inverse) / len(y)
    positive_freqs = np.bincount(inverse, y) / len(y)
    rows_by_term = [
        np.arange(len(unique_rows)),
        *map(np.flatnonzero, rule_matrix[unique_rows].T),
    ]
    weights = np.zeros(len(rows_by_term))
    log_odds = np.zeros(len(unique_rows))
    for _ in range(MAX_SWEEPS):
        prev_weights = weights.copy()
        for index, rows in enumerate(rows_by_term):
            p = 1 / (1 + np.exp(-log_odds[rows]))
            gradient = freqs[rows] @ p - positive_freqs[rows].sum()
            hessian = freqs[rows] @ (p * (1 - p)) + 1e-9
            unpenalized = weights[index] - gradient / hessian
            shrinkage = penalty / hessian if index else 0
            target = np.sign(unpenalized) * max(abs(unpenalized) - shrinkage, 0)
            step = min(max(target - weights[index], -1), 1)
            weights[index] += step
            log_odds[rows] += step
        if np.abs(weights - prev_weights).max() < 1e-3:
            break
    return weights
