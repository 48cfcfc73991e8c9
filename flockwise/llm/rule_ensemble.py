"""A sparse rule ensemble classifier (RuleFit; Friedman and Popescu, 2008), fitted on a bounded sample.

Candidate rules come from shallow gradient-boosted trees: each root-to-node path is a conjunction of threshold tests.
L1-regularized (lasso) logistic regression then fits the rule weights, shrinking most of them to zero.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit, when

_THRESHOLDS_PER_FEATURE = 127
_MIN_LEAF_ROWS = 2
_LEARNING_RATE = 0.3
_NEWTON_STEPS = 25
_COORDINATE_SWEEPS = 20
_ROW_BATCH_SIZE = 4096


class Condition(NamedTuple):
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose positive-class log-odds are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the positive-class probability as a Spark expression. Column names must match the feature names."""
        terms = [lit(self.intercept)]
        for rule, weight in self.weights.items():
            predicate = reduce(
                operator.and_,
                (condition.holds(col(condition.feature)) for condition in rule),
            )
            terms.append(when(predicate, weight).otherwise(0.0))
        return 1 / (1 + exp(-_balanced_sum(terms)))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    l1_penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. For empty or single-class input, it predicts the smoothed positive rate."""
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    # Rules with identical or complementary masks are equivalent under the lasso. Deduplicate, keeping the shortest.
    rules_by_split = {}
    for rule in sorted(
        _boosted_paths(features, labels, prior, n_trees, max_depth, seed), key=len
    ):
        mask = _evaluate_rule(rule, features)
        rules_by_split.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    rules = list(rules_by_split.values())
    design_matrix = np.column_stack(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    )
    intercept, *weights = _lasso_logistic(
        design_matrix, labels, prior, l1_penalty
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _balanced_sum(terms: Sequence[Column]) -> Column:
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )


def _evaluate_rule(rule: Rule, features: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(features[condition.feature]) for condition in rule]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _boosted_paths(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees with row and feature subsampling, yielding every root-to-node path."""
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    rng = np.random.default_rng(seed)
    for _ in range(n_trees):
        probabilities = _sigmoid(log_odds)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        sampled_features = rng.choice(
            list(features), (len(features) + 1) // 2, replace=False
        ).tolist()
        nodes = [((), np.flatnonzero(rng.random(len(labels)) < 0.7))]
        while nodes:
            path, rows = nodes.pop()
            node_stats = residuals[rows], hessians[rows]
            splits = [
                (*_best_split(bins[name][rows], *node_stats), name)
                for name in sampled_features
                if len(path) < max_depth
            ]
            gain, split_bin, name = max(splits, default=(0, 0, ""))
            if gain > 0:
                for above in (False, True):
                    child_path = (
                        *path,
                        Condition(name, above, float(thresholds[name][split_bin])),
                    )
                    nodes.append(
                        (child_path, rows[(bins[name][rows] > split_bin) == above])
                    )
                    yield child_path
            elif path:
                log_odds[_evaluate_rule(path, features)] += (
                    _LEARNING_RATE * node_stats[0].sum() / (node_stats[1].sum() + 1)
                )


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent sorted values, taken at evenly spaced quantiles and at the largest gaps."""
    sorted_values = np.sort(values)
    ranks = np.linspace(0, len(sorted_values) - 2, _THRESHOLDS_PER_FEATURE).astype(int)
    ranks = np.append(ranks, np.argsort(np.diff(sorted_values), kind="stable")[-8:])
    return np.unique((sorted_values[ranks] + sorted_values[ranks + 1]) / 2)


def _best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the second-order gain of the best split and the last bin of its left child."""
    cum_count, cum_resid, cum_hess = (
        np.cumsum(np.bincount(bins, weights, 1))
        for weights in (None, residuals, hessians)
    )
    gains = (
        cum_resid**2 / (cum_hess + 1)
        + (cum_resid[-1] - cum_resid) ** 2 / (cum_hess[-1] - cum_hess + 1)
        - cum_resid[-1] ** 2 / (cum_hess[-1] + 1)
    )
    gains[np.minimum(cum_count, cum_count[-1] - cum_count) < _MIN_LEAF_ROWS] = 0
    best_bins = np.flatnonzero(gains == gains.max())
    return float(gains.max()), int(best_bins[len(best_bins) // 2])


def _lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, prior: float, l1_penalty: float
) -> np.ndarray:
    """Fit lasso logistic regression by proximal Newton with line search. Column 0 is the unpenalized intercept."""
    row_batches = [
        slice(start, start + _ROW_BATCH_SIZE)
        for start in range(0, len(labels), _ROW_BATCH_SIZE)
    ]

    def predict_log_odds(weights: np.ndarray) -> np.ndarray:
        return np.concatenate([design_matrix[rows] @ weights for rows in row_batches])

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * predict_log_odds(weights)).mean()
            + l1_penalty * np.abs(weights[1:]).sum()
        )

    weights = np.zeros(design_matrix.shape[1])
    weights[0] = prior
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(predict_log_odds(weights))
        std_devs = np.sqrt(np.maximum(probabilities * (1 - probabilities), 1e-5))
        gradient = sum(
            (probabilities - labels)[rows] @ design_matrix[rows] for rows in row_batches
        ) / len(labels)
        scaled_blocks = (
            design_matrix[rows] * std_devs[rows, None] for rows in row_batches
        )
        hessian = sum(block.T @ block for block in scaled_blocks) / len(labels)
        step, current_loss = _lasso_step(
            weights, gradient, hessian, l1_penalty
        ), compute_loss(weights)
        candidates = (weights + step / 2**halvings for halvings in range(8))
        new_weights = next(
            (
                candidate
                for candidate in candidates
                if compute_loss(candidate) < current_loss - 1e-6
            ),
            None,
        )
        if new_weights is None:
            break
        weights = new_weights
    return weights


def _lasso_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Compute a proximal Newton step by coordinate descent on the quadratic approximation.

    The intercept is solved in closed form, which centers the rule columns.
    """
    means = hessian[0] / hessian[0, 0]
    centered_grad = gradient - gradient[0] * means
    centered_hess = hessian - np.outer(hessian[0], means)
    new_weights = weights.copy()
    for _ in range(_COORDINATE_SWEEPS):
        for j in range(1, len(new_weights)):
            rho = new_weights[j] * centered_hess[j, j] - centered_grad[j]
            soft_thresholded = (
                (rho - np.copysign(l1_penalty, rho)) / centered_hess[j, j]
                if abs(rho) > l1_penalty
                else 0.0
            )
            if soft_thresholded != new_weights[j]:
                centered_grad += (soft_thresholded - new_weights[j]) * centered_hess[j]
                new_weights[j] = soft_thresholded
    step = new_weights - weights
    step[0] = -gradient[0] / hessian[0, 0] - means @ step
    return step
