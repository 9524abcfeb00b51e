"""Newton solver that minimises many logistic objectives in shared passes over the data.

MLlib fits one model at a time and, on nearly collinear inputs such as products of binary features,
scans the data about a hundred times per model. Newton's method needs fewer than ten passes. In each
pass, tasks aggregate every model's loss, gradient and Hessian, and only those sums are collected.
The Hessian grows quadratically with the feature count, so this suits up to about 100 features.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from rowsmith.errors import DataError
from rowsmith.operators.matrices import sum_over_rows

NO_FOLD = -1

_MAX_PASSES = 100
# Newton's method converges quadratically, so the step after one this small would be negligible.
_STEP_TOLERANCE = 1e-5
# With only one class, the intercept diverges while the mean loss plateaus.
_GAIN_TOLERANCE = 1e-13
# Round-off from a different task completion order can inflate the objective by up to this factor.
_ROUNDOFF_FACTOR = 1 + 1e-10


class Problem(NamedTuple):
    """The objective ``|w|^2 / 2 + c * (summed log loss)``, excluding the held-out fold."""

    c: float
    held_out: int = NO_FOLD


class Solution(NamedTuple):
    """A problem's optimal coefficients, with the mean log loss over its ``n_rows`` training rows."""

    weights: list[float]
    intercept: float
    n_rows: int
    log_loss: float
    held_out_accuracy: float | None


def minimize(df: DataFrame, problems: Sequence[Problem]) -> dict[Problem, Solution]:
    """Solve all problems. Columns must be the features, then label, fold and duplicate count."""
    n_weights = len(df.columns) - 2
    solvers = [_NewtonSolver(problem, n_weights) for problem in problems]
    for _ in range(_MAX_PASSES):
        active = [solver for solver in solvers if solver.solution is None]
        if not active:
            return {solver.problem: solver.solution for solver in solvers}
        aggregate_batch = partial(
            _Sums.of_batch,
            weights=np.array([solver.trial for solver in active]),
            held_out=np.array([solver.problem.held_out for solver in active]),
        )
        totals = sum_over_rows(
            df, aggregate_batch, (len(active), _Sums.packed_length(n_weights))
        )
        for solver, packed in zip(active, totals, strict=True):
            solver.advance(_Sums.unpack(packed, n_weights))
    raise RuntimeError(f"a logistic model did not converge in {_MAX_PASSES} passes")


class _Sums(NamedTuple):
    """One model's aggregates for a pass, sent as a flat array with the Hessian's upper triangle."""

    n_rows: float
    loss: float
    held_out_rows: float
    held_out_correct: float
    gradient: np.ndarray
    hessian: np.ndarray

    @staticmethod
    def of_batch(
        batch: np.ndarray, weights: np.ndarray, held_out: np.ndarray
    ) -> np.ndarray:
        """Return one row of packed sums per model, given its weights and held-out fold."""
        *features, label, fold, row_counts = batch.T
        inputs = np.vstack([*features, np.ones(len(batch))])
        train_counts = row_counts * (fold != held_out[:, None])
        held_out_counts = row_counts - train_counts

        log_odds = weights @ inputs
        exp_neg_abs = np.exp(-np.abs(log_odds))
        probability = np.where(log_odds > 0, 1.0, exp_neg_abs) / (1 + exp_neg_abs)
        loss = np.log1p(exp_neg_abs) + np.maximum(log_odds, 0) - label * log_odds
        curvature = train_counts * exp_neg_abs / (1 + exp_neg_abs) ** 2
        totals = [
            train_counts,
            train_counts * loss,
            held_out_counts,
            held_out_counts * ((log_odds > 0) == label),
        ]
        return np.column_stack(
            [
                *(total.sum(axis=1) for total in totals),
                (train_counts * (probability - label)) @ inputs.T,
                *(curvature @ (inputs[i] * inputs[i:]).T for i in range(len(inputs))),
            ]
        )

    @staticmethod
    def packed_length(n_weights: int) -> int:
        """Return the packed length: four totals, the gradient and the Hessian's upper triangle."""
        return 4 + n_weights + n_weights * (n_weights + 1) // 2

    @classmethod
    def unpack(cls, packed: np.ndarray, n_weights: int) -> "_Sums":
        """Unpack the sums, raising ``DataError`` for an empty training set or non-finite values."""
        totals, gradient, upper_triangle = np.split(packed, [4, 4 + n_weights])
        hessian, (i, j) = np.empty((n_weights, n_weights)), np.triu_indices(n_weights)
        hessian[i, j] = hessian[j, i] = upper_triangle
        sums = cls(*totals.tolist(), gradient, hessian)
        if not sums.n_rows:
            raise DataError("there are no rows to fit a logistic model to")
        if not np.isfinite(packed).all():
            raise DataError(
                "the inputs of a logistic model must be finite and not null"
            )
        return sums


class _NewtonSolver:
    """Iteration state for one problem. The last weight is the intercept, which is not penalised."""

    def __init__(self, problem: Problem, n_weights: int):
        self.problem = problem
        self.trial = np.zeros(n_weights)
        self.solution: Solution | None = None
        self._penalty = np.append(np.full(n_weights - 1, 1 / problem.c), 0.0)
        self._best, self._lowest = self.trial, np.inf

    def advance(self, sums: _Sums) -> None:
        """Take a Newton step from the trial weights, or backtrack halfway if the objective rose."""
        objective = sums.loss + self._penalty @ self.trial**2 / 2
        if objective > self._lowest * _ROUNDOFF_FACTOR:
            self.trial = (self._best + self.trial) / 2
            return
        self._best, self._lowest = self.trial, objective

        gradient = sums.gradient + self._penalty * self.trial
        step = np.linalg.solve(sums.hessian + np.diag(self._penalty), gradient)
        self.trial = self.trial - step
        if (
            np.abs(step).max() < _STEP_TOLERANCE
            or gradient @ step < _GAIN_TOLERANCE * sums.n_rows
        ):
            self.solution = self._settle(sums, step)

    def _settle(self, sums: _Sums, step: np.ndarray) -> Solution:
        """Build the solution, extrapolating the loss over the tiny final step to save a pass."""
        loss = sums.loss - sums.gradient @ step + step @ sums.hessian @ step / 2
        accuracy = (
            sums.held_out_correct / sums.held_out_rows if sums.held_out_rows else None
        )
        *weights, intercept = self.trial.tolist()
        return Solution(
            weights, intercept, int(sums.n_rows), float(loss / sums.n_rows), accuracy
        )
