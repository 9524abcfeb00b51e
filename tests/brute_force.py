"""In-memory NumPy and pandas reference implementations for logistic regression."""

from itertools import combinations

import numpy as np
import pandas as pd

from rowsmith.plans.passengers import SPENDING_COLUMNS


def logistic_scores(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the predicted probability for each row. The last weight is the intercept."""
    return (1 + np.tanh((x @ weights[:-1] + weights[-1]) / 2)) / 2


def logistic_weights(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Minimise |w|^2 / 2 + c * (summed log loss) using damped Newton iterations."""
    inputs = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    weights = np.zeros(inputs.shape[1])
    for _ in range(200):
        p = logistic_scores(x, weights)
        hessian = penalty + c * (inputs.T * p * (1 - p)) @ inputs
        weights -= 0.25 * np.linalg.solve(
            hessian, penalty @ weights + c * inputs.T @ (p - y)
        )
    return weights


def standardized_inputs(
    passengers: pd.DataFrame, train: pd.DataFrame, median_age: float | None = None
) -> np.ndarray:
    """Build the six base features, standardised on ``train``, then their 15 interaction terms."""

    def extract_features(pdf: pd.DataFrame) -> np.ndarray:
        age = pdf.age.fillna(train.age.median() if median_age is None else median_age)
        total_spend = pdf[list(SPENDING_COLUMNS)].sum(axis=1)
        side = pdf.cabin.str.rpartition("/")[2]
        columns = [
            age,
            pdf.cryo_sleep.eq(True),
            age <= 5,
            total_spend,
            side.eq("S"),
            pdf.cabin.isna(),
        ]
        return np.column_stack(columns).astype(float)

    x_train = extract_features(train)
    scaled = (extract_features(passengers) - x_train.mean(axis=0)) / x_train.std(axis=0)
    return np.column_stack([scaled, *(a * b for a, b in combinations(scaled.T, 2))])
