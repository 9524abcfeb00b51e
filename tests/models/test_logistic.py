"""Tests for logistic regression against MLlib and the first-order optimality condition."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from rowsmith.errors import DataError
from rowsmith.models.logistic import LogisticClassifier, fit_path, search_c
from tests.brute_force import logistic_scores, logistic_weights

FEATURES = ["plain", "flag", "mirror", "long_tail", "constant"]
_rng = np.random.default_rng(8)
_flag = _rng.integers(0, 2, 3000)
X = np.column_stack(
    [
        _rng.normal(size=3000),
        _flag,
        1 - _flag,
        _rng.lognormal(0, 1.5, 3000),
        np.zeros(3000),
    ]
)
Y = _rng.random(3000) < logistic_scores(X, np.array([1.5, 1, 0, -0.4, 0, 0.2]))
FOLDS = np.arange(3000) % 5


def _rows(table, x, y, folds):
    schema = ", ".join(f"{name} double" for name in FEATURES[: x.shape[1]])
    values = (
        (*row, bool(label), fold) for row, label, fold in zip(x, y, folds, strict=True)
    )
    return table(f"{schema}, label boolean, fold int", values)


@pytest.fixture(scope="module")
def examples(table):
    return _rows(table, X, Y, FOLDS)


def _get_weights(model):
    return np.array(list(model.coefficients().values()))


def _fit(df, features=FEATURES, c=1.0):
    return LogisticClassifier(c, inputCols=features, labelCol="label").fit(df)


def test_weights_match_mllib(examples):
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        examples
    )
    mllib_model = LogisticRegression(
        regParam=1 / (0.1 * len(X)), standardization=False, tol=1e-12
    ).fit(vectors.withColumn("label", F.col("label").cast("double")))
    expected = [*mllib_model.coefficients, mllib_model.intercept]
    assert _get_weights(_fit(examples, c=0.1)) == pytest.approx(expected, abs=1e-5)


def test_every_fit_on_regularization_path_is_optimal(examples):
    fits = fit_path(examples, FEATURES, "label", [0.001, 1.0, 100.0])
    for fit in fits:
        weights = _get_weights(fit.model)
        scores = logistic_scores(X, weights)
        gradient = np.append(
            X.T @ (scores - Y) + weights[:-1] / fit.c, (scores - Y).sum()
        )
        assert np.abs(gradient).max() < 1e-5
        assert fit.log_loss == pytest.approx(
            -np.log(np.where(Y, scores, 1 - scores)).mean(), 1e-10
        )
    objectives = [fit.objective for fit in fits]
    assert objectives == sorted(objectives, reverse=True)


def test_scores_are_probabilities_for_extreme_inputs(table, examples):
    model = _fit(examples)
    x = np.vstack([X[:5], X[:2] * 1e300])
    scored = model.transform(_rows(table, x, Y[:7], FOLDS[:7])).collect()
    expected = logistic_scores(x, _get_weights(model))
    assert [row.score for row in scored] == pytest.approx(expected)
    assert [row.predicted for row in scored] == list(expected > 0.5)


def test_grid_search_matches_independent_fold_fits(examples):
    result, _ = search_c(examples, FEATURES, "label", [10.0, 0.0001])
    for c, actual in result.accuracies.items():
        accuracies = []
        for held_out in (FOLDS == fold for fold in range(5)):
            weights = logistic_weights(X[~held_out], Y[~held_out], c)
            accuracies.append(
                ((logistic_scores(X[held_out], weights) > 0.5) == Y[held_out]).mean()
            )
        assert actual == pytest.approx(
            (np.mean(accuracies), min(accuracies), max(accuracies))
        )
    assert (result.best, result.n_rows) == (10.0, len(X))
    assert _get_weights(result.model) == pytest.approx(
        logistic_weights(X, Y, 10.0), abs=1e-7
    )


def test_converges_on_separable_data_and_breaks_ties_by_smallest_c(table):
    x = np.array([[-300.0], [2.0], [-2.0], [1.0]] * 5)
    result, _ = search_c(
        _rows(table, x, x[:, 0] > 0, FOLDS[:20]), ["plain"], "label", [1e4, 100.0]
    )
    assert result.best == 100.0
    assert result.accuracies[1e4].mean == 1


def test_single_class_training_data_predicts_that_class(table):
    df = _rows(table, X[:9], [False] * 9, FOLDS[:9]).coalesce(1)
    assert _fit(df).transform(df).where("score < 1e-6").count() == 9


def test_rejects_empty_input_and_null_features(examples):
    with pytest.raises(DataError, match="no rows"):
        _fit(examples.limit(0))
    with pytest.raises(DataError, match="not null"):
        _fit(examples.withColumn("flag", F.nullif("flag", F.lit(1))))
