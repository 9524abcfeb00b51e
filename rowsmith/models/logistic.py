"""L2-regularised logistic regression, for a single model or a whole hyperparameter search at once.

Each model minimises ``|w|^2 / 2 + c * (summed log loss)``, with an unpenalised intercept.

With ``interactions``, the model also uses the interaction terms from :class:`PairwiseProducts`.
During fitting they are computed internally, after duplicate rows have been aggregated into counts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.names import column, columns_by_name
from rowsmith.models.newton import NO_FOLD, Problem, Solution, minimize
from rowsmith.models.selection import FoldAccuracies, SearchResult, best_of
from rowsmith.operators.metrics import SCORE, with_prediction
from rowsmith.operators.scale import PairwiseProducts
from rowsmith.operators.splits import FOLD
from rowsmith.operators.stage import Stage, param
from rowsmith.runtime.scratch import temporary_tables


class LogisticModel(Model, Stage):
    """Scores rows with a native column expression, so it also works on streaming DataFrames."""

    weights = param("weights", "coefficient of each input column")
    intercept = param("intercept", "log odds of a row whose inputs are all 0")

    def coefficients(self) -> dict[str, float]:
        """Return the weights by column name, followed by the ``intercept``."""
        return self.getOrDefault(self.weights) | {
            "intercept": self.getOrDefault(self.intercept)
        }

    def score(self) -> Column:
        """Return the probability of the positive class."""
        terms = (
            column(name) * weight
            for name, weight in self.getOrDefault(self.weights).items()
        )
        log_odds = sum(terms, F.lit(self.getOrDefault(self.intercept)))
        return 1 / (1 + F.exp(-log_odds))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_prediction(dataset.withColumn(SCORE, self.score()))


class LogisticClassifier(Estimator, Stage, HasInputCols, HasLabelCol):
    """Fits one model to non-null numeric columns, which should be on comparable scales."""

    c = param(
        "c",
        "weight of the summed log loss against the penalty; smaller regularises more",
    )
    interactions = param("interactions", "also weigh the product of every two inputs")

    def __init__(self, c=1.0, interactions=False, **params):
        super().__init__(c=c, interactions=interactions, **params)

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        c = self.getOrDefault(self.c)
        interactions = self.getOrDefault(self.interactions)
        (fit,) = fit_path(
            dataset, self.getInputCols(), self.getLabelCol(), [c], interactions
        )
        return fit.model


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model, its mean log loss over ``n_rows`` rows, and the L2 norm of its weights."""

    c: float
    model: LogisticModel
    n_rows: int
    log_loss: float
    weight_norm: float

    @property
    def objective(self) -> float:
        """The minimised objective, on the scale of the mean log loss."""
        return self.weight_norm**2 / (2 * self.c * self.n_rows) + self.log_loss


def fit_path(
    df: DataFrame,
    input_cols: Sequence[str],
    label_col: str,
    c_values: Sequence[float],
    interactions: bool = False,
) -> list[LogisticFit]:
    """Fit one model per value of ``c`` on all rows, sharing passes over the data."""
    problems = [Problem(c) for c in c_values]
    feature_cols, solutions = _solve(
        df, input_cols, label_col, F.lit(0), problems, interactions
    )
    return [
        LogisticFit(
            c,
            _build_model(feature_cols, s),
            s.n_rows,
            s.log_loss,
            math.hypot(*s.weights),
        )
        for (c, _), s in solutions.items()
    ]


def search_c(
    df: DataFrame,
    input_cols: Sequence[str],
    label_col: str,
    c_values: Sequence[float],
    n_folds: int = 5,
    interactions: bool = False,
) -> tuple[SearchResult, dict[float, LogisticModel]]:
    """Cross-validate each ``c`` using the ``fold`` column; ties go to the smallest ``c``.

    Every candidate is also fitted on all rows in the same passes, so refitting the best one needs
    no extra pass. These models are returned alongside the search result.
    """
    c_values = sorted(set(c_values))
    problems = [
        Problem(c, fold) for c in c_values for fold in (NO_FOLD, *range(n_folds))
    ]
    feature_cols, solutions = _solve(
        df, input_cols, label_col, F.col(FOLD), problems, interactions
    )
    accuracies = {
        c: FoldAccuracies.of(
            solutions[Problem(c, fold)].held_out_accuracy for fold in range(n_folds)
        )
        for c in c_values
    }
    models = {c: _build_model(feature_cols, solutions[Problem(c)]) for c in c_values}
    best_c = best_of(accuracies)
    return (
        SearchResult(
            accuracies, best_c, models[best_c], solutions[Problem(best_c)].n_rows
        ),
        models,
    )


def _solve(
    df: DataFrame,
    input_cols: Sequence[str],
    label_col: str,
    fold_expr: Column,
    problems: Sequence[Problem],
    interactions: bool,
) -> tuple[list[str], dict[Problem, Solution]]:
    """Return the feature column names and the solution to each problem.

    Duplicates are aggregated into counts first, so each pass scales with the distinct row count.
    """
    if not all(0 < problem.c < math.inf for problem in problems):
        raise ValueError("c must be a positive number")
    interaction_stage = PairwiseProducts(
        inputCols=list(input_cols) if interactions else []
    )
    feature_cols = [*input_cols, *interaction_stage.products()]
    grouped = df.groupBy(
        *columns_by_name([*input_cols, label_col]), fold_expr.alias(FOLD)
    )
    with temporary_tables(df.sparkSession) as materialize:
        distinct_df = materialize(
            grouped.agg(F.count("*").alias("_copies")), "logistic-inputs"
        )
        solver_cols = columns_by_name([*feature_cols, label_col, FOLD, "_copies"])
        return feature_cols, minimize(
            interaction_stage.transform(distinct_df).select(*solver_cols), problems
        )


def _build_model(feature_cols: Sequence[str], solution: Solution) -> LogisticModel:
    weights = dict(zip(feature_cols, solution.weights, strict=True))
    return LogisticModel(weights=weights, intercept=solution.intercept)
