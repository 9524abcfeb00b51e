"""Logistic regression on six compact passenger features and their pairwise interactions."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.indicators import indicator
from rowsmith.functions.logic import as_bit
from rowsmith.models.logistic import LogisticClassifier, fit_path, search_c
from rowsmith.models.selection import SearchResult
from rowsmith.operators.impute import MedianModeImputer
from rowsmith.operators.metrics import DECISION_THRESHOLD
from rowsmith.operators.reshape import aggregate_per_item
from rowsmith.operators.scale import PairwiseProducts, Standardizer
from rowsmith.operators.splits import FIT, SPLIT_NAME, holdout_split, with_folds
from rowsmith.operators.stage import Stage
from rowsmith.plans.passengers import (
    ID,
    LABEL,
    SEED,
    extract_cabin_suffix,
    is_child,
    total_spending,
)
from rowsmith.runtime.actions import run_concurrently, create_small_dataframe

COMPACT_INPUTS = [
    "age",
    "cryo_sleep",
    "is_toddler",
    "total_spend",
    "side_s",
    "side_unknown",
]
INTERACTION_INPUTS = [
    *COMPACT_INPUTS,
    *PairwiseProducts(inputCols=COMPACT_INPUTS).products(),
]
DEFAULT_C = 1.0
# Grid search values for C, from strongest to weakest regularization.
C_GRID = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)


class CompactInputs(Transformer, Stage):
    """Derives non-null compact features from raw passengers. Requires a non-null age."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                "cryo_sleep": indicator(F.col("cryo_sleep"), True),
                "is_toddler": as_bit(is_child()),
                "total_spend": total_spending(),
                "side_s": indicator(extract_cabin_suffix(), "S"),
                "side_unknown": as_bit(F.isnull("cabin")),
            }
        )


def build_compact_stages() -> list:
    """Build the stages that transform raw passengers into the compact features."""
    return [MedianModeImputer(medianCols=["age"]), CompactInputs()]


def build_scaling_stages() -> list:
    """Build the stages that standardize the compact features, then add unscaled interactions."""
    return [
        Standardizer(inputCols=COMPACT_INPUTS),
        PairwiseProducts(inputCols=COMPACT_INPUTS),
    ]


def fit_input_pipeline(train: DataFrame) -> PipelineModel:
    """Fit the pipeline that transforms raw passengers into the interaction model's 21 features."""
    return Pipeline(stages=[*build_compact_stages(), *build_scaling_stages()]).fit(
        train
    )


def fit_logistic(
    train: DataFrame, interactions: bool = False, c: float = DEFAULT_C
) -> PipelineModel:
    """Fit a pipeline that scores raw passengers; its last stage holds the coefficients."""
    classifier = LogisticClassifier(
        c, interactions, inputCols=COMPACT_INPUTS, labelCol=LABEL
    )
    return Pipeline(
        stages=[*build_compact_stages(), *build_scaling_stages(), classifier]
    ).fit(train)


def tune_c(
    train: DataFrame, c_grid: Sequence[float] = C_GRID, n_folds: int = 5
) -> SearchResult:
    """Cross-validate the interaction model's ``c``; the refit best model scores raw passengers."""
    preprocessor, folds_df = run_concurrently(
        train.sparkSession,
        lambda: fit_input_pipeline(train),
        lambda: with_folds(train, ID, LABEL, n_folds, SEED),
    )
    features = preprocessor.transform(folds_df)
    result, _ = search_c(
        features, COMPACT_INPUTS, LABEL, c_grid, n_folds, interactions=True
    )
    return replace(result, model=PipelineModel([*preprocessor.stages, result.model]))


def candidates_table(spark: SparkSession, result: SearchResult) -> DataFrame:
    """Return each candidate ``c`` from a grid search with its accuracy."""
    return result.table(spark, "c double", lambda c: [c])


def regularization_path(
    train: DataFrame, c_grid: Sequence[float] = C_GRID
) -> DataFrame:
    """Return the interaction model's objective, training loss and weight norm for each ``c``."""
    scaled_df = fit_input_pipeline(train).transform(train)
    fits = fit_path(scaled_df, COMPACT_INPUTS, LABEL, c_grid, interactions=True)
    rows = [(fit.c, fit.objective, fit.log_loss, fit.weight_norm) for fit in fits]
    schema = "c double, objective double, log_loss double, weight_norm double"
    return create_small_dataframe(train.sparkSession, rows, schema)


def compare_models(
    train: DataFrame, c_grid: Sequence[float] = C_GRID, n_folds: int = 5
) -> DataFrame:
    """Compare the plain, interaction and tuned models on the same 20% holdout set.

    Missing ages are imputed with the median of the whole table. Otherwise, holdout rows do not
    affect scaling, fitting or the selection of ``c``. The search always includes ``c = 1``.
    """
    spark = train.sparkSession
    is_fit_split = F.col(SPLIT_NAME) == FIT
    preprocessor, split_df = run_concurrently(
        spark,
        lambda: Pipeline(stages=build_compact_stages()).fit(train),
        lambda: holdout_split(train, ID, seed=SEED),
    )
    features = preprocessor.transform(split_df)
    scaler, folds_df = run_concurrently(
        spark,
        lambda: Pipeline(stages=build_scaling_stages()).fit(
            features.where(is_fit_split)
        ),
        lambda: with_folds(features.where(is_fit_split), ID, LABEL, n_folds, SEED),
    )
    fit_df = scaler.transform(folds_df)
    c_candidates = [*c_grid, DEFAULT_C]
    plain_classifier = LogisticClassifier(
        DEFAULT_C, inputCols=COMPACT_INPUTS, labelCol=LABEL
    )
    plain_model, (search, models_by_c) = run_concurrently(
        spark,
        lambda: plain_classifier.fit(fit_df),
        lambda: search_c(
            fit_df, COMPACT_INPUTS, LABEL, c_candidates, n_folds, interactions=True
        ),
    )

    models = [plain_model, models_by_c[DEFAULT_C], search.model]
    model_info = {
        "model_name": ["plain", "interactions", "tuned"],
        "n_features": [
            len(COMPACT_INPUTS),
            len(INTERACTION_INPUTS),
            len(INTERACTION_INPUTS),
        ],
    }
    accuracies = [
        F.avg(as_bit((m.score() > DECISION_THRESHOLD) == F.col(LABEL))) for m in models
    ]
    metrics = {
        "fit_rows": [F.lit(search.n_rows).cast("bigint")] * len(models),
        "validation_rows": [F.count("*")] * len(models),
        "c": [F.lit(c) for c in (DEFAULT_C, DEFAULT_C, search.best)],
        "cv_accuracy": [
            F.lit(a) for a in (None, None, search.accuracies[search.best].mean)
        ],
        "accuracy": accuracies,
        "gain": [accuracy - accuracies[0] for accuracy in accuracies],
    }
    return aggregate_per_item(
        scaler.transform(features.where(~is_fit_split)), model_info, metrics
    )
