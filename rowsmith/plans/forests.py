"""Random forest training, evaluation and tuning on passenger data."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.models.forest import ForestSettings, feature_importances, fit_forest
from rowsmith.operators.encode import CategoryEncoder, CategoryEncoderModel
from rowsmith.operators.impute import MedianModeImputer
from rowsmith.operators.metrics import (
    PREDICTED,
    SCORE,
    class_report,
    unpivot_confusion_counts,
    confusion_counts,
    with_accuracy,
)
from rowsmith.operators.reshape import union_all
from rowsmith.operators.splits import (
    FIT,
    FOLD,
    SPLIT_NAME,
    VALIDATION,
    holdout_split,
    with_folds,
)
from rowsmith.plans.exports import write_predictions
from rowsmith.plans.feature_tables import get_input_columns
from rowsmith.plans.passengers import (
    DATASET,
    ID,
    LABEL,
    NUMERIC_COLUMNS,
    SEED,
    TEST,
    union_datasets,
)
from rowsmith.plans.preparation import prepare_features
from rowsmith.runtime.actions import run_concurrently, create_small_dataframe
from rowsmith.runtime.scratch import temporary_tables
from rowsmith.runtime.session import WIDE_PLAN_SETTINGS, session_defaults
from rowsmith.runtime.sizing import repartition_if_small
from rowsmith.sources.csv_files import save_csv
from rowsmith.sources.fitted import save_model
from rowsmith.sources.tables import save_each, save_table

# Baseline hyperparameters, and the raw categorical features used alongside age and spending.
BASELINE_SETTINGS = ForestSettings(n_trees=100, max_depth=10)
BASELINE_CATEGORIES = ("home_planet", "cryo_sleep", "destination", "vip")

# Default number of features in the feature importance report.
TOP_FEATURES = 15


@dataclass(frozen=True)
class ForestRun:
    """Result of a training run: the model, passenger scores and saved reports keyed by name."""

    model: PipelineModel
    scores: DataFrame
    reports: dict[str, DataFrame]


def build_baseline_imputer() -> MedianModeImputer:
    """Build the baseline imputer, which uses only the medians and modes of raw training data."""
    return MedianModeImputer(NUMERIC_COLUMNS, BASELINE_CATEGORIES)


def fit_baseline_inputs(train: DataFrame) -> PipelineModel:
    """Fit the baseline preprocessing pipeline on raw passengers.

    Mode imputation adds no new categories, so both stages can be fit concurrently on the raw rows.
    """
    stages = (build_baseline_imputer(), CategoryEncoder(BASELINE_CATEGORIES))
    return PipelineModel(
        run_concurrently(train.sparkSession, *(partial(s.fit, train) for s in stages))
    )


def get_baseline_display_names(preprocessor: PipelineModel) -> dict[str, str]:
    """Map the baseline feature columns, in order, to their display names."""
    return {name: name for name in NUMERIC_COLUMNS} | _get_indicator_display_names(
        preprocessor
    )


def fit_baseline(
    train: DataFrame, settings: ForestSettings = BASELINE_SETTINGS
) -> PipelineModel:
    """Fit the baseline imputer, encoder and random forest on only the given raw passengers."""
    preprocessor = fit_baseline_inputs(train)
    feature_cols = list(get_baseline_display_names(preprocessor))
    forest = fit_forest(
        preprocessor.transform(train), feature_cols, LABEL, settings, SEED, key=ID
    )
    return PipelineModel([*preprocessor.stages, *forest.stages])


def top_importances(
    spark: SparkSession, model: PipelineModel, k: int = TOP_FEATURES
) -> DataFrame:
    """Return the top ``k`` features ranked by importance, breaking ties by name."""
    display_names = _get_indicator_display_names(model)
    importances = [
        (display_names.get(name, name), value)
        for name, value in feature_importances(model).items()
    ]
    ranked = sorted(importances, key=lambda item: (-item[1], item[0]))[:k]
    rows = [(rank, *item) for rank, item in enumerate(ranked, start=1)]
    return create_small_dataframe(
        spark, rows, "place int, feature_name string, importance double"
    )


def train_baseline(
    train: DataFrame,
    test: DataFrame,
    output: str,
    settings: ForestSettings = BASELINE_SETTINGS,
) -> ForestRun:
    """Fit the baseline on 80% of ``train``, evaluate on the holdout, and score ``test``."""
    split_df = holdout_split(train, ID, seed=SEED)
    model = fit_baseline(split_df.where(F.col(SPLIT_NAME) == FIT), settings)
    return score_and_report(model, split_df, test, output)


def prepare_and_train(
    train: DataFrame,
    test: DataFrame,
    output: str,
    settings: ForestSettings = BASELINE_SETTINGS,
) -> ForestRun:
    """Write the full feature tables, then train, evaluate and predict from the written files."""
    prepared = prepare_features(train, test, output)
    with temporary_tables(train.sparkSession) as save_temp:
        # Materialize to a temporary table to parse the files once without using executor memory.
        features = save_temp(prepared.train, "features")
        split_df = holdout_split(features, ID, seed=SEED)
        fit_df = split_df.where(F.col(SPLIT_NAME) == FIT)
        model = fit_forest(
            fit_df, get_input_columns(features.columns), LABEL, settings, SEED, key=ID
        )
        return score_and_report(model, split_df, prepared.test, output)


def out_of_fold_scores(
    train: DataFrame, settings: ForestSettings = BASELINE_SETTINGS, n_folds: int = 5
) -> DataFrame:
    """Score each fold with a baseline pipeline, including imputation, fit on the other folds."""
    folds_df = with_folds(train, ID, LABEL, n_folds, SEED)

    def score_fold(fold: int) -> DataFrame:
        is_holdout = F.col(FOLD) == fold
        model = fit_baseline(folds_df.where(~is_holdout), settings)
        return model.transform(folds_df.where(is_holdout)).select(
            ID, LABEL, FOLD, SCORE, PREDICTED
        )

    return union_all(
        run_concurrently(
            train.sparkSession, *(partial(score_fold, f) for f in range(n_folds))
        )
    )


def score_and_report(
    model: PipelineModel, split_df: DataFrame, test: DataFrame, output: str
) -> ForestRun:
    """Score all passengers once, then write predictions and reports from the saved scores."""
    spark = split_df.sparkSession
    combined_df = union_datasets(split_df, test.withColumn(SPLIT_NAME, F.lit(TEST)))
    scored_df = model.transform(repartition_if_small(combined_df))
    scored_df = scored_df.select(DATASET, ID, SPLIT_NAME, LABEL, SCORE, PREDICTED)
    with session_defaults(spark, WIDE_PLAN_SETTINGS):
        scores, _ = run_concurrently(
            spark,
            lambda: save_table(scored_df, f"{output}/scores"),
            lambda: save_model(spark, model, f"{output}/model"),
        )

    is_test = F.col(DATASET) == TEST
    counts_by_split = confusion_counts(scores.where(~is_test), [SPLIT_NAME], LABEL)
    counts = create_small_dataframe(
        spark, counts_by_split.collect(), counts_by_split.schema
    )
    validation_counts = counts.where(F.col(SPLIT_NAME) == VALIDATION).drop(SPLIT_NAME)
    reports = {
        "accuracy": with_accuracy(counts).select(
            SPLIT_NAME, "n_rows", "correct", "accuracy"
        ),
        "classification_report": class_report(validation_counts),
        "confusion_matrix": unpivot_confusion_counts(validation_counts),
        "feature_importance": top_importances(spark, model),
    }
    _, saved_reports = run_concurrently(
        spark,
        lambda: write_predictions(scores.where(is_test), f"{output}/predictions"),
        lambda: save_each(save_csv, reports, output),
    )
    return ForestRun(model, scores, saved_reports)


def _get_indicator_display_names(model: PipelineModel) -> dict[str, str]:
    encoders = (
        stage for stage in model.stages if isinstance(stage, CategoryEncoderModel)
    )
    return {
        i.column_name: i.title for encoder in encoders for i in encoder.indicators()
    }
