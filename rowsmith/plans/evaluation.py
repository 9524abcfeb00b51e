"""Model evaluation from logged scores, without loading the models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.logic import as_bit
from rowsmith.operators import curves, metrics
from rowsmith.operators.metrics import PREDICTED, SCORE
from rowsmith.operators.relational import latest_per_key
from rowsmith.operators.splits import SPLIT_NAME
from rowsmith.plans.passengers import ID, LABEL
from rowsmith.runtime.scratch import materialize
from rowsmith.sources.csv_files import save_csv
from rowsmith.sources.tables import save_each

MODEL_NAME = "model_name"
MODEL_AND_SPLIT = [MODEL_NAME, SPLIT_NAME]

# The first model and its recorded accuracy serve as the baseline for later models.
BASELINE_MODEL = "linear_v1"
RECORDED_ACCURACY = 0.7395


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest non-null score and its prediction for each model and passenger."""
    valid_scores = score_log.where(F.isnotnull(SCORE))
    latest = latest_per_key(
        valid_scores, [ID, MODEL_NAME], order=["scored_at", "score_id"]
    )
    return metrics.with_prediction(latest.select(*MODEL_AND_SPLIT, ID, SCORE))


def get_known_labels(passengers: DataFrame) -> DataFrame:
    """Return the id and label of each labelled passenger."""
    return passengers.where(F.isnotnull(LABEL)).select(ID, LABEL)


def labelled_scores(score_log: DataFrame, passengers: DataFrame) -> DataFrame:
    """Join the latest scores to the non-null labels.

    Scores are deduplicated first, so the join sees at most one row per passenger and model.
    """
    return get_latest_scores(score_log).join(get_known_labels(passengers), ID)


def get_unlabelled_predictions(
    score_log: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Return the latest scores for passengers that have no label yet."""
    return get_latest_scores(score_log).join(
        passengers.where(F.isnull(LABEL)), ID, "left_semi"
    )


def accuracy_gains(
    labelled: DataFrame,
    baseline: str = BASELINE_MODEL,
    recorded_accuracy: float = RECORDED_ACCURACY,
) -> DataFrame:
    """Compute each model's accuracy gain over a recorded accuracy and over a baseline model.

    Models may have scored different passengers, so the baseline comparison uses only the
    ``shared_rows`` that the baseline also scored, in any split.
    """
    correct = as_bit(F.col(PREDICTED) == F.col(LABEL))
    # Each passenger has one row per model, so the window partitions stay small.
    baseline_correct = F.max(F.when(F.col(MODEL_NAME) == baseline, correct)).over(
        Window.partitionBy(ID)
    )
    return (
        labelled.withColumn("lead", correct - baseline_correct)
        .groupBy(*MODEL_AND_SPLIT)
        .agg(
            F.avg(correct).alias("accuracy"),
            (F.avg(correct) - recorded_accuracy).alias("gain_over_record"),
            F.count("lead").alias("shared_rows"),
            F.avg("lead").alias("gain_over_baseline"),
        )
    )


def leaderboard(thresholds: DataFrame) -> DataFrame:
    """Rank models by accuracy within each split, and include their class and curve metrics."""
    rank_window = Window.partitionBy(SPLIT_NAME).orderBy(F.desc("accuracy"), MODEL_NAME)
    return metrics.with_accuracy(
        curves.summarize_curves(thresholds, MODEL_AND_SPLIT)
    ).select(
        *MODEL_AND_SPLIT,
        "n_rows",
        "accuracy",
        *(metric.alias(name) for name, metric in metrics.class_metrics().items()),
        "auc",
        "average_precision",
        F.row_number().over(rank_window).alias("place"),
    )


def evaluate(
    score_log: DataFrame, passengers: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Write all metrics and curves for the logged models as CSV, and return them by name.

    The score log is deduplicated once and sorted once, and the reports share the results.
    """
    labelled = materialize(labelled_scores(score_log, passengers), "labelled-scores")
    counts = metrics.confusion_counts(labelled, MODEL_AND_SPLIT, LABEL)
    thresholds = curves.threshold_counts(labelled, MODEL_AND_SPLIT, LABEL)
    reports = {
        "leaderboard": leaderboard(thresholds),
        "accuracy_gains": accuracy_gains(labelled),
        "confusion_matrix": metrics.unpivot_confusion_counts(counts),
        "classification_report": metrics.class_report(counts),
        "roc_curve": curves.roc_points(thresholds, MODEL_AND_SPLIT),
        "precision_recall_curve": curves.precision_recall_points(
            thresholds, MODEL_AND_SPLIT
        ),
    }
    return save_each(save_csv, reports, output)
