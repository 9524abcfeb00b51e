"""Queries that evaluate retired models from the score log.

Every query uses each model's latest valid score for each labelled passenger and reports metrics
per model and split.
"""

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators import curves, metrics
from rowsmith.plans.evaluation import MODEL_AND_SPLIT, accuracy_gains, leaderboard
from rowsmith.plans.passengers import LABEL
from rowsmith.queries._tables import read_archived_scores


def accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's accuracy on the training and holdout splits."""
    return metrics.with_accuracy(_compute_confusion_counts(spark, data_dir)).drop(
        *metrics.CONFUSION_CELLS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers by actual and predicted label, including zero counts."""
    return metrics.unpivot_confusion_counts(_compute_confusion_counts(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    return metrics.class_report(_compute_confusion_counts(spark, data_dir))


def accuracy_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy gain over the recorded accuracy and over the first model."""
    return accuracy_gains(read_archived_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the false positive and true positive rates at each distinct score threshold."""
    return curves.roc_points(
        _compute_threshold_counts(spark, data_dir), MODEL_AND_SPLIT
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC, which is null unless both classes are present."""
    summary = curves.summarize_curves(
        _compute_threshold_counts(spark, data_dir), MODEL_AND_SPLIT
    )
    return summary.select(*MODEL_AND_SPLIT, "positives", "negatives", "auc")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each distinct score threshold."""
    return curves.precision_recall_points(
        _compute_threshold_counts(spark, data_dir), MODEL_AND_SPLIT
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision, weighting each threshold's precision by its increase in recall."""
    summary = curves.summarize_curves(
        _compute_threshold_counts(spark, data_dir), MODEL_AND_SPLIT
    )
    return summary.select(*MODEL_AND_SPLIT, "positives", "average_precision")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by accuracy and report their precision, recall, F1 and ROC AUC."""
    return leaderboard(_compute_threshold_counts(spark, data_dir)).drop(
        "average_precision"
    )


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        read_archived_scores(spark, data_dir), MODEL_AND_SPLIT, LABEL
    )


def _compute_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_counts(
        read_archived_scores(spark, data_dir), MODEL_AND_SPLIT, LABEL
    )
