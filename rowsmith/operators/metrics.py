"""Binary classification metrics for any number of models at once.

Only :func:`confusion_counts` scans the data. All other metrics are derived from its four counts,
which are additive across batches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.logic import as_bit
from rowsmith.functions.names import column, columns_by_name
from rowsmith.functions.numeric import ratio_or_zero
from rowsmith.operators.reshape import expand_rows

SCORE, PREDICTED = "score", "predicted"
DECISION_THRESHOLD = 0.5

# Maps each confusion matrix cell to its (actual, predicted) labels.
CONFUSION_CELLS = {
    "true_pos": (True, True),
    "false_pos": (False, True),
    "true_neg": (False, False),
    "false_neg": (True, False),
}


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add ``predicted``, which is true where ``score`` exceeds 0.5."""
    return scored_df.withColumn(PREDICTED, F.col(SCORE) > DECISION_THRESHOLD)


def confusion_counts(
    df: DataFrame, by: Sequence[str], label: str, prediction: str = PREDICTED
) -> DataFrame:
    """Compute confusion counts per group, ignoring rows with a null label or prediction."""
    counts = (
        F.count_if((column(label) == actual) & (column(prediction) == predicted)).alias(
            cell
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return df.groupBy(*columns_by_name(by)).agg(*counts)


def with_accuracy(counts_df: DataFrame) -> DataFrame:
    """Add ``n_rows``, ``correct`` and ``accuracy`` to confusion counts."""
    correct = F.col("true_pos") + F.col("true_neg")
    n_rows = correct + F.col("false_pos") + F.col("false_neg")
    return counts_df.withColumns(
        {
            "n_rows": n_rows,
            "correct": correct,
            "accuracy": F.try_divide(correct, n_rows),
        }
    )


def class_metrics(class_label: bool = True) -> dict[str, Column]:
    """Derive one class's precision, recall and F1 from confusion counts; 0 when undefined."""
    tp, fp, fn = _class_counts(class_label)
    return {
        "precision_value": ratio_or_zero(tp, tp + fp),
        "recall_value": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def unpivot_confusion_counts(counts_df: DataFrame) -> DataFrame:
    """Unpivot confusion counts into four rows of ``actual``, ``predicted`` and ``n_rows``."""
    cells = (
        {"actual": F.lit(actual), PREDICTED: F.lit(predicted), "n_rows": F.col(cell)}
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts_df.select("*", expand_rows(*cells)).drop(*CONFUSION_CELLS)


def class_report(counts_df: DataFrame) -> DataFrame:
    """Report precision, recall, F1 and support per ``report_line`` from confusion counts.

    A class gets a row if it occurs as a label or a prediction. ``macro_avg`` and ``weighted_avg``
    average those rows, and the ``accuracy`` row has the same value in all three metric columns.
    """
    neg = _class_report_row(False)
    pos = _class_report_row(True)
    metric_names = list(class_metrics())

    def build_summary(name: str, values: Sequence[Column]) -> dict[str, Column]:
        row = {
            "report_line": F.lit(name),
            **dict(zip(metric_names, values, strict=True)),
        }
        return row | {"support": F.col("n_rows"), "occurs": F.lit(True)}

    def average_metrics(neg_weight: Column, pos_weight: Column) -> list[Column]:
        return [
            ratio_or_zero(
                neg[name] * neg_weight + pos[name] * pos_weight, neg_weight + pos_weight
            )
            for name in metric_names
        ]

    report_rows = expand_rows(
        neg,
        pos,
        build_summary("accuracy", [F.col("accuracy")] * len(metric_names)),
        build_summary(
            "macro_avg", average_metrics(as_bit(neg["occurs"]), as_bit(pos["occurs"]))
        ),
        build_summary("weighted_avg", average_metrics(neg["support"], pos["support"])),
    )
    key_cols = columns_by_name(
        name for name in counts_df.columns if name not in CONFUSION_CELLS
    )
    return (
        with_accuracy(counts_df)
        .select(*key_cols, report_rows)
        .where("occurs")
        .drop("occurs")
    )


def _class_counts(class_label: bool) -> list[Column]:
    """Return the true positive, false positive and false negative counts for a class."""
    if class_label:
        return columns_by_name(["true_pos", "false_pos", "false_neg"])
    return columns_by_name(["true_neg", "false_neg", "false_pos"])


def _class_report_row(class_label: bool) -> dict[str, Column]:
    tp, fp, fn = _class_counts(class_label)
    return {
        "report_line": F.lit(class_label).cast("string"),
        **class_metrics(class_label),
        "support": tp + fn,
        "occurs": tp + fp + fn > 0,
    }
