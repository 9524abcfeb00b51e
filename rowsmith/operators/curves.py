"""ROC and precision-recall curves, and the areas under them, for any number of models at once.

MLlib's evaluators take one model at a time and bin scores by default. The exact operators here
keep every distinct score, and all take the output of :func:`threshold_counts`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.names import column, columns_by_name
from rowsmith.functions.numeric import ratio_or_zero
from rowsmith.operators.metrics import CONFUSION_CELLS, DECISION_THRESHOLD, SCORE
from rowsmith.operators.reshape import expand_rows
from rowsmith.operators.running import running_totals


def threshold_counts(
    df: DataFrame, by: Sequence[str], label_col: str, score_col: str = SCORE
) -> DataFrame:
    """Count true and false positives per group, using each distinct score as a ``threshold``.

    ``new_hits`` and ``new_alarms`` count the positive and negative labels at a threshold, ``hits``
    and ``alarms`` those at or above it, and ``hits_total`` and ``alarms_total`` those in the group.
    ``point_no`` numbers the thresholds from 1, highest first.
    """
    score_counts_df = (
        df.where(column(label_col).isNotNull() & column(score_col).isNotNull())
        .groupBy(*columns_by_name(by), column(score_col).alias("threshold"))
        .agg(
            F.count_if(column(label_col)).alias("new_hits"),
            F.count_if(~column(label_col)).alias("new_alarms"),
        )
    )
    increments = {
        "point_no": F.lit(1),
        "hits": F.col("new_hits"),
        "alarms": F.col("new_alarms"),
    }
    return running_totals(score_counts_df, by, [F.desc("threshold")], increments)


def roc_points(thresholds_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``fpr`` and ``tpr`` at every threshold, plus the origin as point 0.

    If a class is absent from a group, its rate is null at every point.
    """
    point = {name: F.col(name) for name in ("point_no", "threshold", "hits", "alarms")}
    origin = dict.fromkeys(point, F.lit(0)) | {
        "point_no": F.when(F.col("point_no") == 1, 0),
        "threshold": F.lit(None),
    }
    group_cols = columns_by_name(by)
    return (
        thresholds_df.select(
            *group_cols, "hits_total", "alarms_total", expand_rows(origin, point)
        )
        .where("point_no IS NOT NULL")
        .select(
            *group_cols,
            "point_no",
            "threshold",
            F.try_divide("alarms", "alarms_total").alias("fpr"),
            F.try_divide("hits", "hits_total").alias("tpr"),
        )
    )


def precision_recall_points(thresholds_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return precision and recall at every threshold; recall is 0 if there are no positives."""
    return thresholds_df.select(
        *columns_by_name(by),
        "point_no",
        "threshold",
        F.expr("hits / (hits + alarms)").alias("precision_value"),
        ratio_or_zero(F.col("hits"), F.col("hits_total")).alias("recall_value"),
    )


def summarize_curves(thresholds_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's ``positives``, ``negatives``, ``auc`` and ``average_precision``.

    Confusion matrix counts at the decision threshold are included, as they need no extra pass.
    """
    positives = F.sum("new_hits")
    negatives = F.sum("new_alarms")
    weighted_precision_sum = F.sum(F.expr("new_hits * (hits / (hits + alarms))"))
    prediction = F.col("threshold") > DECISION_THRESHOLD
    confusion_counts = (
        F.sum(
            F.when(
                prediction == predicted, F.col("new_hits" if actual else "new_alarms")
            ).otherwise(0)
        ).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return thresholds_df.groupBy(*columns_by_name(by)).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        _area_under_roc().alias("auc"),
        ratio_or_zero(weighted_precision_sum, positives).alias("average_precision"),
        *confusion_counts,
    )


def estimate_roc_area(
    df: DataFrame,
    by: Sequence[str],
    label_col: str,
    score_col: str = SCORE,
    n_quantiles: int = 1000,
) -> DataFrame:
    """Return each group's ``positives``, ``negatives`` and ``auc_estimate`` without a full sort.

    Each class's scores are replaced by evenly spaced quantiles from a sketch. This changes each
    CDF by at most ``1 / n_quantiles``, so the AUC error is at most twice that, even if the scores
    are clustered or tied.
    """
    group_cols = columns_by_name(by)
    quantile_levels = F.expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    positive_scores, negative_scores = (
        F.when(column(label_col) == value, column(score_col)) for value in (True, False)
    )
    sketches_df = df.groupBy(*group_cols).agg(
        F.count(positive_scores).alias("positives"),
        F.count(negative_scores).alias("negatives"),
        F.percentile_approx(positive_scores, quantile_levels, 2 * n_quantiles).alias(
            "of_true"
        ),
        F.percentile_approx(negative_scores, quantile_levels, 2 * n_quantiles).alias(
            "of_false"
        ),
    )
    curve_cols = [*group_cols, "positives", "negatives"]
    rows_per_class = expand_rows(
        {"hit": F.lit(True), "scores": F.col("of_true")},
        {"hit": F.lit(False), "scores": F.col("of_false")},
    )
    # Each group now has at most 2 * n_quantiles rows, so a plain window is safe.
    threshold_window = Window.partitionBy(*group_cols).orderBy(F.desc("threshold"))
    return (
        sketches_df.select(*curve_cols, rows_per_class)
        .select(*curve_cols, "hit", F.explode("scores").alias("threshold"))
        .groupBy(*curve_cols, "threshold")
        .agg(
            F.expr("count_if(hit) AS new_hits"),
            F.expr("count_if(NOT hit) AS new_alarms"),
        )
        .withColumn("hits", F.sum("new_hits").over(threshold_window))
        .groupBy(*curve_cols)
        .agg(_area_under_roc().alias("auc_estimate"))
    )


def _area_under_roc() -> Column:
    """Compute AUC by the trapezoidal rule, in doubles as the pair count can overflow 64 bits."""
    concordant_pairs = F.sum(F.expr("new_alarms * (hits - new_hits / 2)"))
    return F.try_divide(
        concordant_pairs, F.sum("new_hits").cast("double") * F.sum("new_alarms")
    )
