"""Tests for classification metrics and curves against hand-computed and brute-force results."""

import numpy as np
import pytest

from rowsmith.operators import curves, metrics
from tests.support import rows, session_settings

_rng = np.random.default_rng(5)
_labels = _rng.random(3000) < 0.4
SCORES = {
    "distinct": _rng.random(3000) + 0.3 * _labels,
    "tied": np.round(_rng.random(3000) + 0.3 * _labels, 1),
    "bunched": 0.5 + (_rng.random(3000) + 0.3 * _labels) * 1e-9,
    "constant": np.zeros(3000),
}


@pytest.fixture(scope="module")
def scored(table):
    records = [
        (model, bool(label), score)
        for model, scores in SCORES.items()
        for label, score in zip(_labels, scores, strict=True)
    ]
    edge_cases = [("tied", None, 0.5), ("tied", True, None), ("no_true", False, 0.2)]
    return table("model string, label boolean, score double", records + edge_cases)


def _collect_report(table, outcomes):
    df = table("label boolean, predicted boolean", outcomes)
    report = metrics.class_report(metrics.confusion_counts(df, [], "label"))
    return {row_name: pytest.approx(values) for row_name, *values in report.collect()}


def test_class_report_matches_hand_computed_values(table):
    outcomes = (
        [(True, True)] * 3
        + [(True, False)]
        + [(False, True)] * 2
        + [(False, False)] * 4
    )
    assert _collect_report(table, [*outcomes, (None, True)]) == {
        "false": [4 / 5, 4 / 6, 8 / 11, 6],
        "true": [3 / 5, 3 / 4, 2 / 3, 4],
        "accuracy": [0.7, 0.7, 0.7, 10],
        "macro_avg": [0.7, 17 / 24, 23 / 33, 10],
        "weighted_avg": [0.72, 0.7, 116 / 165, 10],
    }


def test_macro_average_excludes_absent_class(table):
    report = _collect_report(table, [(False, False)] * 2)
    assert "true" not in report
    assert report["macro_avg"] == [1, 1, 1, 2]


def test_class_with_no_predictions_scores_zero(table):
    assert _collect_report(table, [(False, False), (True, False)])["true"] == [
        0,
        0,
        0,
        1,
    ]


def test_roc_and_pr_curves_match_hand_computed_values(table):
    records = [(False, 0.1), (False, 0.4), (True, 0.35), (True, 0.8)]
    thresholds = curves.threshold_counts(
        table("label boolean, score double", records), [], "label"
    )
    assert rows(curves.roc_points(thresholds, [])) == [
        (0, None, 0, 0),
        (1, 0.8, 0, 0.5),
        (2, 0.4, 0.5, 0.5),
        (3, 0.35, 0.5, 1),
        (4, 0.1, 1, 1),
    ]
    points = rows(curves.precision_recall_points(thresholds, []))
    assert points == [
        (1, 0.8, 1, 0.5),
        (2, 0.4, 0.5, 0.5),
        (3, 0.35, 2 / 3, 1),
        (4, 0.1, 0.5, 1),
    ]


def _pairwise_auc(scores):
    return (np.sign(scores[_labels, None] - scores[~_labels]).mean() + 1) / 2


def test_curve_metrics_match_brute_force_across_partitions(spark, scored):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        thresholds = curves.threshold_counts(scored, ["model"], "label")
        actual = {
            row.model: row
            for row in curves.summarize_curves(thresholds, ["model"]).collect()
        }
    assert (actual["no_true"].auc, actual["no_true"].average_precision) == (None, 0)
    for model, scores in SCORES.items():
        precisions = [_labels[scores >= score].mean() for score in scores[_labels]]
        assert actual[model].auc == pytest.approx(_pairwise_auc(scores), rel=1e-12)
        assert actual[model].average_precision == pytest.approx(
            np.mean(precisions), rel=1e-12
        )
        assert actual[model].true_pos == (_labels & (scores > 0.5)).sum()


def test_approx_auc_is_within_tolerance_across_score_distributions(scored):
    actual = {
        row[0]: row[1:]
        for row in rows(curves.estimate_roc_area(scored, ["model"], "label"))
    }
    assert actual["no_true"] == (0, 1, None)
    for model, scores in SCORES.items():
        expected = (_labels.sum(), (~_labels).sum(), _pairwise_auc(scores))
        assert actual[model] == pytest.approx(expected, abs=0.002)
