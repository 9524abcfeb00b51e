"""Tests for queries with no SQL equivalent, using brute force, exact values or holdout accuracy."""

import math

import numpy as np
import pandas as pd
import pytest
from rowsmith.queries import estimates, sql, streams
from tests.brute_force import logistic_scores, logistic_weights, standardized_inputs
from tests.support import run_sql, sample_dir


@pytest.fixture
def train(data_dir):
    return _read_deduplicated(data_dir, "train_passengers")


def _read_deduplicated(data_dir, table_name, key="passenger_id"):
    return (
        pd.read_parquet(f"{data_dir}/{table_name}.parquet")
        .drop_duplicates(key)
        .set_index(key)
    )


def _to_indexed_pandas(df, *key):
    return df.toArrow().to_pandas().set_index(list(key), verify_integrity=True)


def _sql_to_pandas(data_dir, statement):
    return run_sql(sql.expand_includes(statement), data_dir).to_pandas()


def _accuracy(x, y, weights):
    return ((logistic_scores(x, weights) > 0.5) == y).mean()


def _majority_share(labels):
    return labels.value_counts(normalize=True).max()


def test_stream_score_updates(spark, data_dir, train):
    updates = _read_deduplicated(data_dir, "manifest_updates", key="update_id")
    actual = _to_indexed_pandas(
        streams.stream_score_updates(spark, data_dir), "update_id"
    ).sort_index()
    weights = logistic_weights(
        standardized_inputs(train, train)[:, :6], train.transported, c=1
    )
    expected = logistic_scores(
        standardized_inputs(updates.sort_index(), train)[:, :6], weights
    )
    assert list(actual.score) == pytest.approx(expected, abs=1e-6)
    assert actual.passenger_id.equals(updates.passenger_id.sort_index())


def _searched(spark, query, *key):
    results = _to_indexed_pandas(query(spark, sample_dir("sf0.01")), *key)
    features = pd.read_parquet(f"{sample_dir('sf0.01')}/archive_train_features.parquet")
    labels = features.drop(columns="group_id").dropna().transported
    assert set(results.n_rows) == {len(labels)}
    assert results.mean_accuracy.between(
        results.min_accuracy, results.max_accuracy
    ).all()
    assert results.mean_accuracy[results.is_best].item() == results.mean_accuracy.max()
    assert results.mean_accuracy.min() >= _majority_share(labels) + 0.1
    return results


def test_approx_medians(spark, data_dir):
    actual = _to_indexed_pandas(
        estimates.approx_medians(spark, data_dir), "column_name"
    )
    parsed = _sql_to_pandas(data_dir, "${train}")
    assert len(actual) == 7
    for name, count, estimate in actual.itertuples():
        assert count == parsed[name].count()
        assert (
            max(sum(parsed[name] < estimate), sum(parsed[name] > estimate))
            <= 0.5005 * count + 1
        )


def test_approx_distinct_counts(spark, data_dir):
    actual = _to_indexed_pandas(
        estimates.approx_distinct_counts(spark, data_dir), "dataset", "column_name"
    )
    parsed = _sql_to_pandas(data_dir, "${parsed}")
    assert len(actual) == 18
    for (dataset, name), count, estimate in actual.itertuples():
        values = (
            parsed[name]
            if dataset == "both"
            else parsed[name][parsed.dataset == dataset]
        )
        assert (count, estimate) == (
            values.count(),
            pytest.approx(values.nunique(), rel=0.03),
        )


def test_approx_frequent_values(spark, data_dir):
    actual = estimates.approx_frequent_values(spark, data_dir).collect()
    parsed = _sql_to_pandas(data_dir, "${train}")
    for name in ("group_id", "cabin", "home_planet", "destination"):
        exact_freqs = parsed[name].value_counts() / len(parsed)
        approx_freqs = {
            value: n_rows / len(parsed) for col, value, n_rows in actual if col == name
        }
        assert set(exact_freqs[exact_freqs >= 0.01].index) <= set(approx_freqs)
        assert (exact_freqs[list(approx_freqs)] >= 0.006).all()
        assert approx_freqs == pytest.approx(
            dict(exact_freqs[list(approx_freqs)]), abs=0.002
        )


def test_approx_spending_density(spark, data_dir):
    key = ["transported", "point_no"]
    actual = _to_indexed_pandas(
        estimates.approx_spending_density(spark, data_dir), *key
    ).sort_index()
    totals_sql = "SELECT transported, ${total_spending} AS v FROM (${train})"
    expected = _sql_to_pandas(
        data_dir, f"WITH observations AS ({totals_sql}) FROM (${{exact_density}})"
    )
    expected = expected.set_index(key).sort_index()
    assert list(actual.x) == pytest.approx(list(expected.x))
    max_errors = (actual.density - expected.density).abs().groupby("transported").max()
    assert (max_errors <= 0.01 * expected.density.groupby("transported").max()).all()


def test_approx_roc_auc(spark, data_dir):
    key = ["model_name", "split_name"]
    actual = _to_indexed_pandas(
        estimates.approx_roc_auc(spark, data_dir), *key
    ).sort_index()
    expected = _sql_to_pandas(data_dir, "${roc_auc}").set_index(key).sort_index()
    assert actual.index.equals(expected.index)
    assert actual.to_numpy() == pytest.approx(
        expected.to_numpy(), abs=0.002, nan_ok=True
    )
