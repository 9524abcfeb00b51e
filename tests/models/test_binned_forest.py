"""Tests for the feature binning used to train forests on large tables."""

import math
from dataclasses import replace

import numpy as np
import pytest
from rowsmith.models.binned_forest import BinnedRows, hash_rows
from rowsmith.runtime.scratch import materialize
from tests.support import rows

FEATURES = ["x", "y", "noise"]


@pytest.fixture(scope="module")
def train(spark):
    feature_exprs = (f"hash(id, '{name}') / 2e9 AS {name}" for name in FEATURES)
    examples = spark.range(0, 2000, 1, 2).selectExpr(
        "id", *feature_exprs, "int(id % 2) AS fold"
    )
    return examples.selectExpr(
        "*", "(x > -0.4 AND y < 0.4) != (pmod(hash(id), 10) = 0) AS label"
    )


def _predict_scores(model, df):
    return rows(model.transform(df), "id", "score")


def test_binning_keeps_duplicate_rows_and_all_thresholds_up_to_max_bins(spark):
    df = spark.range(0, 300_000, 1, 2).selectExpr(
        "id = 7 AS rare", "greatest(id - 299500, 0) AS tail", "id % 2 = 0 AS label"
    )
    hashed = materialize(hash_rows(df, ["rare", "tail"], "label"), "rows")
    assert hashed.select("_hash").distinct().count() == 300_000
    binned = BinnedRows.of(hashed, 300_000, 2, 256, materialize)
    assert [len(set(thresholds) - {math.inf}) for thresholds in binned.thresholds] == [
        1,
        255,
    ]
    assert binned.shards.selectExpr("sum(length(bins))").first()[0] == 2 * 300_000


def _random_rows(n_rows):
    rng = np.random.default_rng(0)
    bins = rng.integers([8, 2, 2, 3, 8, 1, 2], size=(n_rows, 7)).astype(np.uint8)
    labels = rng.random(n_rows) < (bins[:, :5].sum(axis=1) + 1) / 20
    return bins, labels, rng.integers(2**64, size=n_rows, dtype=np.uint64)
