"""Tests that holdouts and folds have exact sizes and ignore partitioning and row order."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowsmith.operators import splits
from rowsmith.operators.splits import holdout_split, with_folds
from tests.support import rows


def _make_passengers(spark, count):
    key_expr = "format_string('%07d_01', id) AS key"
    return spark.range(count).selectExpr(key_expr, "id % 7 < 2 AS label")


@pytest.mark.parametrize("count", [0, 1, 4, 5, 6, 15, 8693])
def test_holdout_size_is_one_fifth_rounded_up(spark, count):
    split = holdout_split(_make_passengers(spark, count), "key")
    assert split.where("split_name = 'validation'").count() == math.ceil(count / 5)
    assert split.where("split_name = 'fit'").count() == count - math.ceil(count / 5)


def test_holdout_depends_only_on_keys_and_seed(spark):
    df = _make_passengers(spark, 500)
    reordered = (
        df.withColumn("label", F.lit(True)).repartition(3).orderBy(F.desc("key"))
    )
    baseline = rows(holdout_split(df, "key"), "key", "split_name")
    assert rows(holdout_split(reordered, "key"), "key", "split_name") == baseline
    assert rows(holdout_split(df, "key", seed=1), "key", "split_name") != baseline


def test_holdout_is_uniform_across_key_ranges(spark):
    holdout_rate = F.avg((F.col("split_name") == "validation").cast("int"))
    rates = (
        holdout_split(_make_passengers(spark, 20_000), "key")
        .groupBy(F.left("key", F.lit(4)))
        .agg(holdout_rate)
    )
    assert all(0.15 < rate < 0.25 for _, rate in rates.collect())


@pytest.mark.parametrize("count", [3, 11, 1003])
def test_folds_are_stratified_by_label(spark, count):
    df = _make_passengers(spark, count).withColumn(
        "label", F.expr("if(key < '0000001', NULL, label)")
    )
    sizes = Counter(rows(with_folds(df, "key", "label"), "label", "fold"))
    assert sizes.total() == count
    for label in (True, False, None):
        fold_sizes = [sizes.pop((label, fold), 0) for fold in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= 1
    assert not sizes


def test_multi_pass_search_finds_same_fold_boundaries(spark, monkeypatch):
    df = _make_passengers(spark, 700)
    expected = rows(with_folds(df, "key", "label"))
    monkeypatch.setattr(splits, "_BITS_PER_PASS", 2)
    monkeypatch.setattr(splits, "_ROWS_PER_LISTING", 8)
    assert rows(with_folds(df.repartition(5), "key", "label")) == expected


def test_hot_key_stays_in_one_fold_and_no_fold_is_empty(spark):
    df = _make_passengers(spark, 70).union(
        _make_passengers(spark, 900).selectExpr("'same'", "true")
    )
    fold_assignments = with_folds(df, "key", "label", repeated_keys=True)
    assert len(set(rows(fold_assignments, "key", "fold"))) == 71
    assert len(set(rows(fold_assignments, "label", "fold"))) == 10


def test_rejects_invalid_holdout_share_and_fold_count(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        holdout_split(_make_passengers(spark, 5), "key", share=1)
    with pytest.raises(ValueError, match="two folds"):
        with_folds(_make_passengers(spark, 5), "key", "label", folds=1)
