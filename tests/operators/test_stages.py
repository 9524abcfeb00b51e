"""Tests for the imputer, encoder and scaler, individually and in a saved ML pipeline."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from rowsmith.errors import TooManyValuesError
from rowsmith.operators.encode import CategoryEncoder
from rowsmith.operators.impute import MedianModeImputer
from rowsmith.operators.missing import fill_constants, nan_to_null
from rowsmith.operators.scale import PairwiseProducts, Standardizer
from tests.support import rows


def test_nan_becomes_null_without_changing_types(table):
    df = table(
        "a double, `b.c` float, t string",
        [(math.nan, math.nan, "NaN"), (1.0, 2.0, None)],
    )
    assert rows(nan_to_null(df)) == [(None, None, "NaN"), (1.0, 2.0, None)]
    assert nan_to_null(df).dtypes == df.dtypes


def test_conditional_fill_only_replaces_nulls_where_condition_is_true(table):
    df = table(
        "f boolean, v double", [(True, None), (True, -3.0), (False, None), (None, None)]
    )
    filled = fill_constants(df, {"v": 0.0}, where=F.col("f"))
    assert rows(filled) == [(None, None), (False, None), (True, -3.0), (True, 0.0)]


def test_imputer_uses_training_statistics_only(table):
    schema = "n bigint, t string, f boolean, never double"
    train = table(
        schema, [(1, "b", True, None), (2, "a", False, None), (None, None, None, None)]
    )
    test = table(schema, [(None, None, None, None), (90, "z", True, 4.0)])
    model = MedianModeImputer(["n", "never"], ["t", "f"]).fit(train)
    assert rows(model.transform(test)) == [
        (1.5, "a", False, None),
        (90, "z", True, 4.0),
    ]
    assert rows(model.transform(test.select("t"))) == [("a",), ("z",)]
    assert rows(model.statistics(train.sparkSession)) == [
        ("f", None, "false", 2),
        ("n", 1.5, None, 2),
        ("never", None, None, 0),
        ("t", None, "a", 2),
    ]


def test_imputer_statistics_match_for_raw_and_preaggregated_rows(spark, table):
    df = table(
        "n double, t string", [(1.0, "a"), (2.0, "b"), (None, None), *[(9.0, "z")] * 2]
    )
    unweighted = MedianModeImputer(["n"], ["t"]).fit(df)
    weighted = MedianModeImputer(["n"], ["t"], copiesCol="count").fit(
        df.groupBy("n", "t").count()
    )
    expected = [("n", 5.5, None, 4), ("t", None, "z", 4)]
    assert (
        rows(weighted.statistics(spark))
        == rows(unweighted.statistics(spark))
        == expected
    )


def test_indicator_columns_are_sorted_and_uniquely_named(table):
    train = table(
        "p string, p_ora int", [(p, 7) for p in ("ora", "Ora ", None, "Ora", "6-12")]
    )
    model = CategoryEncoder(["p"]).fit(train)
    assert [(i.title, i.column_name) for i in model.indicators()] == [
        ("p_6-12", "p_6_12"),
        ("p_Ora", "p_ora__ae89c1f2"),
        ("p_Ora ", "p_ora__2cc0d70a"),
        ("p_ora", "p_ora__1ec63275"),
    ]
    test = table("p string, p_ora int", [("Ora ", 1), ("new", 2), (None, 3)])
    assert rows(model.transform(test)) == [
        (1, 0, 0, 1, 0),
        (2, 0, 0, 0, 0),
        (3, 0, 0, 0, 0),
    ]


def test_drop_first_encodes_first_category_as_all_zeros(table):
    df = table("side string", [("S",), ("Unknown",), ("P",)])
    encoded = CategoryEncoder(["side"], dropFirst=True).fit(df).transform(df)
    assert encoded.columns == ["side_s", "side_unknown"]
    assert rows(encoded) == [(0, 0), (0, 1), (1, 0)]


def test_exceeding_max_categories_raises_instead_of_truncating(spark):
    assert (
        len(CategoryEncoder(["id"], maxCategories=5).fit(spark.range(5)).indicators())
        == 5
    )
    with pytest.raises(TooManyValuesError, match="more than 5 categories"):
        CategoryEncoder(["id"], maxCategories=5).fit(spark.range(6))


def test_standardizer_uses_population_stddev_and_handles_constant_columns(table):
    schema = "v double, constant double, never double"
    train = table(schema, [(1.0, 0.1, None), (5.0, 0.1, None), (None, 0.1, None)])
    model = Standardizer(inputCols=train.columns).fit(train)
    assert rows(model.transform(train)) == [
        (None, 0.0, None),
        (-1.0, 0.0, None),
        (1.0, 0.0, None),
    ]
    assert rows(model.transform(table(schema, [(9.0, 2.1, 1.0)]))) == [(3.0, 2.0, None)]


def test_pairwise_products_are_ordered_and_exclude_squares(table):
    df = table("a double, b double, c double", [(2.0, 3.0, 5.0)])
    expanded = PairwiseProducts(inputCols=df.columns).transform(df)
    assert expanded.columns == ["a", "b", "c", "a_x_b", "a_x_c", "b_x_c"]
    assert rows(expanded) == [(2, 3, 5, 6, 10, 15)]


def test_reloaded_pipeline_output_matches_original(table, output):
    df = table(
        "v double, w int, t string", [(0.1, 1, "é\n"), (None, 2, None), (0.7, 4, "🚀")]
    )
    stages = [
        MedianModeImputer(["v"], ["t"]),
        CategoryEncoder(["t"]),
        Standardizer(inputCols=["v", "w"]),
        PairwiseProducts(inputCols=["v", "w"]),
    ]
    model = Pipeline(stages=stages).fit(df)
    model.save(output)
    assert rows(PipelineModel.load(output).transform(df)) == rows(model.transform(df))
