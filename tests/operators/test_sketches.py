"""Tests that sketch-based estimates stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest

from rowsmith.operators.sketches import (
    estimate_distinct,
    estimate_frequent,
    estimate_medians,
)
from tests.support import rows


def test_median_estimates_are_within_rank_error_bound(spark):
    df = spark.range(0, 50_000, numPartitions=7).selectExpr(
        "exp(hash(id) / 3e8) AS skewed",
        "if(id % 3 = 0, NULL, id) AS gappy",
        "double(NULL) AS none",
    )
    actual = {
        name: stats for name, *stats in estimate_medians(df, df.columns).collect()
    }
    assert actual.pop("none") == [0, None]
    for name, (count, estimate) in actual.items():
        values = np.array(rows(df.select(name).dropna()))
        assert count == len(values)
        assert (
            max((values < estimate).sum(), (values > estimate).sum())
            <= 0.5005 * count + 1
        )


def test_distinct_counts_merge_across_tables(spark):
    columns = ["id", "element_at(array('', 'a', NULL), int(id % 3) + 1) AS few"]
    ranges = {"first": (0, 60_000), "second": (30_000, 120_000), "empty": (0, 0)}
    tables = {
        name: spark.range(*bounds).selectExpr(*columns)
        for name, bounds in ranges.items()
    }
    assert rows(estimate_distinct(tables, ["id", "few"], "source", overall="all")) == [
        ("all", "few", 100_000, 2),
        ("all", "id", 150_000, pytest.approx(120_000, rel=0.03)),
        ("empty", "few", 0, 0),
        ("empty", "id", 0, 0),
        ("first", "few", 40_000, 2),
        ("first", "id", 60_000, pytest.approx(60_000, rel=0.03)),
        ("second", "few", 60_000, 2),
        ("second", "id", 90_000, pytest.approx(90_000, rel=0.03)),
    ]


def test_finds_frequent_values_in_high_cardinality_column(spark):
    value_expr = """CASE WHEN id % 100 = 1 THEN 'barely' WHEN id % 200 = 2 THEN 'too rare'
        WHEN id % 3 = 0 THEN '' WHEN id % 7 = 0 THEN NULL ELSE string(id) END AS v"""
    df = spark.range(0, 100_000, numPartitions=9).selectExpr(
        value_expr, "string(NULL) AS none"
    )
    exact_counts = Counter(row.v for row in df.collect())
    assert rows(estimate_frequent(df, df.columns)) == [
        ("v", "", pytest.approx(exact_counts[""], abs=200)),
        ("v", "barely", pytest.approx(1000, abs=200)),
    ]
