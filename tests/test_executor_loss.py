"""Test that recomputation after executor loss produces identical results."""

import pytest
from pyspark.sql import functions as F
from rowsmith.operators.groups import with_group_context
from rowsmith.operators.running import running_totals
from rowsmith.operators.splits import with_folds
from tests.support import simulate_executor_loss


@pytest.fixture
def shuffled(spark):
    """Return a shuffled, skewed DataFrame with a third of its rows in one group."""
    columns = ("id", "if(id % 3 = 0, 0, id % 500) AS team", "id % 7 < 3 AS label")
    return spark.range(6000).selectExpr(*columns).repartition(5)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: running_totals(df, ["label"], [F.col("id")], {"sum": F.col("team")}),
        lambda df: with_group_context(df, ["team"]),
        lambda df: with_folds(df, "id", "label"),
    ],
    ids=["running totals", "group context", "folds"],
)
def test_result_is_unchanged_after_executor_loss(spark, shuffled, operator):
    result_df = operator(shuffled)
    expected = sorted(result_df.collect())
    simulate_executor_loss(spark)
    assert sorted(result_df.collect()) == expected
