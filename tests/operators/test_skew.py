"""Tests that results stay correct and partitions stay balanced under data skew."""

import pytest
from pyspark.sql import functions as F

from rowsmith.operators.groups import with_group_context
from rowsmith.operators.running import running_totals
from rowsmith.operators.skew import HotKeyRule, HotKeys, lookup_join
from tests.support import rows, session_settings

# Simulate cluster-scale data by disabling automatic broadcast joins and partition coalescing.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are exact duplicates with key 0."""
    return spark.range(0, 60_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )


def _largest_partition_share(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_SETTINGS], ids=["small lookup", "large lookup"]
)
def test_lookup_join_matches_builtin_join(spark, table, how, settings):
    keys = ["matched"] * 9 + ["unmatched"] * 9 + [None] * 9 + ["rare", "lost"]
    left = table("key string, n int", [(key, i % 2) for i, key in enumerate(keys)])
    lookup = table(
        "key string, v int", [("matched", 1), ("rare", 2), ("unused", 3), (None, 4)]
    )
    with session_settings(spark, settings):
        joined = lookup_join(left, lookup, ["key"], how, HotKeyRule(min_rows=5))
        assert rows(joined) == rows(left.join(lookup, "key", how))


def test_lookup_join_rejects_unsupported_join_type(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize(
    ("rule", "expected"),
    [(HotKeyRule(min_rows=2, max_keys=6), [8, 9]), (HotKeyRule(min_rows=7), [7, 8, 9])],
)
def test_hot_key_must_meet_row_count_and_share_thresholds(table, rule, expected):
    df = table("key int", [(key,) for key in range(10) for _ in range(key)])
    assert rows(HotKeys(df, ["key"], rule).within(df).distinct()) == list(zip(expected))


def test_hot_key_does_not_skew_join_partitions(spark, skewed):
    lookup = spark.range(60_000).toDF("key")
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        assert _largest_partition_share(skewed.join(lookup, "key")) > 1 / 3
        assert _largest_partition_share(lookup_join(skewed, lookup, ["key"])) < 0.05


def test_hot_key_does_not_skew_window_partitions(spark, skewed):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        with_group_size = with_group_context(skewed, ["key"]).where("group_size > 0")
        assert _largest_partition_share(with_group_size) < 0.05


def test_global_running_total_is_distributed_across_partitions(spark):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        totals = running_totals(spark.range(60_000), [], [F.col("id")], {"n": F.lit(1)})
        assert _largest_partition_share(totals.where("n = id + 1")) < 0.2
        assert totals.where("n = id + 1 AND n_total = 60000").count() == 60_000
