"""Edge-case tests for profiling and validation rules: empty tables, ties and nulls."""

from pyspark.sql import functions as F

from rowsmith.operators import profile, rules
from tests.support import rows


def test_empty_input_has_zero_counts_and_null_ranges(table):
    empty_df = table("k string, v double, label boolean", [])
    assert rows(profile.table_size(empty_df, "k")) == [(0, 3, 0, 0)]
    assert rows(profile.profile_columns(empty_df, ["v"])) == [("v", 0, None, None)]
    assert rows(profile.label_distribution(empty_df, "label")) == []
    assert rows(rules.count_violations(empty_df, [rules.not_negative("v")])) == [
        ("v", 0, 0)
    ]


def test_label_distribution_ranks_false_first_on_ties(table):
    df = table("label boolean", [(True,), (False,), (None,)])
    expected = [(False, 1, 33.3, 1), (True, 1, 33.3, 2)]
    assert rows(profile.label_distribution(df, "label")) == expected


def test_crosstab_lists_observed_labels_per_feature(table):
    df = table(
        "a string, b string, label boolean", [("x", "p", True), ("y", None, False)]
    )
    crosstab = profile.crosstab_by_label(
        df, {name: F.col(name) for name in "ab"}, "label"
    )
    assert rows(crosstab) == [
        ("a", "x", False, 0, 0.0),
        ("a", "x", True, 1, 1.0),
        ("a", "y", False, 1, 1.0),
        ("a", "y", True, 0, 0.0),
        ("b", "p", True, 1, 1.0),
    ]


def test_nulls_pass_range_rules_but_not_membership_rules(table):
    df = table("a int, b int, c int", [(v, v, v) for v in (None, -1, 0, 1, 2)])
    checks = [
        rules.between("a", 0, 1),
        rules.not_negative("b"),
        rules.one_of("c", [0, 1]),
    ]
    assert rows(rules.count_violations(df, checks)) == [
        ("a", 5, 2),
        ("b", 5, 1),
        ("c", 5, 3),
    ]


def test_out_of_scope_rows_are_not_checked_or_rejected(table):
    df = table("on boolean, v int", [(True, 1), (True, 0), (False, 1), (None, 1)])
    rule = rules.Rule("idle", F.col("v") != 0, scope=F.col("on"))
    assert rows(rules.count_violations(df, [rule])) == [("idle", 2, 1)]
    valid_df, invalid_df = rules.split_valid_invalid(df, {"busy": [rule]})
    assert rows(valid_df) == [(None, 1), (False, 1), (True, 0)]
    assert rows(invalid_df) == [(True, 1, ["busy"])]
