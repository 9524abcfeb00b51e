"""Tests for joins, key reconciliation, deduplication, ranking and unions."""

from pyspark.sql import functions as F

from rowsmith.operators.relational import (
    join_on_key,
    find_unmatched_keys,
    latest_per_key,
    top_k,
)
from rowsmith.operators.reshape import split_labelled_unlabelled, union_with_source
from tests.support import rows


def test_join_keeps_duplicates_and_suffixes_only_shared_columns(table):
    source = table("k string, v int, only_raw int", [("a", 1, 0), ("b", 2, 0)])
    derived = table("k string, v int", [("a", 5), ("a", 5), ("c", 6)])
    joined = join_on_key(source, derived, "k")
    assert rows(joined, "k", "v_raw", "v_proc", "only_raw") == [("a", 1, 5, 0)] * 2


def test_unmatched_keys_are_deduplicated_and_compared_exactly(table):
    source = table("k string", [("01",), ("2",), ("3",)])
    derived = table("k string", [("1",), ("1",), ("2",), ("2",), ("3",)])
    assert rows(find_unmatched_keys(source, derived, "k")) == [
        ("01", "missing"),
        ("1", "extra"),
    ]


def test_latest_per_key_keeps_entire_row_including_nulls(table):
    versions = [
        ("a", "old", 1, 9),
        ("a", "tied", 2, 1),
        ("a", None, 2, 2),
        ("a", None, 2, 2),
    ]
    df = table("k string, v string, day int, n int", [*versions, (None, "x", 1, 1)])
    assert rows(latest_per_key(df, ["k"], ["day", "n"])) == [
        (None, "x", 1, 1),
        ("a", None, 2, 2),
    ]


def test_top_k_assigns_row_numbers(table):
    df = table("name string, score int", [("c", 2), ("b", 2), ("a", 1), ("d", 3)])
    ranked = top_k(df, [F.desc("score"), F.col("name")], 3)
    assert rows(ranked, "place", "name") == [(1, "d"), (2, "b"), (3, "c")]


def test_split_then_union_preserves_all_rows(table):
    df = table("k int, label boolean", [(1, True), (2, None), (3, False)])
    labelled, unlabelled = split_labelled_unlabelled(df, "label")
    assert unlabelled.columns == ["k"]
    unioned = union_with_source(
        {"known": labelled.select("label", "k"), "open": unlabelled}, "part"
    )
    expected = [(1, True, "known"), (2, None, "open"), (3, False, "known")]
    assert rows(unioned, "k", "label", "part") == expected
