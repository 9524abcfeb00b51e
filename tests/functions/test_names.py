"""Tests for column name utilities."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowsmith.functions.names import (
    category_from_suffix,
    category_suffix,
    column,
    deduplicate_names,
    slugify,
    snake_case,
)


@pytest.mark.parametrize(
    ("header", "name"),
    [
        ("PassengerId", "passenger_id"),
        ("VRDeck", "vr_deck"),
        ("VIP", "vip"),
        ("Group_ID", "group_id"),
        ("Age_Group_55+", "age_group_55_plus"),
        ("Destination_KRX J204.7-18", "destination_krx_j204_7_18"),
        ("cabin_side_s__2", "cabin_side_s__2"),
    ],
)
def test_converts_headers_to_snake_case(header, name):
    assert snake_case(header) == name


def test_slugify_never_returns_empty_string():
    assert [slugify(text) for text in ("NÚMBRA-4f", "", "🚀")] == [
        "numbra_4f",
        "other",
        "other",
    ]


@settings(max_examples=200)
@given(st.lists(st.sampled_from(["a", "A", "a__2", "a__3", "b"])))
def test_deduplicate_names_is_case_insensitive(names):
    result = [name.lower() for name in deduplicate_names(names, taken=["B"])]
    assert len(set(result)) == len(names)
    assert "b" not in result


@settings(max_examples=300)
@given(st.sets(st.text("aA1-+_ é火", max_size=3), min_size=30))
def test_category_suffixes_are_unique_and_unchanged_by_snake_case(categories):
    names = {f"x_{category_suffix(category)}".lower() for category in categories}
    assert len(names) == len(categories)
    assert set(map(snake_case, names)) == names


@pytest.mark.parametrize(
    "category", ["S", "s", "Tarvenn", "TARVENN", "unassigned", "火星", "", "7"]
)
def test_single_word_category_round_trips_through_suffix(category):
    assert category_from_suffix(category_suffix(category)) == category


def test_column_escapes_dots_and_backticks(table):
    df = table("x int", [(1,)]).toDF("a.b`c")
    assert df.select(column("a.b`c")).first()[0] == 1
