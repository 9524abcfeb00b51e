"""Tests for exact medians against a sort-based reference."""

import math
import random
import statistics

from hypothesis import given
from hypothesis import strategies as st

from rowsmith.operators import medians
from rowsmith.operators.medians import MedianResult, exact_medians

_rng = random.Random(1)
COLUMNS = {
    "even_count": [1.0, 2.0, 3.0, 10.0],
    "single": [-7.5],
    "gaps": [None, math.nan, 4.0, 8.0, None, 9.0],
    "mostly_zero": [0.0] * 900
    + [-0.0] * 50
    + [_rng.expovariate(0.01) for _ in range(600)],
    "signs": [_rng.gauss(0, 1) for _ in range(2001)],
    "crowded": [1e9 + _rng.random() for _ in range(3000)],
    "neighbours": [1 + i * 2.0**-52 for i in range(2000)] + [1.0001, 1 + 1e-9],
    "tiny": [10.0**-i for i in range(1, 324)] + [5e-324, -5e-324, 0.0],
    "extreme": [-math.inf, -1.7e308, 1.7e308, math.inf, math.inf, math.inf, math.inf],
}


def _table_from_columns(table, columns):
    max_length = max(map(len, columns.values()))
    padded = (
        values + [None] * (max_length - len(values)) for values in columns.values()
    )
    return table(
        ", ".join(f"{name} double" for name in columns), zip(*padded, strict=True)
    )


def _reference_median(values):
    non_missing = [
        value for value in values if value is not None and not math.isnan(value)
    ]
    return MedianResult(
        statistics.median(non_missing) if non_missing else None, len(non_missing)
    )


def test_edge_case_medians_are_exact_within_five_passes(table, monkeypatch):
    calls, original = [], medians._middle_buckets
    monkeypatch.setattr(
        medians, "_middle_buckets", lambda *a: calls.append(a) or original(*a)
    )
    actual = exact_medians(_table_from_columns(table, COLUMNS), list(COLUMNS))
    assert actual == {
        name: _reference_median(values) for name, values in COLUMNS.items()
    }
    assert 2 < len(calls) <= 5


@given(st.tuples(*[st.lists(st.none() | st.floats(-1e300, 1e300), max_size=40)] * 6))
def test_medians_match_reference_for_arbitrary_values(table, column_values):
    columns = {f"c{i}": values for i, values in enumerate(column_values)}
    actual = exact_medians(_table_from_columns(table, columns), list(columns))
    assert actual == {
        name: _reference_median(values) for name, values in columns.items()
    }


def test_integer_column_can_have_fractional_median(table):
    df = table("`a.b` bigint", [(3,), (4,)])
    assert exact_medians(df, ["a.b"]) == {"a.b": MedianResult(3.5, 2)}


def test_empty_input_has_null_median(table):
    assert exact_medians(table("v double", []), ["v"]) == {"v": MedianResult(None, 0)}
