"""Tests for row-level numeric and boolean expressions."""

from datetime import UTC, date, datetime

from rowsmith.functions import logic, numeric


def test_row_sum_skips_nulls(evaluate):
    cases = {(1.5, -4.0): -2.5, (None, 2.0): 2.0, (None, None): 0.0}
    assert evaluate(lambda *v: numeric.row_sum(v), "a double, b double", cases) == cases


def test_bins_are_right_closed_and_include_lowest_edge(evaluate):
    cases = {
        -0.1: None,
        0.0: "low",
        5.0: "low",
        5.5: "high",
        9.0: "high",
        9.1: None,
        None: None,
    }
    edges = {"high": 9, "low": 5}
    assert (
        evaluate(lambda v: numeric.bin_right_closed(v, 0, edges), "v double", cases)
        == cases
    )


def test_truncate_rounds_toward_zero_without_overflow(evaluate):
    cases = {
        3.5: 3,
        -1.9: -1,
        None: None,
        1e30: 2**63 - 1024,
        float("-inf"): 1024 - 2**63,
    }
    assert evaluate(numeric.truncate, "v double", cases) == cases


def test_is_close_uses_tolerance_relative_to_target(evaluate):
    cases = {(100_000.9, 100_000): True, (12.5, 12): False, (None, None): True}
    cases |= {(None, 1): False, (1.0, None): False, (0.0, -(2**63)): False}
    assert evaluate(numeric.is_close, "v double, target bigint", cases) == cases


def test_percentage_rounds_half_to_even(evaluate):
    cases = {
        (1, 16): 6.2,
        (3, 16): 18.8,
        (247, 2000): 12.4,
        (249, 2000): 12.4,
        (0, 0): None,
    }
    assert (
        evaluate(lambda a, b: numeric.percentage(a, b, 1), "a bigint, b bigint", cases)
        == cases
    )


def test_undefined_ratio_returns_zero(evaluate):
    cases = {(1, 4): 0.25, (0, 0): 0.0, (None, 2): 0.0}
    assert evaluate(numeric.ratio_or_zero, "a bigint, b bigint", cases) == cases


def test_utc_date_ignores_session_time_zone(evaluate):
    cases = {
        datetime(2026, 3, 1, 23, 59, 59, 999_999, UTC): date(2026, 3, 1),
        datetime(2026, 3, 2, tzinfo=UTC): date(2026, 3, 2),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC): date(1969, 12, 31),
    }
    assert evaluate(numeric.utc_date, "t timestamp", cases) == cases


def test_any_of_is_never_null(evaluate):
    cases = {(True, None): True, (False, None): False, (None, None): False}
    assert evaluate(lambda *c: logic.any_of(c), "a boolean, b boolean", cases) == cases


def test_as_bit_preserves_nulls(evaluate):
    cases = {True: 1, False: 0, None: None}
    assert evaluate(logic.as_bit, "f boolean", cases) == cases
