"""Tests for both correlation operators against NumPy on pairwise-complete rows."""

from itertools import combinations

import numpy as np
import pytest

from rowsmith.operators.correlation import correlate_pairs, correlation_matrix
from rowsmith.operators.missing import nan_to_null


def _columns(n_rows):
    rng = np.random.default_rng(3)
    base = rng.normal(size=n_rows)
    is_odd = np.arange(n_rows) % 2 == 1
    return {
        "base": base,
        "far_from_zero": 1e9 + base + rng.normal(size=n_rows),
        "drifting": np.where(
            rng.random(n_rows) < 0.2, np.nan, np.arange(n_rows) - 900 * base
        ),
        "constant": np.full(n_rows, 0.1),
        "only_odd": np.where(is_odd, base**2, np.nan),
        "only_even": np.where(is_odd, np.nan, -base),
        "constant_when_odd": np.where(is_odd, 0.3, base),
        "once": np.where(np.arange(n_rows) == 0, 1.0, np.nan),
        "infinite_once": np.where(np.arange(n_rows) == 0, np.inf, base),
    }


def _expected_correlation(a, b):
    is_complete = ~np.isnan(a) & ~np.isnan(b)
    a, b = a[is_complete], b[is_complete]
    is_defined = all(
        len(set(values)) > 1 and np.isfinite(values).all() for values in (a, b)
    )
    return is_complete.sum(), np.corrcoef(a, b)[0, 1] if is_defined else None


@pytest.mark.parametrize("count", [0, 1, 15_000])
@pytest.mark.parametrize(
    "correlate",
    [
        correlation_matrix,
        lambda df, names: correlate_pairs(df, list(combinations(names, 2))),
    ],
    ids=["matrix", "pairs"],
)
def test_correlation_uses_pairwise_complete_rows(table, correlate, count):
    columns = _columns(count)
    df = table(
        ", ".join(f"{name} double" for name in columns),
        zip(*columns.values(), strict=True),
    )
    actual = correlate(nan_to_null(df).coalesce(3), list(columns)).collect()
    assert sorted(row[:2] for row in actual) == sorted(combinations(columns, 2))
    for a, b, *result in actual:
        assert result == pytest.approx(
            _expected_correlation(columns[a], columns[b]), abs=1e-6
        ), (a, b)
