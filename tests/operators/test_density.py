"""Tests for kernel density estimation against a brute-force NumPy reference."""

import numpy as np
import pytest

from rowsmith.operators.density import kernel_density
from tests.support import rows

_rng = np.random.default_rng(4)
CLASSES = {
    "ages": _rng.integers(0, 80, 900).astype(float),
    "long_tail": np.where(_rng.random(6000) < 0.5, 0, _rng.lognormal(5, 2, 6000)),
    "spike_between_points": np.append(_rng.normal(0, 1, 4000), [-9000, 7777]),
    "two_values": np.array([1.0, 2.0]),
    "constant": np.full(5, 0.1),
    "single": np.array([3.0]),
}


def _reference_kde(values):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    kernels = np.exp(-0.5 * ((x[:, None] - values) / bandwidth) ** 2)
    total_rows = sum(map(len, CLASSES.values()))
    return x, kernels.sum(axis=1) / (total_rows * bandwidth * np.sqrt(2 * np.pi))


@pytest.mark.parametrize(("approximate", "error"), [(False, 1e-10), (True, 0.002)])
def test_kernel_density_matches_reference(table, approximate, error):
    samples = [(name, value) for name, values in CLASSES.items() for value in values]
    df = table("kind string, v double", [*samples, ("ages", None), (None, 1.0)])
    actual = rows(kernel_density(df, "v", by="kind", approximate=approximate))
    assert {row[0] for row in actual} == set(CLASSES) - {"constant", "single"}
    for name in {row[0] for row in actual}:
        point_indices, x, density = np.array(
            [row[1:] for row in actual if row[0] == name]
        ).T
        expected_x, expected_density = _reference_kde(CLASSES[name])
        assert list(point_indices) == list(range(200))
        assert x == pytest.approx(expected_x)
        assert (
            np.abs(density - expected_density).max() <= error * expected_density.max()
        )


def test_empty_input_returns_no_rows(table):
    assert (
        rows(kernel_density(table("kind boolean, v double", []), "v", by="kind")) == []
    )
