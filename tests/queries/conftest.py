"""Fixture providing the typical and edge-case data directories for query tests."""

import pytest

from tests.support import sample_dir


@pytest.fixture(params=["typical", "awkward"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir("sf0.001")
