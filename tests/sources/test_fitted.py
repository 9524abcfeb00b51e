"""Tests for persisting and reusing fitted models."""

import pytest

from rowsmith.operators.scale import StandardizerModel
from rowsmith.sources.fitted import load_or_fit_model, load_model


def _load_or_fit_mean(spark, path, mean):
    model = load_or_fit_model(spark, StandardizerModel, path, lambda: _make_model(mean))
    return model.getOrDefault("moments")["v"][0]


def _make_model(mean):
    return StandardizerModel(moments={"v": [mean, 1.0]})


def test_rerun_reuses_saved_model(spark, output):
    assert [_load_or_fit_mean(spark, output, mean) for mean in (1.0, 2.0)] == [1.0, 1.0]


def test_refits_model_after_incomplete_save(spark, output):
    _make_model(1.0).save(output)
    with pytest.raises(FileNotFoundError):
        load_model(spark, StandardizerModel, output)
    assert _load_or_fit_mean(spark, output, 2.0) == 2.0
