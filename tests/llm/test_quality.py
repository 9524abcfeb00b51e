"""Tests for the quality classifier, covering solver optimality and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from rowsmith.llm import quality
from rowsmith.llm.quality import (
    QualityModel,
    TrainingSettings,
    fit_quality_model,
    score_quality,
)
from tests.llm.texts import CLASHING_NAMES, DOCUMENT_SCHEMA, TextGenerator
from tests.support import rows

LABEL_SCHEMA = "doc_id long, quality int"
TEXT_GENERATOR = TextGenerator(1, vocabulary=500)
# Transformations used to generate synthetic low-quality text.
TEXT_CORRUPTORS = (
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:2] * len(words)),
)


def _generate_clean_text(n_sentences):
    return " ".join(
        TEXT_GENERATOR.text(9).capitalize() + "." for _ in range(n_sentences)
    )


TEXTS = {
    n: (
        _generate_clean_text(1 + n % 9)
        if n % 4
        else TEXT_CORRUPTORS[n % 3](TEXT_GENERATOR.words(30))
    )
    for n in range(400)
}
KNOWN_LABELS = [(n, int(n % 4 > 0)) for n in range(240)]


@pytest.fixture(scope="module")
def docs(odd_corpus):
    return odd_corpus(TEXTS)


@pytest.fixture(scope="module")
def model(docs, table):
    return fit_quality_model(docs, table(LABEL_SCHEMA, KNOWN_LABELS))


def test_unlabelled_documents_are_classified_correctly(docs, model):
    held_out = score_quality(docs, model).where("doc_id >= 240")
    assert rows(held_out, "doc_id", "predicted") == [
        (n, int(n % 4 > 0)) for n in range(240, 400)
    ]


def test_invalid_labels_and_partitioning_do_not_affect_model(docs, table, model):
    dirty_labels = [
        KNOWN_LABELS[0],
        (300, None),
        (301, 7),
        (302, 0),
        (302, 1),
        (9999, 0),
        (None, 0),
    ]
    refit = fit_quality_model(
        docs.repartition(2), table(LABEL_SCHEMA, [*dirty_labels, *KNOWN_LABELS])
    )
    assert np.array_equal(refit.weights, model.weights) and refit.bias == model.bias


def test_scores_every_row_without_truncating_long_text(table, model):
    long_text = _generate_clean_text(20_000)
    texts = [
        (1, None),
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, long_text),
        (4, f"{long_text} {TEXTS[0]}"),
    ]
    scored = rows(score_quality(table(DOCUMENT_SCHEMA, texts), model))
    blank_score, *empty_scores, clean_score, corrupted_score = (
        score for _, score, _ in scored
    )
    assert empty_scores == [blank_score] * 3 and 0 < blank_score < 1
    assert corrupted_score < clean_score and clean_score > 0.5


def test_drops_low_quality_rows_and_preserves_columns(odd_corpus, model, no_documents):
    docs = odd_corpus({1: TEXTS[0], 2: TEXTS[1]}).where("text IS NOT NULL")
    assert rows(quality.drop_low_quality(docs, model)) == [
        (2, TEXTS[1], *CLASHING_NAMES)
    ]
    assert rows(score_quality(no_documents, model)) == []


def test_model_without_training_data_accepts_all_text(no_documents, table):
    untrained = fit_quality_model(no_documents, table(LABEL_SCHEMA, KNOWN_LABELS))
    assert rows(score_quality(table(DOCUMENT_SCHEMA, [(1, "a b")]), untrained)) == [
        (1, 0.5, 1)
    ]


@pytest.mark.parametrize("bound", [{"max_rows": 30}, {"max_indicators": 3000}])
def test_training_sample_respects_size_limits(docs, table, bound, monkeypatch):
    settings = TrainingSettings(**bound)
    samples = []
    original = quality.log_count_ratios
    monkeypatch.setattr(
        quality,
        "log_count_ratios",
        lambda *args: samples.append(args[0]) or original(*args),
    )
    fit_quality_model(docs, table(LABEL_SCHEMA, KNOWN_LABELS), settings)
    assert 20 < len(samples[0]) <= min(settings.max_rows, 60)
    assert len(samples[0].values) <= settings.max_indicators


def test_model_save_load_round_trip(spark, model, output):
    model.save(spark, output)
    loaded = QualityModel.load(spark, output)
    assert np.array_equal(loaded.weights, model.weights) and loaded.bias == model.bias


def test_log_count_ratios_use_document_frequency():
    indicators = quality.ngram_indicators(pa.array(["good", "good", "bad"]))
    ratios = quality.log_count_ratios(indicators, np.array([1, 1, -1]), smoothing=1)
    good, bad = set(indicators[0]), set(indicators[2])
    actual = [ratios[feature] for (feature,) in (good - bad, bad - good, good & bad)]
    assert actual == pytest.approx(np.log([3, 1 / 2, 3 / 2]), abs=1e-5)


def test_solver_minimizes_objective():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 4))
    labels = np.sign(x[:, 0] - x[:, 1] + rng.normal(size=60) + 0.5)
    settings = TrainingSettings(cost=0.7, tolerance=1e-9, max_epochs=20_000)
    examples = [(np.arange(4), values) for values in x]
    weights, bias = quality.dual_coordinate_descent(examples, labels, 4, settings)

    def objective(params):
        losses = np.maximum(0, 1 - labels * (x @ params[:-1] + params[-1]))
        return params @ params / 2 + settings.cost * losses.sum()

    best = np.append(weights, bias)
    assert all(
        objective(best + step) > objective(best)
        for step in rng.normal(0, 1e-3, (2000, 5))
    )
