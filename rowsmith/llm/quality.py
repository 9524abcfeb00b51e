"""A text quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary n-gram features in two families: word n-grams and word-shape
n-grams. Shapes capture all-caps text, symbol noise, menus and repeated words in any language. Each
indicator is scaled by its log-count ratio between high- and low-quality texts, and a linear model
with hinge loss is fitted to those values by dual coordinate descent (Hsieh et al., 2008).

The model has a fixed size, so scoring is one pass over the texts without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions.names import column
from rowsmith.llm.common.corpus import Corpus
from rowsmith.llm.common.ragged import RaggedArray
from rowsmith.llm.common.words import TokenizedTexts, split_batches_by_size, text_slices
from rowsmith.runtime.scratch import temporary_tables
from rowsmith.runtime.workers import make_arrow_udf, map_batches

# Each n-gram family is hashed into its own range of feature indices.
_FAMILY_BITS = 19
FEATURES = 2 << _FAMILY_BITS
_WORD_NGRAMS = (1, 2)
_SHAPE_NGRAMS = (1, 2, 3)
# Word shapes collapse each run of uppercase letters, other letters or digits to one character.
_SHAPE_RULES = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"), (r"\pN+", "0"))
# A word's shape also encodes the distance to its previous occurrence, up to this many words back.
_MAX_REPEAT_DISTANCE = 3
# Sigmoid slope: a text on the margin boundary scores 0.12 or 0.88.
_SCORE_SLOPE = 2.0


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling limits and hyperparameters for training the classifier.

    Training uses a bounded, deterministic sample of the labelled documents: the first ``max_rows``
    ordered by id hash, truncated to at most ``max_indicators`` n-grams in total.
    ``cost`` weights the hinge loss against the L2 penalty. Training stops when no
    coordinate's projected gradient exceeds ``tolerance``, or after ``max_epochs``.
    """

    max_rows: int = 10_000
    max_indicators: int = 12_000_000
    smoothing: float = 1.0
    cost: float = 1.0
    tolerance: float = 0.05
    max_epochs: int = 50
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A linear model: a bias and one weight per hashed n-gram, scaled by its log-count ratio."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Score each full text from 0 to 1, where 0.5 or above predicts high quality.

        Null, empty and blank texts have no n-grams, so their score depends only on the bias.
        """

        def quality_score(texts: pa.Array) -> pa.Array:
            margins = np.empty(len(texts))
            for rows in text_slices(texts):
                margins[rows] = self._margins(ngram_indicators(texts[rows]))
            return pa.array(0.5 + 0.5 * np.tanh(0.5 * _SCORE_SLOPE * margins))

        return make_arrow_udf(quality_score, "double")(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        row = pa.table({"weights": pa.array([self.weights]), "bias": [self.bias]})
        spark.createDataFrame(row).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(path).toArrow()
        return cls(row["weights"][0].values.to_numpy(), row["bias"][0].as_py())

    def _margins(self, indicators: RaggedArray) -> np.ndarray:
        contributions = self.weights[indicators.values] * _normalize_by_family(
            indicators
        )
        return (
            np.bincount(indicators.owners(), contributions, len(indicators)) + self.bias
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    *,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train a binary classifier on documents labelled 0 or 1, using only their text.

    Labels are ignored if they are null, are neither 0 nor 1, conflict for the same id, or have no
    matching document. With no valid labels, every text scores 0.5 and passes the default
    threshold. See :class:`Corpus` for how null and duplicate document ids are handled.
    """
    texts = Corpus(docs, id_col, text_col).texts
    label = column(label_col).try_cast("double")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy(column(id_col).cast("long").alias("doc_id"))
        .agg(F.avg(2 * label - 1).alias("sign"))
        .where(F.abs("sign") == 1)
        .join(texts, "doc_id", "left_semi")
    )
    indicators, signs = _collect_training_sample(texts, valid_labels, settings)
    ratios = log_count_ratios(indicators, signs, settings.smoothing)
    rows = [
        (row, ratios[row] * _normalize_by_family(_to_single_row(row)))
        for row in indicators
    ]
    weights, bias = dual_coordinate_descent(rows, signs, FEATURES, settings)
    return QualityModel((weights * ratios).astype(np.float32), bias)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (0 or 1) for every row.

    Rows are scored independently, including duplicates and rows with a null id.
    """
    scored = docs.select(
        column(id_col).alias("doc_id"), model.score(column(text_col)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all their columns."""
    return docs.where(model.score(column(text_col)) >= min_score)


def ngram_indicators(texts: pa.Array) -> RaggedArray:
    """Return the distinct n-gram feature indices of each text, in ascending order."""
    words = TokenizedTexts.of(texts)
    shapes = words.vocabulary
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    word_hashes = words.lowered().hashes()
    shape_hashes = TokenizedTexts(shapes, words.codes).hashes()
    shape_hashes = shape_hashes.holding(
        shape_hashes.values + _repeat_distances(word_hashes)
    )
    families = ((word_hashes, _WORD_NGRAMS), (shape_hashes, _SHAPE_NGRAMS))
    first, *others = (
        _to_feature_indices(tokens.ngrams(width), family)
        for family, (tokens, widths) in enumerate(families)
        for width in widths
    )
    return first.followed_by(*others).sorted_sets()


def log_count_ratios(
    indicators: RaggedArray, signs: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute each feature's smoothed log-count ratio of positive to negative examples."""
    pos_counts, neg_counts = np.full((2, FEATURES), smoothing, float)
    for features, sign in zip(indicators, signs, strict=True):
        (pos_counts if sign > 0 else neg_counts)[features] += 1
    return np.log(
        (pos_counts / pos_counts.sum()) / (neg_counts / neg_counts.sum())
    ).astype(np.float32)


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    features: int,
    settings: TrainingSettings,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM to sparse rows of (feature indices, values).

    Minimises ``(|weights|^2 + bias^2) / 2 + cost * hinge loss``. Each step solves the dual problem
    exactly for one row's Lagrange multiplier, bounded by 0 and ``cost``, then updates the weights.
    """
    weights, bias = np.zeros(features), 0.0
    alphas = np.zeros(len(rows))
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.max_epochs):
        max_gradient = 0.0
        for row in rng.permutation(len(rows)):
            indices, values = rows[row]
            gradient = signs[row] * (weights[indices] @ values + bias) - 1
            new_alpha = min(
                max(alphas[row] - gradient / hessian_diag[row], 0), settings.cost
            )
            if new_alpha != alphas[row]:
                step = (new_alpha - alphas[row]) * signs[row]
                weights[indices] += step * values
                bias += step
                alphas[row] = new_alpha
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= settings.tolerance:
            break
    return weights, float(bias)


def _repeat_distances(words: RaggedArray) -> np.ndarray:
    """Return the distance to each word's previous occurrence, or 0 if none is within the limit."""
    distances = np.zeros(len(words.values), np.uint64)
    positions = words.positions()
    for distance in range(_MAX_REPEAT_DISTANCE, 0, -1):
        is_repeat = words.values == np.roll(words.values, distance)
        distances[is_repeat & (positions >= distance)] = distance
    return distances


def _to_feature_indices(ngrams: RaggedArray, family: int) -> RaggedArray:
    buckets = (ngrams.values >> np.uint64(64 - _FAMILY_BITS)).astype(np.int32)
    return ngrams.holding(buckets + (family << _FAMILY_BITS))


def _to_single_row(features: np.ndarray) -> RaggedArray:
    return RaggedArray(features, np.array([0, len(features)]))


def _normalize_by_family(indicators: RaggedArray) -> np.ndarray:
    """Return indicator values L2-normalised per text and feature family.

    This makes scores comparable across text lengths and keeps the more numerous word features
    from dominating the shape features.
    """
    group_ids = 2 * indicators.owners() + (indicators.values >> _FAMILY_BITS)
    group_sizes = np.maximum(np.bincount(group_ids), 1)
    return (1 / np.sqrt(group_sizes, dtype=np.float32))[group_ids]


def _collect_training_sample(
    texts: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> tuple[RaggedArray, np.ndarray]:
    """Extract features on the executors and collect a sample within the configured limits."""
    sort_keys = [F.xxhash64("doc_id", F.lit(settings.seed)), F.col("doc_id")]
    sampled_labels = F.broadcast(labels.orderBy(*sort_keys).limit(settings.max_rows))
    schema = "doc_id long, sign double, size long, features array<int>"
    with temporary_tables(texts.sparkSession) as store:
        examples = store(
            map_batches(
                texts.join(sampled_labels, "doc_id"), _extract_examples, schema
            ),
            "examples",
        )
        selected_ids = (
            examples.select(
                "doc_id", F.sum("size").over(Window.orderBy(*sort_keys)).alias("so_far")
            )
            .where(F.col("so_far") <= settings.max_indicators)
            .select("doc_id")
        )
        sample = (
            examples.join(F.broadcast(selected_ids), "doc_id")
            .toArrow()
            .sort_by("doc_id")
        )
    return (
        RaggedArray.from_arrow(sample["features"].combine_chunks()),
        sample["sign"].to_numpy(),
    )


def _extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        indicators = ngram_indicators(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "sign": batch["sign"],
                "size": indicators.lengths(),
                "features": indicators.to_arrow(),
            }
        )
