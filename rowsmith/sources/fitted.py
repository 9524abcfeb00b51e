"""Persist fitted models so that they stay the same across runs."""

from collections.abc import Callable

from pyspark.ml import Model
from pyspark.sql import SparkSession

from rowsmith.runtime.files import is_complete, mark_complete


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a fitted stage or pipeline, overwriting ``path``, and mark it complete."""
    model.write().session(spark).overwrite().save(path)
    mark_complete(spark, path)


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a saved model, raising ``FileNotFoundError`` if it is missing or incomplete."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete model at {path}")
    return model_cls.read().session(spark).load(path)


def load_or_fit_model(
    spark: SparkSession, model_cls: type[Model], path: str, fit: Callable[[], Model]
) -> Model:
    """Load the model at ``path``, or fit and save one if no complete model exists."""
    if is_complete(spark, path):
        return load_model(spark, model_cls, path)
    model = fit()
    save_model(spark, model, path)
    return model
