"""Base class and helpers for the library's ``pyspark.ml`` stages."""

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


def param(name: str, doc: str) -> Param:
    """Declare a class-level ``Param`` on a stage."""
    return Param(Params._dummy(), name, doc)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that accepts params as keyword arguments and persists them with the pipeline.

    Fitted state is also stored in params, so fitted stages need no custom persistence.
    """

    def __init__(self, **params):
        super().__init__()
        self._set(**params)
