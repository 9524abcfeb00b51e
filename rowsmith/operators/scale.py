"""Standard scaling and pairwise interaction features for numeric columns.

MLlib's scaler uses the sample standard deviation, and its polynomial expansion adds squared terms.
These stages use the population standard deviation, add only interactions, and keep named columns.
"""

from itertools import combinations

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.names import column
from rowsmith.operators.stage import Stage, param


class StandardizerModel(Model, Stage):
    """Scales each column to (value - mean) / stddev; a column with no fitted mean becomes null."""

    moments = param("moments", "mean and deviation of each column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: (column(name) - F.lit(mean)) / stddev
                for name, (mean, stddev) in self.getOrDefault(self.moments).items()
            }
        )


class Standardizer(Estimator, Stage, HasInputCols):
    """Learns each column's mean and population stddev in one pass. Constant columns use scale 1."""

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        names = self.getInputCols()
        cols = (column(name).cast("double") for name in names)
        stats = dataset.agg(
            *(F.array(F.avg(c), F.stddev_pop(c), F.min(c)) for c in cols)
        ).first()
        # A constant column's mean can have floating-point error, so use its exact minimum.
        moments = {
            name: (mean, stddev) if stddev else (min_value, 1.0)
            for name, (mean, stddev, min_value) in zip(names, stats, strict=True)
        }
        return StandardizerModel(moments=moments)


class PairwiseProducts(Transformer, Stage, HasInputCols):
    """Adds a product column ``a_x_b`` for each pair of distinct input columns."""

    def products(self) -> dict[str, tuple[str, str]]:
        """Map each output column name to its pair of input columns."""
        return {f"{a}_x_{b}": (a, b) for a, b in combinations(self.getInputCols(), 2)}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = {name: column(name) for name in self.getInputCols()}
        return dataset.withColumns(
            {name: cols[a] * cols[b] for name, (a, b) in self.products().items()}
        )
