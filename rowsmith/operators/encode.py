"""One-hot encoding into named columns, with categories in ascending order.

MLlib's encoder orders categories by frequency and outputs unnamed vectors, which cannot be
written to CSV or validated per column.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.indicators import indicator, encode_indicator_string
from rowsmith.functions.names import as_text, category_suffix, column, columns_by_name
from rowsmith.operators.stage import Stage, param
from rowsmith.runtime.actions import collect_at_most

MAX_CATEGORIES = 10_000


class Indicator(NamedTuple):
    """An encoder output column and the feature category it represents."""

    feature: str
    category: object
    column_name: str

    @property
    def title(self) -> str:
        """Return the display name, which includes the category verbatim."""
        return f"{self.feature}_{as_text(self.category)}"


class CategoryEncoderModel(Model, Stage):
    """Replaces each feature with appended 0/1 columns; null and unseen values encode as zeros."""

    categories = param(
        "categories", "for each feature, the values that get an indicator"
    )
    reservedNames = param("reservedNames", "column names that indicators must not take")

    def __init__(self, categories=None, reservedNames=()):
        super().__init__(categories=categories or {}, reservedNames=list(reservedNames))

    def indicators(self) -> list[Indicator]:
        """Return the output columns in order. Each name is independent of the other categories."""
        reserved = {name.lower() for name in self.getOrDefault(self.reservedNames)}

        def build_column_name(feature: str, category: object) -> str:
            is_reserved = f"{feature}_{category_suffix(category)}".lower() in reserved
            return f"{feature}_{category_suffix(category, always_digest=is_reserved)}"

        return [
            Indicator(feature, category, build_column_name(feature, category))
            for feature, categories in self.getOrDefault(self.categories).items()
            for category in categories
        ]

    def digits(self, feature: str) -> Column:
        """Encode a feature as a compact string with one digit per indicator."""
        return encode_indicator_string(
            column(feature), self.getOrDefault(self.categories)[feature]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = {name: column(name) for name in self.getOrDefault(self.categories)}
        indicator_cols = (
            indicator(features[feature], category).alias(name)
            for feature, category, name in self.indicators()
        )
        return dataset.select("*", *indicator_cols).drop(*features)


class CategoryEncoder(Estimator, Stage, HasInputCols):
    """Learns the distinct non-null values of each input column in a single pass."""

    dropFirst = param(
        "dropFirst", "leave out each feature's first category as its base level"
    )
    maxCategories = param("maxCategories", "fail beyond this many categories in total")

    def __init__(self, inputCols=(), dropFirst=False, maxCategories=MAX_CATEGORIES):
        super().__init__(
            inputCols=inputCols, dropFirst=dropFirst, maxCategories=maxCategories
        )

    def _fit(self, dataset: DataFrame) -> CategoryEncoderModel:
        features = self.getInputCols()
        cols = columns_by_name(features)
        distinct_df = dataset.groupingSets([[col] for col in cols], *cols).agg(
            F.count("*")
        )
        rows = collect_at_most(
            distinct_df.select(*cols).dropna(how="all"),
            self.getOrDefault(self.maxCategories),
            f"categories in {', '.join(features)}; each would become a column",
        )
        start = 1 if self.getOrDefault(self.dropFirst) else 0
        categories = {
            feature: sorted(row[feature] for row in rows if row[feature] is not None)[
                start:
            ]
            for feature in features
        }
        return CategoryEncoderModel(categories, reservedNames=dataset.columns)


def indicators_by_prefix(names: Sequence[str], feature: str) -> dict[str, str]:
    """Find a feature's indicator columns by prefix and map each name to its suffix."""
    prefix = f"{feature}_"
    return {
        name: name.removeprefix(prefix) for name in names if name.startswith(prefix)
    }
