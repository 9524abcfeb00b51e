"""Impute missing values with medians and modes learned from training data.

MLlib's ``Imputer`` only supports numeric columns, and approximates medians without averaging the
two middle values.
"""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from rowsmith.functions.names import as_text
from rowsmith.operators.groups import group_profiles
from rowsmith.operators.medians import exact_medians
from rowsmith.operators.missing import fill_constants
from rowsmith.operators.stage import Stage, param
from rowsmith.runtime.actions import run_concurrently, create_small_dataframe


class ImputerModel(Model, Stage):
    """Fills nulls with constants. This is a simple projection, so it also supports streaming.

    Columns missing from the input are skipped. Columns with no training values keep their nulls.
    """

    medians = param("medians", "median of each numeric column")
    modes = param("modes", "most frequent value of each categorical column")
    knownRows = param("knownRows", "number of training values behind each statistic")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill_values = self.getOrDefault(self.medians) | self.getOrDefault(self.modes)
        return fill_constants(
            dataset, {name: fill_values.get(name) for name in dataset.columns}
        )

    def filled_columns(self) -> list[str]:
        """Return the columns that had training values, and so have no nulls after imputation."""
        return [
            name for name, count in self.getOrDefault(self.knownRows).items() if count
        ]

    def combined_with(self, other: "ImputerModel") -> "ImputerModel":
        """Return a merged model that imputes the columns of both models."""
        names = (p.name for p in self.params)
        return ImputerModel(
            **{n: self.getOrDefault(n) | other.getOrDefault(n) for n in names}
        )

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics, one row per column."""
        medians = self.getOrDefault(self.medians)
        modes = self.getOrDefault(self.modes)
        rows = [
            (name, medians.get(name), as_text(modes.get(name)), count)
            for name, count in self.getOrDefault(self.knownRows).items()
        ]
        schema = "column_name string, median_value double, mode_value string, known_rows bigint"
        return create_small_dataframe(spark, rows, schema)


class MedianModeImputer(Estimator, Stage):
    """Learns exact medians and modes, breaking mode ties by the smallest value."""

    medianCols = param("medianCols", "numeric columns to fill with their median")
    modeCols = param(
        "modeCols", "text, boolean or numeric columns to fill with their mode"
    )
    copiesCol = param(
        "copiesCol", "if rows were counted beforehand, the column with their counts"
    )

    def __init__(self, medianCols=(), modeCols=(), copiesCol=None):
        super().__init__(
            medianCols=list(medianCols), modeCols=list(modeCols), copiesCol=copiesCol
        )

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        mode_cols = self.getOrDefault(self.modeCols)
        weight = self.getOrDefault(self.copiesCol)
        medians, profile = run_concurrently(
            dataset.sparkSession,
            lambda: exact_medians(dataset, self.getOrDefault(self.medianCols), weight),
            lambda: (
                group_profiles(dataset, [], mode_cols, weight).first()
                if mode_cols
                else None
            ),
        )
        return ImputerModel(
            medians={name: median.value for name, median in medians.items()},
            modes={name: profile[name] for name in mode_cols},
            knownRows={name: median.known_rows for name, median in medians.items()}
            | {name: profile[f"{name}_known"] for name in mode_cols},
        )
