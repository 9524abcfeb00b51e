"""Readers for the input paths passed to CLI commands."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowsmith.plans.feature_tables import (
    ParseErrorCounts,
    read_features,
    read_untrusted_features,
)
from rowsmith.plans.passengers import read_passengers
from rowsmith.sources.tables import is_csv, read_input, read_table
from rowsmith.streaming.feeds import read_parquet_stream


@dataclass(frozen=True)
class Inputs:
    """Reads command inputs with a Spark session, treating CSV values in ``missing`` as null."""

    spark: SparkSession
    missing: Sequence[str]

    def table(self, path: str) -> DataFrame:
        """Read a Parquet table."""
        return read_table(self.spark, path)

    def feed(self, path: str, schema: str) -> DataFrame:
        """Read Parquet files as a streaming DataFrame."""
        return read_parquet_stream(self.spark, path, schema)

    def passengers(self, path: str) -> DataFrame:
        """Read a raw passenger table."""
        return read_passengers(self.spark, path, self.missing)

    def both(self, first_path: str, second_path: str) -> tuple[DataFrame, DataFrame]:
        """Read two raw passenger tables."""
        return self.passengers(first_path), self.passengers(second_path)

    def categories(self, path: str) -> DataFrame:
        """Read the lookup table of known categories."""
        return read_input(self.spark, path, {}, "string", self.missing)

    def features(self, path: str) -> DataFrame:
        """Read a feature table, requiring every value to match its column's type."""
        return read_features(self.spark, path, self.missing)

    def untrusted_features(
        self, paths: Mapping[str, str]
    ) -> tuple[dict[str, DataFrame], dict[str, ParseErrorCounts]]:
        """Read named feature tables for validation, with parse error counts for CSV inputs."""
        features, parse_errors = {}, {}
        for name, path in paths.items():
            if is_csv(self.spark, path):
                result = read_untrusted_features(self.spark, path, self.missing)
                features[name], parse_errors[name] = result
            else:
                features[name] = self.table(path)
        return features, parse_errors
