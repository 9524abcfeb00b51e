"""Passenger schema and row-level derived columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.errors import DataError
from rowsmith.functions.logic import is_true
from rowsmith.functions.numeric import bin_right_closed, row_sum
from rowsmith.functions.text import (
    get_first_part,
    last_piece,
    parse_decimal,
    get_split_part,
)
from rowsmith.operators.reshape import union_with_source
from rowsmith.sources.csv_cells import NULL_VALUES
from rowsmith.sources.tables import read_input

ID = "passenger_id"
LABEL = "transported"
GROUP_ID = "group_id"
DATASET, TRAIN, TEST = "dataset", "train", "test"
SEED = 42

SPENDING_COLUMNS = ("room_service", "food_court", "shopping_mall", "spa", "vr_deck")
NUMERIC_COLUMNS = ("age", *SPENDING_COLUMNS)
LOCATION_COLUMNS = ("home_planet", "destination")
BOOKING_FLAGS = ("cryo_sleep", "vip")
FREE_TEXT_COLUMNS = ("cabin", "full_name")

PASSENGER_TYPES = {
    ID: "string",
    "home_planet": "string",
    "cryo_sleep": "boolean",
    "cabin": "string",
    "destination": "string",
    "age": "double",
    "vip": "boolean",
    **dict.fromkeys(SPENDING_COLUMNS, "double"),
    "full_name": "string",
}
LABELLED_TYPES = PASSENGER_TYPES | {LABEL: "boolean"}

# Age bin labels mapped to their inclusive upper bounds in years.
AGE_GROUPS = {"0-5": 5, "6-12": 12, "13-18": 18, "19-35": 35, "36-55": 55, "55+": 120}
YOUNGEST, OLDEST = 0, 120
MAX_CHILD_AGE = 5


def to_ddl_schema(types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())


def read_passengers(
    spark: SparkSession, path: str, null_values: Sequence[str] = NULL_VALUES
) -> DataFrame:
    """Read raw passengers, with or without labels, from Parquet or CSV with a header row."""
    passengers = read_input(spark, path, LABELLED_TYPES, "string", null_values)
    if "full_name" not in passengers.columns:
        passengers = passengers.withColumnRenamed("name", "full_name")
    missing_cols = [name for name in PASSENGER_TYPES if name not in passengers.columns]
    if missing_cols:
        raise DataError(f"{path} lacks the passenger columns {', '.join(missing_cols)}")
    types = LABELLED_TYPES if LABEL in passengers.columns else PASSENGER_TYPES
    return passengers.select(
        *(F.col(name).cast(dtype) for name, dtype in types.items())
    )


def union_datasets(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union train and test with a ``dataset`` source column; test rows get a null label."""
    return union_with_source({TRAIN: train, TEST: test.drop(LABEL)}, DATASET)


def extract_group_id() -> Column:
    """Extract the travel group ID: the passenger ID up to the first ``_``, with leading zeros."""
    return get_first_part(F.col(ID), "_")


def parse_cabin() -> dict[str, Column]:
    """Parse a ``deck/number/side`` cabin into columns; missing or unparseable parts are null."""
    cabin = F.col("cabin")
    return {
        "cabin_deck": get_first_part(cabin, "/"),
        "cabin_num": parse_decimal(get_split_part(cabin, "/", 1)),
        "cabin_side": get_split_part(cabin, "/", 2),
    }


def extract_cabin_suffix() -> Column:
    """Extract the last ``/``-delimited part of the cabin, or ``Unknown`` if the cabin is missing."""
    return last_piece(F.col("cabin"), "/", default="Unknown")


def total_spending() -> Column:
    """Sum the spending columns, ignoring nulls."""
    return row_sum(map(F.col, SPENDING_COLUMNS))


def age_group() -> Column:
    """Return the age bin, or null if the age is missing or out of range."""
    return bin_right_closed(F.col("age"), YOUNGEST, AGE_GROUPS)


def is_child() -> Column:
    """Return whether the passenger is at most five years old; false if the age is null."""
    return is_true(F.col("age") <= MAX_CHILD_AGE)


def extract_categorical_features() -> dict[str, Column]:
    """Derive the features to one-hot encode from raw columns, in encoding order."""
    cabin = parse_cabin()
    return {
        **{name: F.col(name) for name in LOCATION_COLUMNS},
        "cabin_deck": cabin["cabin_deck"],
        "cabin_side": cabin["cabin_side"],
        "age_group": age_group(),
    }


def with_parsed_fields(passengers: DataFrame) -> DataFrame:
    """Add the parsed cabin columns and ``group_id``."""
    return passengers.withColumns(parse_cabin() | {GROUP_ID: extract_group_id()})


def with_spending_and_age(passengers: DataFrame) -> DataFrame:
    """Add ``total_spending``, ``has_spent``, ``is_child`` and ``age_group``."""
    total = total_spending()
    return passengers.withColumns(
        {
            "total_spending": total,
            "has_spent": total > 0,
            "is_child": is_child(),
            "age_group": age_group(),
        }
    )
