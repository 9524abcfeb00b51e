"""Shared Spark session and input data fixtures."""

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowsmith.plans.passengers import read_passengers
from rowsmith.runtime.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import sample_dir

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Use a large UTC offset to expose code that depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from a DDL schema and rows, preserving row order across partitions."""

    def create_df(ddl, rows):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables filled with edge-case values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def sample_train(spark):
    return read_passengers(spark, f"{sample_dir('sf0.001')}/train_passengers.parquet")


@pytest.fixture(scope="session")
def sample_test(spark):
    return read_passengers(spark, f"{sample_dir('sf0.001')}/test_passengers.parquet")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
