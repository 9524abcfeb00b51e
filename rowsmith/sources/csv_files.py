"""Read and write CSV files with headers. Quotes are escaped by doubling, not with backslashes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's built-in reader cannot split a multiline CSV file across tasks, so cap the file size.
_ROWS_PER_FILE = 1_000_000
# With a nullValue that never occurs in the data, Spark reads only unquoted empty fields as null.
NULL_SENTINEL = "\0"


def write_csv(df: DataFrame, path: str, folder_per: Sequence[str] = ()) -> None:
    """Write CSV files with headers, overwriting ``path``. Nulls are written as empty fields.

    ``folder_per`` lists the partition columns, which are stored in subfolder names only.
    """
    options = DIALECT | {
        "partitionOverwriteMode": "static",
        "maxRecordsPerFile": _ROWS_PER_FILE,
    }
    writer = df.write.options(**options).partitionBy(*folder_per)
    writer.csv(path, mode="overwrite", header=True, lineSep="\n")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read :func:`write_csv` output, failing if a header or field does not match the schema.

    Only empty fields are null. With ``keep_empty_text``, quoted empty fields stay empty strings.
    """
    return spark.read.options(**DIALECT).csv(
        path,
        schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        lineSep="\n",
        nullValue=NULL_SENTINEL if keep_empty_text else "",
    )


def save_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV, overwriting ``path``, and return a DataFrame that reads it back."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema, keep_empty_text=True)
