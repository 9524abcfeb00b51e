"""Unpack a table that holds one whole text file per row into folders of files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.runtime.actions import collect_at_most
from rowsmith.runtime.files import folder_for_now
from rowsmith.runtime.scratch import get_shared_folder

MAX_FOLDER_EXTENSION_PAIRS = 10_000

# Each row is a whole file. Small row groups increase read parallelism and keep batches small.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}


def unpack_files(files: DataFrame, target: str) -> dict[str, str]:
    """Write each ``content`` verbatim to a file under ``target``; return the path per ``folder``.

    Within a folder, file paths sort in ``file_id`` order. Rows with empty content are skipped.

    Spark appends a line separator to every row it writes, so each file's last character is stripped
    and used as the separator. This takes one job per distinct last character. The input is read
    once and staged, partitioned by that character, so that each job reads only its own files.
    """
    spark = files.sparkSession
    unsigned_id = F.col("file_id").bitwiseXOR(F.lit(-(2**63)))
    non_empty = files.where(F.col("content") != "").select(
        "folder",
        F.lpad(F.hex(unsigned_id), 16, "0").alias("file"),
        F.left("content", F.length("content") - 1).alias("body"),
        F.right("content", F.lit(1)).alias("ending"),
    )
    with folder_for_now(spark, get_shared_folder(spark), "rowsmith") as scratch:
        staging_df = non_empty.withColumn("code", F.hex("ending"))
        staging_df.write.partitionBy("code").options(
            **_SMALL_ROW_GROUP_OPTIONS
        ).parquet(f"{scratch}/files")

        def read_staged(path: str) -> DataFrame:
            return spark.read.schema(non_empty.schema).parquet(
                path, recursiveFileLookup=True
            )

        pairs_df = read_staged(f"{scratch}/files").select("folder", "ending").distinct()
        pairs = collect_at_most(
            pairs_df, MAX_FOLDER_EXTENSION_PAIRS, "pairs of a folder and a last sign"
        )
        folders = sorted({pair.folder for pair in pairs})
        for last_char in sorted({pair.ending for pair in pairs}):
            read_staged(
                f"{scratch}/files/code={last_char.encode().hex().upper()}"
            ).select(
                F.array_position(F.lit(folders), F.col("folder")).alias("folder"),
                "file",
                "body",
            ).write.partitionBy(
                "folder", "file"
            ).mode(
                "append"
            ).text(
                target, lineSep=last_char
            )
    return {
        name: f"{target}/folder={index}" for index, name in enumerate(folders, start=1)
    }
