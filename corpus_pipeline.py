"""Pipeline that converts raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the output of the previous stage. Every
stage except the last is a filter that leaves the document columns unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from rowsmith.llm.decontamination import Benchmark, drop_contaminated
from rowsmith.llm.exact_dedup import drop_exact_duplicates
from rowsmith.llm.near_dedup import drop_near_duplicates
from rowsmith.llm.quality import drop_low_quality
from rowsmith.llm.queries import train_quality_model, build_sequence_manifest, table
from rowsmith.runtime.scratch import materialize, temporary_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop low-quality documents."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (0.8 five-word shingle similarity), keeping each cluster's lowest id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return drop_contaminated(docs, Benchmark(table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into sequences whose lengths are powers of two."""
    return build_sequence_manifest(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Null text is treated as empty, rows without an id are dropped, and rows that share an id count
    as one document. Extra columns may have any name. Empty input produces no sequences.
    """
    docs = table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with temporary_tables(spark) as save_temp_table:
        for name, stage in filter_stages:
            docs = save_temp_table(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
