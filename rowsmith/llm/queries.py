"""Queries that run the corpus operators with production settings on tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.decontamination import Benchmark, find_leaks
from rowsmith.llm.exact_dedup import find_exact_copies
from rowsmith.llm.identifiers import BASE_KINDS
from rowsmith.llm.line_dedup import remove_repeated_lines
from rowsmith.llm.near_dedup import MinHashSettings, find_near_duplicates
from rowsmith.llm.packing import bucket_sequences, tokenize_and_chunk
from rowsmith.llm.quality import QualityModel, fit_quality_model, score_quality
from rowsmith.llm.sanitizing import TERM_KIND, sanitize
from rowsmith.llm.substring_dedup import remove_repeated_passages
from rowsmith.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the third of the documents held out for evaluating the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the classifier on the labelled documents, excluding the held-out set."""
    labels = table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.where(~is_held_out()))


def build_sequence_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the source document, token range and token checksum of each training sequence.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(docs, tokenizer_path, END_OF_DOCUMENT_ID)
    chunk_checksums = chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return bucket_sequences(chunk_checksums).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "batch",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy to keep: the one with identical text and the largest id."""
    return find_exact_copies(table(spark, data_dir, "documents"), keep="largest")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the held-out labels."""
    docs = table(spark, data_dir, "documents")
    scores = score_quality(docs, train_quality_model(docs, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitise every document and report the redacted identifiers and disclosive terms."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    identifiers = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return sanitize(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name) for kind in BASE_KINDS),
        F.sha2(_format_spans(identifiers, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
        count_spans(TERM_KIND),
        "text",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into unpadded sequences of at most 2,048 tokens."""
    return build_sequence_manifest(table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 80% of their four-word shingles."""
    return find_near_duplicates(
        table(spark, data_dir, "documents"), MinHashSettings(shingle_words=4)
    )


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.col("removed_words") > 0).alias("has_repeats"),
        "removed_words",
        _format_spans(F.col("spans"), "start", "end").alias("spans"),
        F.col("source_ids").alias("source_doc_ids"),
        "text",
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that share at least 80% of their words with an earlier line."""
    return remove_repeated_lines(table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_lines").cast("long"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.array_join(F.col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        "text",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the leaked benchmark items and maximum overlap metrics for each document."""
    docs = table(spark, data_dir, "documents")
    metric_cols = ("score", "question_overlap", "answer_overlap")
    item_ids = F.sort_array(F.collect_set("item_id")).cast("array<string>")
    leaks_by_doc = (
        find_leaks(docs, Benchmark(table(spark, data_dir, "benchmark")))
        .groupBy("doc_id")
        .agg(
            F.lit(True).alias("contaminated"),
            F.count("*").alias("n_items"),
            F.array_join(item_ids, ",").alias("items"),
            *(F.max(name).alias(name) for name in metric_cols),
        )
    )
    defaults = {
        "contaminated": False,
        "n_items": 0,
        "items": "",
        **dict.fromkeys(metric_cols, 0.0),
    }
    return docs.select("doc_id").join(leaks_by_doc, "doc_id", "left").fillna(defaults)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    verdicts = classify_urls(table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.withColumns(
        {name: F.array_join(name, ",") for name in ("strict_terms", "soft_terms")}
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with colons between each span's fields."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted, ",")
