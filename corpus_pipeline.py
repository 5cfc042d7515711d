"""Training data pipeline: quality filtering, near-duplicate and substring deduplication, secret masking, packing.

Each stage takes a SparkSession, the output of the previous stage, and the input directory. Every stage except the
last preserves its input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.llm.corpus import read_corpus
from marketyard.llm.jobs import build_training_pieces
from marketyard.llm.near_duplicates import deduplicate_by_class
from marketyard.llm.quality import filter_by_quality
from marketyard.llm.secret_examples import train_baseline_forest
from marketyard.llm.secret_scan import scan_secrets
from marketyard.llm.substring_dedup import remove_repeated_passages
from marketyard.scratch import materialize


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return deduplicate_by_class(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty as a result."""
    deduplicated_df = remove_repeated_passages(_to_operator_input(docs))
    return _from_operator_output(
        deduplicated_df.filter("n_removed = 0 OR n_removed < n_words")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the text without dropping any documents."""
    return _from_operator_output(
        scan_secrets(_to_operator_input(docs), train_baseline_forest(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the resulting chunks, with their token IDs, into 2048-token sequences."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select the operator input columns, nesting the original row in a struct to avoid column name collisions."""
    return docs.select(
        "doc_id",
        "text",
        "source",
        F.struct("*").withField("text", F.lit("")).alias("original"),
    )


def _from_operator_output(output_df: DataFrame) -> DataFrame:
    """Restore the original schema with the updated text, recomputing `n_chars` if present."""
    docs = output_df.select(
        F.col("original").withField("text", F.col("text")).alias("edited")
    ).select("edited.*")
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
