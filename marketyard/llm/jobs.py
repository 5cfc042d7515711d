"""Jobs that run the corpus operators with production settings on the `documents` table of an input directory.

Texts and token IDs are reported as hashes, so that two runs can be compared cheaply. Call the operators directly to
get the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.llm.chunked_bpe import encode_documents
from marketyard.llm.corpus import WHITESPACE_CHARS, read_corpus, text_or_empty
from marketyard.llm.near_duplicates import jaccard_join
from marketyard.llm.packing import pack_examples
from marketyard.llm.pii import PATTERN_KINDS, detect_pii
from marketyard.llm.pii_examples import train_baseline_tagger
from marketyard.llm.quality import evaluate_quality
from marketyard.llm.secret_examples import train_baseline_forest
from marketyard.llm.secret_scan import scan_secrets
from marketyard.llm.substring_dedup import remove_repeated_passages
from marketyard.llm.tokenizer import get_tokenizer_path

EOS_TOKEN_ID = 1


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and check them against thresholds adapted to its language and source."""
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluate_quality(read_corpus(spark, data_dir)).select(
        *leading_columns, "broken_rules"
    )


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(read_corpus(spark, data_dir))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, count the removed words and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            text_or_empty(), rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document as start:end spans, and hash the masked text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "source")
    spans = F.transform(
        "secrets", lambda secret: F.concat_ws(":", secret["start"], secret["end"])
    )
    return scan_secrets(docs, train_baseline_forest(docs)).select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("long").alias("n_secrets"),
        F.array_join(spans, ",").alias("spans"),
        F.array_max("secrets.probability").alias("top_probability"),
        F.sha2(text_or_empty(), 256).alias("masked_sha256"),
    )


def find_document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII in each document as kind:start:end spans, and count and hash the pattern-matched spans."""
    docs = read_corpus(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detect_pii(docs, train_baseline_tagger(docs)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with an end-of-word BPE vocabulary, and hash the IDs and the decoded text."""
    path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return encode_documents(read_corpus(spark, data_dir), path, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "shared_bytes",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token training sequences and return the position of each piece."""
    return build_training_pieces(read_corpus(spark, data_dir), tokenizer_dir).drop(
        "token_bytes"
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents as training examples with the first line as the prompt, and add a checksum of each piece's IDs."""
    path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = pack_examples(
        docs,
        path,
        EOS_TOKEN_ID,
        prompt_chars=F.instr(text_or_empty(), "\n"),
        max_gap=32,
    )
    checksum = F.crc32("token_bytes").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "token_bytes",
    )
