"""The text operators applied to whole folders of tables with production settings.

Every function takes the session and a folder that holds ``documents.parquet``
(doc_id, text, ...) and what else its operator reads, and returns a DataFrame.
Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    benchmark_overlap,
    compression_quality,
    fuzzy_lines,
    license_blocks,
    piece_codec,
    secret_spans,
    sequence_packing,
    shared_passages,
    shingle_join,
    token_counts,
    url_rules,
)

#: Rows of one Arrow batch. With texts of 100 kB that is 50 MB in a Python worker.
BATCH_ROWS = 500


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, read in batches that Python workers can hold."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    coded = piece_codec.round_trip(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "exact")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    measured = compression_quality.measure(table(spark, folder, "documents"))
    return compression_quality.judged(measured, table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_bytes", "ratio", "chunk_ratio",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat benchmark passages, and how many of their words do."""
    found = benchmark_overlap.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated", "longest",
    )


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 1024)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to fetch each page, by listed rules and by rules mined from labelled pages.

    The number in a page's path names the document taken from it, and so its labels.
    """
    pages = table(spark, folder, "pages")
    number = F.try_to_number(F.regexp_extract(url_rules.url_part("url", "path"), r"/(\d{1,18})(?:\D|$)", 1), F.lit("9" * 18))
    bad = F.max(F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False)))
    labels = table(spark, folder, "labels").groupBy(F.col("doc_id").alias("number")).agg(bad.alias("bad"))
    labelled = pages.select("url", number.cast("bigint").alias("number")).join(labels, "number").select("url", "bad")
    return url_rules.judge_urls(pages, labelled).select(
        "page_id", "host", "path", "rule", "verdict", "pattern", "confidence"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or carries a notice of."""
    return license_blocks.scan_licenses(table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Places of passwords, keys and tokens in each document."""
    kind = secret_spans.count_kind
    return secret_spans.scan_secrets(table(spark, folder, "documents")).select(
        "doc_id", kind("base", "assign").alias("n_assign"), kind("base", "access").alias("n_access"),
        kind("base", "hex").alias("n_hex"), F.sha2(secret_spans.listed("base"), 256).alias("base_sha256"),
        secret_spans.listed("spans").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return shingle_join.near_duplicates(table(spark, folder, "documents"), n_words=4, similar=85)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return fuzzy_lines.without_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share with others."""
    return shared_passages.shared_passages(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    documents = table(spark, folder, "documents")
    pieces = sequence_packing.encode_pieces(documents, tokenizer_file("word_bpe_49k.json"), 2048)
    return sequence_packing.pack(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 2048
    )
