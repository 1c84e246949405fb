"""The operators applied to whole tables of a folder of Parquet datasets.

Each function takes the session and the folder and returns the full result.
Tokenizer files are read from ``tokenizers``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.config import fresh_dir, written
from vitrine.llm import (arrivals, decontaminate, language, licenses, packing, quality_model, quality_rules, repeats,
                         simhash, token_counts, warc)


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id it is linked to."""
    found = simhash.near_duplicates(_table(spark, source, "documents"), shingle_words=4, max_distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes that stand earlier are removed."""
    return (repeats.remove_repeats(_table(spark, source, "documents").select("doc_id", "text"), length=100)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled documents."""
    return language.identify_languages(_table(spark, source, "documents"))


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Every page as its WARC record tells it, after writing the archives and reading them back."""
    folder = fresh_dir(spark, "warc")
    if folder.startswith("file:/"):  # Hadoop writes one slash where the URI has three
        folder = "file:///" + folder.removeprefix("file:").lstrip("/")
    archives = written(warc.write_archives(_table(spark, source, "pages"), folder), "warc-paths")
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                               "refers_to", "url")


def licence_notices(spark: SparkSession, source: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licenses.scan_licences(_table(spark, source, "documents"))


def packed_sequences(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens, with a checksum per piece."""
    pieces = packing.pack(_table(spark, source, "documents"), _tokenizer(tokenizers, "word_bpe_49k.json"), 4096)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Every document's quality by the classifier learned from rough labellers."""
    return quality_model.score_quality(_table(spark, source, "documents"))


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    return quality_rules.clean_documents(_table(spark, source, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontaminate.find_leaks(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def document_tokens(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token count, and whether it is over 1024."""
    return token_counts.token_counts(_table(spark, source, "documents"),
                                     _tokenizer(tokenizers, "byte_bpe_50k.json"), limit=1024)


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Every document with the one that stays of all documents with the same text."""
    found = arrivals.find_copies(_table(spark, source, "documents"), fresh_dir(spark, "copies"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
