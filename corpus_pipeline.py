"""From crawled documents to packed training sequences.

Each stage takes the documents that the one before it kept and applies one
operator to all of them.  Its result is written as Parquet and read again, so a
stage that fails is repeated alone.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.config import written
from vitrine.llm import decontaminate, packing, quality_rules, repeats, simhash
from vitrine.llm.documents import in_order


def _reduced(docs: DataFrame) -> DataFrame:
    """``docs`` as doc_id, text and one struct of all else, so that no operator's column can clash with its own."""
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("row"), *[
        F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def _restored(reduced: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs`` again; with another text, n_chars is brought in line with it."""
    columns = {c: F.col("others")[c] for c in docs.columns} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if text is not None:
        columns["text"] = text
        if "n_chars" in columns:
            columns["n_chars"] = F.length(text).cast("long")
    return reduced.select(*[columns[c].alias(c) for c in docs.columns])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that failed them.

    Packing joins documents, so short ones are welcome; only scraps go.
    """
    judged = quality_rules.clean_documents(_reduced(docs), min_words=5).where("kept")
    return _restored(judged, docs, F.col("clean_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest doc_id."""
    rows = in_order(_reduced(docs))
    groups = simhash.near_duplicates(rows.select(F.col("_order").alias("doc_id"), "text"),
                                     shingle_words=4, max_distance=4)
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_order"))
    return _restored(rows.join(firsts, "_order", "left_semi"), docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes or more that stand earlier in the collection."""
    left = repeats.remove_repeats(_reduced(docs), length=100)
    # A removed span can end inside a character; what is left of that character goes too.
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    return _restored(left, docs, text)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = in_order(_reduced(docs))
    leaks = decontaminate.find_leaks(rows.select(F.col("_order").alias("doc_id"), "text"),
                                     spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _restored(rows.join(leaks.select(F.col("doc_id").alias("_order")), "_order", "left_anti"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 4096)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
