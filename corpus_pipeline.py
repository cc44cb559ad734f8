"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir), works on all rows its predecessor kept, and is written as
Parquet before the next one reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm import ngram_join, packing, quality, recompression, surrogates
from shopspark.llm.lookup import attach
from shopspark.llm.naming import restore, set_aside
from shopspark.llm.queries import surrogate_key, table, vocabulary
from shopspark.sources.storage import new_run_dir, write_parquet

#: The columns that the stages work on; all others pass through.
USED = ("doc_id", "text")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trees = quality.fit_quality(docs, table(spark, tables_dir, "labels"))
    return restore(quality.judge_quality(set_aside(docs, *USED), trees).where("kept"), docs, USED)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    copies = ngram_join.similar_documents(docs).where("component_id <> doc_id").select("doc_id", F.lit(True).alias("is_copy")).distinct()
    copies = write_parquet(copies, new_run_dir(spark, "near_copies"))
    return restore(attach(set_aside(docs, *USED), copies, ["doc_id"]).where("is_copy IS NULL"), docs, USED)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages of 50 words or more that an earlier document has."""
    return _with_lengths(recompression.remove_repeats(set_aside(docs, *USED)), docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts with surrogates in place of personal data."""
    return _with_lengths(surrogates.replace_personal_data(set_aside(docs, *USED), surrogate_key(spark)), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all documents in pieces, with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


def _with_lengths(changed: DataFrame, docs: DataFrame) -> DataFrame:
    return restore(changed, docs, USED).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, tables_dir), new_run_dir(spark, f"pipeline_{name.replace(' ', '_')}"))
    return docs
