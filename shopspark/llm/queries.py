"""Jobs of (spark, tables_dir) that apply an operator to its whole table. Tokenizer files lie in $TOKENIZER_DIR."""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm import byte_bpe, byte_buckets, collocations, extraction, ngram_join, packing, quality, recompression, sharding, surrogates, vectors


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics and whether it is good enough to train on."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    trees = quality.fit_quality(docs, table(spark, tables_dir, "labels"))
    return quality.judge_quality(docs, trees).drop("text")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text encoded by the multilingual byte vocabulary and decoded again, as digests."""
    return byte_bpe.token_digests(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with the CRC of each piece's ids."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return sharding.shard_documents(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among the near copies it belongs to."""
    return ngram_join.similar_documents(table(spark, tables_dir, "documents"))


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier document has."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = recompression.remove_repeats(docs)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    n_kept = F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "))) + 1).cast("long")
    return kept.select("doc_id", (n_kept + F.col("n_removed")).alias("n_words"), "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def private_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data. The key is the session setting shopspark.surrogates.key."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key(spark))


@cache
def unshared_key() -> str:
    return secrets.token_hex(32)


def surrogate_key(spark: SparkSession) -> str:
    """The session's key; without one, a secret that lasts as long as this process, so that nobody can draw the surrogates again."""
    return spark.conf.get("shopspark.surrogates.key", None) or unshared_key()


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with the number of its near copies and the group they form."""
    return vectors.near_vectors(table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, tables_dir, "pages")
    return extraction.extract_main_text(pages, extraction.fit_extraction(pages)).withColumn("n_chars", F.length("text").cast("long"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the strings of 400 bytes or more that also stand anywhere else."""
    kept = byte_buckets.remove_repeated_bytes(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, tables_dir, "documents").select("lang", "text"))
