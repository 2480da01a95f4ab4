"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.llm import (bpe, centroids, embedding_links, importance, jaccard_join, mixing, quality_rules,
                           repeated_passages, secret_scan, token_records)
from pricelink.session import run_folder
from pricelink.sources.tables import read_table

#: The id that closes each document in token record files.
END_ID = 2


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.token_digests(bpe.encode_texts(read_table(spark, root, "documents")))


def store_token_records(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' ids as token records and return what the files hold, one row per document."""
    folder = run_folder(spark, "token_records")
    token_records.write_token_records(read_table(spark, root, "documents"), folder, END_ID)
    return token_records.read_token_records(spark, folder).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest and all spans of the secrets in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return secret_scan.scan_secrets(docs)


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document, under the newest policy."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    newest = list(quality_rules.POLICIES.values())[-1]
    return quality_rules.rule_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(newest).alias("kept"), "failed_rules")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources by weight takes of every document, in words."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", mixing.words_taken().alias("taken"),
                        F.size(F.array_distinct("pieces.shard")).alias("n_shards"))


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every document by importance resampling, and whether it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return importance.Sampler(docs, read_table(spark, root, "labels")).verdicts()


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a similarity of 90 % or more of their three-word runs."""
    return jaccard_join.link_near_copies(read_table(spark, root, "documents"), words=3, percent=90)


def cut_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur elsewhere."""
    docs = read_table(spark, root, "documents")
    return repeated_passages.remove_repeats(docs, keep_first=False).drop("kept")


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return embedding_links.link_embeddings(read_table(spark, root, "embeddings"))


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of 40 centroids of every embedding, in exact whole numbers."""
    return centroids.cluster(read_table(spark, root, "embeddings"))
