"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
one before it kept; ``run`` writes every stage's result as Parquet in the
cluster's shared folder and reads it again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.llm import bpe, importance, jaccard_join, mixing, secret_scan
from pricelink.session import run_folder
from pricelink.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlike those labelled good."""
    return importance.Sampler(docs, read_table(spark, sf_dir, "labels")).choose(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near copies.

    Of several rows with one id, one stays; rows without an id all stay.
    """
    links = jaccard_join.link_near_copies(docs)
    first = links.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).union(docs.where("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers."""
    encoded = bpe.encode_texts(docs)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the last one's result, read back."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"stage_{number}.parquet")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
