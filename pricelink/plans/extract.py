"""Extract runs: pending ids or a full load, paged from the remote service.

The transport is supplied by the caller; see :mod:`pricelink.sources.remote`.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.operators import changes
from pricelink.sources import remote
from pricelink.streaming.feed import FeedJob

CHUNK_SIZE = 50
PAGE_SIZE = 20
FULL_LOAD_PAGE_SIZE = 500


def extract_pages(spark: SparkSession, requests: DataFrame, transport: Callable, page_size: int,
                  store: str, run_id: str | None = None, tasks: int | None = None) -> DataFrame:
    """Fetch every request's pages, store them unchanged, and read the stored pages back."""
    run_id = run_id or uuid.uuid4().hex
    pages = remote.fetch_paginated(requests, transport, page_size, tasks=tasks)
    remote.store_pages(pages, store, run_id)
    return spark.read.parquet(store).filter(F.col("run_id") == run_id)


def records_from_pages(pages: DataFrame) -> DataFrame:
    """One row per received record, its payload exactly as the service sent it."""
    exploded = pages.select("entity", "business_unit", "chunk_no", "page_offset",
                            F.explode(F.arrays_zip("record_ids", "items")).alias("r"))
    return exploded.select("entity", "business_unit", F.col("r.record_ids").alias("id"),
                           F.col("r.items").alias("payload"), "chunk_no", "page_offset")


def snapshot_requests(saved: DataFrame) -> DataFrame:
    """One unchunked request per (entity, business unit) with its current snapshot's ids."""
    return (changes.current_snapshots(saved)
            .groupBy("entity", "business_unit")
            .agg(F.array_sort(F.collect_list("id")).alias("ids"))
            .withColumn("chunk_no", F.lit(0)))


def incremental_extract(spark: SparkSession, stream: DataFrame, saved: DataFrame,
                        transport: Callable, folder: str, chunk_size: int = CHUNK_SIZE,
                        page_size: int = PAGE_SIZE, run_id: str | None = None) -> DataFrame:
    """Drain the feed, update the pending ids, and fetch them in chunks and pages.

    The feed is archived and committed (acknowledged) batch by batch, the
    run's pending-id snapshot is saved, and the pending ids are requested in
    chunks of at most ``chunk_size``. Returns one row per received record.
    """
    job = FeedJob(spark, os.path.join(folder, "feed"), saved=saved)
    job.run(stream)
    pending = job.pending()
    requests = changes.plan_requests(saved, changes.chunk_ids(pending, chunk_size), False)
    pages = extract_pages(spark, requests, transport, page_size, os.path.join(folder, "pages"),
                          run_id)
    return records_from_pages(pages)


def full_load(spark: SparkSession, entities: DataFrame, transport: Callable, folder: str,
              page_size: int = FULL_LOAD_PAGE_SIZE, run_id: str | None = None) -> DataFrame:
    """Page through every record of each entity, without an id filter."""
    requests = entities.select(
        "entity", F.lit(None).cast("string").alias("business_unit"),
        F.lit(0).alias("chunk_no"), F.lit(None).cast("array<string>").alias("ids"))
    pages = extract_pages(spark, requests, transport, page_size, os.path.join(folder, "pages"),
                          run_id, tasks=None)
    return records_from_pages(pages).select("entity", "id", "payload", "page_offset")
