"""Streaming jobs over the stored change feed of a table folder.

Each call is one run: it drains the feed into a new folder under the
cluster's shared work folder and returns the run's result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from pricelink.session import run_folder
from pricelink.sources.tables import read_table
from pricelink.streaming import feed


def archive_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every message archived by the batch that drained it."""
    job = feed.FeedJob(spark, run_folder(spark, "archive_change_feed"), accumulate=False)
    job.run(feed.feed_stream(spark, root))
    return job.archived().select("msg_seq", "enqueued_at", "body", "entity", "id", "batch_id")


def accumulate_pending_ids(spark: SparkSession, root: str) -> DataFrame:
    """The pending-id set per entity and business unit after draining the feed."""
    job = feed.FeedJob(spark, run_folder(spark, "accumulate_pending_ids"),
                       saved=read_table(spark, root, "saved_manifests"), archive=False)
    job.run(feed.feed_stream(spark, root))
    return job.pending().select("entity", "business_unit", "id")


def changed_id_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running messages, distinct ids and latest arrival per entity."""
    return feed.running_counts(spark, feed.feed_stream(spark, root),
                               run_folder(spark, "changed_id_counts_stream"))


def latest_record_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every record's latest change by when it occurred, whatever order the messages came in."""
    return feed.latest_changes(spark, feed.feed_stream(spark, root), run_folder(spark, "latest_record_changes"))


def resume_change_feed(spark: SparkSession, root: str, restarts: int = 2, feed_root: str | None = None,
                       max_files: int = 1, after_archive: Callable[[int], None] | None = None) -> DataFrame:
    """Archive and pending ids in one checkpointed stream that is restarted when it stops.

    Each restart resumes after the last committed batch, and a batch that was
    not committed replaces its own output, so the pending set equals that of one
    uninterrupted run. After ``restarts`` restarts the next failure is raised.
    ``feed_root`` is the folder of the feed if it isn't ``root``; ``after_archive``
    is called with each batch's number before the batch is committed.
    """
    job = feed.FeedJob(spark, run_folder(spark, "resume_change_feed"),
                       saved=read_table(spark, root, "saved_manifests"), fail_after_archive=after_archive)
    while True:
        try:
            job.run(feed.feed_stream(spark, feed_root or root, max_files=max_files))
            return job.pending().select("entity", "business_unit", "id")
        except StreamingQueryException:
            if restarts == 0:
                raise
            restarts -= 1
