"""Structured Streaming over the change feed.

Every job reads the feed as a stream and runs with ``trigger(availableNow)``:
it drains what is waiting and stops. Work is done in ``foreachBatch`` and
every batch writes only under its own ``batch_id`` partition with dynamic
overwrite, so a batch that is replayed after a failure replaces its own
output. The checkpoint commit after a batch is its acknowledgement: a
message is acknowledged only once its batch has been archived.

Layout under a job's folder::

    checkpoint/            streaming checkpoint (offsets, commits, state)
    archive/batch_id=N/    raw messages of batch N, all entities
    pending/batch_id=N/    (entity, business_unit, id) seen in batch N
    snapshots/R/           pending set after run R
    published/             which snapshots are complete, and the last batch in each
    counts/batch_id=N/     per (entity, id) running counts updated in batch N
    latest/batch_id=N/     per (entity, id) latest change as of batch N
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricelink.functions.messages import change_details
from pricelink.operators import changes
from pricelink.sources.tables import table_path


def feed_stream(spark: SparkSession, root: str, name: str = "change_messages",
                max_files: int | None = None) -> DataFrame:
    """The stored change feed, one file or a folder of part files, read as a file stream."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    # Only as a pattern may a stream's path name a single file as well as a folder.
    return folder_stream(spark, f"{path[:-1]}[{path[-1]}]", schema, max_files)


def folder_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """A folder of Parquet message files, read as a file stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _write_batch_part(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``; any other failure to read it is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


class FeedJob:
    """Archive and pending-id accumulation of one feed, sharing one checkpoint."""

    ARCHIVE_SCHEMA = ("msg_seq bigint, enqueued_at timestamp_ntz, body string, entity string, id string, "
                      "batch_id bigint")

    def __init__(self, spark: SparkSession, folder: str, saved: DataFrame | None = None,
                 archive: bool = True, accumulate: bool = True, fail_after_archive=None):
        self.spark = spark
        self.folder = folder
        self.saved = saved
        self.archive = archive
        self.accumulate = accumulate
        self.fail_after_archive = fail_after_archive
        if accumulate and saved is None:
            raise ValueError("accumulating pending ids needs the saved manifests")

    def path(self, part: str) -> str:
        return os.path.join(self.folder, part)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = changes.parse_messages(batch)
        if self.archive:
            _write_batch_part(parsed.select("msg_seq", "enqueued_at", "body", "entity", "id"),
                              self.path("archive"), batch_id)
        if self.fail_after_archive is not None:
            self.fail_after_archive(batch_id)
        if self.accumulate:
            # The archive holds what was read from the bodies, so they aren't parsed twice.
            named = self.archived().where(F.col("batch_id") == batch_id) if self.archive else parsed
            seen = (changes.named_ids(named)
                    .join(changes.pairs(self.saved), "entity")
                    .select("entity", "business_unit", "id"))
            _write_batch_part(seen, self.path("pending"), batch_id)

    def run(self, stream: DataFrame) -> None:
        """Drain what is waiting, then bring the published pending ids up to date."""
        query = (stream.writeStream.foreachBatch(self._process)
                 .option("checkpointLocation", self.path("checkpoint"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        if self.accumulate:
            self.publish_snapshot()

    def archived(self) -> DataFrame:
        """All archived messages; none if the feed never held any."""
        schema = self.ARCHIVE_SCHEMA
        if not _exists(self.spark, self.path("archive")):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path("archive"))

    def _published(self) -> Row | None:
        """The latest complete snapshot: its ``run_id`` and the last batch ``through`` which it goes."""
        if not _exists(self.spark, self.path("published")):
            return None
        return self.spark.read.parquet(self.path("published")).orderBy(F.desc("through"), F.desc("written_at")).first()

    def _snapshot(self, run_id: str) -> DataFrame:
        return self.spark.read.parquet(self.path(f"snapshots/{run_id}"))

    def _batches_after(self, batch_id: int) -> DataFrame | None:
        if not _exists(self.spark, self.path("pending")):
            return None
        return self.spark.read.parquet(self.path("pending")).where(F.col("batch_id") > batch_id)

    def pending(self) -> DataFrame:
        """The pending ids: the last published snapshot, at first the saved manifests, and the batches since."""
        last = self._published()
        known = self._snapshot(last.run_id) if last else changes.current_snapshots(self.saved)
        new = self._batches_after(last.through if last else -1)
        known = known.select("entity", "business_unit", "id")
        return (known if new is None else known.union(new.select("entity", "business_unit", "id"))).distinct()

    def publish_snapshot(self) -> str:
        """Publish the pending ids, merged from the last snapshot and the batches since.

        A run without new batches keeps the last snapshot, and one that stops
        halfway leaves it in force.
        """
        last = self._published()
        through = last.through if last else -1
        new = self._batches_after(through)
        newest = new.agg(F.max("batch_id")).first()[0] if new is not None else None
        if last and newest is None:
            return last.run_id
        run_id = uuid.uuid4().hex
        self.pending().write.parquet(self.path(f"snapshots/{run_id}"))
        entry = self.spark.range(1).select(
            F.lit(run_id).alias("run_id"), F.lit(through if newest is None else newest).cast("bigint").alias("through"),
            F.current_timestamp().alias("written_at"))
        entry.coalesce(1).write.mode("append").parquet(self.path("published"))
        return run_id


def running_counts(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Backlog monitor: messages, distinct ids and latest arrival per entity.

    The stream keeps one state row per (entity, id) in its checkpoint; each
    batch writes the rows it updated. The monitor reads, for every
    (entity, id), its row from the latest batch and rolls them up.
    """
    parsed = changes.parse_messages(stream).filter(F.col("entity").isNotNull())
    per_id = parsed.groupBy("entity", "id").agg(
        F.count(F.lit(1)).alias("n_messages"), F.max("enqueued_at").alias("last_enqueued_at"))
    counts = os.path.join(folder, "counts")
    _drain_updates(per_id, counts, os.path.join(folder, "checkpoint"))
    return monitor_rows(spark, counts)


def _drain_updates(state: DataFrame, path: str, checkpoint: str) -> None:
    """Process what is waiting; each batch stores the rows of ``state`` that it changed."""
    query = (state.writeStream.outputMode("update")
             .foreachBatch(lambda df, batch_id: _write_batch_part(df, path, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_changes(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Each record's latest change by when it occurred, whenever its message came.

    The stream keeps one state row per record. No watermark drops it, as a message may
    be late by any time. A change only ever gives way to a later one, so
    replayed batches and redelivered messages change nothing. A run started again
    with the same ``folder`` goes on where the last one stopped.
    """
    found = changes.valid_messages(changes.parse_messages(stream)).select(
        "entity", "id", F.inline(F.array(change_details(F.col("body"))))).filter(F.col("occurred_on").isNotNull())
    path = os.path.join(folder, "latest")
    _drain_updates(_latest_change(found), path, os.path.join(folder, "checkpoint"))
    schema = "entity string, id string, change_type string, occurred_on timestamp_ntz"
    stored = spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)
    return _latest_change(stored).select("entity", "id", "change_type", "occurred_on")


def _latest_change(found: DataFrame) -> DataFrame:
    """The change with the greatest time; of several, a deletion, then the smallest type."""
    kind, time = F.col("change_type"), F.col("occurred_on")
    # The time counts downwards, in parts that don't depend on the session's time zone.
    order = F.struct(
        (-F.unix_date(F.to_date(time))).alias("day"), (-(F.hour(time) * 60 + F.minute(time))).alias("minute"),
        (-F.date_part(F.lit("SECOND"), time)).alias("second"), (~kind.eqNullSafe(F.lit("Deleted"))).alias("stays"),
        kind.isNull().alias("untyped"), "change_type", "occurred_on")
    return found.groupBy("entity", "id").agg(F.min(order).alias("c")).select(
        "entity", "id", F.col("c.change_type").alias("change_type"), F.col("c.occurred_on").alias("occurred_on"))


def monitor_rows(spark: SparkSession, counts: str) -> DataFrame:
    """The per-entity roll-up of the latest running counts."""
    schema = "entity string, id string, n_messages bigint, last_enqueued_at timestamp_ntz"
    if not _exists(spark, counts):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(counts)
    latest = (rows.groupBy("entity", "id")
              .agg(F.max_by(F.struct("n_messages", "last_enqueued_at"), "batch_id").alias("s")))
    return (latest.groupBy("entity")
            .agg(F.sum("s.n_messages").alias("n_messages"), F.count("id").alias("n_ids"),
                 F.max("s.last_enqueued_at").alias("last_enqueued_at")))
