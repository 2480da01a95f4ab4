"""Change feed: parsing, changed-id sets, manifests and request chunks.

One record can be named by a large share of all messages, so every step that
groups by (entity, id) aggregates on the map side first, and joins against
id sets use the de-duplicated set, never the raw messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelink.functions.messages import manifest_ids, parse_bodies
from pricelink.operators.ranking import with_rank
from pricelink.operators.skew import join_evenly

#: Messages of one id that are matched by one task.
BUSY_ID_MESSAGES = 1_000_000


def parse_messages(messages: DataFrame) -> DataFrame:
    """Every message with its entity, id, validity and reject reason."""
    return parse_bodies(messages.select("msg_seq", "enqueued_at", "body")).select(
        "msg_seq", "enqueued_at", "body", "entity", "id",
        F.col("reason").isNull().alias("valid"), "reason")


def valid_messages(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("valid"))


def named_ids(parsed: DataFrame) -> DataFrame:
    """Distinct (entity, id) of the valid messages; these are the ones with both."""
    return parsed.filter(F.col("entity").isNotNull() & F.col("id").isNotNull()).select("entity", "id").distinct()


def changed_ids(parsed: DataFrame) -> DataFrame:
    """Distinct (entity, id) with message count, first sequence and arrival range."""
    return (valid_messages(parsed).groupBy("entity", "id")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.min("msg_seq").alias("first_seq"),
                 F.min("enqueued_at").alias("first_enqueued_at"),
                 F.max("enqueued_at").alias("last_enqueued_at")))


def redelivered(messages: DataFrame) -> DataFrame:
    """Bodies delivered more than once, with their delivery range."""
    return (messages.groupBy("body")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min("msg_seq").alias("first_seq"),
                 F.max("msg_seq").alias("last_seq"),
                 F.min("enqueued_at").alias("first_enqueued_at"),
                 F.max("enqueued_at").alias("last_enqueued_at"))
            .filter(F.col("n_copies") >= 2))


def id_manifest(parsed: DataFrame) -> DataFrame:
    """Per entity, its distinct ids in code-point order and the JSON manifest.

    Ids are de-duplicated before they are gathered, so the gathered array is
    the size of the entity's distinct id set.
    """
    ids = valid_messages(parsed).select("entity", "id").distinct()
    per_entity = ids.groupBy("entity").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    return per_entity.select(
        "entity", F.size("ids").cast("bigint").alias("n_ids"), "ids",
        F.to_json(F.create_map(F.col("entity"), F.col("ids"))).alias("manifest"))


def approx_ids_by_day(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Messages and approximate distinct ids per entity and arrival day."""
    return (valid_messages(parsed)
            .groupBy("entity", F.to_date("enqueued_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.approx_count_distinct("id", rsd).alias("approx_ids")))


def acknowledgeable(queue: DataFrame, archive: DataFrame, entity: str) -> DataFrame:
    """Queued messages of ``entity`` whose (entity, id) has been archived.

    The messages of a very busy id are shared out to several tasks.
    """
    archived = (archive.filter((F.col("entity") == entity) & F.col("id").isNotNull())
                .select("id").distinct())
    queued = queue.filter((F.col("entity") == entity) & F.col("id").isNotNull()).select("msg_seq", "entity", "id")
    return join_evenly(queued, archived, "id", BUSY_ID_MESSAGES).select("msg_seq", "entity", "id")


def current_snapshots(saved: DataFrame) -> DataFrame:
    """Latest readable snapshot per (entity, business_unit), one row per id."""
    readable = (saved.withColumn("ids", manifest_ids("manifest", "entity"))
                .filter(F.col("ids").isNotNull()))
    pick = F.struct(F.col("written_at"), F.col("run_id"), F.col("ids"))
    latest = (readable.groupBy("entity", "business_unit")
              .agg(F.max(pick).alias("s"))
              .select("entity", "business_unit", F.col("s.run_id").alias("run_id"),
                      F.col("s.ids").alias("ids")))
    return (latest.select("entity", "business_unit", F.explode("ids").alias("id"), "run_id")
            .distinct())


def pairs(saved: DataFrame) -> DataFrame:
    """Every (entity, business_unit) that keeps a pending-id set."""
    return saved.select("entity", "business_unit").distinct()


def pending_ids(saved: DataFrame, parsed: DataFrame) -> DataFrame:
    """Snapshot ids merged with the ids of messages for each pair's entity.

    A message counts for every business unit of its entity (exact text).
    The message side is reduced to distinct (entity, id) before the join.
    """
    message_ids = (valid_messages(parsed).select("entity", "id").distinct()
                   .join(pairs(saved), "entity"))
    snap = current_snapshots(saved).select("entity", "business_unit", "id")
    return (snap.unionByName(message_ids.select("entity", "business_unit", "id"))
            .distinct())


def chunk_ids(pending: DataFrame, size: int) -> DataFrame:
    """Number every pending id into chunks of ``size`` per pair, in the order of the ids.

    Chunk numbers run from 0 without gaps; only a pair's last chunk may be smaller.
    """
    if size < 1:
        raise ValueError("chunk size must be at least 1")
    ranked = with_rank(pending, ["entity", "business_unit"], "id", "place")
    return ranked.select("entity", "business_unit", "id", F.floor(F.col("place") / size).cast("int").alias("chunk_no"))


def plan_requests(saved: DataFrame, chunks: DataFrame, full_load: bool) -> DataFrame:
    """Planned requests per pair: id chunks, or one unfiltered request."""
    if full_load:
        return pairs(saved).select(
            "entity", "business_unit", F.lit(0).alias("chunk_no"),
            F.lit(None).cast("array<string>").alias("ids"), F.lit(None).cast("int").alias("n_ids"))
    return (chunks.groupBy("entity", "business_unit", "chunk_no")
            .agg(F.array_sort(F.collect_list("id")).alias("ids"))
            .select("entity", "business_unit", "chunk_no", "ids",
                    F.size("ids").cast("int").alias("n_ids")))


def orphan_ids(pending: DataFrame, records: DataFrame, parsed: DataFrame) -> DataFrame:
    """Pending ids without a remote record, and whether a message named them."""
    held = records.select("entity", "id").distinct()
    named = (valid_messages(parsed).select("entity", "id").distinct()
             .withColumn("in_messages", F.lit(True)))
    return (pending.join(held, ["entity", "id"], "left_anti")
            .join(named, ["entity", "id"], "left")
            .select("entity", "business_unit", "id",
                    F.coalesce(F.col("in_messages"), F.lit(False)).alias("in_messages")))


def archive_before(parsed: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Messages that arrived before ``cutoff``: the archive at that time."""
    return parsed.filter(F.col("enqueued_at") < F.lit(cutoff).cast("timestamp_ntz"))


def unannounced_records(records: DataFrame, messages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Records updated since the feed began without a message at or after their update.

    The feed's first arrival is a single value that Spark computes before the
    scan of ``records``; the messages are reduced to one row per record before the join.
    """
    feed_start = messages.agg(F.min("enqueued_at")).scalar()
    announced = valid_messages(parsed).groupBy("entity", "id").agg(F.max("enqueued_at").alias("last_enqueued_at"))
    return (records.select("entity", "id", "updated_on").filter(F.col("updated_on") >= feed_start)
            .join(announced, ["entity", "id"], "left")
            .filter(F.col("last_enqueued_at").isNull() | (F.col("last_enqueued_at") < F.col("updated_on")))
            .select("entity", "id", "updated_on", "last_enqueued_at"))


def pending_since(saved: DataFrame, parsed: DataFrame, started_at: dt.datetime) -> DataFrame:
    """The ids still pending once an extract that began at ``started_at`` has succeeded.

    These are the ids announced since then, for every business unit of their
    entity. ``requested_before`` tells whether the extract had asked for the id.
    """
    start = F.lit(started_at).cast("timestamp_ntz")
    announced = (valid_messages(parsed).groupBy("entity", "id")
                 .agg(F.max("enqueued_at").alias("last"), F.min("enqueued_at").alias("first"))
                 .filter(F.col("last") >= start))
    snapshot = current_snapshots(saved).select("entity", "business_unit", "id", F.lit(True).alias("saved"))
    return (announced.join(pairs(saved), "entity")
            .join(snapshot, ["entity", "business_unit", "id"], "left")
            .select("entity", "business_unit", "id",
                    (F.coalesce("saved", F.lit(False)) | (F.col("first") < start)).alias("requested_before")))
