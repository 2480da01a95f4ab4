"""Streaming jobs: archive, pending ids, restarts and the running monitor.

The feed is split into several files by delivery number so that the stream
sees several batches; a made-up failure after a batch's archive write
simulates a crash before its commit.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from pricelink.operators import changes
from pricelink.plans import changes as batch_jobs
from pricelink.plans import streams
from pricelink.sources.tables import read_table
from pricelink.streaming import feed

N_FILES = 5


def _split_feed(spark, root, folder, files=N_FILES):
    messages = read_table(spark, root, "change_messages")
    bounds = messages.agg(F.min("msg_seq"), F.max("msg_seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // files + 1
    for i in range(files):
        part = messages.filter((F.col("msg_seq") >= lo + i * step) & (F.col("msg_seq") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return messages.schema


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def split_feed(spark, root):
    folder = tempfile.mkdtemp(prefix="feed-")
    schema = _split_feed(spark, root, folder)
    return folder, schema


def _stream(spark, folder, schema):
    return feed.folder_stream(spark, os.path.join(folder, "*"), schema, max_files=1)


def test_restarts_give_the_uninterrupted_result(spark, root, split_feed):
    folder, schema = split_feed
    work = tempfile.mkdtemp(prefix="resume-")
    saved = read_table(spark, root, "saved_manifests")
    failures = {1, 3}

    def crash(batch_id):
        if batch_id in failures:
            failures.discard(batch_id)
            raise RuntimeError("simulated stop before commit")

    job = feed.FeedJob(spark, work, saved=saved, fail_after_archive=crash)
    attempts = 0
    while True:
        attempts += 1
        try:
            job.run(_stream(spark, folder, schema))
            break
        except Exception:
            assert attempts < 10
    assert attempts == 3
    expected = _rows(batch_jobs.pending_ids(spark, root), ["entity", "business_unit", "id"])
    assert _rows(job.pending(), ["entity", "business_unit", "id"]) == expected
    archive = job.archived()
    parsed = changes.parse_messages(read_table(spark, root, "change_messages"))
    assert archive.select("msg_seq").distinct().count() == parsed.count()
    assert archive.select("batch_id").distinct().count() == N_FILES
    dedup = archive.dropDuplicates(["msg_seq"])
    assert _rows(dedup, ["msg_seq", "body", "entity", "id"]) == _rows(parsed, ["msg_seq", "body", "entity", "id"])
    assert spark.read.parquet(job.path("published")).count() == 1


def test_replayed_batch_is_harmless(spark, root, split_feed):
    folder, schema = split_feed
    work = tempfile.mkdtemp(prefix="replay-")
    saved = read_table(spark, root, "saved_manifests")
    job = feed.FeedJob(spark, work, saved=saved)
    batch = spark.read.schema(schema).parquet(os.path.join(folder, "part0"))
    job._process(batch, 0)
    first = (_rows(job.archived(), ["msg_seq", "batch_id"]), _rows(job.pending(), ["entity", "business_unit", "id"]))
    job._process(batch, 0)
    again = (_rows(job.archived(), ["msg_seq", "batch_id"]), _rows(job.pending(), ["entity", "business_unit", "id"]))
    assert first == again


def test_pending_ids_are_read_from_the_archived_batch(spark, root, split_feed):
    folder, schema = split_feed
    saved = read_table(spark, root, "saved_manifests")
    entity = saved.first()["entity"]

    def replace(batch_id):
        # A made-up message takes the place of the batch's own.
        row = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), "{}", entity, "made-up-id")],
                                    "msg_seq bigint, enqueued_at timestamp_ntz, body string, entity string, id string")
        feed._write_batch_part(row, job.path("archive"), batch_id)

    job = feed.FeedJob(spark, tempfile.mkdtemp(prefix="archived-"), saved=saved, fail_after_archive=replace)
    job._process(spark.read.schema(schema).parquet(os.path.join(folder, "part0")), 0)
    assert {r["id"] for r in spark.read.parquet(job.path("pending")).collect()} == {"made-up-id"}


def test_a_run_adds_its_own_batches_to_the_last_snapshot(spark, root, split_feed):
    folder, schema = split_feed
    saved = read_table(spark, root, "saved_manifests")
    job = feed.FeedJob(spark, tempfile.mkdtemp(prefix="steps-"), saved=saved, archive=False)
    for number in range(2):
        job._process(spark.read.schema(schema).parquet(os.path.join(folder, f"part{number}")), number)
        run_id = job.publish_snapshot()
        assert job.publish_snapshot() == run_id
    published = spark.read.parquet(job.path("published")).orderBy("through").collect()
    assert [r.through for r in published] == [0, 1]
    parts = spark.read.schema(schema).parquet(*[os.path.join(folder, f"part{n}") for n in range(2)])
    expected = changes.pending_ids(saved, changes.parse_messages(parts))
    columns = ["entity", "business_unit", "id"]
    assert _rows(job.pending(), columns) == _rows(expected, columns)


def test_an_empty_feed_leaves_an_empty_archive(spark, root, tmp_path):
    read_table(spark, root, "change_messages").limit(0).write.parquet(str(tmp_path / "change_messages.parquet"))
    read_table(spark, root, "saved_manifests").write.parquet(str(tmp_path / "saved_manifests.parquet"))
    archived = streams.archive_change_feed(spark, str(tmp_path))
    assert archived.collect() == [] and "batch_id" in archived.columns
    saved = changes.current_snapshots(read_table(spark, root, "saved_manifests"))
    assert streams.accumulate_pending_ids(spark, str(tmp_path)).count() == saved.select(
        "entity", "business_unit", "id").distinct().count()


def test_running_counts_survive_restart(spark, root, split_feed):
    folder, schema = split_feed
    work = tempfile.mkdtemp(prefix="counts-")
    staged = tempfile.mkdtemp(prefix="feed-part-")
    for i in range(2):
        spark.read.parquet(os.path.join(folder, f"part{i}")).write.parquet(os.path.join(staged, f"part{i}"))
    feed.running_counts(spark, feed.folder_stream(spark, os.path.join(staged, "*"), schema), work)
    for i in range(2, N_FILES):
        spark.read.parquet(os.path.join(folder, f"part{i}")).write.parquet(os.path.join(staged, f"part{i}"))
    got = feed.running_counts(spark, feed.folder_stream(spark, os.path.join(staged, "*"), schema), work)
    parsed = changes.parse_messages(read_table(spark, root, "change_messages")).filter(
        F.col("entity").isNotNull())
    expected = parsed.groupBy("entity").agg(
        F.count(F.lit(1)), F.countDistinct("id"), F.max("enqueued_at"))
    assert _rows(got, ["entity", "n_messages", "n_ids", "last_enqueued_at"]) == sorted(
        tuple(r) for r in expected.collect())


def test_registered_stream_jobs(spark, root):
    pending = _rows(batch_jobs.pending_ids(spark, root), ["entity", "business_unit", "id"])
    assert _rows(streams.accumulate_pending_ids(spark, root), ["entity", "business_unit", "id"]) == pending
    assert _rows(streams.resume_change_feed(spark, root), ["entity", "business_unit", "id"]) == pending
    archived = streams.archive_change_feed(spark, root)
    assert archived.count() == read_table(spark, root, "change_messages").count()


def test_feed_stored_as_part_files_is_read_whole(spark, root, tmp_path):
    messages = read_table(spark, root, "change_messages").limit(300)
    messages.repartition(3).write.parquet(str(tmp_path / "change_messages.parquet"))
    query = (feed.feed_stream(spark, str(tmp_path)).writeStream.format("memory").queryName("part_files")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("part_files").count() == 300


def test_latest_change_by_time_of_occurrence(spark, root, split_feed):
    folder, schema = split_feed
    work = tempfile.mkdtemp(prefix="latest-")
    wanted: dict = {}
    for r in changes.parse_messages(read_table(spark, root, "change_messages")).where("valid").collect():
        body = json.loads(r.body)
        when, kind = body.get("occurredOn"), body.get("changeType")
        if not isinstance(when, str) or not re.fullmatch(r"[0-9-]{10}T[0-9:]{8}([.][0-9]{1,6})?Z", when):
            continue
        try:
            when = dt.datetime.fromisoformat(when[:-1])
        except ValueError:
            continue
        kind = kind if isinstance(kind, str) else None
        order = (dt.datetime.max - when, kind != "Deleted", kind is None, kind or "")
        wanted[r.entity, r.id] = min(wanted.get((r.entity, r.id), (order, kind, when)), (order, kind, when), key=lambda v: v[0])
    for _ in range(2):  # a run started again finds nothing new and keeps the result
        found = feed.latest_changes(spark, _stream(spark, folder, schema), work).collect()
        assert {(r.entity, r.id): (r.change_type, r.occurred_on) for r in found} == {k: v[1:] for k, v in wanted.items()}
        assert len(found) == len(wanted)


def test_late_and_odd_changes(spark, tmp_path):
    # Made-up messages: a late update can't undo the deletion; a time that doesn't exist isn't counted.
    rows = [("a", "Deleted", "2026-03-01T10:00:00.5Z"), ("a", "Updated", "2026-03-01T10:00:00.49Z"), ("b", "Updated", "2026-02-30T10:00:00Z"),
            ("c", None, "2026-03-01T10:00:00Z"), ("c", "Updated", "2026-03-01T10:00:00Z"), ("c", "Created", "2026-03-01T10:00:00.000Z"),
            ("d", "Updated", "2026-03-01T10:00:00+00:00")]
    body = [(n, dt.datetime(2026, 3, 2), json.dumps({"entity": "E", "id": i, "changeType": k, "occurredOn": t})) for n, (i, k, t) in enumerate(rows)]
    schema = "msg_seq bigint, enqueued_at timestamp_ntz, body string"
    for n, row in enumerate(body):
        spark.createDataFrame([row], schema).write.parquet(str(tmp_path / "feed" / f"part{n}"))
    stream = _stream(spark, str(tmp_path / "feed"), spark.createDataFrame([], schema).schema)
    found = feed.latest_changes(spark, stream, str(tmp_path / "work"))
    assert {r.id: (r.change_type, r.occurred_on) for r in found.collect()} == {
        "a": ("Deleted", dt.datetime(2026, 3, 1, 10, 0, 0, 500_000)), "c": ("Created", dt.datetime(2026, 3, 1, 10))}
