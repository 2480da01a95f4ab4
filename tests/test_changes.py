"""Change feed jobs against their SQL statements, and chunking laws."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from pricelink.functions.messages import fill_template
from pricelink.operators import changes
from pricelink.operators.ranking import with_rank
from pricelink.plans import changes as jobs

from .compare import check_against_sql

CASES = [
    (jobs.parse_change_messages, jobs.PARSE_CHANGE_MESSAGES_SQL),
    (jobs.changed_ids_by_entity, jobs.CHANGED_IDS_BY_ENTITY_SQL),
    (jobs.redelivered_messages, jobs.REDELIVERED_MESSAGES_SQL),
    (jobs.build_id_manifest, jobs.BUILD_ID_MANIFEST_SQL),
    (jobs.acknowledge_processed_messages, jobs.ACKNOWLEDGE_PROCESSED_MESSAGES_SQL),
    (jobs.scan_id_manifest, jobs.SCAN_ID_MANIFEST_SQL),
    (jobs.pending_ids, jobs.PENDING_IDS_SQL),
    (jobs.orphan_pending_ids, jobs.ORPHAN_PENDING_IDS_SQL),
    (jobs.missed_record_changes, jobs.MISSED_RECORD_CHANGES_SQL),
    (jobs.pending_after_extract, jobs.PENDING_AFTER_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    df = job(spark, root)
    if "manifest" in df.columns:
        df = df.withColumn("manifest", F.regexp_replace("manifest", " ", ""))
        sql = f"SELECT * REPLACE (replace(CAST(manifest AS VARCHAR), ' ', '') AS manifest) FROM ({sql})"
    n = check_against_sql(df, duck, sql)
    assert n > 0


def test_parse_reasons(spark):
    # Made-up message bodies covering each reject reason.
    bodies = [(1, '{"entity":"Item","id":"a"}'), (2, '{"entity":"Item","id":7}'), (3, "[1]"),
              (4, ""), (5, '{"entity":"Item","id":'), (6, '{"id":"b"}'), (7, "null"),
              (8, '{"entity":"Item","id":"a"} junk'), (9, '{"entity":"Item","id":"a"}]'),
              (10, '{"entity":"Item","id":"a"}, 2'), (11, "{'entity':'Item','id':'a'}"),
              (12, '{"entity":"Item","x":1,"id":"a","x":{"y":1,"y":2}}'), (13, None), (14, ' {"id":[]}'),
              (15, '"{"')]
    df = spark.createDataFrame(bodies, "msg_seq long, body string").withColumn(
        "enqueued_at", F.lit(None).cast("timestamp_ntz"))
    got = {r["msg_seq"]: r["reason"] for r in changes.parse_messages(df).collect()}
    assert got == {1: None, 2: "missing_id", 3: "not_object", 4: "not_json", 5: "not_json",
                   6: "missing_entity", 7: "not_object", 8: "not_json", 9: "not_json", 10: "not_json",
                   11: "not_json", 12: None, 13: "not_json", 14: "missing_id", 15: "not_object"}


def test_manifest_with_trailing_text_is_unreadable(spark):
    # Made-up manifests: the later one has text after its object.
    saved = spark.createDataFrame(
        [("M", "B", "r1", 1, '{"M":["a"]}'), ("M", "B", "r2", 2, '{"M":["b"]} junk')],
        "entity string, business_unit string, run_id string, written_at int, manifest string")
    assert [(r["id"], r["run_id"]) for r in changes.current_snapshots(saved).collect()] == [("a", "r1")]


def test_approx_within_five_percent(spark, root, duck):
    approx = {(r["entity"], r["day"].isoformat()): (r["n_messages"], r["approx_ids"])
              for r in jobs.approx_changed_ids_by_day(spark, root).collect()}
    exact = duck.execute(f"""SELECT entity, CAST(CAST(enqueued_at AS DATE) AS VARCHAR), count(*),
        count(DISTINCT id) FROM ({jobs.PARSED_MESSAGES_SQL}) WHERE reason IS NULL GROUP BY ALL""").fetchall()
    assert len(exact) == len(approx)
    for entity, day, n, distinct in exact:
        got_n, got_ids = approx[(entity, day)]
        assert got_n == n
        assert abs(got_ids - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("size", [1, 2, 50])
def test_chunk_laws(spark, root, size):
    chunks = jobs.chunk_pending_ids(spark, root, size).collect()
    pending = {(r["entity"], r["business_unit"], r["id"]) for r in jobs.pending_ids(spark, root).collect()}
    assert len(chunks) == len(pending)
    assert {(r["entity"], r["business_unit"], r["id"]) for r in chunks} == pending
    per_pair = {}
    for r in chunks:
        per_pair.setdefault((r["entity"], r["business_unit"]), []).append(r["chunk_no"])
    for numbers in per_pair.values():
        sizes = {}
        for c in numbers:
            sizes[c] = sizes.get(c, 0) + 1
        assert sorted(sizes) == list(range(len(sizes)))
        assert all(1 <= s <= size for s in sizes.values())
        assert len(sizes) <= math.ceil(len(numbers) / size) + 16


def test_plan_extract_both_ways(spark, root):
    incremental = jobs.plan_extract(spark, root).collect()
    pending = {(r["entity"], r["business_unit"], r["id"]) for r in jobs.pending_ids(spark, root).collect()}
    planned = [(r["entity"], r["business_unit"], i) for r in incremental for i in r["ids"]]
    assert len(planned) == len(set(planned)) and set(planned) == pending
    assert all(r["ids"] == sorted(r["ids"]) and r["n_ids"] == len(r["ids"]) for r in incremental)
    full = jobs.plan_extract(spark, root, full_load=True).collect()
    pairs = {(r["entity"], r["business_unit"]) for r in full}
    assert len(full) == len(pairs) and all(r["ids"] is None and r["chunk_no"] == 0 for r in full)


def test_quarantine_messages(spark, root):
    import tempfile
    path = tempfile.mkdtemp(prefix="quarantine-") + "/messages"
    stored = jobs.quarantine_change_messages(spark, root, path)
    reasons = {r["reason"] for r in stored.select("reason").distinct().collect()}
    assert stored.count() > 0 and None not in reasons


def test_five_ids_in_chunks_of_two(spark):
    pending = spark.createDataFrame([("Item", "BU", i) for i in "abcde"],
                                    "entity string, business_unit string, id string")
    sizes = {}
    for r in changes.chunk_ids(pending, 2).collect():
        sizes[r["chunk_no"]] = sizes.get(r["chunk_no"], 0) + 1
    assert sizes == {0: 2, 1: 2, 2: 1}


def test_ranks_span_tasks(spark):
    rows = spark.range(5000).selectExpr("id % 3 as pair", "cast(hash(id) as string) as name").repartition(7)
    ranked = with_rank(rows, ["pair"], "name", "place").collect()
    for pair in range(3):
        placed = sorted((r.place, r.name) for r in ranked if r.pair == pair)
        assert [place for place, _ in placed] == list(range(len(placed)))
        assert [name for _, name in placed] == sorted(name for _, name in placed)


def test_requests_hold_every_pending_id_once(spark, root):
    asked = []
    for row in jobs.render_extract_requests(spark, root).collect():
        variables = json.loads(row["body"])["variables"]
        assert variables["pagination"] == {"limit": 1000, "offset": 0} and 1 <= len(variables["ids"]) <= 50
        asked += [(row["entity"], row["business_unit"], i) for i in variables["ids"]]
    assert sorted(asked) == sorted(tuple(r) for r in jobs.pending_ids(spark, root).select(
        "entity", "business_unit", "id").collect())


def test_template_leaves_values_alone(spark):
    # Made-up ids with everything that JSON must escape, and a placeholder's own text.
    ids = ['a"b', "back\\slash", "line\nbreak", "é", "###Limit###"]
    body = fill_template('{"ids":###Ids###,"limit":###Limit###}', {"Ids": F.to_json("ids"), "Limit": F.lit("5")})
    text, = spark.createDataFrame([(ids,)], "ids array<string>").select(body).first()
    assert json.loads(text) == {"ids": ids, "limit": 5}


def test_failed_extract_clears_nothing(spark, root, tmp_path):
    path = str(tmp_path / "pending")
    before = jobs.pending_after_extract(spark, root, path=path).count()

    def fail():
        raise RuntimeError("simulated failure of the remote service")

    with pytest.raises(RuntimeError):
        jobs.pending_after_extract(spark, root, started_at=jobs.dt.datetime(2030, 1, 1), extract=fail, path=path)
    assert spark.read.parquet(path).count() == before > 0
    assert jobs.pending_after_extract(spark, root, started_at=jobs.dt.datetime(2030, 1, 1), path=path).count() == 0


def test_busy_id_is_acknowledged_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(changes, "BUSY_ID_MESSAGES", 50)
    queue = spark.range(1000).selectExpr(
        "id as msg_seq", "'Material' as entity", "if(id % 10 < 8, 'busy', cast(id as string)) as id")
    archive = queue.where("msg_seq < 500")
    found = changes.acknowledgeable(queue, archive, "Material")
    wanted = {n for n in range(1000) if n % 10 < 8 or n < 500}
    assert {r.msg_seq for r in found.collect()} == wanted and found.count() == len(wanted)
