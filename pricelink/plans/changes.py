"""Jobs over the change feed, the saved manifests and the remote records."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.functions.messages import fill_template
from pricelink.operators import changes
from pricelink.session import run_folder
from pricelink.sources.records import record_fields
from pricelink.sources.sinks import write_quarantine
from pricelink.sources.tables import read_table

# Entity and archive cutoff of the standard acknowledgement run.
ACK_ENTITY = "Material"
ACK_CUTOFF = dt.datetime(2026, 9, 1)
# Ids per extract request.
CHUNK_SIZE = 50
# Body of an extract request; the remote service pages its answer by limit and offset.
REQUEST_TEMPLATE = ('{"variables":{"ids":###FilterClause###,"pagination":'
                    '{"limit":###PaginationLimit###,"offset":###PaginationOffset###}}}')
PAGE_LIMIT = 1000
# Start of the standard extract whose pending ids are cleared.
EXTRACT_START = dt.datetime(2026, 9, 1)


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return changes.parse_messages(read_table(spark, root, "change_messages"))


def parse_change_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message with entity, id and whether it can drive an extract."""
    return _parsed(spark, root).select("msg_seq", "entity", "id", "valid", "reason")


def quarantine_change_messages(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the messages that cannot drive an extract to a quarantine table; returns the table.

    Without a ``path`` the table goes to a new folder under the shared work folder.
    """
    path = path or run_folder(spark, "quarantined_messages")
    invalid = _parsed(spark, root).filter(~F.col("valid"))
    write_quarantine(invalid.select("msg_seq", "enqueued_at", "body", "reason"), path)
    return spark.read.parquet(path)


def triage_change_messages(spark: SparkSession, root: str) -> DataFrame:
    """``parse_change_messages`` after its invalid messages went to the quarantine table."""
    quarantine_change_messages(spark, root)
    return parse_change_messages(spark, root)


def changed_ids_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct changed ids per entity with message counts and arrival range."""
    return changes.changed_ids(_parsed(spark, root))


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Bodies the queue delivered more than once."""
    return changes.redelivered(read_table(spark, root, "change_messages"))


def build_id_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's distinct changed ids as a JSON manifest."""
    return changes.id_manifest(_parsed(spark, root))


def approx_changed_ids_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct changed ids per entity and day."""
    return changes.approx_ids_by_day(_parsed(spark, root))


def acknowledge_processed_messages(spark: SparkSession, root: str, entity: str = ACK_ENTITY,
                                   cutoff: dt.datetime = ACK_CUTOFF) -> DataFrame:
    """Queued messages of ``entity`` that may be acknowledged: their id is archived."""
    parsed = _parsed(spark, root)
    return changes.acknowledgeable(parsed, changes.archive_before(parsed, cutoff), entity)


def scan_id_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The current saved snapshot of every (entity, business unit), one row per id."""
    return changes.current_snapshots(read_table(spark, root, "saved_manifests"))


def pending_ids(spark: SparkSession, root: str) -> DataFrame:
    """The pending-id set of every (entity, business unit): snapshot plus messages."""
    return changes.pending_ids(read_table(spark, root, "saved_manifests"), _parsed(spark, root))


def chunk_pending_ids(spark: SparkSession, root: str, size: int = CHUNK_SIZE) -> DataFrame:
    """Pending ids numbered into request chunks of at most ``size``."""
    return changes.chunk_ids(pending_ids(spark, root), size)


def plan_extract(spark: SparkSession, root: str, full_load: bool = False,
                 size: int = CHUNK_SIZE) -> DataFrame:
    """The requests of an extract run: id chunks, or one unfiltered request."""
    saved = read_table(spark, root, "saved_manifests")
    chunks = None if full_load else changes.chunk_ids(
        changes.pending_ids(saved, _parsed(spark, root)), size)
    return changes.plan_requests(saved, chunks, full_load)


def orphan_pending_ids(spark: SparkSession, root: str) -> DataFrame:
    """Pending ids the remote system no longer holds."""
    parsed = _parsed(spark, root)
    pending = changes.pending_ids(read_table(spark, root, "saved_manifests"), parsed)
    return changes.orphan_ids(pending, read_table(spark, root, "entity_records"), parsed)


def render_extract_requests(spark: SparkSession, root: str, template: str = REQUEST_TEMPLATE,
                            limit: int = PAGE_LIMIT, offset: int = 0) -> DataFrame:
    """The first request body of every planned id chunk."""
    body = fill_template(template, {"FilterClause": F.to_json("ids"), "PaginationLimit": F.lit(str(limit)),
                                    "PaginationOffset": F.lit(str(offset))})
    return plan_extract(spark, root).select("entity", "business_unit", "chunk_no", body.alias("body"))


def flatten_record_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every value inside the extracted records, one row each with the path to it."""
    return record_fields(read_table(spark, root, "entity_records"))


def missed_record_changes(spark: SparkSession, root: str) -> DataFrame:
    """Remote records whose latest update the change feed never announced."""
    return changes.unannounced_records(read_table(spark, root, "entity_records"),
                                       read_table(spark, root, "change_messages"), _parsed(spark, root))


def pending_after_extract(spark: SparkSession, root: str, started_at: dt.datetime = EXTRACT_START,
                          extract: Callable[[], object] | None = None, path: str | None = None) -> DataFrame:
    """Clear the ids an extract requested from the saved pending set; returns the set as stored.

    ``extract`` is run first; if it raises, the set at ``path`` stays as it was. A
    fully cleared set replaces the old one too. Without a ``path`` the set goes to
    a new folder under the shared work folder.
    """
    if extract is not None:
        extract()
    path = path or run_folder(spark, "pending_after_extract")
    left = changes.pending_since(read_table(spark, root, "saved_manifests"), _parsed(spark, root), started_at)
    left.write.mode("overwrite").parquet(path)
    return spark.read.schema(left.schema).parquet(path)


# --- the same results in SQL ------------------------------------------------

PARSED_MESSAGES_SQL = """
SELECT msg_seq, enqueued_at, body,
  CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.entity') = 'VARCHAR' THEN j ->> '$.entity' END AS entity,
  CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR' THEN j ->> '$.id' END AS id,
  CASE WHEN j IS NULL THEN 'not_json'
       WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
       WHEN json_type(j, '$.id') IS DISTINCT FROM 'VARCHAR' THEN 'missing_id'
       WHEN json_type(j, '$.entity') IS DISTINCT FROM 'VARCHAR' THEN 'missing_entity' END AS reason
FROM (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM change_messages)
"""

PARSE_CHANGE_MESSAGES_SQL = f"""
SELECT msg_seq, entity, id, reason IS NULL AS valid, reason FROM ({PARSED_MESSAGES_SQL})
"""

CHANGED_IDS_BY_ENTITY_SQL = f"""
SELECT entity, id, count(*) AS n_messages, min(msg_seq) AS first_seq,
       min(enqueued_at) AS first_enqueued_at, max(enqueued_at) AS last_enqueued_at
FROM ({PARSED_MESSAGES_SQL}) WHERE reason IS NULL GROUP BY entity, id
"""

REDELIVERED_MESSAGES_SQL = """
SELECT body, count(*) AS n_copies, min(msg_seq) AS first_seq, max(msg_seq) AS last_seq,
       min(enqueued_at) AS first_enqueued_at, max(enqueued_at) AS last_enqueued_at
FROM change_messages GROUP BY body HAVING count(*) >= 2
"""

BUILD_ID_MANIFEST_SQL = f"""
SELECT entity, count(*) AS n_ids, list_sort(list(id)) AS ids,
       json_object(entity, list_sort(list(id))) AS manifest
FROM (SELECT DISTINCT entity, id FROM ({PARSED_MESSAGES_SQL}) WHERE reason IS NULL)
GROUP BY entity
"""

ACKNOWLEDGE_PROCESSED_MESSAGES_SQL = f"""
WITH p AS ({PARSED_MESSAGES_SQL})
SELECT msg_seq, entity, id FROM p
WHERE entity = 'Material' AND id IS NOT NULL AND id IN (
  SELECT id FROM p WHERE entity = 'Material' AND id IS NOT NULL
    AND enqueued_at < TIMESTAMP '2026-09-01 00:00:00')
"""

SNAPSHOT_IDS_SQL = """
WITH readable AS (
  SELECT entity, business_unit, run_id, written_at,
         CAST(json_extract(manifest, '$."' || entity || '"') AS VARCHAR[]) AS ids
  FROM saved_manifests
  WHERE json_valid(manifest) AND json_type(manifest) = 'OBJECT'
    AND json_type(manifest, '$."' || entity || '"') = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(
          CAST(json_extract(manifest, '$."' || entity || '"') AS JSON[]),
          lambda x: json_type(x) = 'VARCHAR')), true)),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity, business_unit
             ORDER BY written_at DESC, run_id DESC) AS rn FROM readable) WHERE rn = 1)
SELECT DISTINCT entity, business_unit, unnest(ids) AS id, run_id FROM latest
"""

SCAN_ID_MANIFEST_SQL = SNAPSHOT_IDS_SQL

PENDING_IDS_SQL = f"""
WITH snap AS ({SNAPSHOT_IDS_SQL}),
pairs AS (SELECT DISTINCT entity, business_unit FROM saved_manifests),
msg AS (SELECT DISTINCT entity, id FROM ({PARSED_MESSAGES_SQL}) WHERE reason IS NULL)
SELECT entity, business_unit, id FROM snap
UNION
SELECT p.entity, p.business_unit, m.id FROM pairs p JOIN msg m USING (entity)
"""

ORPHAN_PENDING_IDS_SQL = f"""
WITH pending AS ({PENDING_IDS_SQL}),
msg AS (SELECT DISTINCT entity, id FROM ({PARSED_MESSAGES_SQL}) WHERE reason IS NULL)
SELECT p.entity, p.business_unit, p.id,
       EXISTS (SELECT 1 FROM msg m WHERE m.entity = p.entity AND m.id = p.id) AS in_messages
FROM pending p
WHERE NOT EXISTS (SELECT 1 FROM entity_records r WHERE r.entity = p.entity AND r.id = p.id)
"""

MISSED_RECORD_CHANGES_SQL = f"""
WITH last AS (SELECT entity, id, max(enqueued_at) AS last_enqueued_at FROM ({PARSED_MESSAGES_SQL})
              WHERE reason IS NULL GROUP BY entity, id)
SELECT r.entity, r.id, r.updated_on, l.last_enqueued_at
FROM entity_records r LEFT JOIN last l ON l.entity = r.entity AND l.id = r.id
WHERE r.updated_on >= (SELECT min(enqueued_at) FROM change_messages)
  AND (l.last_enqueued_at IS NULL OR l.last_enqueued_at < r.updated_on)
"""

PENDING_AFTER_EXTRACT_SQL = f"""
WITH msg AS (SELECT entity, id, enqueued_at >= TIMESTAMP '2026-09-01 00:00:00' AS later
             FROM ({PARSED_MESSAGES_SQL}) WHERE reason IS NULL),
pairs AS (SELECT DISTINCT entity, business_unit FROM saved_manifests),
requested AS (SELECT entity, business_unit, id FROM ({SNAPSHOT_IDS_SQL})
              UNION SELECT p.entity, p.business_unit, m.id FROM pairs p JOIN msg m USING (entity) WHERE NOT later)
SELECT DISTINCT p.entity, p.business_unit, m.id,
       (p.entity, p.business_unit, m.id) IN (SELECT (entity, business_unit, id) FROM requested) AS requested_before
FROM pairs p JOIN msg m USING (entity) WHERE later
"""
